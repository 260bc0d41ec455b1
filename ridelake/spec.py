"""Column roles, formats and thresholds of a ridership feed.

The refinement and modelling operators never hard-code column names; they
read them from a :class:`RidershipSpec`.  ``RIDERSHIP`` is the preset for the
bus ridership feed, whose columns carry Portuguese names.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class RidershipSpec:
    # Names after upper-casing (silver layer).
    route: str = "LINHA"
    date: str = "DATA"
    time: str = "HORA"
    count: str = "QTDE_PASSAGEIROS"
    vehicle: str = "VEICULO"
    direction: str = "SENTIDO"
    turnstile_start: str = "CATRACA_INI"
    turnstile_end: str = "CATRACA_FIM"
    # Lineage columns added at ingestion.
    ingested_at: str = "_INGESTION_TIMESTAMP"
    source_url: str = "_SOURCE_URL"
    ingestion_date: str = "_INGESTION_DATE"
    line_no: str = "_LINE_NO"
    # Deduplication: the time column joins the key only when present.
    dedup_keys: tuple[str, ...] = ("LINHA", "DATA")
    optional_dedup_keys: tuple[str, ...] = ("HORA",)
    # Survivor of a duplicate key: latest load, then largest url, then line.
    survivor_order: tuple[str, ...] = ("_INGESTION_TIMESTAMP", "_SOURCE_URL", "_LINE_NO")
    date_format: str = "yyyy-MM-dd"
    min_count: int = 0
    drop_alert_pct: float = 10.0
    # String columns left out of upper-casing and trimming.
    normalize_exclude: tuple[str, ...] = ()
    processed_at: str = "_PROCESSED_AT"
    aggregated_at: str = "_aggregated_at"
    created_at: str = "_created_at"
    # Raw (bronze) text columns, lower case as delivered.
    raw_text_columns: tuple[str, ...] = field(
        default=(
            "linha", "data", "hora", "qtde_passageiros", "veiculo",
            "sentido", "catraca_ini", "catraca_fim", "ocorrencia",
        )
    )
    required_raw_columns: tuple[str, ...] = ("linha", "data", "qtde_passageiros")

    def raw(self, name: str) -> str:
        """Bronze spelling of a silver column name."""
        return name.lower()


RIDERSHIP = RidershipSpec()
