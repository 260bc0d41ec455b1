"""The medallion layers as jobs over a folder of input tables.

bronze (``ridership_raw``) -> silver (typed, deduplicated trips) -> gold
(route-by-day fact, route and date dimensions), plus the refinement's
quality reports.  Each ``*_SQL`` constant states in plain SQL, over views
named like the input tables, what the job beside it returns; the tests run
it on DuckDB and compare.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ridelake.operators import modeling, quality
from ridelake.operators.cleaning import refine
from ridelake.plans.common import RUN_TIME, fact_rows, lake_root, raw_rows, silver_rows
from ridelake.sinks.lineage import cut_lineage, stored
from ridelake.sinks.tables import write_clustered
from ridelake.spec import RIDERSHIP

log = logging.getLogger(__name__)

RUN_TIME_SQL = "TIMESTAMPTZ '2025-07-08 02:00:00+00'"

def survivors_cte(source: str = "ridership_raw", p: str = "") -> str:
    """Survivor of each raw (linha, data, hora) key of ``source`` with its
    parsed date and count and the key's row count."""
    return f"""
{p}survivors AS (
  SELECT *,
         CASE WHEN regexp_full_match(data, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              THEN CAST(try_strptime(data, '%Y-%m-%d') AS DATE) END AS d_parsed,
         try_cast(regexp_extract(qtde_passageiros, '^\\s*([+-]?[0-9]+)(\\.[0-9]*)?\\s*$', 1) AS INTEGER) AS q_parsed,
         count(*) OVER (PARTITION BY linha, data, hora) AS n_key
  FROM {source}
  QUALIFY row_number() OVER (PARTITION BY linha, data, hora
                             ORDER BY _ingestion_timestamp DESC, _source_url DESC, _line_no DESC) = 1
)"""


def silver_cte(source: str = "ridership_raw", p: str = "", run_time: str = RUN_TIME_SQL) -> str:
    """Silver rows refined from ``source``."""
    return survivors_cte(source, p) + f""",
{p}silver AS (
  SELECT trim(upper(linha), ' ') AS LINHA, trim(upper(hora), ' ') AS HORA,
         trim(upper(veiculo), ' ') AS VEICULO, trim(upper(sentido), ' ') AS SENTIDO,
         trim(upper(catraca_ini), ' ') AS CATRACA_INI, trim(upper(catraca_fim), ' ') AS CATRACA_FIM,
         trim(upper(ocorrencia), ' ') AS OCORRENCIA, _ingestion_timestamp AS _INGESTION_TIMESTAMP,
         trim(upper(_source_url), ' ') AS _SOURCE_URL, _ingestion_date AS _INGESTION_DATE,
         _line_no AS _LINE_NO, d_parsed AS DATA, q_parsed AS QTDE_PASSAGEIROS,
         {run_time} AS _PROCESSED_AT
  FROM {p}survivors
  WHERE linha IS NOT NULL AND data IS NOT NULL AND q_parsed IS NOT NULL AND q_parsed >= 0
)"""


def fact_cte(source: str = "ridership_raw", p: str = "", run_time: str = RUN_TIME_SQL) -> str:
    """Route-by-day fact of the silver rows refined from ``source``."""
    return silver_cte(source, p, run_time) + f""",
{p}fact AS (
  SELECT LINHA, DATA, CAST(sum(QTDE_PASSAGEIROS) AS BIGINT) AS total_passageiros,
         count(*) AS total_viagens, avg(QTDE_PASSAGEIROS) AS media_passageiros_viagem,
         min(QTDE_PASSAGEIROS) AS min_passageiros, max(QTDE_PASSAGEIROS) AS max_passageiros,
         {run_time} AS _aggregated_at
  FROM {p}silver GROUP BY LINHA, DATA
)"""


SURVIVORS_CTE = survivors_cte()
SILVER_CTE = silver_cte()
FACT_CTE = fact_cte()

DIMS_CTE = FACT_CTE + r""",
dim_route AS (
  SELECT LINHA, row_number() OVER (ORDER BY LINHA) AS linha_id, LINHA AS linha_codigo,
         """ + RUN_TIME_SQL + r""" AS _created_at
  FROM (SELECT DISTINCT LINHA FROM silver)
),
dim_date AS (
  SELECT DATA, row_number() OVER (ORDER BY DATA NULLS LAST) AS data_id,
         CAST(year(DATA) AS INTEGER) AS ano, CAST(month(DATA) AS INTEGER) AS mes,
         CAST(day(DATA) AS INTEGER) AS dia, CAST(dayofweek(DATA) + 1 AS INTEGER) AS dia_semana,
         dayname(DATA) AS nome_dia_semana, CAST(quarter(DATA) AS INTEGER) AS trimestre,
         CAST(weekofyear(DATA) AS INTEGER) AS semana_ano,
         """ + RUN_TIME_SQL + r""" AS _created_at
  FROM (SELECT DISTINCT DATA FROM silver)
)"""

SILVER_ROWS_SQL = "WITH " + SILVER_CTE + "\nSELECT * FROM silver"
DAILY_FACT_SQL = "WITH " + FACT_CTE + "\nSELECT * FROM fact"
ROUTE_DIMENSION_SQL = "WITH " + DIMS_CTE + "\nSELECT * FROM dim_route"
DATE_DIMENSION_SQL = "WITH " + DIMS_CTE + "\nSELECT * FROM dim_date"

DROP_REPORT_SQL = "WITH " + SILVER_CTE + r"""
SELECT rows_in, rows_kept, rows_in - rows_kept AS rows_dropped,
       coalesce((rows_in - rows_kept) * 100.0 / nullif(rows_in, 0), 0.0) AS drop_pct,
       coalesce((rows_in - rows_kept) * 100.0 / nullif(rows_in, 0), 0.0) > 10 AS alert
FROM (SELECT (SELECT count(*) FROM ridership_raw) AS rows_in, (SELECT count(*) FROM silver) AS rows_kept)"""

DROP_REASONS_SQL = "WITH " + SURVIVORS_CTE + r""",
reasons AS (
  SELECT CASE WHEN linha IS NULL THEN 'null_route' WHEN data IS NULL THEN 'null_date'
              WHEN q_parsed IS NULL THEN 'bad_count' WHEN q_parsed < 0 THEN 'negative_count'
              ELSE 'kept' END AS reason, 1 AS n FROM survivors
  UNION ALL SELECT 'duplicate', n_key - 1 FROM survivors
)
SELECT reason, CAST(sum(n) AS BIGINT) AS n_rows FROM reasons GROUP BY reason HAVING sum(n) > 0"""

QUALITY_BY_SERVICE_DATE_SQL = "WITH " + SILVER_CTE + r""",
raw_d AS (
  SELECT CASE WHEN regexp_full_match(data, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(data, '%Y-%m-%d') AS DATE) END AS service_date, count(*) AS rows_in
  FROM ridership_raw GROUP BY 1),
kept AS (SELECT DATA, count(*) AS rows_kept FROM silver GROUP BY 1)
SELECT service_date, rows_in, coalesce(rows_kept, 0) AS rows_kept, rows_in - coalesce(rows_kept, 0) AS rows_dropped,
       (rows_in - coalesce(rows_kept, 0)) * 100.0 / rows_in AS drop_pct,
       (rows_in - coalesce(rows_kept, 0)) * 100.0 / rows_in > 10 AS alert
FROM raw_d LEFT JOIN kept ON service_date IS NOT DISTINCT FROM DATA"""

QUALITY_BY_SOURCE_FILE_SQL = "WITH " + SILVER_CTE + r""",
raw_f AS (SELECT _source_url, count(*) AS rows_in FROM ridership_raw GROUP BY 1),
kept AS (SELECT _SOURCE_URL AS u, count(*) AS rows_kept FROM silver GROUP BY 1)
SELECT _source_url, rows_in, coalesce(rows_kept, 0) AS rows_kept, rows_in - coalesce(rows_kept, 0) AS rows_dropped,
       (rows_in - coalesce(rows_kept, 0)) * 100.0 / rows_in AS drop_pct,
       (rows_in - coalesce(rows_kept, 0)) * 100.0 / rows_in > 10 AS alert
FROM raw_f LEFT JOIN kept ON upper(_source_url) = u"""

QUARANTINE_SQL = r"""
WITH ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY linha, data, hora
                            ORDER BY _ingestion_timestamp DESC, _source_url DESC, _line_no DESC) AS rn,
         try_cast(regexp_extract(qtde_passageiros, '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1) AS INTEGER) AS q_parsed
  FROM ridership_raw)
SELECT linha, data, hora, qtde_passageiros, veiculo, sentido, catraca_ini, catraca_fim, ocorrencia,
       _ingestion_timestamp, _source_url, _ingestion_date, _line_no,
       CASE WHEN rn > 1 THEN 'duplicate' WHEN linha IS NULL THEN 'null_route' WHEN data IS NULL THEN 'null_date'
            WHEN q_parsed IS NULL THEN 'bad_count' WHEN q_parsed < 0 THEN 'negative_count' END AS reason
FROM ranked
WHERE rn > 1 OR linha IS NULL OR data IS NULL OR q_parsed IS NULL OR q_parsed < 0"""

STAR_VIEW_SQL = "WITH " + DIMS_CTE + r"""
SELECT f.LINHA, f.DATA, r.linha_id, d.data_id, d.ano, d.mes, d.dia_semana, d.nome_dia_semana,
       d.trimestre, d.semana_ano, f.total_passageiros, f.total_viagens
FROM fact f LEFT JOIN dim_route r ON f.LINHA = r.LINHA
LEFT JOIN dim_date d ON f.DATA IS NOT DISTINCT FROM d.DATA"""

GOLD_RECONCILIATION_SQL = "WITH " + DIMS_CTE + r"""
SELECT check_name, expected, actual, expected = actual AS ok FROM (
  SELECT 'trips' AS check_name, (SELECT count(*) FROM silver) AS expected,
         (SELECT CAST(coalesce(sum(total_viagens), 0) AS BIGINT) FROM fact) AS actual
  UNION ALL SELECT 'passengers', (SELECT CAST(coalesce(sum(QTDE_PASSAGEIROS), 0) AS BIGINT) FROM silver),
         (SELECT CAST(coalesce(sum(total_passageiros), 0) AS BIGINT) FROM fact)
  UNION ALL SELECT 'route_cover', (SELECT count(*) FROM fact),
         (SELECT count(*) FROM fact WHERE LINHA IN (SELECT LINHA FROM dim_route))
  UNION ALL SELECT 'date_cover', (SELECT count(*) FROM fact),
         (SELECT count(*) FROM fact f WHERE EXISTS (SELECT 1 FROM dim_date d WHERE d.DATA IS NOT DISTINCT FROM f.DATA))
  UNION ALL SELECT 'route_ids', (SELECT count(*) FROM dim_route), (SELECT count(DISTINCT linha_id) FROM dim_route)
  UNION ALL SELECT 'date_ids', (SELECT count(*) FROM dim_date), (SELECT count(DISTINCT data_id) FROM dim_date))"""

# The same refinement on a feed without a time-of-day column.
NO_TIME_SILVER_SQL = r"""
WITH survivors AS (
  SELECT *,
         CASE WHEN regexp_full_match(data, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(data, '%Y-%m-%d') AS DATE) END AS d_parsed,
         try_cast(regexp_extract(qtde_passageiros, '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1) AS INTEGER) AS q_parsed
  FROM ridership_raw
  QUALIFY row_number() OVER (PARTITION BY linha, data
                             ORDER BY _ingestion_timestamp DESC, _source_url DESC, _line_no DESC) = 1)
SELECT trim(upper(linha), ' ') AS LINHA, trim(upper(veiculo), ' ') AS VEICULO, trim(upper(sentido), ' ') AS SENTIDO,
       trim(upper(catraca_ini), ' ') AS CATRACA_INI, trim(upper(catraca_fim), ' ') AS CATRACA_FIM,
       trim(upper(ocorrencia), ' ') AS OCORRENCIA, _ingestion_timestamp AS _INGESTION_TIMESTAMP,
       trim(upper(_source_url), ' ') AS _SOURCE_URL, _ingestion_date AS _INGESTION_DATE,
       _line_no AS _LINE_NO, d_parsed AS DATA, q_parsed AS QTDE_PASSAGEIROS,
       """ + RUN_TIME_SQL + r""" AS _PROCESSED_AT
FROM survivors
WHERE linha IS NOT NULL AND data IS NOT NULL AND q_parsed IS NOT NULL AND q_parsed >= 0"""


def refine_to_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refines all raw rows (see :func:`refine`), replaces the stored silver table
    and returns it.  The write itself counts rows in and kept; a large share of
    dropped rows is logged as a warning."""
    seen, kept = Observation("silver_in"), Observation("silver_kept")
    raw = raw_rows(spark, tables_dir).observe(seen, F.count(F.lit(1)).alias("n"))
    clean = refine(raw, RIDERSHIP, RUN_TIME).observe(kept, F.count(F.lit(1)).alias("n"))
    stored = _stored(clean, tables_dir, "silver")
    rows_in, rows_kept = seen.get["n"], kept.get["n"]
    dropped = 100 * (rows_in - rows_kept) / rows_in if rows_in else 0.0
    level = logging.WARNING if dropped > RIDERSHIP.drop_alert_pct else logging.INFO
    log.log(level, "silver: %s rows in, %s kept, %.2f%% dropped", rows_in, rows_kept, dropped)
    return stored


def _stored(df: DataFrame, tables_dir: str, name: str) -> DataFrame:
    """Replaces the stored table ``name`` with ``df`` and returns it as stored."""
    path = f"{lake_root(df.sparkSession, tables_dir)}/layers/{name}"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def silver_drop_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row quality report of the refinement with the 10 % alert."""
    return quality.quality_report(raw_rows(spark, tables_dir), RIDERSHIP)


def build_daily_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Builds the route-by-day passenger fact from silver, replaces the stored
    table (a partition per service date, sorted by route) and returns it."""
    fact = fact_rows(spark, tables_dir)
    path = f"{lake_root(spark, tables_dir)}/layers/fact"
    write_clustered(fact, path, [RIDERSHIP.date], [RIDERSHIP.route])
    return spark.read.schema(fact.schema).parquet(path).select(*fact.columns)


def build_route_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route dimension: distinct silver routes numbered by code point."""
    return _stored(modeling.route_dimension(silver_rows(spark, tables_dir), RIDERSHIP, RUN_TIME), tables_dir, "dim_route")


def build_date_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar dimension of the service dates observed in silver."""
    return _stored(modeling.date_dimension(silver_rows(spark, tables_dir), RIDERSHIP, RUN_TIME), tables_dir, "dim_date")


def fact_star_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows joined to both dimensions, dates matched null-safely.

    Silver feeds three tables, so it is materialised once (as the stored
    silver table would be) instead of being refined three times."""
    silver = cut_lineage(silver_rows(spark, tables_dir).select(RIDERSHIP.route, RIDERSHIP.date, RIDERSHIP.count))
    fact = modeling.daily_fact(silver, RIDERSHIP, RUN_TIME)
    return modeling.star_view(
        fact,
        modeling.route_dimension(silver, RIDERSHIP, RUN_TIME),
        modeling.date_dimension(silver, RIDERSHIP, RUN_TIME),
        RIDERSHIP,
    )


def gold_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold-versus-silver checks: totals, dimension cover and id uniqueness."""
    silver = stored(silver_rows(spark, tables_dir).select(RIDERSHIP.route, RIDERSHIP.date, RIDERSHIP.count), "silver")
    fact = modeling.daily_fact(silver, RIDERSHIP, RUN_TIME)
    return modeling.gold_reconciliation(
        silver,
        fact,
        modeling.route_dimension(silver, RIDERSHIP, RUN_TIME),
        modeling.date_dimension(silver, RIDERSHIP, RUN_TIME),
        RIDERSHIP,
    )


def drop_reasons_by_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows per first refinement rule they fail, plus ``'kept'``."""
    return quality.drop_reasons(raw_rows(spark, tables_dir), RIDERSHIP)


def quarantine_rejected_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row the refinement drops, with the reason."""
    return _stored(quality.quarantine(raw_rows(spark, tables_dir), RIDERSHIP), tables_dir, "quarantine")


def quality_by_source_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop rate of the refinement per delivered file."""
    return quality.quality_by_source_file(raw_rows(spark, tables_dir), silver_rows(spark, tables_dir), RIDERSHIP)


def quality_by_service_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop rate of the refinement per parsed service date."""
    return quality.quality_by_service_date(raw_rows(spark, tables_dir), RIDERSHIP)


def refine_without_time_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refinement of a feed with no time-of-day column: one survivor per raw
    route and date."""
    raw = raw_rows(spark, tables_dir).drop("hora")
    return refine(raw, RIDERSHIP, RUN_TIME)
