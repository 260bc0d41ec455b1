"""Streaming jobs over a folder of input tables.

Each job streams its inputs with ``availableNow``, keeps its checkpoint
under the lake folder and returns the table its sink holds afterwards, so a
rerun finds nothing new and returns the same rows.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from ridelake.operators.quality import with_drop_rate
from ridelake.plans.common import RUN_TIME, lake_root
from ridelake.plans.ingest import ingest_sql
from ridelake.plans.lake import SILVER_COLUMNS
from ridelake.plans.layers import RUN_TIME_SQL
from ridelake.sinks.loads import LoadLog
from ridelake.sources.tables import FEED_ENDS, FEED_FILES, RAW_TABLE, read_table
from ridelake.streaming import jobs
from ridelake.streaming.sources import table_stream

log = logging.getLogger(__name__)

STREAM_INGEST_SQL = ingest_sql(pending_only=False)

# Silver of the stream: a row is kept unless an earlier kept row of its raw key
# was loaded at most seven days before it (first arrival wins).
STREAM_SILVER_CTE = r"""
firsts AS (
  SELECT * FROM ridership_raw
  QUALIFY row_number() OVER (PARTITION BY linha, data, hora, _ingestion_timestamp ORDER BY _source_url, _line_no) = 1),
chain AS (
  SELECT linha, data, hora, min(_ingestion_timestamp) AS t FROM firsts GROUP BY ALL
  UNION ALL
  SELECT c.linha, c.data, c.hora,
         (SELECT min(f._ingestion_timestamp) FROM firsts f
          WHERE f.linha IS NOT DISTINCT FROM c.linha AND f.data IS NOT DISTINCT FROM c.data
            AND f.hora IS NOT DISTINCT FROM c.hora AND f._ingestion_timestamp > c.t + INTERVAL 7 DAY)
  FROM chain c WHERE c.t IS NOT NULL),
kept AS (
  SELECT f.* FROM firsts f JOIN (SELECT DISTINCT * FROM chain WHERE t IS NOT NULL) c
    ON f.linha IS NOT DISTINCT FROM c.linha AND f.data IS NOT DISTINCT FROM c.data
   AND f.hora IS NOT DISTINCT FROM c.hora AND f._ingestion_timestamp = c.t),
typed AS (
  SELECT *, CASE WHEN regexp_full_match(data, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN CAST(try_strptime(data, '%Y-%m-%d') AS DATE) END AS d_parsed,
            try_cast(regexp_extract(qtde_passageiros, '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1) AS INTEGER) AS q_parsed
  FROM kept),
ssilver AS (
  SELECT trim(upper(linha), ' ') AS LINHA, trim(upper(hora), ' ') AS HORA,
         trim(upper(veiculo), ' ') AS VEICULO, trim(upper(sentido), ' ') AS SENTIDO,
         trim(upper(catraca_ini), ' ') AS CATRACA_INI, trim(upper(catraca_fim), ' ') AS CATRACA_FIM,
         trim(upper(ocorrencia), ' ') AS OCORRENCIA, _ingestion_timestamp AS _INGESTION_TIMESTAMP,
         trim(upper(_source_url), ' ') AS _SOURCE_URL, _ingestion_date AS _INGESTION_DATE,
         _line_no AS _LINE_NO, d_parsed AS DATA, q_parsed AS QTDE_PASSAGEIROS,
         """ + RUN_TIME_SQL + r""" AS _PROCESSED_AT
  FROM typed WHERE linha IS NOT NULL AND data IS NOT NULL AND q_parsed IS NOT NULL AND q_parsed >= 0)"""

STREAM_SILVER_SQL = "WITH RECURSIVE " + STREAM_SILVER_CTE + "\nSELECT * FROM ssilver"

STREAM_FACT_SQL = "WITH RECURSIVE " + STREAM_SILVER_CTE + r"""
SELECT LINHA, DATA, CAST(sum(QTDE_PASSAGEIROS) AS BIGINT) AS total_passageiros, count(*) AS total_viagens,
       avg(QTDE_PASSAGEIROS) AS media_passageiros_viagem, min(QTDE_PASSAGEIROS) AS min_passageiros,
       max(QTDE_PASSAGEIROS) AS max_passageiros
FROM ssilver GROUP BY LINHA, DATA"""

STREAM_QUALITY_SQL = "WITH RECURSIVE " + STREAM_SILVER_CTE + r""",
r AS (SELECT _ingestion_date, count(*) AS rows_in FROM ridership_raw GROUP BY 1),
k AS (SELECT _INGESTION_DATE AS d, count(*) AS rows_kept FROM ssilver GROUP BY 1)
SELECT _ingestion_date, rows_in, coalesce(rows_kept, 0) AS rows_kept, rows_in - coalesce(rows_kept, 0) AS rows_dropped,
       (rows_in - coalesce(rows_kept, 0)) * 100.0 / rows_in AS drop_pct,
       (rows_in - coalesce(rows_kept, 0)) * 100.0 / rows_in > 10 AS alert
FROM r LEFT JOIN k ON d = _ingestion_date"""

LATE_ALERTS_SQL = r"""
WITH r AS (SELECT *, CASE WHEN regexp_full_match(data, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                          THEN CAST(try_strptime(data, '%Y-%m-%d') AS DATE) END AS service_date FROM ridership_raw)
SELECT _source_url, _line_no, _ingestion_timestamp, linha, service_date,
       CAST(date_diff('day', service_date, _ingestion_date) AS INTEGER) AS lag_days
FROM r WHERE date_diff('day', service_date, _ingestion_date) > 45"""


def _root(spark: SparkSession, tables_dir: str, name: str) -> str:
    return f"{lake_root(spark, tables_dir)}/streams/{name}"


def stream_ingest_feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows of every fetched delivery, ingested from streamed file lines."""
    root = _root(spark, tables_dir, "ingest")
    lines = table_stream(spark, tables_dir, "feed_lines")
    files, ends = read_table(spark, tables_dir, FEED_FILES), read_table(spark, tables_dir, FEED_ENDS)
    jobs.stream_ingest(lines, files, ends, root, f"{root}/_checkpoint", RUN_TIME)
    waiting = jobs.incomplete_deliveries(files, ends, root)
    waiting.write.mode("overwrite").parquet(f"{root}/incomplete")
    if n := spark.read.parquet(f"{root}/incomplete").count():
        log.warning("%s deliveries are incomplete, see %s/incomplete", n, root)
    base = read_table(spark, tables_dir, RAW_TABLE).limit(0)
    rows = LoadLog(spark, root).appended_rows(base)
    return base if rows is None else rows


def _stream_silver(spark: SparkSession, tables_dir: str, job: str) -> str:
    """Silver table streamed for ``job`` alone: jobs may run at the same time, and
    two streams can't share a checkpoint."""
    root = _root(spark, tables_dir, f"{job}/silver")
    raw = table_stream(spark, tables_dir, RAW_TABLE)
    jobs.stream_to_silver(raw, f"{root}/table", f"{root}/_checkpoint", RUN_TIME)
    return f"{root}/table"


def stream_raw_to_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows refined from the raw stream with a seven-day dedup window."""
    return jobs.read_batches(spark, _stream_silver(spark, tables_dir, "refine")).select(*SILVER_COLUMNS)


def stream_daily_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route-by-day fact kept current from the streamed silver rows."""
    silver_path = _stream_silver(spark, tables_dir, "fact")
    root = _root(spark, tables_dir, "fact")
    silver = spark.readStream.schema(spark.read.parquet(silver_path).schema).parquet(silver_path)
    jobs.stream_fact(silver, f"{root}/table", f"{root}/_checkpoint")
    return spark.read.parquet(f"{root}/table").select(
        "LINHA", "DATA", "total_passageiros", "total_viagens", "media_passageiros_viagem", "min_passageiros", "max_passageiros"
    )


def stream_quality_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows in, kept and dropped per load date from the streamed refinement."""
    silver_path = _stream_silver(spark, tables_dir, "quality")
    root = _root(spark, tables_dir, "quality")
    raw = table_stream(spark, tables_dir, RAW_TABLE)
    silver = spark.readStream.schema(spark.read.parquet(silver_path).schema).parquet(silver_path)
    jobs.stream_quality(raw, silver, f"{root}/table", f"{root}/_checkpoint")
    t = spark.read.parquet(f"{root}/table")
    return with_drop_rate(t, 10.0).select("_ingestion_date", "rows_in", "rows_kept", "rows_dropped", "drop_pct", "alert")


def stream_late_trip_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts for streamed trips reported more than 45 days after service."""
    root = _root(spark, tables_dir, "late_alerts")
    raw = table_stream(spark, tables_dir, RAW_TABLE)
    q = (jobs.late_trip_alerts(raw, 45).writeStream.format("parquet").option("path", f"{root}/table")
         .option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True).start())
    jobs.run_to_end(q)
    return spark.read.parquet(f"{root}/table")


def stream_hourly_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and passengers per route in one-hour event-time windows."""
    silver_path = _stream_silver(spark, tables_dir, "hourly")
    root = _root(spark, tables_dir, "hourly")
    silver = spark.readStream.schema(spark.read.parquet(silver_path).schema).parquet(silver_path)
    windows = jobs.hourly_windows(silver).select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
        "LINHA", "trips", "passengers", F.to_date(F.col("window.start")).alias("_day"),
    )

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        jobs.upsert_partitioned(batch, f"{root}/table", ["window_start", "LINHA"], "_day", batch_id)

    q = (windows.writeStream.outputMode("update").foreachBatch(per_batch)
         .option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True).start())
    if late := jobs.run_to_end(q):
        log.warning("%s late route-hours came after the watermark and are not counted", late)
    return spark.read.parquet(f"{root}/table").select("window_start", "window_end", "LINHA",
                                                    F.col("trips").cast(LongType()), F.col("passengers").cast(LongType()))
