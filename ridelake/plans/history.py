"""Jobs on tables with history: the route dimension over time, and trips with
the operator and depot that their route had then.

Each ``*_SQL`` constant states the same result in plain SQL over the input tables.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.parsing import iso_date
from ridelake.operators import history, modeling
from ridelake.operators.cleaning import refine
from ridelake.operators.incremental import rows_on_dates
from ridelake.operators.replay import fact_versions
from ridelake.operators.trips import trip_fact
from ridelake.plans.common import RUN_TIME, lake_root, raw_rows, silver_rows
from ridelake.plans.layers import FACT_CTE
from ridelake.plans.trips import DEPOTS_CTE, TRIP_FACT_SQL
from ridelake.sinks.lineage import cut_lineage
from ridelake.sinks.tables import replace_partitions, write_clustered
from ridelake.spec import RIDERSHIP

ROUTE_VERSIONS_CTE = FACT_CTE + "," + DEPOTS_CTE + r""",
main_folder AS (SELECT r, month, folder FROM served GROUP BY r, month, folder
                QUALIFY row_number() OVER (PARTITION BY r, month ORDER BY sum(n) DESC, folder) = 1),
route_months AS (SELECT r, month, folder, depot FROM main_folder JOIN named USING (folder, month, r)),
starts_here AS (SELECT * FROM route_months
                QUALIFY lag((folder, depot)) OVER (PARTITION BY r ORDER BY month) IS DISTINCT FROM (folder, depot)),
versions AS (
  SELECT r AS LINHA, CAST(row_number() OVER w AS INTEGER) AS version_no, folder AS operator, depot, month AS valid_from,
         CAST(lead(month) OVER w - INTERVAL 1 DAY AS DATE) AS valid_to
  FROM starts_here WINDOW w AS (PARTITION BY r ORDER BY month))"""

ROUTE_HISTORY_SQL = "WITH RECURSIVE " + ROUTE_VERSIONS_CTE + r"""
SELECT v.*, CAST(coalesce(sum(f.total_viagens), 0) AS BIGINT) AS total_viagens,
       CAST(coalesce(sum(f.total_passageiros), 0) AS BIGINT) AS total_passageiros
FROM versions v LEFT JOIN fact f ON f.LINHA = v.LINHA AND f.DATA BETWEEN valid_from AND coalesce(valid_to, DATE '9999-12-31')
GROUP BY ALL"""

DEPOT_TRIPS_SQL = "WITH RECURSIVE " + ROUTE_VERSIONS_CTE + ",\ntrip_fact AS (" + TRIP_FACT_SQL + r""")
SELECT t.LINHA, t.DATA, departure_min, VEICULO, QTDE_PASSAGEIROS, version_no, operator, depot
FROM trip_fact t LEFT JOIN versions v
  ON t.LINHA = v.LINHA AND t.DATA BETWEEN valid_from AND coalesce(valid_to, DATE '9999-12-31')"""

_MEASURES = "total_passageiros, total_viagens, media_passageiros_viagem, min_passageiros, max_passageiros"

FACT_HISTORY_SQL = r"""
WITH loads AS (SELECT DISTINCT _ingestion_timestamp AS t FROM ridership_raw),
loaded AS (SELECT t, linha, data, try_cast(regexp_extract(qtde_passageiros, '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1) AS INTEGER) AS q
           FROM loads JOIN ridership_raw ON _ingestion_timestamp <= t
           QUALIFY row_number() OVER (PARTITION BY t, linha, data, hora
                                      ORDER BY _ingestion_timestamp DESC, _source_url DESC, _line_no DESC) = 1),
facts AS (SELECT t, trim(upper(linha), ' ') AS LINHA,
                 CASE WHEN regexp_full_match(data, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(data, '%Y-%m-%d') AS DATE) END AS DATA,
                 CAST(sum(q) AS BIGINT) AS total_passageiros, count(*) AS total_viagens, avg(q) AS media_passageiros_viagem,
                 min(q) AS min_passageiros, max(q) AS max_passageiros
          FROM loaded WHERE linha IS NOT NULL AND data IS NOT NULL AND q >= 0 GROUP BY ALL),
numbered AS (SELECT *, row_number() OVER (ORDER BY t) AS k FROM loads),
runs AS (SELECT facts.*, k, k - row_number() OVER (PARTITION BY LINHA, DATA, """ + _MEASURES + r""" ORDER BY k) AS run
         FROM facts JOIN numbered USING (t)),
versions AS (SELECT LINHA, DATA, """ + _MEASURES + r""", min(t) AS known_from, max(k) AS last
             FROM runs GROUP BY LINHA, DATA, run, """ + _MEASURES + r""")
SELECT versions.* EXCLUDE (last), n.t AS known_to FROM versions LEFT JOIN numbered n ON n.k = last + 1"""


def update_route_history(spark: SparkSession, raw: DataFrame, changed: DataFrame | None, root: str) -> DataFrame:
    """Brings the stored route history up to date with ``raw`` and returns it.

    ``changed`` holds the raw rows that came or went since the last update, late
    reports of old months included; only their months are worked out again.
    Without it all are.  Versions split or join as their months demand."""
    months_path, history_path = f"{root}/route_months", f"{root}/dim_linha_history"
    if changed is None:
        months = history.route_months(refine(raw))
        write_clustered(months, months_path, ["month"], [RIDERSHIP.route])
    else:
        touched = cut_lineage(changed.select(F.trunc(iso_date("data"), "month").alias("month")).distinct())
        touched = touched.where("month is not null")
        days = touched.select(F.explode(F.sequence("month", F.last_day("month"))).alias(RIDERSHIP.date))
        months = history.route_months(refine(rows_on_dates(raw, days)))
        replace_partitions(months, months_path, "month", touched, [RIDERSHIP.route])
    versions = history.route_versions(spark.read.parquet(months_path))
    whole = cut_lineage(history.with_totals(versions, modeling.daily_fact(refine(raw))))
    whole.write.mode("overwrite").parquet(history_path)
    return spark.read.parquet(history_path)


def build_route_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operator and depot of each route over time, with what it carried meanwhile."""
    return update_route_history(spark, raw_rows(spark, tables_dir), None, f"{lake_root(spark, tables_dir)}/gold/route_history")


def depot_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trip with the operator and depot that its route had on that day."""
    versions = history.route_versions(history.route_months(silver_rows(spark, tables_dir)))
    trips = trip_fact(raw_rows(spark, tables_dir), RIDERSHIP, RUN_TIME)
    versions = versions.withColumn(RIDERSHIP.date, F.col("valid_from"))
    found = history.asof_join(trips, versions, [RIDERSHIP.route], RIDERSHIP.date, "version")
    return found.select("LINHA", "DATA", "departure_min", "VEICULO", "QTDE_PASSAGEIROS", "version.version_no", "version.operator", "version.depot")


FACT_HISTORY_COLUMNS = ["LINHA", "DATA", "total_passageiros", "total_viagens", "media_passageiros_viagem", "min_passageiros",
                        "max_passageiros", "known_from", "known_to"]


def read_fact_history(spark: SparkSession, path: str) -> DataFrame:
    """The stored history of the fact, its partition column typed as a date."""
    return spark.read.parquet(path).withColumn(RIDERSHIP.date, F.col(RIDERSHIP.date).cast("date")).select(*FACT_HISTORY_COLUMNS)


def add_load_to_history(spark: SparkSession, raw: DataFrame, load_time: datetime, path: str) -> None:
    """Adds what the load at ``load_time``, the latest one, changed to the stored
    history of the fact.

    Only the service dates of its rows are worked out, from the table as it is
    now; earlier loads aren't replayed.  Adding a load again changes nothing."""
    stamp = F.col(RIDERSHIP.raw(RIDERSHIP.ingested_at))
    dates = cut_lineage(raw.where(stamp == F.lit(load_time)).select(iso_date("data").alias(RIDERSHIP.date)).distinct())
    fact = modeling.daily_fact(refine(rows_on_dates(raw.where(stamp <= F.lit(load_time)), dates)))
    stored = read_fact_history(spark, path)
    stored = stored.join(dates, stored[RIDERSHIP.date].eqNullSafe(dates[RIDERSHIP.date]), "left_semi")
    # A load that was added before is taken back first.
    stored = stored.where(F.col("known_from") < F.lit(load_time)).withColumn(
        "known_to", F.when(F.col("known_to") < F.lit(load_time), F.col("known_to"))
    )
    values = FACT_HISTORY_COLUMNS[:-2]
    now = fact.select(*values, F.lit(load_time).alias("known_from"), F.lit(None).cast("timestamp").alias("known_to"))
    both = stored.where("known_to is null").unionByName(now).groupBy(*values).agg(
        F.min("known_from").alias("known_from"), F.max("known_from").alias("_last")
    )
    both = both.withColumn("known_to", F.when(F.col("_last") < F.lit(load_time), F.lit(load_time))).drop("_last")
    replace_partitions(stored.where("known_to is not null").unionByName(both), path, RIDERSHIP.date, dates, [RIDERSHIP.route])


def build_fact_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every past state of the daily fact, so that old reports can be made again."""
    path = f"{lake_root(spark, tables_dir)}/gold/fact_history"
    write_clustered(fact_versions(raw_rows(spark, tables_dir)), path, [RIDERSHIP.date], [RIDERSHIP.route])
    return read_fact_history(spark, path)
