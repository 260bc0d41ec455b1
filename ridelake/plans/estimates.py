"""Approximate dashboards, review samples, vehicle-linked route clusters and
load replays.

Jobs whose results are estimates have no SQL statement; their tests compare
them with exact answers within the stated error bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.operators import forecasting, graph, replay, sketches
from ridelake.plans.common import fact_rows, lake_root, raw_rows, silver_rows
from ridelake.plans.layers import FACT_CTE, SILVER_CTE
from ridelake.spec import RIDERSHIP

# Seed of the review sample, fixed so a sample can be drawn again.
SAMPLE_SEED = 20250701

VEHICLE_COMPONENTS_SQL = "WITH RECURSIVE " + SILVER_CTE.replace("WITH RECURSIVE ", "") + r""",
memb AS (SELECT DISTINCT VEICULO, DATA, LINHA FROM silver
         WHERE VEICULO IS NOT NULL AND DATA IS NOT NULL AND LINHA <> ''),
edges AS (SELECT DISTINCT a.LINHA AS x, b.LINHA AS y FROM memb a JOIN memb b USING (VEICULO, DATA)),
reach(x, y) AS (SELECT x, y FROM edges UNION SELECT r.x, e.y FROM reach r JOIN edges e ON r.y = e.x),
comp AS (SELECT x AS LINHA, min(y) AS component FROM reach GROUP BY 1)
SELECT LINHA, component, count(*) OVER (PARTITION BY component) AS component_size FROM comp"""

LOAD_REPLAY_SQL = r"""
WITH loads AS (SELECT DISTINCT _ingestion_timestamp AS T FROM ridership_raw),
upto AS (SELECT l.T, r.* FROM loads l JOIN ridership_raw r ON r._ingestion_timestamp <= l.T),
surv AS (SELECT T, linha, data,
                try_cast(regexp_extract(qtde_passageiros, '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1) AS INTEGER) AS q
         FROM upto
         QUALIFY row_number() OVER (PARTITION BY T, linha, data, hora
                                    ORDER BY _ingestion_timestamp DESC, _source_url DESC, _line_no DESC) = 1),
silver AS (SELECT T, trim(upper(linha), ' ') AS LINHA,
                  CASE WHEN regexp_full_match(data, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                       THEN CAST(try_strptime(data, '%Y-%m-%d') AS DATE) END AS DATA, q
           FROM surv WHERE linha IS NOT NULL AND data IS NOT NULL AND q IS NOT NULL AND q >= 0)
SELECT l.T AS load_time,
       (SELECT count(*) FROM upto u WHERE u.T = l.T) AS n_raw_rows,
       (SELECT count(*) FROM silver s WHERE s.T = l.T) AS n_silver_rows,
       (SELECT count(*) FROM (SELECT DISTINCT LINHA, DATA FROM silver s WHERE s.T = l.T)) AS n_fact_rows,
       (SELECT CAST(coalesce(sum(q), 0) AS BIGINT) FROM silver s WHERE s.T = l.T) AS total_passageiros
FROM loads l"""


def approx_distinct_vehicles_per_route_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct vehicles per route and day."""
    return sketches.approx_distinct(silver_rows(spark, tables_dir), [RIDERSHIP.route, RIDERSHIP.date],
                                    RIDERSHIP.vehicle, name="est_vehicles")


def approx_distinct_routes_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct routes per service day."""
    return sketches.approx_distinct(silver_rows(spark, tables_dir), [RIDERSHIP.date], RIDERSHIP.route, name="est_routes")


def approx_count_quantiles_per_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of passengers per trip per route."""
    return sketches.approx_quantiles(silver_rows(spark, tables_dir), [RIDERSHIP.route], RIDERSHIP.count,
                                     {"p50": 0.5, "p90": 0.9, "p99": 0.99})


def approx_heavy_hitter_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routes carrying at least 5 % of all trips, with estimated trip counts."""
    return sketches.heavy_hitters(silver_rows(spark, tables_dir).select(RIDERSHIP.route), RIDERSHIP.route,
                                  support=0.05, error=0.01).withColumnRenamed(RIDERSHIP.route, "LINHA")


def sample_raw_rows_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One percent random sample of raw rows for manual review."""
    key = ["_source_url", "_line_no", "_ingestion_timestamp"]
    return sketches.sample_rows(raw_rows(spark, tables_dir), key, 0.01, SAMPLE_SEED)


def vehicle_route_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route clusters linked by vehicles serving several routes on one day."""
    return graph.vehicle_route_components(silver_rows(spark, tables_dir))


def fact_totals_after_each_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw, silver and fact totals as they stood after each load."""
    return replay.totals_after_each_load(raw_rows(spark, tables_dir))


ANOMALY_FLAGS_SQL = "WITH " + FACT_CTE + r""",
h AS (SELECT LINHA, DATA, total_passageiros,
             avg(total_passageiros) OVER w AS expected, stddev_samp(total_passageiros) OVER w AS stddev,
             CAST(count(total_passageiros) OVER w AS INTEGER) AS n_history
      FROM fact WHERE DATA IS NOT NULL
      WINDOW w AS (PARTITION BY LINHA, dayofweek(DATA) ORDER BY DATA ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING))
SELECT *, CASE WHEN stddev > 0 THEN (total_passageiros - expected) / stddev END AS z_score,
       coalesce(n_history >= 4 AND CASE WHEN stddev > 0 THEN abs((total_passageiros - expected) / stddev) > 3
                                        ELSE total_passageiros <> expected END, false) AS is_anomaly
FROM h"""

# Exact, as the estimates are for routes with up to 4096 vehicles.
FLEET_TURNOVER_SQL = "WITH " + SILVER_CTE + r""",
served AS (SELECT DISTINCT LINHA, CAST(date_trunc('month', DATA) AS DATE) AS month, VEICULO FROM silver
           WHERE DATA IS NOT NULL AND VEICULO <> '' AND LINHA <> '')
SELECT s.LINHA, s.month, count(*) AS vehicles, count(b.VEICULO) AS kept_vehicles
FROM served s LEFT JOIN served b ON b.LINHA = s.LINHA AND b.VEICULO = s.VEICULO AND b.month = s.month - INTERVAL 1 MONTH
GROUP BY ALL"""


def fleet_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles that served each route in each month, and how many of them did so
    the month before, from stored sketches.

    The sketches stay in the lake, so that the fleets of any other routes and
    months can be merged or compared without reading trips again."""
    path = f"{lake_root(spark, tables_dir)}/gold/route_vehicle_sketches"
    known = (F.col(RIDERSHIP.vehicle) != "") & (F.col(RIDERSHIP.route) != "") & F.col(RIDERSHIP.date).isNotNull()
    served = silver_rows(spark, tables_dir).where(known).withColumn("month", F.trunc(RIDERSHIP.date, "month"))
    sketches.set_sketches(served, [RIDERSHIP.route, "month"], RIDERSHIP.vehicle).write.mode("overwrite").parquet(path)
    fleets = sketches.kept_members(spark.read.parquet(path), RIDERSHIP.route)
    return fleets.withColumnsRenamed({"members": "vehicles", "kept": "kept_vehicles"})


def ridership_anomaly_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route-days whose passengers depart from the route's weekday history."""
    return forecasting.anomaly_flags(fact_rows(spark, tables_dir))


def daily_route_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passenger forecast per route for the week after the last service date."""
    return forecasting.seasonal_forecast(fact_rows(spark, tables_dir))
