"""Jobs on single trips: the stored trip fact and the depots of vehicles.

Each ``*_SQL`` constant states the same result in plain SQL over the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelake.operators import trips
from ridelake.plans.audits import COUNT_SQL, CURRENT_RAW_SQL, ISO_DATE_SQL
from ridelake.plans.common import RUN_TIME, lake_root, raw_rows, silver_rows
from ridelake.plans.layers import RUN_TIME_SQL, SILVER_CTE
from ridelake.sinks.tables import write_clustered
from ridelake.spec import RIDERSHIP

TRIP_FACT_SQL = "WITH current_rows AS (" + CURRENT_RAW_SQL + r"""),
typed AS (SELECT *, """ + ISO_DATE_SQL.format(c="data") + " AS d, " + COUNT_SQL.format(c="qtde_passageiros") + r""" AS q
          FROM current_rows),
clean AS (
  SELECT trim(upper(linha), ' ') AS LINHA, d AS DATA, trim(upper(hora), ' ') AS HORA, trim(upper(veiculo), ' ') AS VEICULO,
         trim(upper(sentido), ' ') AS SENTIDO, q AS QTDE_PASSAGEIROS, trim(upper(catraca_ini), ' ') AS t1,
         trim(upper(catraca_fim), ' ') AS t2, trim(upper(ocorrencia), ' ') AS remark,
         trim(upper(_source_url), ' ') AS _SOURCE_URL, _line_no AS _LINE_NO, _ingestion_timestamp AS ts,
         CASE WHEN regexp_full_match(trim(hora, ' '), '[0-9]{2}:[0-9]{2}(:[0-9]{2})?')
              THEN CAST(substring(trim(hora, ' '), 1, 2) AS INTEGER) * 60 + CAST(substring(trim(hora, ' '), 4, 2) AS INTEGER)
              END AS departure_min
  FROM typed WHERE linha IS NOT NULL AND data IS NOT NULL AND q >= 0),
keyed AS (
  SELECT *, CASE WHEN DATA IS NULL OR departure_min IS NULL OR coalesce(VEICULO, '') = ''
                 THEN struct_pack(a := _SOURCE_URL, b := HORA, c := SENTIDO, d := QTDE_PASSAGEIROS, e := t1, f := t2, g := remark)
                 END AS record
  FROM clean),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY LINHA, DATA, VEICULO, departure_min, record) AS n_records,
         row_number() OVER (PARTITION BY LINHA, DATA, VEICULO, departure_min, record
                            ORDER BY ts DESC, _SOURCE_URL DESC, _LINE_NO DESC) AS rn
  FROM keyed)
SELECT LINHA, DATA, departure_min, VEICULO, SENTIDO, QTDE_PASSAGEIROS, n_records, _SOURCE_URL, _LINE_NO,
       """ + RUN_TIME_SQL + r""" AS _aggregated_at
FROM ranked WHERE rn = 1"""

DEPOTS_CTE = r"""
served AS (
  SELECT VEICULO AS v, CAST(date_trunc('month', DATA) AS DATE) AS month,
         regexp_extract(_SOURCE_URL, '([^/]*)/[^/]*$', 1) AS folder, LINHA AS r, count(*) AS n
  FROM silver WHERE DATA IS NOT NULL AND VEICULO <> '' AND LINHA <> '' GROUP BY ALL),
pairs AS (SELECT DISTINCT folder, month, a.r AS a, b.r AS b FROM served a JOIN served b USING (folder, month, v)),
-- A depot's smallest route has no smaller neighbour, so only such routes start a walk.
starts AS (SELECT folder, month, a FROM pairs GROUP BY ALL HAVING min(b) = a),
reach AS (
  SELECT folder, month, a, a AS b FROM starts
  UNION SELECT folder, month, x.a, p.b FROM reach x JOIN pairs p USING (folder, month) WHERE x.b = p.a),
named AS (SELECT folder, month, b AS r, min(a) AS depot FROM reach GROUP BY ALL)"""

VEHICLE_DEPOTS_SQL = "WITH RECURSIVE " + SILVER_CTE + "," + DEPOTS_CTE + r""",
depots AS (SELECT *, count(*) OVER (PARTITION BY folder, month, depot) AS depot_routes FROM named),
in_folder AS (SELECT v, month, folder, min(r) AS r, sum(n) AS n FROM served GROUP BY ALL),
home AS (SELECT v, folder AS home FROM (SELECT v, folder, sum(n) AS n FROM served GROUP BY ALL)
         QUALIFY row_number() OVER (PARTITION BY v ORDER BY n DESC, folder) = 1),
ranked AS (SELECT i.*, home, row_number() OVER (PARTITION BY v, month ORDER BY n DESC, folder) AS rn,
                  sum(n) OVER (PARTITION BY v, month) AS trips,
                  sum(CASE WHEN folder <> home THEN n ELSE 0 END) OVER (PARTITION BY v, month) AS foreign_trips
           FROM in_folder i JOIN home USING (v))
SELECT v AS VEICULO, month, folder AS operator, depot, depot_routes, CAST(trips AS BIGINT) AS trips,
       home AS home_operator, CAST(foreign_trips AS BIGINT) AS foreign_trips, foreign_trips = 0 AS folder_ok
FROM ranked JOIN depots USING (folder, month, r) WHERE rn = 1"""


PEAK_VEHICLES_SQL = "WITH trips AS (" + TRIP_FACT_SQL + r"""),
t AS (SELECT regexp_extract(_SOURCE_URL, '([^/]*)/[^/]*$', 1) AS operator, DATA, VEICULO, departure_min AS m
      FROM trips WHERE DATA IS NOT NULL AND departure_min IS NOT NULL AND VEICULO <> ''),
cut AS (SELECT *, CASE WHEN m - lag(m) OVER (PARTITION BY operator, DATA, VEICULO ORDER BY m) > 90 THEN 1 ELSE 0 END AS pause FROM t),
numbered AS (SELECT *, sum(pause) OVER (PARTITION BY operator, DATA, VEICULO ORDER BY m) AS shift FROM cut),
shifts AS (SELECT operator, DATA, VEICULO, shift, min(m) AS a, max(m) AS b FROM numbered GROUP BY ALL),
busy AS (SELECT operator, DATA, minute, count(*) AS n
         FROM (SELECT operator, DATA, unnest(range(a, b + 1)) AS minute FROM shifts) GROUP BY ALL),
peak AS (SELECT * FROM busy QUALIFY row_number() OVER (PARTITION BY operator, DATA ORDER BY n DESC, minute) = 1),
totals AS (SELECT operator, DATA, count(DISTINCT VEICULO) AS n_vehicles, count(*) AS n_trips FROM t GROUP BY ALL)
SELECT operator, DATA, n AS peak_vehicles, CAST(minute AS INTEGER) AS peak_min, n_vehicles, n_trips
FROM peak JOIN totals USING (operator, DATA)"""

BUNCHED_DEPARTURES_SQL = "WITH trips AS (" + TRIP_FACT_SQL + r"""),
t AS (SELECT regexp_extract(_SOURCE_URL, '([^/]*)/[^/]*$', 1) AS operator, * FROM trips
      WHERE DATA IS NOT NULL AND departure_min IS NOT NULL AND VEICULO <> '' AND SENTIDO <> '')
SELECT a.operator, a.LINHA, a.DATA, a.SENTIDO, a.departure_min, a.VEICULO, a.QTDE_PASSAGEIROS AS passengers,
       b.departure_min - a.departure_min AS minutes_behind, b.VEICULO AS next_vehicle, b.QTDE_PASSAGEIROS AS next_passengers
FROM t a JOIN t b ON a.operator = b.operator AND a.LINHA = b.LINHA AND a.DATA = b.DATA AND a.SENTIDO = b.SENTIDO
 AND b.departure_min BETWEEN a.departure_min AND a.departure_min + 2 AND a.VEICULO <> b.VEICULO
 AND (b.departure_min > a.departure_min OR b.VEICULO > a.VEICULO)"""

MISTYPED_ROUTES_SQL = "WITH " + SILVER_CTE + r""",
served AS (SELECT LINHA AS r, VEICULO AS v, count(*) AS n FROM silver WHERE LINHA <> '' GROUP BY ALL),
totals AS (SELECT r, sum(n) AS trips FROM served GROUP BY r),
pairs AS (SELECT a.r AS code, a.trips, b.r AS near, b.trips AS likely_trips FROM totals a JOIN totals b
          ON a.r <> b.r AND abs(length(a.r) - length(b.r)) <= 1 AND a.trips <= 0.01 * b.trips
          WHERE len(list_filter(range(1, greatest(length(a.r), length(b.r)) + 1), lambda i:
            left(a.r, i - 1) || substring(a.r, i + 1) IN (b.r, left(b.r, i - 1) || substring(b.r, i + 1))
            OR left(b.r, i - 1) || substring(b.r, i + 1) = a.r)) > 0)
SELECT code AS LINHA, CAST(trips AS BIGINT) AS trips, near AS likely_route, CAST(likely_trips AS BIGINT) AS likely_trips,
       CAST(sum(n) AS BIGINT) AS same_vehicle_trips
FROM pairs p JOIN served s ON s.r = code
WHERE v <> '' AND EXISTS (SELECT 1 FROM served o WHERE o.r = near AND o.v = s.v)
GROUP BY ALL HAVING sum(n) * 2 >= trips"""


def build_trip_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replaces the stored trip fact (a partition per service date, sorted by
    route) and returns it: one row per actual trip, without double counts."""
    fact = trips.trip_fact(raw_rows(spark, tables_dir), RIDERSHIP, RUN_TIME)
    columns = ["LINHA", "DATA", "departure_min", "VEICULO", "SENTIDO", "QTDE_PASSAGEIROS", "n_records",
               "_SOURCE_URL", "_LINE_NO", "_aggregated_at"]
    path = f"{lake_root(spark, tables_dir)}/gold/fact_trips"
    write_clustered(fact, path, [RIDERSHIP.date], [RIDERSHIP.route])
    return spark.read.schema(fact.schema).parquet(path).select(*columns)


def vehicle_depot_inference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Depot and operator of each vehicle and month, to check operator folders
    against vehicle numbers."""
    return trips.infer_depots(silver_rows(spark, tables_dir))


def peak_vehicles_in_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most vehicles each operator had in service at once on each day, and when."""
    return trips.peak_vehicles(trips.trip_fact(raw_rows(spark, tables_dir)))


def bunched_departures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buses that left right behind another one on their route, with the
    passengers of both: where even spacing would spread the load."""
    return trips.bunched_departures(trips.trip_fact(raw_rows(spark, tables_dir)))


def mistyped_route_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rare route codes that are probably typing errors for another route."""
    return trips.mistyped_routes(silver_rows(spark, tables_dir))
