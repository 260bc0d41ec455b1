"""Reports over the fact and silver for dashboards and service planning.

Each job takes ``(spark, tables_dir)``; each ``*_SQL`` constant states the
same result in plain SQL over the input tables (see ``layers``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelake.operators import reports
from ridelake.plans.common import fact_rows, silver_rows
from ridelake.plans.layers import FACT_CTE, SILVER_CTE

PASSENGERS_BY_WEEKDAY_SQL = "WITH " + FACT_CTE + r"""
SELECT CAST(dayofweek(DATA) + 1 AS INTEGER) AS dia_semana, dayname(DATA) AS nome_dia_semana,
       count(DISTINCT DATA) AS n_dates, CAST(sum(total_passageiros) AS BIGINT) AS total_passageiros,
       CAST(sum(total_viagens) AS BIGINT) AS total_viagens,
       sum(total_passageiros) / count(DISTINCT DATA) AS avg_daily_passengers
FROM fact WHERE DATA IS NOT NULL GROUP BY 1, 2"""

MONTHLY_ROUTE_TOTALS_SQL = "WITH " + FACT_CTE + r""",
d AS (SELECT CAST(year(DATA) AS INTEGER) AS ano, CAST(month(DATA) AS INTEGER) AS mes, LINHA,
             total_passageiros, total_viagens FROM fact WHERE DATA IS NOT NULL)
SELECT 'route' AS level, ano, mes, LINHA, CAST(sum(total_passageiros) AS BIGINT) AS total_passageiros,
       CAST(sum(total_viagens) AS BIGINT) AS total_viagens FROM d GROUP BY ano, mes, LINHA
UNION ALL
SELECT 'month', ano, mes, NULL, CAST(sum(total_passageiros) AS BIGINT), CAST(sum(total_viagens) AS BIGINT)
FROM d GROUP BY ano, mes
UNION ALL
SELECT 'all', NULL, NULL, NULL, CAST(sum(total_passageiros) AS BIGINT), CAST(sum(total_viagens) AS BIGINT) FROM d"""

TOP_ROUTES_PER_MONTH_SQL = "WITH " + FACT_CTE + r""",
m AS (SELECT CAST(date_trunc('month', DATA) AS DATE) AS month, LINHA,
             CAST(sum(total_passageiros) AS BIGINT) AS passengers
      FROM fact WHERE DATA IS NOT NULL GROUP BY 1, 2)
SELECT month, CAST(rank AS INTEGER) AS rank, LINHA, passengers FROM (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY passengers DESC, LINHA) AS rank FROM m)
WHERE rank <= 10"""

ROLLING_7DAY_SQL = "WITH " + FACT_CTE + r"""
SELECT a.LINHA, a.DATA, CAST(sum(b.total_passageiros) AS BIGINT) AS passengers_7d,
       CAST(count(*) AS INTEGER) AS days_with_service_7d
FROM fact a JOIN fact b ON a.LINHA = b.LINHA AND b.DATA BETWEEN a.DATA - 6 AND a.DATA
WHERE a.DATA IS NOT NULL GROUP BY a.LINHA, a.DATA"""

DAY_OVER_DAY_SQL = "WITH " + FACT_CTE + r""",
l AS (SELECT LINHA, DATA, total_passageiros,
             lag(DATA) OVER (PARTITION BY LINHA ORDER BY DATA) AS prev_date,
             lag(total_passageiros) OVER (PARTITION BY LINHA ORDER BY DATA) AS prev_passengers
      FROM fact WHERE DATA IS NOT NULL)
SELECT LINHA, DATA, total_passageiros, prev_date, prev_passengers,
       total_passageiros - prev_passengers AS change,
       CASE WHEN prev_passengers <> 0 THEN (total_passageiros - prev_passengers) * 100.0 / prev_passengers END AS pct_change
FROM l"""

HOURLY_CTE = SILVER_CTE + r""",
hourly AS (
  SELECT LINHA, CASE WHEN regexp_matches(HORA, '^[0-9]{2}:') THEN CAST(substr(HORA, 1, 2) AS INTEGER) END AS hour,
         count(*) AS trips, CAST(sum(QTDE_PASSAGEIROS) AS BIGINT) AS passengers,
         sum(QTDE_PASSAGEIROS) / count(*) AS mean_passengers
  FROM silver GROUP BY 1, 2)"""

HOURLY_PROFILE_SQL = "WITH " + HOURLY_CTE + "\nSELECT * FROM hourly"

PEAK_HOUR_SQL = "WITH " + HOURLY_CTE + r"""
SELECT LINHA, hour AS peak_hour, passengers AS peak_passengers, route_passengers,
       CASE WHEN route_passengers <> 0 THEN passengers / route_passengers END AS peak_share
FROM (SELECT *, row_number() OVER (PARTITION BY LINHA ORDER BY passengers DESC, hour) AS rn,
             CAST(sum(passengers) OVER (PARTITION BY LINHA) AS BIGINT) AS route_passengers
      FROM hourly WHERE hour IS NOT NULL)
WHERE rn = 1"""

REMARK_IMPACT_SQL = "WITH " + SILVER_CTE + r""",
t AS (SELECT LINHA, OCORRENCIA, QTDE_PASSAGEIROS AS q,
             CASE WHEN regexp_matches(HORA, '^[0-9]{2}:') THEN CAST(substr(HORA, 1, 2) AS INTEGER) END AS hour
      FROM silver),
usual AS (SELECT LINHA, hour, avg(q) AS usual FROM t WHERE OCORRENCIA IS NULL OR OCORRENCIA = '' GROUP BY ALL)
SELECT OCORRENCIA, count(*) AS trips, count(DISTINCT t.LINHA) AS n_routes, CAST(sum(q) AS BIGINT) AS passengers,
       count(usual) AS compared_trips, sum(usual) AS expected_passengers,
       CASE WHEN sum(usual) <> 0 THEN sum(q) FILTER (WHERE usual IS NOT NULL) / sum(usual) END AS ratio
FROM t LEFT JOIN usual u ON t.LINHA = u.LINHA AND t.hour IS NOT DISTINCT FROM u.hour
WHERE OCORRENCIA <> '' GROUP BY OCORRENCIA"""

ROUTE_SHARE_SQL = "WITH " + FACT_CTE + r""",
s AS (SELECT LINHA, DATA, total_passageiros,
             CAST(sum(total_passageiros) OVER (PARTITION BY DATA) AS BIGINT) AS day_total
      FROM fact WHERE DATA IS NOT NULL)
SELECT *, CASE WHEN day_total <> 0 THEN total_passageiros / day_total END AS share FROM s"""

ISO_WEEK_SQL = "WITH " + FACT_CTE + r"""
SELECT CAST(year(DATA) AS INTEGER) AS ano, CAST(weekofyear(DATA) AS INTEGER) AS semana_ano,
       count(DISTINCT DATA) AS n_dates, CAST(sum(total_passageiros) AS BIGINT) AS total_passageiros,
       CAST(sum(total_viagens) AS BIGINT) AS total_viagens
FROM fact WHERE DATA IS NOT NULL GROUP BY 1, 2"""

SERVICE_GAPS_SQL = "WITH " + FACT_CTE + r""",
spans AS (SELECT LINHA, min(DATA) AS lo, max(DATA) AS hi FROM fact WHERE DATA IS NOT NULL GROUP BY 1),
cal AS (SELECT LINHA, CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS d
        FROM spans)
SELECT c.LINHA, c.d AS missing_date FROM cal c
WHERE NOT EXISTS (SELECT 1 FROM fact f WHERE f.LINHA = c.LINHA AND f.DATA = c.d)"""

VEHICLE_DAILY_USAGE_SQL = "WITH " + SILVER_CTE + r"""
SELECT VEICULO, DATA, count(*) AS trips, CAST(sum(QTDE_PASSAGEIROS) AS BIGINT) AS passengers,
       count(DISTINCT LINHA) AS n_routes
FROM silver GROUP BY 1, 2"""

DIRECTION_BALANCE_SQL = "WITH " + SILVER_CTE + r"""
SELECT LINHA, DATA,
       CAST(coalesce(sum(CASE WHEN SENTIDO = '1' THEN QTDE_PASSAGEIROS END), 0) AS BIGINT) AS passengers_dir1,
       CAST(coalesce(sum(CASE WHEN SENTIDO = '2' THEN QTDE_PASSAGEIROS END), 0) AS BIGINT) AS passengers_dir2,
       CAST(coalesce(sum(CASE WHEN SENTIDO IS NULL OR SENTIDO NOT IN ('1', '2') THEN QTDE_PASSAGEIROS END), 0) AS BIGINT)
         AS passengers_other
FROM silver GROUP BY 1, 2"""

ZERO_PASSENGER_SQL = "WITH " + SILVER_CTE + r"""
SELECT LINHA, count(*) AS trips, count(*) FILTER (WHERE QTDE_PASSAGEIROS = 0) AS empty_trips,
       count(*) FILTER (WHERE QTDE_PASSAGEIROS = 0) / count(*) AS empty_share
FROM silver GROUP BY 1"""

ACTIVITY_SPAN_SQL = "WITH " + FACT_CTE + r"""
SELECT LINHA, min(DATA) AS first_date, max(DATA) AS last_date, count(DISTINCT DATA) AS active_days,
       bool_or(DATA IS NULL) AS has_undated, CAST(sum(total_passageiros) AS BIGINT) AS passengers
FROM fact GROUP BY 1"""

WEEKDAY_WEEKEND_SQL = "WITH " + FACT_CTE + r""",
a AS (SELECT LINHA,
             sum(total_passageiros) FILTER (WHERE dayofweek(DATA) NOT IN (0, 6)) AS wd_p,
             count(DISTINCT DATA) FILTER (WHERE dayofweek(DATA) NOT IN (0, 6)) AS wd_n,
             sum(total_passageiros) FILTER (WHERE dayofweek(DATA) IN (0, 6)) AS we_p,
             count(DISTINCT DATA) FILTER (WHERE dayofweek(DATA) IN (0, 6)) AS we_n
      FROM fact WHERE DATA IS NOT NULL GROUP BY 1),
b AS (SELECT LINHA, CASE WHEN wd_n <> 0 THEN wd_p / wd_n END AS weekday_avg,
             CASE WHEN we_n <> 0 THEN we_p / we_n END AS weekend_avg FROM a)
SELECT *, CASE WHEN weekday_avg <> 0 THEN weekend_avg / weekday_avg END AS ratio FROM b"""

DEPARTURES_CTE = SILVER_CTE + r""",
dep AS (
  SELECT *, CAST(regexp_extract(HORA, '^([0-9]{2}):([0-9]{2})(:([0-9]{2}))?$', 1) AS INTEGER) * 3600
          + CAST(regexp_extract(HORA, '^([0-9]{2}):([0-9]{2})(:([0-9]{2}))?$', 2) AS INTEGER) * 60
          + coalesce(try_cast(regexp_extract(HORA, '^([0-9]{2}):([0-9]{2})(:([0-9]{2}))?$', 4) AS INTEGER), 0) AS sec
  FROM silver WHERE DATA IS NOT NULL AND regexp_matches(HORA, '^([0-9]{2}):([0-9]{2})(:([0-9]{2}))?$'))"""

HEADWAYS_SQL = "WITH " + DEPARTURES_CTE + r""",
g AS (SELECT LINHA, DATA, sec - lag(sec) OVER (PARTITION BY LINHA, DATA ORDER BY sec) AS gap, sec FROM dep)
SELECT LINHA, DATA, count(*) AS n_departures,
       (max(sec) - min(sec)) / (count(*) - 1) / 60.0 AS mean_headway_min,
       max(gap) / 60.0 AS max_gap_min
FROM g GROUP BY 1, 2 HAVING count(*) >= 2"""

VEHICLE_SHIFTS_SQL = "WITH " + DEPARTURES_CTE + r""",
g AS (SELECT *, CASE WHEN lag(sec) OVER w IS NULL OR sec - lag(sec) OVER w > 5400 THEN 1 ELSE 0 END AS new_shift
      FROM dep WHERE VEICULO IS NOT NULL WINDOW w AS (PARTITION BY VEICULO, DATA ORDER BY sec)),
s AS (SELECT *, sum(new_shift) OVER (PARTITION BY VEICULO, DATA ORDER BY sec, new_shift DESC
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS shift_no FROM g)
SELECT VEICULO, DATA, CAST(shift_no AS INTEGER) AS shift_no, CAST(min(sec) AS INTEGER) AS start_sec,
       CAST(max(sec) AS INTEGER) AS end_sec, count(*) AS n_trips, CAST(sum(QTDE_PASSAGEIROS) AS BIGINT) AS passengers,
       count(DISTINCT LINHA) AS n_routes
FROM s GROUP BY 1, 2, 3"""

WEEKDAY_PIVOT_SQL = "WITH " + FACT_CTE + r"""
SELECT LINHA,
  CAST(coalesce(sum(total_passageiros) FILTER (WHERE dayofweek(DATA) = 0), 0) AS BIGINT) AS sun,
  CAST(coalesce(sum(total_passageiros) FILTER (WHERE dayofweek(DATA) = 1), 0) AS BIGINT) AS mon,
  CAST(coalesce(sum(total_passageiros) FILTER (WHERE dayofweek(DATA) = 2), 0) AS BIGINT) AS tue,
  CAST(coalesce(sum(total_passageiros) FILTER (WHERE dayofweek(DATA) = 3), 0) AS BIGINT) AS wed,
  CAST(coalesce(sum(total_passageiros) FILTER (WHERE dayofweek(DATA) = 4), 0) AS BIGINT) AS thu,
  CAST(coalesce(sum(total_passageiros) FILTER (WHERE dayofweek(DATA) = 5), 0) AS BIGINT) AS fri,
  CAST(coalesce(sum(total_passageiros) FILTER (WHERE dayofweek(DATA) = 6), 0) AS BIGINT) AS sat
FROM fact WHERE DATA IS NOT NULL GROUP BY 1"""

EXACT_PERCENTILES_SQL = "WITH " + SILVER_CTE + r""",
r AS (SELECT LINHA, QTDE_PASSAGEIROS AS q, row_number() OVER (PARTITION BY LINHA ORDER BY QTDE_PASSAGEIROS) AS pos,
             count(*) OVER (PARTITION BY LINHA) AS n FROM silver)
SELECT LINHA, max(n) AS n_trips,
       CAST(max(q) FILTER (WHERE pos = ceil(0.5 * n)) AS INTEGER) AS median,
       CAST(max(q) FILTER (WHERE pos = ceil(0.9 * n)) AS INTEGER) AS p90
FROM r GROUP BY 1"""

TOP_CROWDED_SQL = "WITH " + SILVER_CTE + r"""
SELECT CAST(rank AS INTEGER) AS rank, LINHA, DATA, HORA, VEICULO, QTDE_PASSAGEIROS, _SOURCE_URL, _LINE_NO FROM (
  SELECT *, row_number() OVER (ORDER BY QTDE_PASSAGEIROS DESC, LINHA, DATA NULLS LAST, HORA NULLS LAST,
                                        _SOURCE_URL, _LINE_NO, _INGESTION_TIMESTAMP DESC) AS rank FROM silver)
WHERE rank <= 100"""


def passengers_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average daily passengers and trips by day of week."""
    return reports.passengers_by_weekday(fact_rows(spark, tables_dir))


def monthly_route_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly route totals with month subtotals and a grand total."""
    return reports.monthly_route_totals(fact_rows(spark, tables_dir))


def top_routes_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten routes carrying most passengers in each month."""
    return reports.top_routes_per_month(fact_rows(spark, tables_dir), 10)


def rolling_7day_route_passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-day trailing passengers per route and service day."""
    return reports.rolling_passengers(fact_rows(spark, tables_dir), 7)


def day_over_day_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change in passengers against each route's previous service day."""
    return reports.day_over_day(fact_rows(spark, tables_dir))


def hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and passengers per route by hour of departure."""
    return reports.hourly_profile(silver_rows(spark, tables_dir))


def remark_ridership_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passengers on trips with each inspector's remark against the usual number."""
    return reports.remark_impact(silver_rows(spark, tables_dir))


def peak_hour_per_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The busiest departure hour of each route."""
    return reports.peak_hour_per_route(reports.hourly_profile(silver_rows(spark, tables_dir)))


def route_share_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each route's share of the day's passengers."""
    return reports.route_share_of_day(fact_rows(spark, tables_dir))


def iso_week_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passengers per calendar year and ISO week."""
    return reports.iso_week_totals(fact_rows(spark, tables_dir))


def route_service_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days without trips inside each route's service span."""
    return reports.route_service_gaps(fact_rows(spark, tables_dir))


def vehicle_daily_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, passengers and routes per vehicle and day."""
    return reports.vehicle_daily_usage(silver_rows(spark, tables_dir))


def direction_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passengers per route and day by direction of travel."""
    return reports.direction_balance(silver_rows(spark, tables_dir))


def zero_passenger_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of empty trips per route."""
    return reports.zero_passenger_trips(silver_rows(spark, tables_dir))


def route_activity_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last service day and active days per route."""
    return reports.route_activity_span(fact_rows(spark, tables_dir))


def weekday_weekend_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekend against weekday average daily passengers per route."""
    return reports.weekday_weekend_ratio(fact_rows(spark, tables_dir))


def route_headways(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departures, mean headway and longest gap per route and day."""
    return reports.route_headways(silver_rows(spark, tables_dir))


def vehicle_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicle days split into shifts at pauses over 90 minutes."""
    return reports.vehicle_shifts(silver_rows(spark, tables_dir), 5400)


def route_weekday_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passengers per route and day of week as seven columns."""
    return reports.route_weekday_pivot(fact_rows(spark, tables_dir))


def route_count_percentiles_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median and 90th percentile of passengers per trip per route."""
    return reports.exact_percentiles(silver_rows(spark, tables_dir), {"median": 0.5, "p90": 0.9})


def top_crowded_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hundred most crowded trips of the feed."""
    return reports.top_crowded_trips(silver_rows(spark, tables_dir), 100)
