"""Analytical reports over silver trip rows and the route-by-day fact.

Groups that can grow without bound (a trunk route's trips on one day, a
route's trips over the whole feed) are first reduced to their distinct
values with an aggregation, which combines rows before the shuffle; windows
then run over those bounded sets only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType

from ridelake.functions.calendar import calendar_parts
from ridelake.functions.parsing import departure_seconds, hour_of_departure
from ridelake.sinks.lineage import cut_lineage
from ridelake.spec import RIDERSHIP, RidershipSpec

WEEKDAY_COLUMNS = ("sun", "mon", "tue", "wed", "thu", "fri", "sat")


def _dated(fact: DataFrame, spec: RidershipSpec) -> DataFrame:
    return fact.where(F.col(spec.date).isNotNull())


def _ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, NULL when ``den`` is 0 or NULL."""
    return F.when(den != 0, num.cast(DoubleType()) / den.cast(DoubleType()))


def passengers_by_weekday(fact: DataFrame, spec: RidershipSpec = RIDERSHIP) -> DataFrame:
    """Average daily passengers and trips per day of week (1 Sunday..7 Saturday)."""
    parts = calendar_parts(spec.date)
    g = _dated(fact, spec).groupBy(parts["dia_semana"].alias("dia_semana"), parts["nome_dia_semana"].alias("nome_dia_semana"))
    out = g.agg(
        F.countDistinct(spec.date).cast(LongType()).alias("n_dates"),
        F.sum("total_passageiros").cast(LongType()).alias("total_passageiros"),
        F.sum("total_viagens").cast(LongType()).alias("total_viagens"),
    )
    return out.withColumn("avg_daily_passengers", F.col("total_passageiros") / F.col("n_dates"))


def monthly_route_totals(fact: DataFrame, spec: RidershipSpec = RIDERSHIP) -> DataFrame:
    """Roll-up of passengers and trips: per route and month, per month, and overall."""
    df = _dated(fact, spec).select(
        F.year(spec.date).alias("ano"), F.month(spec.date).alias("mes"), spec.route, "total_passageiros", "total_viagens"
    )
    r = df.rollup("ano", "mes", spec.route).agg(
        F.sum("total_passageiros").cast(LongType()).alias("total_passageiros"),
        F.sum("total_viagens").cast(LongType()).alias("total_viagens"),
        F.grouping_id("ano", "mes", spec.route).alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, "route").when(F.col("_gid") == 1, "month").when(F.col("_gid") == 7, "all")
    return r.withColumn("level", level).where(F.col("level").isNotNull()).select(
        "level", "ano", "mes", spec.route, "total_passageiros", "total_viagens"
    )


def top_routes_per_month(fact: DataFrame, k: int = 10, spec: RidershipSpec = RIDERSHIP) -> DataFrame:
    """The ``k`` routes with most passengers in each month.

    Filtering on ``row_number() <= k`` lets Spark keep only the top ``k``
    per month in each task before the shuffle."""
    monthly = _dated(fact, spec).groupBy(F.trunc(spec.date, "month").alias("month"), spec.route).agg(
        F.sum("total_passageiros").cast(LongType()).alias("passengers")
    )
    w = Window.partitionBy("month").orderBy(F.col("passengers").desc(), F.col(spec.route).asc())
    ranked = monthly.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("month", F.col("rank").cast(IntegerType()), spec.route, "passengers")


def rolling_passengers(fact: DataFrame, days: int = 7, spec: RidershipSpec = RIDERSHIP) -> DataFrame:
    """Trailing ``days``-day passenger total per route for each day it ran.

    A range frame over the day number counts calendar days, so days without
    service add nothing.  A route has at most one fact row per day, so each
    window partition is bounded by the calendar."""
    day = F.unix_date(F.col(spec.date))
    w = Window.partitionBy(spec.route).orderBy(day).rangeBetween(-(days - 1), 0)
    return _dated(fact, spec).select(
        spec.route,
        spec.date,
        F.sum("total_passageiros").over(w).cast(LongType()).alias("passengers_7d"),
        F.count(F.lit(1)).over(w).cast(IntegerType()).alias("days_with_service_7d"),
    )


def day_over_day(fact: DataFrame, spec: RidershipSpec = RIDERSHIP) -> DataFrame:
    """Change in passengers against the route's previous service day."""
    w = Window.partitionBy(spec.route).orderBy(spec.date)
    df = _dated(fact, spec).select(
        spec.route,
        spec.date,
        "total_passageiros",
        F.lag(spec.date).over(w).alias("prev_date"),
        F.lag("total_passageiros").over(w).cast(LongType()).alias("prev_passengers"),
    )
    change = F.col("total_passageiros") - F.col("prev_passengers")
    return df.withColumn("change", change).withColumn(
        "pct_change", _ratio(F.col("change"), F.col("prev_passengers")) * 100.0
    )


def hourly_profile(silver: DataFrame, spec: RidershipSpec = RIDERSHIP) -> DataFrame:
    """Trips and passengers per route and hour of departure (NULL hour for
    unreadable times; hours 24 and 25 are after-midnight trips)."""
    out = silver.groupBy(spec.route, hour_of_departure(spec.time).alias("hour")).agg(
        F.count(F.lit(1)).cast(LongType()).alias("trips"),
        F.sum(spec.count).cast(LongType()).alias("passengers"),
    )
    return out.withColumn("mean_passengers", F.col("passengers") / F.col("trips"))


def remark_impact(silver: DataFrame, remark: str = "OCORRENCIA", spec: RidershipSpec = RIDERSHIP) -> DataFrame:
    """Passengers on trips with each remark against the usual number: the mean
    of the route's trips without a remark in the same hour (NULL is an hour too).

    Trips without a usual number count in ``trips`` and ``passengers`` only."""
    text = F.when(F.col(remark) != "", F.col(remark)).alias(remark)
    cells = silver.groupBy(text, F.col(spec.route), F.coalesce(hour_of_departure(spec.time), F.lit(-1)).alias("hour")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum(spec.count).cast(LongType()).alias("passengers")
    )
    cells = cut_lineage(cells)
    usual = cells.where(F.col(remark).isNull()).select(spec.route, "hour", (F.col("passengers") / F.col("trips")).alias("usual"))
    known = F.col("usual").isNotNull()
    out = cells.where(F.col(remark).isNotNull()).join(usual, [spec.route, "hour"], "left").groupBy(remark).agg(
        F.sum("trips").alias("trips"),
        F.count_distinct(spec.route).alias("n_routes"),
        F.sum("passengers").alias("passengers"),
        F.sum(F.when(known, F.col("trips")).otherwise(0)).cast(LongType()).alias("compared_trips"),
        F.sum(F.col("trips") * F.col("usual")).alias("expected_passengers"),
        F.sum(F.when(known, F.col("passengers"))).alias("counted"),
    )
    return out.withColumn("ratio", _ratio(F.col("counted"), F.col("expected_passengers"))).drop("counted")


def route_share_of_day(fact: DataFrame, spec: RidershipSpec = RIDERSHIP) -> DataFrame:
    """Each route's share of the day's passengers."""
    w = Window.partitionBy(spec.date)
    df = _dated(fact, spec).select(
        spec.route, spec.date, "total_passageiros", F.sum("total_passageiros").over(w).cast(LongType()).alias("day_total")
    )
    return df.withColumn("share", _ratio(F.col("total_passageiros"), F.col("day_total")))


def iso_week_totals(fact: DataFrame, spec: RidershipSpec = RIDERSHIP) -> DataFrame:
    """Passengers per (calendar year, ISO week), as the date dimension labels them."""
    parts = calendar_parts(spec.date)
    return _dated(fact, spec).groupBy(parts["ano"].alias("ano"), parts["semana_ano"].alias("semana_ano")).agg(
        F.countDistinct(spec.date).cast(LongType()).alias("n_dates"),
        F.sum("total_passageiros").cast(LongType()).alias("total_passageiros"),
        F.sum("total_viagens").cast(LongType()).alias("total_viagens"),
    )


def route_service_gaps(fact: DataFrame, spec: RidershipSpec = RIDERSHIP) -> DataFrame:
    """Calendar days without trips between a route's first and last service day.

    Each service day is paired with the route's next one; the days strictly
    between them are generated, so only missing days are produced."""
    w = Window.partitionBy(spec.route).orderBy(spec.date)
    days = _dated(fact, spec).select(spec.route, spec.date).distinct()
    nxt = days.withColumn("_next", F.lead(spec.date).over(w)).where(F.datediff("_next", spec.date) > 1)
    return nxt.select(
        spec.route,
        F.explode(F.sequence(F.date_add(spec.date, 1), F.date_sub("_next", 1))).alias("missing_date"),
    )


def vehicle_daily_usage(silver: DataFrame, spec: RidershipSpec = RIDERSHIP) -> DataFrame:
    """Trips, passengers and distinct routes per vehicle and day."""
    return silver.groupBy(spec.vehicle, spec.date).agg(
        F.count(F.lit(1)).cast(LongType()).alias("trips"),
        F.sum(spec.count).cast(LongType()).alias("passengers"),
        F.countDistinct(spec.route).cast(LongType()).alias("n_routes"),
    )


def direction_balance(silver: DataFrame, spec: RidershipSpec = RIDERSHIP) -> DataFrame:
    """Passengers per route and day split by direction ('1', '2', anything else)."""
    d = F.col(spec.direction)
    q = F.col(spec.count)
    return silver.groupBy(spec.route, spec.date).agg(
        F.coalesce(F.sum(F.when(d == "1", q)), F.lit(0)).cast(LongType()).alias("passengers_dir1"),
        F.coalesce(F.sum(F.when(d == "2", q)), F.lit(0)).cast(LongType()).alias("passengers_dir2"),
        F.coalesce(F.sum(F.when(d.isNull() | ~d.isin("1", "2"), q)), F.lit(0)).cast(LongType()).alias("passengers_other"),
    )


def peak_hour_per_route(hourly: DataFrame, spec: RidershipSpec = RIDERSHIP) -> DataFrame:
    """Hour with most passengers per route (ties to the earliest hour)."""
    df = hourly.where(F.col("hour").isNotNull())
    best = F.max(F.struct(F.col("passengers"), (-F.col("hour")).alias("neg_hour")))
    out = df.groupBy(spec.route).agg(best.alias("_b"), F.sum("passengers").cast(LongType()).alias("route_passengers"))
    return out.select(
        spec.route,
        (-F.col("_b.neg_hour")).cast(IntegerType()).alias("peak_hour"),
        F.col("_b.passengers").cast(LongType()).alias("peak_passengers"),
        "route_passengers",
        _ratio(F.col("_b.passengers"), F.col("route_passengers")).alias("peak_share"),
    )


def zero_passenger_trips(silver: DataFrame, spec: RidershipSpec = RIDERSHIP) -> DataFrame:
    """Share of each route's trips that carried nobody."""
    out = silver.groupBy(spec.route).agg(
        F.count(F.lit(1)).cast(LongType()).alias("trips"),
        F.count(F.when(F.col(spec.count) == 0, 1)).cast(LongType()).alias("empty_trips"),
    )
    return out.withColumn("empty_share", F.col("empty_trips") / F.col("trips"))


def route_activity_span(fact: DataFrame, spec: RidershipSpec = RIDERSHIP) -> DataFrame:
    """First and last service day, active days and passengers per route."""
    return fact.groupBy(spec.route).agg(
        F.min(spec.date).alias("first_date"),
        F.max(spec.date).alias("last_date"),
        F.countDistinct(spec.date).cast(LongType()).alias("active_days"),
        F.max(F.col(spec.date).isNull()).alias("has_undated"),
        F.sum("total_passageiros").cast(LongType()).alias("passengers"),
    )


def weekday_weekend_ratio(fact: DataFrame, spec: RidershipSpec = RIDERSHIP) -> DataFrame:
    """Average daily passengers on weekends against weekdays, per route."""
    dow = F.dayofweek(spec.date)
    weekend = dow.isin(1, 7)
    tp = F.col("total_passageiros")
    out = _dated(fact, spec).groupBy(spec.route).agg(
        F.sum(F.when(~weekend, tp)).alias("_wd_p"),
        F.countDistinct(F.when(~weekend, F.col(spec.date))).alias("_wd_n"),
        F.sum(F.when(weekend, tp)).alias("_we_p"),
        F.countDistinct(F.when(weekend, F.col(spec.date))).alias("_we_n"),
    )
    out = out.select(
        spec.route,
        _ratio(F.col("_wd_p"), F.col("_wd_n")).alias("weekday_avg"),
        _ratio(F.col("_we_p"), F.col("_we_n")).alias("weekend_avg"),
    )
    return out.withColumn("ratio", _ratio(F.col("weekend_avg"), F.col("weekday_avg")))


def _departures(silver: DataFrame, group: list[str], spec: RidershipSpec, extra: list[str] = ()) -> DataFrame:
    """Distinct departure seconds per group with trip counts and passengers.

    Equal times collapse into one row, so a group never holds more rows
    than there are seconds in the service day, however many trips it has.
    """
    secs = departure_seconds(spec.time)
    df = silver.where(F.col(spec.date).isNotNull()).withColumn("_sec", secs).where(F.col("_sec").isNotNull())
    for c in group:
        df = df.where(F.col(c).isNotNull()) if c == spec.vehicle else df
    return df.groupBy(*group, "_sec", *extra).agg(
        F.count(F.lit(1)).alias("_trips"), F.sum(spec.count).alias("_pass")
    )


def route_headways(silver: DataFrame, spec: RidershipSpec = RIDERSHIP) -> DataFrame:
    """Departures, mean headway and longest gap (minutes) per route and day."""
    group = [spec.route, spec.date]
    dep = _departures(silver, group, spec)
    w = Window.partitionBy(*group).orderBy("_sec")
    gaps = dep.withColumn("_gap", F.col("_sec") - F.lag("_sec").over(w))
    # Repeated times at one second contribute gaps of zero.
    gaps = gaps.withColumn("_gap", F.when(F.col("_trips") > 1, F.greatest(F.coalesce("_gap", F.lit(0)), F.lit(0))).otherwise(F.col("_gap")))
    out = gaps.groupBy(*group).agg(
        F.sum("_trips").cast(LongType()).alias("n_departures"),
        F.min("_sec").alias("_first"),
        F.max("_sec").alias("_last"),
        F.max("_gap").alias("_max_gap"),
    ).where(F.col("n_departures") >= 2)
    return out.select(
        *group,
        "n_departures",
        ((F.col("_last") - F.col("_first")) / (F.col("n_departures") - 1) / 60.0).alias("mean_headway_min"),
        (F.coalesce(F.col("_max_gap"), F.lit(0)) / 60.0).alias("max_gap_min"),
    )


def vehicle_shifts(silver: DataFrame, pause_sec: int = 5400, spec: RidershipSpec = RIDERSHIP) -> DataFrame:
    """Split each vehicle's day into shifts at pauses longer than ``pause_sec``.

    Departures are reduced to distinct (time, route) pairs first; equal
    times are zero-length gaps, so the shift boundaries are found on the
    reduced rows in one window pass."""
    group = [spec.vehicle, spec.date]
    dep = _departures(silver, group, spec, extra=[spec.route])
    w = Window.partitionBy(*group).orderBy("_sec", spec.route)
    gap = F.col("_sec") - F.lag("_sec").over(w)
    new_shift = F.when(gap.isNull() | (gap > pause_sec), 1).otherwise(0)
    numbered = dep.withColumn("_new", new_shift).withColumn(
        "shift_no", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast(IntegerType())
    )
    return numbered.groupBy(*group, "shift_no").agg(
        F.min("_sec").cast(IntegerType()).alias("start_sec"),
        F.max("_sec").cast(IntegerType()).alias("end_sec"),
        F.sum("_trips").cast(LongType()).alias("n_trips"),
        F.sum("_pass").cast(LongType()).alias("passengers"),
        # A shift's routes are the few lines one vehicle drives in a stretch of
        # service, so the set stays small; it avoids the extra shuffles of a
        # distinct count next to other aggregates.
        F.size(F.collect_set(spec.route)).cast(LongType()).alias("n_routes"),
    )


def route_weekday_pivot(fact: DataFrame, spec: RidershipSpec = RIDERSHIP) -> DataFrame:
    """One row per route, passengers per day of week in seven columns."""
    df = _dated(fact, spec).select(spec.route, F.dayofweek(spec.date).alias("_dow"), "total_passageiros")
    p = df.groupBy(spec.route).pivot("_dow", list(range(1, 8))).agg(F.sum("total_passageiros"))
    return p.select(
        spec.route, *[F.coalesce(F.col(str(i + 1)), F.lit(0)).cast(LongType()).alias(n) for i, n in enumerate(WEEKDAY_COLUMNS)]
    )


def exact_percentiles(silver: DataFrame, quantiles: dict[str, float], spec: RidershipSpec = RIDERSHIP) -> DataFrame:
    """Per route, the count value at position ceil(q * n) of its sorted trips.

    Trips are first counted per distinct value (combined before the
    shuffle); running counts over those values locate each position, so a
    route with a large share of all trips costs no more than its number of
    distinct counts."""
    freq = silver.groupBy(spec.route, spec.count).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(spec.route).orderBy(spec.count)
    cum = freq.withColumn("_cum", F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, 0))).withColumn(
        "_n", F.sum("_c").over(Window.partitionBy(spec.route))
    )
    aggs = [F.count(F.lit(1)).alias("_rows"), F.max("_n").cast(LongType()).alias("n_trips")]
    for name, q in quantiles.items():
        pos = F.ceil(F.col("_n") * F.lit(q))
        prev = F.col("_cum") - F.col("_c")
        aggs.append(F.min(F.when((prev < pos) & (F.col("_cum") >= pos), F.col(spec.count))).cast(IntegerType()).alias(name))
    return cum.groupBy(spec.route).agg(*aggs).drop("_rows")


def top_crowded_trips(silver: DataFrame, k: int = 100, spec: RidershipSpec = RIDERSHIP) -> DataFrame:
    """The ``k`` trips with most passengers; ``orderBy().limit()`` keeps a
    top-``k`` per task and merges them, never sorting the whole feed."""
    order = [
        F.col(spec.count).desc(),
        F.col(spec.route).asc_nulls_last(),
        F.col(spec.date).asc_nulls_last(),
        F.col(spec.time).asc_nulls_last(),
        F.col(spec.source_url).asc_nulls_last(),
        F.col(spec.line_no).asc_nulls_last(),
        F.col(spec.ingested_at).desc_nulls_last(),
    ]
    cols = [spec.route, spec.date, spec.time, spec.vehicle, spec.count, spec.source_url, spec.line_no, spec.ingested_at]
    top = silver.select(*cols).orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast(IntegerType()))
    return ranked.select("rank", *cols[:-1])
