"""Replaying loads: what the fact showed after each load, computed from
changes instead of one rebuild per load."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from ridelake.functions.parsing import iso_date, lenient_int, normalized_text
from ridelake.spec import RIDERSHIP, RidershipSpec


def trip_versions(raw: DataFrame, spec: RidershipSpec = RIDERSHIP) -> DataFrame:
    """Each trip that silver ever held: ``_route``, ``_date``, passengers ``_q``,
    and the load times ``_t`` from which and ``_until`` which it was there.

    After load ``T`` a dedup key's survivor is its best row among those
    loaded at its latest load time up to ``T``.  So each (key, load time)
    is a version of the key, valid until the key's next load."""
    ts, url, line = spec.raw(spec.ingested_at), spec.raw(spec.source_url), spec.raw(spec.line_no)
    keys = ["linha", "data", "hora"]
    q = spec.raw(spec.count)
    versions = raw.groupBy(*keys, ts).agg(F.max(F.struct(url, line, q)).alias("_best"))
    w = Window.partitionBy(*keys).orderBy(ts)
    versions = versions.withColumn("_until", F.lead(ts).over(w))
    count = lenient_int(F.col(f"_best.{q}"))
    kept = F.col("linha").isNotNull() & F.col("data").isNotNull() & count.isNotNull() & (count >= spec.min_count)
    return versions.where(kept).select(
        normalized_text("linha").alias("_route"), iso_date("data").alias("_date"), F.col(ts).alias("_t"), "_until",
        count.cast(LongType()).alias("_q"),
    )


def fact_versions(raw: DataFrame, spec: RidershipSpec = RIDERSHIP) -> DataFrame:
    """Every state that each row of the daily fact has had, with the load times
    ``known_from`` which and ``known_to`` which (NULL: still) it stood.

    Trips that come and go are added up by route, day and number of passengers
    first, so what follows grows with a day's different numbers and loads, not
    with its trips."""
    v = trip_versions(raw, spec)
    gone = v.where("_until is not null")
    events = v.select("_route", "_date", "_q", "_t", F.lit(1).alias("_n")).unionByName(
        gone.select("_route", "_date", "_q", F.col("_until").alias("_t"), F.lit(-1).alias("_n"))
    ).groupBy("_route", "_date", "_q", "_t").agg(F.sum("_n").alias("_n"))
    by_count = Window.partitionBy("_route", "_date", "_q").orderBy("_t")
    events = events.select(
        "_route", "_date", "_q", "_t", F.sum("_n").over(by_count).alias("_n"), F.lead("_t").over(by_count).alias("_next"),
        F.collect_set("_t").over(Window.partitionBy("_route", "_date")).alias("_times"),
    )
    lasts = F.filter("_times", lambda t: (t >= F.col("_t")) & (F.col("_next").isNull() | (t < F.col("_next"))))
    present = F.when(F.col("_n") > 0, F.col("_q"))
    states = events.select("_route", "_date", "_q", "_n", F.explode(lasts).alias("_t")).groupBy("_route", "_date", "_t").agg(
        F.sum(F.col("_q") * F.col("_n")).alias("total_passageiros"), F.sum("_n").alias("total_viagens"),
        F.min(present).cast("int").alias("min_passageiros"), F.max(present).cast("int").alias("max_passageiros"),
    )
    measures = ["total_passageiros", "total_viagens", "min_passageiros", "max_passageiros"]
    states = states.withColumn("_state", F.when(F.col("total_viagens") > 0, F.struct(*measures)))
    in_time = Window.partitionBy("_route", "_date").orderBy("_t")
    changed = states.withColumn("_before", F.lag("_state").over(in_time)).where(~F.col("_state").eqNullSafe(F.col("_before")))
    changed = changed.withColumn("known_to", F.lead("_t").over(in_time)).where("_state is not null")
    return changed.select(
        F.col("_route").alias(spec.route), F.col("_date").alias(spec.date), "total_passageiros", "total_viagens",
        (F.col("total_passageiros") / F.col("total_viagens")).alias("media_passageiros_viagem"), "min_passageiros", "max_passageiros",
        F.col("_t").alias("known_from"), "known_to",
    )


def totals_after_each_load(raw: DataFrame, spec: RidershipSpec = RIDERSHIP) -> DataFrame:
    """Raw rows, silver rows, fact rows and passengers after each load time.

    Versions of trips (:func:`trip_versions`) become +/- events at load times,
    a route-day group is a fact row while its running trip count is positive,
    and running sums over load times give the totals.  Every window runs over
    one key's or one group's load times only.
    """
    ts = spec.raw(spec.ingested_at)
    v = trip_versions(raw, spec)
    events = v.select("_route", "_date", "_t", F.lit(1).alias("_d"), F.col("_q").alias("_dq")).unionByName(
        v.where(F.col("_until").isNotNull()).select(
            "_route", "_date", F.col("_until").alias("_t"), F.lit(-1).alias("_d"), (-F.col("_q")).alias("_dq")
        )
    )
    per_group = events.groupBy("_route", "_date", "_t").agg(F.sum("_d").alias("_d"), F.sum("_dq").alias("_dq"))
    gw = Window.partitionBy("_route", "_date").orderBy("_t").rowsBetween(Window.unboundedPreceding, 0)
    running = per_group.withColumn("_after", F.sum("_d").over(gw))
    running = running.withColumn("_before", F.col("_after") - F.col("_d"))
    fact_delta = (F.col("_after") > 0).cast("int") - (F.col("_before") > 0).cast("int")
    by_time = running.groupBy("_t").agg(
        F.sum("_d").alias("d_silver"), F.sum("_dq").alias("d_pass"), F.sum(fact_delta).alias("d_fact")
    )
    loads = raw.groupBy(F.col(ts).alias("_t")).agg(F.count(F.lit(1)).alias("d_raw"))
    j = loads.join(by_time, "_t", "left").na.fill(0, ["d_silver", "d_pass", "d_fact"])
    cw = Window.orderBy("_t").rowsBetween(Window.unboundedPreceding, 0)
    return j.select(
        F.col("_t").alias("load_time"),
        F.sum("d_raw").over(cw).cast(LongType()).alias("n_raw_rows"),
        F.sum("d_silver").over(cw).cast(LongType()).alias("n_silver_rows"),
        F.sum("d_fact").over(cw).cast(LongType()).alias("n_fact_rows"),
        F.sum("d_pass").over(cw).cast(LongType()).alias("total_passageiros"),
    )
