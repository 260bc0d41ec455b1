"""Tables with history: which state held when, and rows matched with the state of their time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.operators.trips import route_depots, served_routes
from ridelake.sinks.lineage import cut_lineage, stored
from ridelake.spec import RIDERSHIP, RidershipSpec


def asof_join(left: DataFrame, right: DataFrame, by: Sequence[str], on: str, name: str = "match") -> DataFrame:
    """``left`` with the struct ``name``: the latest row of ``right`` that has
    equal ``by`` columns and isn't later in ``on``, else NULL.

    NULL ``by`` values are equal; a NULL ``on`` has no match.  Of ``right``'s
    rows with equal ``by`` and ``on``, the greatest counts.  Both sides are
    sorted into one sequence, cut into even parts wherever that falls, and each
    part hands its last row of ``right`` on to the next.  So one key may hold
    any share of the rows, and no pairs are formed."""
    keys = [f"_by{k}" for k in range(len(by))]
    same = [F.col(c).alias(k) for c, k in zip(by, keys)]
    row, found = F.struct(*[F.col(c) for c in left.columns]), F.struct(*[F.col(c) for c in right.columns])
    both = left.select(*same, F.col(on).alias("_on"), row.alias("_row"), F.lit(None).alias("_found")).unionByName(
        right.where(F.col(on).isNotNull()).select(*same, F.col(on).alias("_on"), F.lit(None).alias("_row"), found.alias("_found"))
    ).withColumn("_asks", F.col("_row").isNotNull())
    laid = stored(both.repartitionByRange(*keys, "_on", "_asks").withColumn("_part", F.spark_partition_id()), "in-order")

    # Within a part; a match needs a time, so rows without one see nothing.
    before = Window.partitionBy("_part", *keys).orderBy("_on", "_asks", "_found").rowsBetween(Window.unboundedPreceding, 0)
    seen = laid.withColumn("_seen", F.last("_found", ignorenulls=True).over(before)).where("_asks")

    # Across parts: of each part, only the last key can go on, and only the first can have begun before.
    ends = laid.groupBy("_part").agg(F.min(F.struct(*keys)).alias("_first"), F.max(F.struct(*keys)).alias("_last"))
    last = laid.where("_found is not null").join(F.broadcast(ends), "_part").where(F.struct(*keys) == F.col("_last"))
    last = last.groupBy("_part").agg(F.max(F.struct("_on", "_found")).alias("_tail"))
    steps = ends.join(last, "_part", "left")
    steps = steps.select(F.col("_last").alias("_key"), "_part", F.lit(1).alias("_step"), "_tail._found").unionByName(
        steps.select(F.col("_first").alias("_key"), "_part", F.lit(0).alias("_step"), F.lit(None).alias("_found"))
    )
    earlier = Window.partitionBy("_key").orderBy("_part", "_step").rowsBetween(Window.unboundedPreceding, -1)
    handed = steps.withColumn("_handed", F.last("_found", ignorenulls=True).over(earlier)).where("_step = 0 and _handed is not null")
    # One row per part at most.
    out = seen.withColumn("_key", F.struct(*keys)).join(F.broadcast(handed.select("_part", "_key", "_handed")), ["_part", "_key"], "left")
    match = F.when(F.col("_on").isNotNull(), F.coalesce("_seen", "_handed"))
    return out.select("_row.*", match.alias(name))


def route_months(silver: DataFrame, spec: RidershipSpec = RIDERSHIP) -> DataFrame:
    """Operator and depot of each route in each ``month`` with trips.

    The operator is the folder with most of the route's trips, the smallest
    one among equals; the depot is that of the route in this folder."""
    served = cut_lineage(served_routes(silver, spec))
    most = served.groupBy(spec.route, "month", "folder").agg(F.sum("n").alias("n")).groupBy(spec.route, "month").agg(
        F.min(F.struct(-F.col("n"), "folder")).alias("_most")
    )
    most = most.select(spec.route, "month", "_most.folder")
    return most.join(route_depots(served, spec), ["folder", "month", spec.route]).select(
        spec.route, "month", F.col("folder").alias("operator"), "depot"
    )


def route_versions(months: DataFrame, spec: RidershipSpec = RIDERSHIP) -> DataFrame:
    """Versions of each route from its ``route_months``: neighbouring months with
    the same operator and depot are one, also across months without trips."""
    in_time = Window.partitionBy(spec.route).orderBy("month")
    held = F.struct("operator", "depot")
    first = months.withColumn("_before", F.lag(held).over(in_time)).where(F.col("_before").isNull() | (F.col("_before") != held))
    return first.select(
        spec.route, F.row_number().over(in_time).alias("version_no"), "operator", "depot", F.col("month").alias("valid_from"),
        F.date_sub(F.lead("month").over(in_time), 1).alias("valid_to"),
    )


def with_totals(versions: DataFrame, fact: DataFrame, spec: RidershipSpec = RIDERSHIP) -> DataFrame:
    """``versions`` with the trips and passengers of the days each one held."""
    starts = versions.select(spec.route, F.col("valid_from").alias(spec.date), "version_no")
    days = asof_join(fact.select(spec.route, spec.date, "total_viagens", "total_passageiros"), starts, [spec.route], spec.date)
    sums = days.groupBy(spec.route, F.col("match.version_no").alias("version_no")).agg(
        *[F.sum(c).alias(c) for c in ("total_viagens", "total_passageiros")]
    )
    return versions.join(sums, [spec.route, "version_no"], "left").select(
        *versions.columns, *[F.coalesce(c, F.lit(0)).alias(c) for c in ("total_viagens", "total_passageiros")]
    )
