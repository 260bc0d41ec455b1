"""Joins of rows that are near each other, in time or in spelling, without
comparing every row with every other one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.sinks.lineage import cut_lineage

#: Most crowded stretches that are broadcast.
BROADCAST_STRETCHES = 100_000


def overlapping(left: DataFrame, right: DataFrame, on: Sequence[str], width: int, most: int = 20_000) -> DataFrame:
    """Pairs of rows, as structs ``left`` and ``right``, that are equal in the
    columns ``on`` and whose ranges overlap.

    Both sides have whole numbers ``start`` and ``end``, which belong to the
    range.  Rows with a NULL in these columns or in ``on`` have no partner.
    Ranges are cut into stretches of ``width``, so only rows that share one meet,
    and a pair counts in the stretch where the later row starts.  Where a
    stretch has over ``most`` rows on the right, these are dealt into several
    parts and the left rows go to each.  Choose a ``width`` not far above the
    usual length of a range."""

    def stretches(df: DataFrame, name: str) -> DataFrame:
        first, last = (F.floor(F.col(c) / width) for c in ("start", "end"))
        return df.where("start <= end").select(*on, F.struct(*df.columns).alias(name), F.explode(F.sequence(first, last)).alias("_stretch"))

    one, other, keys = stretches(left, "left"), stretches(right, "right"), [*on, "_stretch"]
    crowded = other.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / most).alias("_parts"))
    crowded = cut_lineage(crowded.where("_parts > 1"))
    if n := crowded.count():
        crowded = F.broadcast(crowded) if n <= BROADCAST_STRETCHES else crowded
        parts = F.coalesce("_parts", F.lit(1))
        one = one.join(crowded, keys, "left").withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
        other = other.join(crowded, keys, "left").withColumn("_part", F.pmod(F.xxhash64("right"), parts))
        keys = [*keys, "_part"]
    later = F.floor(F.greatest("left.start", "right.start") / width)
    met = (F.col("left.start") <= F.col("right.end")) & (F.col("right.start") <= F.col("left.end")) & (F.col("_stretch") == later)
    return one.join(other, keys).where(met).select("left", "right")


def one_edit_apart(codes: DataFrame, column: str) -> DataFrame:
    """Pairs of different values, ``code`` and ``near``, that one inserted, lost
    or changed character turns into each other; each pair comes both ways round.

    Such values are equal once at most one character is taken out of each, so
    they are joined by what is left.  Few values share that, since only one
    character may differ.  NULL has no partner."""
    value = F.col(column)
    without = F.transform(
        F.sequence(F.lit(1), F.length(value)), lambda i: F.concat(F.substr(value, F.lit(1), i - 1), F.substr(value, i + 1))
    )
    left = F.array_union(F.array(value), F.when(F.length(value) > 0, without).otherwise(F.array().cast("array<string>")))
    parts = codes.where(value.isNotNull()).select(value).distinct().select(value.alias("code"), F.explode(left).alias("_part"))
    pairs = parts.join(parts.withColumnRenamed("code", "near"), "_part").where("code <> near")
    return pairs.where(F.levenshtein("code", "near") == 1).select("code", "near").distinct()
