"""Approximate aggregates with bounded memory per group: distinct counts,
quantiles, heavy hitters, and row sampling."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType


def approx_distinct(df: DataFrame, group: Sequence[str], col: str, lg_k: int = 12, name: str = "est") -> DataFrame:
    """Estimated distinct non-NULL values of ``col`` per group.

    Uses HyperLogLog sketches (``hll_sketch_agg``): each task builds one
    sketch per group and sketches merge in the shuffle, so memory per group
    is fixed.  Small sets are kept as exact coupon lists, so counts in the
    hundreds are exact; with ``lg_k = 12`` the relative standard error of
    large counts is about 1.6 %."""
    sk = df.groupBy(*group).agg(F.hll_sketch_agg(F.col(col), lg_k).alias("_sk"))
    return sk.select(*group, F.hll_sketch_estimate("_sk").cast(LongType()).alias(name))


def approx_quantiles(df: DataFrame, group: Sequence[str], col: str, quantiles: dict[str, float],
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles per group with exact group sizes.

    ``percentile_approx`` keeps a Greenwald-Khanna summary per group, so a
    returned value's rank is within ``n / accuracy`` of the requested one."""
    qs = list(quantiles.values())
    out = df.groupBy(*group).agg(
        F.count(F.lit(1)).cast(LongType()).alias("n_trips"),
        F.percentile_approx(col, qs, accuracy).alias("_q"),
    )
    return out.select(*group, "n_trips", *[F.col("_q")[i].cast(IntegerType()).alias(n) for i, n in enumerate(quantiles)])


def heavy_hitters(df: DataFrame, col: str, support: float = 0.05, error: float = 0.01) -> DataFrame:
    """Values holding at least ``support`` of the rows, with estimated counts.

    One aggregation keeps a frequent-items sketch (``approx_top_k``) and the row
    count.  The sketch tracks enough items for counts to be off by less than
    ``error`` of the rows, so every value at ``support`` is reported and none
    below ``support - error``."""
    k, tracked = math.ceil(1 / (support - error)), max(1_000, math.ceil(100 / error))
    top = df.select(F.col(col).alias("_v")).agg(F.expr(f"approx_top_k(_v, {k}, {tracked})").alias("_top"), F.count(F.lit(1)).alias("_n"))
    items = top.select(F.explode("_top").alias("_i"), "_n").select("_i.item", F.col("_i.count").alias("est_trips"), "_n")
    frequent = items.where(F.col("item").isNotNull() & (F.col("est_trips") >= (support - error) * F.col("_n")))
    return frequent.select(F.col("item").alias(col), F.col("est_trips").cast(LongType()))


def sample_rows(df: DataFrame, key: Sequence[str], fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Random sample: each row kept independently with ``fraction`` probability.

    A row is drawn by a seeded hash of its ``key`` and its number among rows
    with the same key, so a sample doesn't depend on how files are split."""
    copy = F.row_number().over(Window.partitionBy(*key).orderBy(F.xxhash64(*df.columns)))
    drawn = F.pmod(F.xxhash64(F.lit(seed), *key, "_copy"), F.lit(1 << 40)) < int(fraction * (1 << 40))
    return df.withColumn("_copy", copy).where(drawn).drop("_copy")


def set_sketches(df: DataFrame, group: Sequence[str], col: str, lg_k: int = 12) -> DataFrame:
    """A sketch of the distinct non-NULL values of ``col`` per group, to be stored.

    Unlike distinct counts, these Theta sketches can be merged, intersected and
    subtracted later without reading the rows again (``theta_union_agg``,
    ``theta_intersection``, ``theta_difference``).  Sets of up to ``2 ** lg_k``
    values are held exactly.  Beyond that a sketch keeps so many hashes, and the
    relative standard error of its count is ``1 / sqrt(2 ** lg_k)``; that of an
    intersection grows with the union's size over its own."""
    return df.where(F.col(col).isNotNull()).groupBy(*group).agg(F.theta_sketch_agg(col, lg_k).alias("sketch"))


def kept_members(sketches: DataFrame, group: str, month: str = "month") -> DataFrame:
    """Size of each group's set by month (``members``), and how many of it were in
    the group's set of the month before (``kept``), from ``set_sketches``."""
    before = sketches.select(group, F.add_months(month, 1).alias(month), F.col("sketch").alias("_before"))
    both = F.theta_sketch_estimate(F.theta_intersection("sketch", "_before"))
    return sketches.join(before, [group, month], "left").select(
        group, month, F.theta_sketch_estimate("sketch").alias("members"),
        F.when(F.col("_before").isNull(), 0).otherwise(both).cast(LongType()).alias("kept"),
    )
