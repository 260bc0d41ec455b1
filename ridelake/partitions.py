"""Shuffle partitions in proportion to the rows, so that a task's share of a large
table fits its memory instead of being spilled to disk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Sorting so many raw rows takes about 200 MB.
ROWS_PER_TASK = 500_000
FIRST_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def partitions_for(spark: SparkSession, rows: int) -> int:
    """Shuffle partitions for ``rows`` rows: the session's number, or more if they
    need more."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // ROWS_PER_TASK))


def make_room(df: DataFrame) -> DataFrame:
    """``df``, after raising the number of partitions that the session's shuffles
    start with to what its rows need.

    Adaptive execution joins small partitions again but can't split large ones, so
    a number that is too high for a smaller table costs next to nothing."""
    spark = df.sparkSession
    usual = int(spark.conf.get(FIRST_PARTITIONS, None) or spark.conf.get("spark.sql.shuffle.partitions"))
    if (wanted := partitions_for(spark, df.count())) > usual:
        spark.conf.set(FIRST_PARTITIONS, wanted)
    return df
