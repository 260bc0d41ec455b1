"""Reading the lake's input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLE = "ridership_raw"
FEED_FILES = "feed_files"
FEED_LINES = "feed_lines"
FEED_ENDS = "feed_ends"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
