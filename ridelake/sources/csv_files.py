"""Scanning landing folders of delivered CSV files into raw rows.

Files are read as numbered lines, so that a row keeps its place in its file
however the file is split for reading, and parsed by header name.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.sinks.lineage import cut_lineage
from ridelake.sources.feeds import parse_deliveries
from ridelake.spec import RIDERSHIP, RidershipSpec


def numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of all files in ``folder``: ``name`` of the file, ``line_no`` from 1, ``text``.

    Large files are read in blocks by several tasks.  A line's number is its
    place in its block plus the lines of the file's earlier blocks, so neither
    the files' order nor their split changes it."""
    lines = spark.read.text(folder, lineSep="\n").select(
        F.col("_metadata.file_name").alias("name"), F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"), F.col("value").alias("text"),
    )
    lines = cut_lineage(lines)
    blocks = lines.groupBy("name", "_block").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    number = F.col("_before") + F.col("_id") - F.col("_first") + 1
    return lines.join(blocks, ["name", "_block"]).select("name", number.alias("line_no"), "text")


def ingest_folder(spark: SparkSession, folder: str, files: DataFrame, now: datetime | None = None,
                  spec: RidershipSpec = RIDERSHIP) -> DataFrame:
    """Raw rows with lineage of the delivered CSV files in ``folder``.

    ``files`` lists them (``name``, ``url``, ``separator``).  Every value stays
    text; columns go by header name, blank lines are skipped and repeated ones
    kept.  A file without a data row or a required column is rejected, and a
    warning names its URL."""
    listed = files.select(F.col("name").alias("file_id"), "url", "separator", F.lit(200).alias("http_status"),
                          F.lit(None).cast("string").alias("error"))
    lines = cut_lineage(numbered_lines(spark, folder).withColumnRenamed("name", "file_id"))
    return parse_deliveries(listed, lines, now, spec)
