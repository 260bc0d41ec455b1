"""Stream sources over stored tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_stream(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` under ``tables_dir``.

    A table stored as a folder is streamed as that folder, new files being
    picked up as they land; a table stored as one file is streamed from its
    parent folder with a file-name filter."""
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    files = spark.read.parquet(path).inputFiles()
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    single = len(files) == 1 and os.path.basename(files[0].rstrip("/")) == f"{name}.parquet"
    if single:
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)
    return reader.parquet(path)


def run_to_end(query) -> int:
    """Wait for an ``availableNow`` query and surface its failure.

    Returns how many rows its stateful operators dropped as later than the
    watermark, as far as the query's recent progress tells."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return sum(state.numRowsDroppedByWatermark for progress in query.recentProgress for state in progress.stateOperators)
