"""Cutting long lineages with reliable checkpoints on shared storage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame


def checkpoint_dir(spark) -> str:
    """The shared checkpoint folder: the one the session names
    (``spark.checkpoint.dir``), else a folder in the session's warehouse,
    which lives on the same shared storage as the tables."""
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if d:
        return d
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(d)
    return d


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` with a reliable checkpoint and return the reloaded
    DataFrame, whose partitioning is then fixed.  Needs the session's
    checkpoint folder (``spark.checkpoint.dir``) on storage all executors
    share; a lost executor then costs no recomputation of the lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder in the shared checkpoint folder, as
    Parquet, which packs rows far better than a checkpoint."""
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
