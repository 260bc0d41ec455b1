"""Shared settings of the jobs: run clock and output location."""

from __future__ import annotations

import hashlib
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from ridelake.operators.cleaning import refine
from ridelake.operators.modeling import daily_fact
from ridelake.partitions import make_room
from ridelake.sources.tables import RAW_TABLE, read_table
from ridelake.spec import RIDERSHIP

# Clock of the daily run stamped on the outputs of the jobs, so that reruns
# give identical tables.  PREVIOUS_RUN_TIME is the run before it, used by the
# incremental jobs for rows they carry over.
RUN_TIME = datetime(2025, 7, 8, 2, 0, 0, tzinfo=timezone.utc)
PREVIOUS_RUN_TIME = datetime(2025, 7, 7, 2, 0, 0, tzinfo=timezone.utc)


def lake_root(spark: SparkSession, tables_dir: str) -> str:
    """Folder for the tables a job stores for the inputs in ``tables_dir``.

    ``spark.ridelake.lakeDir`` names it when set; otherwise it lies in the
    session's warehouse folder.  Inputs in different folders get different
    lakes, so jobs over several data sets never mix their tables.
    """
    base = spark.conf.get("spark.ridelake.lakeDir", None) or spark.conf.get("spark.sql.warehouse.dir")
    tag = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{base.rstrip('/')}/ridelake-{tag}"


def raw_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw trip table of the inputs in ``tables_dir``; the session's shuffles
    start with enough partitions for it."""
    return make_room(read_table(spark, tables_dir, RAW_TABLE))


def silver_rows(spark: SparkSession, tables_dir: str, now: datetime = RUN_TIME) -> DataFrame:
    """Silver rows refined from the raw table, stamped ``now``."""
    return refine(raw_rows(spark, tables_dir), RIDERSHIP, now)


def fact_rows(spark: SparkSession, tables_dir: str, now: datetime = RUN_TIME) -> DataFrame:
    """Route-by-day fact of the silver rows, stamped ``now``."""
    return daily_fact(silver_rows(spark, tables_dir, now), RIDERSHIP, now)
