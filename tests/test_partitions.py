"""Large tables are shuffled in more parts, so that no task's share grows with them."""

import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from ridelake import partitions
from ridelake.operators.cleaning import refine
from ridelake.plans.common import raw_rows
from ridelake.sinks import tables
from ridelake.sinks.lineage import stored
from ridelake.streaming import jobs

NOW = datetime(2025, 7, 8, 2, 0, tzinfo=timezone.utc)


@pytest.fixture
def small_tasks(spark, monkeypatch):
    """Tasks of 100 rows, and the session as it was before."""
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 100)
    spark.conf.unset(partitions.FIRST_PARTITIONS)
    yield
    spark.conf.unset(partitions.FIRST_PARTITIONS)


@pytest.fixture(scope="module")
def trips(spark, tmp_path_factory):
    # Made-up trips, each with its own key.
    path = str(tmp_path_factory.mktemp("trips") / "ridership_raw.parquet")
    text = {c: F.lit("1") for c in ("qtde_passageiros", "veiculo", "sentido", "catraca_ini", "catraca_fim", "ocorrencia")}
    rows = spark.range(2_000).select(
        F.format_string("R%04d", "id").alias("linha"), F.lit("2025-03-01").alias("data"), F.lit("07:00").alias("hora"),
        *[v.alias(c) for c, v in text.items()], F.lit(NOW).alias("_ingestion_timestamp"), F.lit("https://feed.invalid/a.csv").alias("_source_url"),
        F.lit(NOW).cast("date").alias("_ingestion_date"), F.col("id").alias("_line_no"),
    )
    rows.write.parquet(path)
    return path


def test_streamed_batches_are_shuffled_by_their_size(spark, trips, small_tasks, tmp_path, monkeypatch):
    parts = []
    monkeypatch.setattr(jobs, "stored", lambda df, name: parts.append(df.rdd.getNumPartitions()) or stored(df, name))
    raw = spark.readStream.schema(spark.read.parquet(trips).schema).parquet(trips)
    jobs.stream_to_silver(raw, f"{tmp_path}/silver", f"{tmp_path}/checkpoint", NOW)
    assert parts == [20]
    assert jobs.read_batches(spark, f"{tmp_path}/silver").count() == 2_000


def test_streamed_upserts_are_written_by_their_size(spark, trips, small_tasks, tmp_path):
    batch = spark.read.parquet(trips).select("linha", "data", "_line_no")
    jobs.upsert_partitioned(batch, f"{tmp_path}/table", ["linha"], "data", 0)
    table = spark.read.parquet(f"{tmp_path}/table")
    assert len(table.inputFiles()) == 20 and table.count() == 2_000


def test_refinement_is_shuffled_by_the_size_of_the_raw_table(spark, trips, small_tasks):
    silver = refine(raw_rows(spark, os.path.dirname(trips)))
    plan = silver._jdf.queryExecution().executedPlan().toString()
    assert ", 20)" in next(line for line in plan.splitlines() if "Exchange hashpartitioning" in line)
    assert silver.count() == 2_000


def test_stored_rows_replace_partitions_without_another_copy(spark, trips, tmp_path, monkeypatch):
    rows, path = spark.read.parquet(trips).select("linha", "data"), f"{tmp_path}/table"
    tables.write_clustered(rows.limit(5), path, ["data"], ["linha"])
    monkeypatch.setattr(tables, "stored", None)
    tables.replace_partitions(rows, path, "data", rows.select("data").distinct(), ["linha"], is_stored=True)
    assert spark.read.parquet(path).count() == 2_000
