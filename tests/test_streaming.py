"""Streaming jobs over inputs landed in several files: results must not
depend on batch boundaries, and a restart from the checkpoint must neither
lose nor repeat rows."""

import os
import random
import tempfile
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ridelake.plans.common import RUN_TIME
from ridelake.plans.streams import STREAM_FACT_SQL, STREAM_SILVER_SQL, stream_daily_fact, stream_raw_to_silver
from ridelake.sources.tables import read_table
from ridelake.spec import RIDERSHIP
from ridelake.streaming import jobs
from ridelake.streaming.sources import table_stream
from tests.conftest import data_dir
from tests.oracle import assert_same


def land(src: str, dst_dir: str, key: str, parts: list) -> None:
    """Write the rows of ``src`` to ``dst_dir`` as one file per value of ``key``, in order."""
    os.makedirs(dst_dir, exist_ok=True)
    con = duckdb.connect()
    for i, v in enumerate(parts):
        t = con.execute(f"SELECT * FROM read_parquet('{src}') WHERE {key} = ?", [v]).to_arrow_table()
        pq.write_table(t, os.path.join(dst_dir, f"part-{i:04d}.parquet"))
        os.utime(os.path.join(dst_dir, f"part-{i:04d}.parquet"), (1_000_000 + i, 1_000_000 + i))
    con.close()


def loads_of(tables: str) -> list:
    con = duckdb.connect()
    out = [r[0] for r in con.execute(
        f"SELECT DISTINCT _ingestion_timestamp FROM read_parquet('{tables}/ridership_raw.parquet') ORDER BY 1").fetchall()]
    con.close()
    return out


def test_silver_stream_over_batches_and_restart(spark, scratch):
    tables = data_dir("sf0.001")
    loads = loads_of(tables)
    work = tempfile.mkdtemp(dir=scratch)
    landed = os.path.join(work, "in", "ridership_raw.parquet")
    half = len(loads) // 2
    land(f"{tables}/ridership_raw.parquet", landed, "_ingestion_timestamp", loads[:half])
    out, cp = os.path.join(work, "silver"), os.path.join(work, "cp")
    jobs.stream_to_silver(table_stream(spark, os.path.join(work, "in"), "ridership_raw", 1), out, cp, RUN_TIME)
    # The rest lands after a stop; the restarted stream continues from its checkpoint.
    con = duckdb.connect()
    for i, v in enumerate(loads[half:], start=half):
        t = con.execute(f"SELECT * FROM read_parquet('{tables}/ridership_raw.parquet') WHERE _ingestion_timestamp = ?",
                        [v]).to_arrow_table()
        pq.write_table(t, os.path.join(landed, f"part-{i:04d}.parquet"))
    con.close()
    jobs.stream_to_silver(table_stream(spark, os.path.join(work, "in"), "ridership_raw", 1), out, cp, RUN_TIME)
    assert_same(jobs.read_batches(spark, out), tables, STREAM_SILVER_SQL)
    # Running again finds nothing new.
    jobs.stream_to_silver(table_stream(spark, os.path.join(work, "in"), "ridership_raw", 1), out, cp, RUN_TIME)
    assert_same(jobs.read_batches(spark, out), tables, STREAM_SILVER_SQL)

    fact_out, fact_cp = os.path.join(work, "fact"), os.path.join(work, "fact_cp")
    silver = spark.readStream.schema(spark.read.parquet(out).schema).option("maxFilesPerTrigger", 1).parquet(out)
    jobs.stream_fact(silver, fact_out, fact_cp)
    jobs.stream_fact(spark.readStream.schema(spark.read.parquet(out).schema).parquet(out), fact_out, fact_cp)
    fact = spark.read.parquet(fact_out).select(
        "LINHA", "DATA", "total_passageiros", "total_viagens", "media_passageiros_viagem", "min_passageiros", "max_passageiros"
    )
    assert_same(fact, tables, STREAM_FACT_SQL)


def test_streaming_jobs_run_at_the_same_time(spark, scratch):
    tables = f"{tempfile.mkdtemp(dir=scratch)}/tables"
    read_table(spark, data_dir("sf0.001"), "ridership_raw").coalesce(1).write.parquet(f"{tables}/ridership_raw.parquet")
    with ThreadPoolExecutor(2) as pool:
        silver, fact = pool.map(lambda job: job(spark, tables), (stream_raw_to_silver, stream_daily_fact))
    assert_same(silver, data_dir("sf0.001"), STREAM_SILVER_SQL)
    assert_same(fact, data_dir("sf0.001"), STREAM_FACT_SQL)


def test_late_alerts_are_stateless_and_complete(spark, scratch):
    tables = data_dir("sf0.001")
    raw = table_stream(spark, tables, "ridership_raw")
    work = tempfile.mkdtemp(dir=scratch)
    q = (jobs.late_trip_alerts(raw, 45).writeStream.format("parquet").option("path", f"{work}/out")
         .option("checkpointLocation", f"{work}/cp").trigger(availableNow=True).start())
    jobs.run_to_end(q)
    got = spark.read.parquet(f"{work}/out")
    assert got.where(F.col("lag_days") <= 45).count() == 0


def test_hourly_windows_count_trips_by_departure_hour(spark, scratch):
    from datetime import date

    work = tempfile.mkdtemp(dir=scratch)
    # Made-up silver rows: two trips in the 07:00 hour, one after midnight (25:10 is 01:10 next day).
    rows = [("R1", date(2025, 3, 1), "07:05", 10), ("R1", date(2025, 3, 1), "07:55:30", 5),
            ("R1", date(2025, 3, 1), "25:10", 2), ("R2", date(2025, 3, 1), "07:00", 1), ("R2", None, "08:00", 9),
            ("R2", date(2025, 3, 1), "bad", 4)]
    spark.createDataFrame(rows, "LINHA string, DATA date, HORA string, QTDE_PASSAGEIROS int").write.parquet(f"{work}/in")
    stream = spark.readStream.schema(spark.read.parquet(f"{work}/in").schema).parquet(f"{work}/in")
    out = jobs.hourly_windows(stream).select(F.col("window.start").alias("start"), "LINHA", "trips", "passengers")
    q = out.writeStream.outputMode("complete").format("memory").queryName("hourly_test").trigger(availableNow=True).start()
    jobs.run_to_end(q)
    got = {(str(r.start), r.LINHA): (r.trips, r.passengers) for r in spark.table("hourly_test").collect()}
    assert got == {
        ("2025-03-01 07:00:00", "R1"): (2, 15),
        ("2025-03-02 01:00:00", "R1"): (1, 2),
        ("2025-03-01 07:00:00", "R2"): (1, 1),
    }


def test_hourly_windows_keep_a_second_operator_of_the_same_month(spark, scratch):
    from datetime import date

    work = tempfile.mkdtemp(dir=scratch)
    schema, got = "LINHA string, DATA date, HORA string, QTDE_PASSAGEIROS int", {}

    def keep(batch, _):
        got.update({(r.LINHA, str(r.start)): r.trips for r in batch.collect()})

    for route in ("P1", "Q1"):
        month = [(route, date(2025, 4, 1) + timedelta(days=k), "06:30", 3) for k in range(30)]
        spark.createDataFrame(month, schema).coalesce(1).write.mode("append").parquet(f"{work}/in")
        stream = spark.readStream.schema(schema).parquet(f"{work}/in")
        out = jobs.hourly_windows(stream).select(F.col("window.start").alias("start"), "LINHA", "trips")
        jobs.run_to_end(out.writeStream.outputMode("update").foreachBatch(keep).option("checkpointLocation", f"{work}/cp")
                        .trigger(availableNow=True).start())
    assert len(got) == 60 and set(got.values()) == {1}


def raw_trips(spark, rows):
    """Made-up raw rows of (route, load time, line number)."""
    values = [(r, "2025-03-01", "07:00", "5", *[None] * 5, at, "u", at.date(), line) for r, at, line in rows]
    texts = ", ".join(f"{c} string" for c in RIDERSHIP.raw_text_columns)
    return spark.createDataFrame(values, f"{texts}, _ingestion_timestamp timestamp, _source_url string, _ingestion_date date, _line_no long")


def first_arrivals(rows, days=7):
    """Row by row: what stays of (key, time, line) in the order given."""
    kept = []
    for key, at, line in rows:
        if not any(k == key and abs(at - t) <= timedelta(days=days) for k, t, _ in kept):
            kept.append((key, at, line))
    return kept


def test_dedup_window_equals_a_row_by_row_scan_and_keeps_late_loads(spark, scratch):
    work = tempfile.mkdtemp(dir=scratch)
    start, pick = datetime(2025, 3, 1, 2), random.Random(5)
    # The last load is dated weeks before the others.
    batches = [[(pick.choice(["R1", "R2", None]), start + timedelta(days=day + pick.randrange(9)), line) for line in range(12)]
               for day in (30, 38, 49, 0)]
    expected = []
    for k, rows in enumerate(batches):
        rows = sorted(((r, at, line + 100 * k) for r, at, line in rows), key=lambda x: x[1:])
        expected += rows
        raw_trips(spark, rows).coalesce(1).write.mode("append").parquet(f"{work}/in")
        raw = spark.readStream.schema(raw_trips(spark, []).schema).parquet(f"{work}/in")
        jobs.stream_to_silver(raw, f"{work}/out", f"{work}/cp", RUN_TIME)
    kept = [(line, at) for r, at, line in first_arrivals(expected) if r is not None]
    got = [(r._LINE_NO, r._INGESTION_TIMESTAMP) for r in jobs.read_batches(spark, f"{work}/out").collect()]
    assert sorted(got) == sorted(kept) and any(at < start + timedelta(days=9) for _, at in got)


def test_dedup_has_no_python_in_its_plan(spark):
    rows = raw_trips(spark, [("R1", datetime(2025, 3, 1), 1)])
    kept = rows.select(F.struct(*jobs.RAW_KEY).alias("key"), F.unix_micros("_ingestion_timestamp").alias("kept_us"))
    plan = jobs.first_of_window(rows, kept)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Pandas" not in plan


def test_dedup_shuffles_rows_once(spark):
    rows = raw_trips(spark, [("R1", datetime(2025, 3, 1), 1)])
    plan = jobs.first_of_window(rows, None)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_a_batch_stopped_while_replacing_partitions_loses_no_rows(spark, scratch, monkeypatch):
    path = f"{tempfile.mkdtemp(dir=scratch)}/fact"
    schema = "route string, day string, n int"
    jobs.upsert_partitioned(spark.createDataFrame([("a", "d1", 1), ("b", "d1", 2), ("a", "d2", 3)], schema), path, ["route", "day"], "day", 0)
    batch = spark.createDataFrame([("a", "d1", 9)], schema)

    def stopped(rows, *args, **kwargs):
        # The old partition is gone and the new one isn't there yet.
        spark.createDataFrame([], "route string, n int").write.mode("overwrite").parquet(f"{path}/day=d1")
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(jobs, "write_clustered", stopped)
        with pytest.raises(InterruptedError):
            jobs.upsert_partitioned(batch, path, ["route", "day"], "day", 1)
    jobs.upsert_partitioned(batch, path, ["route", "day"], "day", 1)
    assert sorted(map(tuple, spark.read.parquet(path).select("route", "day", "n").collect())) == [("a", "d1", 9), ("a", "d2", 3), ("b", "d1", 2)]


def test_a_batch_reads_only_the_staged_files_it_has_lines_of(spark, scratch):
    staging = f"{tempfile.mkdtemp(dir=scratch)}/lines"
    lines = spark.createDataFrame([(f, 1, "x", b) for b, f in enumerate([1, 2, 2, 3])], "file_id long, line_no long, text string, batch long")
    lines.write.partitionBy("file_id", "batch").parquet(staging)
    staged = jobs.staged_with(spark, staging, 2)
    assert sorted((r.file_id, r.line_no) for r in staged.collect()) == [(2, 1), (2, 1)]
    assert "dynamicpruning" in staged._jdf.queryExecution().executedPlan().toString()


def test_parsing_reads_whole_files_from_storage(spark, scratch, monkeypatch):
    work = tempfile.mkdtemp(dir=scratch)
    # A made-up delivery, complete in one batch.
    files = spark.createDataFrame([(1, "u1", ",", 200, None)], "file_id long, url string, separator string, http_status int, error string")
    ends = spark.createDataFrame([(1, 2)], "file_id long, last_line_no long")
    text = [(1, 1, "linha,data,qtde_passageiros"), (1, 2, "R7,2025-06-02,4")]
    spark.createDataFrame(text, "file_id long, line_no long, text string").write.parquet(f"{work}/in")
    plans, parse = [], jobs.feeds.parse_deliveries

    def watched(todo, lines, now):
        plans.append(lines._jdf.queryExecution().executedPlan().toString())
        return parse(todo, lines, now)

    monkeypatch.setattr(jobs.feeds, "parse_deliveries", watched)
    lines = spark.readStream.schema("file_id long, line_no long, text string").parquet(f"{work}/in")
    jobs.stream_ingest(lines, files, ends, f"{work}/raw", f"{work}/cp", RUN_TIME)
    assert len(plans) == 1 and "Join" not in plans[0] and "Aggregate" not in plans[0]
