"""Streaming jobs of the lake.

Every job keeps its checkpoint and output under one folder on shared
storage, runs with ``availableNow`` (process what has landed, then stop) and
can be restarted at any point: sources resume from the checkpoint and sinks
either append through Spark's exactly-once file sink or rewrite, per
micro-batch, only what that batch determines.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from ridelake.functions.parsing import departure_seconds, iso_date
from ridelake.operators.cleaning import drop_null_keys, normalize_column_names, validate_and_type
from ridelake.operators.modeling import group_stats
from ridelake.partitions import make_room, partitions_for
from ridelake.sinks.lineage import cut_lineage, stored
from ridelake.sinks.loads import LoadLog, try_read
from ridelake.sinks.tables import write_clustered
from ridelake.sources import feeds
from ridelake.sources.deliveries import load_fetched, stream_deliveries
from ridelake.spec import RIDERSHIP, RidershipSpec
from ridelake.streaming.sources import run_to_end

DEDUP_WINDOW = timedelta(days=7)
RAW_KEY = ["linha", "data", "hora"]


# ------------------------------------------------------------------ ingestion


def complete_files(ends: DataFrame, lines: DataFrame) -> DataFrame:
    """Files (``file_id``, ``last_line_no``) of which every line from 1 to the
    last one has arrived."""
    arrived = lines.join(ends, "file_id").where(F.col("line_no").between(1, F.col("last_line_no")))
    counts = arrived.groupBy("file_id").agg(F.countDistinct("line_no").alias("_n"))
    all_there = F.coalesce("_n", F.lit(0)) == F.col("last_line_no")
    return ends.join(counts, "file_id", "left").where(all_there).select("file_id", "last_line_no")


def stream_ingest(lines: DataFrame, files: DataFrame, ends: DataFrame, out_root: str, checkpoint: str, now: datetime) -> None:
    """Parse streamed delivery lines into raw rows, appending each delivery once.

    Lines land in a staging table under ``out_root``, one folder per file and
    micro-batch, so a delivery may arrive over any number of batches and in
    any order, and a batch reads back only the files that it has lines of.  A
    batch that completes deliveries (see :func:`complete_files`) parses them
    whole from the staged lines and appends them as one load, which the load
    log commits.  A batch replayed after a restart rewrites its own folders and
    its own load."""
    spark = lines.sparkSession
    log = LoadLog(spark, out_root)
    staging = f"{out_root.rstrip('/')}/_staged_lines"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("file_id", "batch").parquet(staging))
        if (staged := staged_with(spark, staging, batch_id)) is None:
            return
        touched = staged.select("file_id").distinct()
        complete = complete_files(ends.join(touched, "file_id", "left_semi"), staged)
        lid = LoadLog.load_id([f"batch-{batch_id}"], now)
        todo = files.join(complete, "file_id", "left_semi")
        done = log.committed()
        if done is not None:
            prior = done.where(F.col("load_id") != lid).select(F.col("url").alias("_u"))
            todo = todo.join(prior, F.col("url") == F.col("_u"), "left_anti")
        whole = staged.join(complete, "file_id").where(F.col("line_no") <= F.col("last_line_no")).drop("last_line_no")
        # Parsing reads the lines several times, so repeated ones are removed once.
        whole = stored(whole.dropDuplicates(["file_id", "line_no"]), "whole-lines")
        log.write_load(feeds.parse_deliveries(todo, whole, now), lid, now)

    q = lines.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    run_to_end(q)


def read_staged(spark: SparkSession, staging: str) -> DataFrame | None:
    """Staged lines with the ``batch`` that brought them."""
    return try_read(spark, staging, "line_no long, text string, file_id long, batch long")


def staged_with(spark: SparkSession, staging: str, batch_id: int) -> DataFrame | None:
    """All staged lines of the files that batch ``batch_id`` has lines of; those
    of other files aren't read."""
    if (staged := read_staged(spark, staging)) is None:
        return None
    touched = staged.where(F.col("batch") == batch_id).select("file_id").distinct()
    return staged.drop("batch").join(feeds.per_file(touched, touched.count()), "file_id", "left_semi")


def incomplete_deliveries(files: DataFrame, ends: DataFrame, out_root: str) -> DataFrame:
    """Fetched files (``file_id``, ``url``) that :func:`stream_ingest` still waits
    for: lines are missing, or the end-of-file marker is."""
    staged = read_staged(files.sparkSession, f"{out_root.rstrip('/')}/_staged_lines")
    fetched = feeds.fetched_files(files).select("file_id", "url")
    return fetched if staged is None else fetched.join(complete_files(ends, staged), "file_id", "left_anti")


def stream_urls(sources: DataFrame, manifest: str, out_root: str, checkpoint: str, now: datetime) -> None:
    """Fetch the files that ``manifest`` announces and append each as raw rows once.

    ``sources`` tells each file's ``separator`` by ``url``.  One micro-batch is
    one load; when a restart replays a batch whose load is committed, nothing
    is fetched again.  A file that failed is fetched again once it is announced
    again."""
    spark = sources.sparkSession
    loads = LoadLog(spark, out_root)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        load_id, wanted, done = f"batch-{batch_id}", sources, loads.committed()
        if done is not None:
            if not done.where(F.col("load_id") == load_id).isEmpty():
                return
            wanted = sources.join(done.select("url"), "url", "left_anti")
        load_fetched(wanted, cut_lineage(batch), loads, load_id, now)

    q = (stream_deliveries(spark, manifest).writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    run_to_end(q)


# ------------------------------------------------------------------ raw -> silver


def first_of_window(rows: DataFrame, kept: DataFrame | None, window: timedelta = DEDUP_WINDOW,
                    partitions: int | None = None) -> DataFrame:
    """``rows`` without those that repeat a raw key within ``window`` of load time.

    ``kept`` holds keys kept before (``key``, ``kept_us``).  In order of load
    time, a row stays if no row of its key was kept at most ``window`` away.
    Loads that arrive late are judged by the same rule.  Of equal load times the
    first source and line stays.  All steps group by the key, so rows are
    shuffled and sorted once, in ``partitions`` parts when given."""
    span = int(window.total_seconds() * 1_000_000)
    load, order = "_ingestion_timestamp", ["_source_url", "_line_no"]
    keyed = rows.withColumn("key", F.struct(*RAW_KEY)).withColumn("_us", F.unix_micros(load))
    if partitions:
        keyed = keyed.repartition(partitions, "key")
    if kept is not None:
        keyed = keyed.join(kept.groupBy("key").agg(F.collect_set("kept_us").alias("_earlier")), "key", "left")
        near = F.exists("_earlier", lambda k: F.abs(k - F.col("_us")) <= span)
        keyed = keyed.where(~F.coalesce(near, F.lit(False))).drop("_earlier")
    by_load = Window.partitionBy("key").orderBy("_us", *order)
    before = F.lag("_us").over(by_load)
    firsts = keyed.withColumn("_before", before).where(F.col("_before").isNull() | (F.col("_before") != F.col("_us")))
    # The load that was kept last, once this row's load has been judged too.
    loads = F.collect_list("_us").over(by_load.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    last = F.aggregate("_loads", F.lit(None).cast("long"), lambda stay, us: F.when(us - stay <= span, stay).otherwise(us))
    return firsts.withColumn("_loads", loads).where(last == F.col("_us")).select(*rows.columns)


def stream_to_silver(raw: DataFrame, out_path: str, checkpoint: str, now: datetime, window: timedelta = DEDUP_WINDOW,
                     spec: RidershipSpec = RIDERSHIP) -> None:
    """Append streamed silver rows to the table at ``out_path`` (read it with
    :func:`read_batches`): the first of each raw key within ``window`` of load
    time, then the refinement's later steps.

    Keys of kept rows are stored by load day beside the table.  A batch reads
    only the days within ``window`` of its own loads, so older keys cost nothing.
    They are written after the batch's rows and so tell that a batch is done; a
    batch replayed after a restart is skipped or written again in its place."""
    spark = raw.sparkSession
    keys_path = f"{out_path.rstrip('/')}_kept_keys"
    keys_schema = "key struct<" + ", ".join(f"{c}: string" for c in RAW_KEY) + ">, kept_us long, batch long, day date"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        if try_read(spark, f"{keys_path}/batch={batch_id}") is not None:
            return
        first, last, n_rows = batch.agg(F.min("_ingestion_date"), F.max("_ingestion_date"), F.count(F.lit(1))).first()
        # Spark doesn't adapt the shuffles of a streamed batch to its size.
        partitions = partitions_for(spark, n_rows)
        kept = None
        if first is not None and (kept := try_read(spark, keys_path, keys_schema)) is not None:
            near = timedelta(days=window.days + 2)
            kept = kept.where(F.col("day").between(first - near, last + near) & (F.col("batch") != batch_id))
        # Rows without a route or date have no place in silver, nor do they bear on other keys.
        batch = drop_null_keys(batch, [spec.raw(spec.route), spec.raw(spec.date)])
        rows = make_room(stored(first_of_window(batch, kept, window, partitions), "first-rows"))
        silver = validate_and_type(normalize_column_names(rows), spec, now)
        silver.write.mode("overwrite").parquet(f"{out_path}/batch={batch_id}")
        keys = rows.select(F.struct(*RAW_KEY).alias("key"), F.unix_micros("_ingestion_timestamp").alias("kept_us"), F.col("_ingestion_date").alias("day"))
        keys.repartitionByRange("day", "key").write.mode("overwrite").partitionBy("day").parquet(f"{keys_path}/batch={batch_id}")

    watched = raw.withWatermark("_ingestion_timestamp", f"{int(window.total_seconds())} seconds")
    q = (watched.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    run_to_end(q)


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """A table that a stream stores batch by batch."""
    return spark.read.parquet(path).drop("batch")


# ------------------------------------------------------------------ silver -> fact


def upsert_partitioned(batch: DataFrame, path: str, keys: list[str], partition: str, batch_id: int) -> None:
    """Replace the rows of ``keys`` present in ``batch`` in the table at
    ``path``, rewriting only the partitions the batch touches.

    The new partitions are stored beside the table before they replace the old
    ones.  A batch that is replayed because it stopped in between uses them, since
    the old ones may be gone."""
    spark = batch.sparkSession
    ready, ready_for = f"{path.rstrip('/')}_next", f"{path.rstrip('/')}_next_batch"
    known = try_read(spark, ready_for)
    if known is None or known.first()["batch_id"] != batch_id:
        stored, merged = try_read(spark, path), batch
        if stored is not None:
            touched = batch.select(partition).distinct()
            kept = stored.join(touched, stored[partition].eqNullSafe(touched[partition]), "left_semi")
            same = reduce(and_, (kept[k].eqNullSafe(batch[k]) for k in keys))
            merged = batch.unionByName(kept.join(batch.select(*keys), same, "left_anti").select(*batch.columns))
        merged.write.mode("overwrite").parquet(ready)
        spark.createDataFrame([(batch_id,)], "batch_id long").coalesce(1).write.mode("overwrite").parquet(ready_for)
    rows = spark.read.parquet(ready)
    write_clustered(rows, path, [partition], keys, dynamic=True, tasks=partitions_for(spark, rows.count()))


def stream_fact(silver: DataFrame, out_path: str, checkpoint: str, spec: RidershipSpec = RIDERSHIP) -> None:
    """Keep the route-by-day fact current as silver rows stream in.

    A running aggregation emits the groups each batch changes (late trips
    update old days; there is no cut-off) and each batch upserts them by
    (route, date), rewriting only the dates it touches.  The emitted values
    are full totals, so replaying a batch after a restart cannot double
    count."""
    agg = group_stats(silver, [spec.route, spec.date], spec.count)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        upsert_partitioned(batch, out_path, [spec.route, spec.date], spec.date, batch_id)

    q = (agg.writeStream.outputMode("update").foreachBatch(per_batch).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    run_to_end(q)


def stream_quality(raw: DataFrame, silver: DataFrame, out_path: str, checkpoint: str,
                   spec: RidershipSpec = RIDERSHIP) -> None:
    """Running rows in and rows kept per load date, upserted per batch."""
    a = raw.select(F.col("_ingestion_date").alias("_d"), F.lit(1).alias("_in"), F.lit(0).alias("_kept"))
    b = silver.select(F.col(spec.ingestion_date).alias("_d"), F.lit(0).alias("_in"), F.lit(1).alias("_kept"))
    agg = a.unionByName(b).groupBy("_d").agg(
        F.sum("_in").cast(LongType()).alias("rows_in"), F.sum("_kept").cast(LongType()).alias("rows_kept")
    ).withColumnRenamed("_d", "_ingestion_date")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        upsert_partitioned(batch, out_path, ["_ingestion_date"], "_ingestion_date", batch_id)

    q = (agg.writeStream.outputMode("update").foreachBatch(per_batch).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    run_to_end(q)


def late_trip_alerts(raw: DataFrame, max_lag_days: int = 45) -> DataFrame:
    """Streamed raw trips reported more than ``max_lag_days`` after their
    service date (stateless: each row alerts on its own)."""
    d = iso_date("data")
    lag = F.datediff(F.col("_ingestion_date"), d).cast(IntegerType())
    return raw.select(
        "_source_url", "_line_no", "_ingestion_timestamp", "linha", d.alias("service_date"), lag.alias("lag_days")
    ).where(F.col("lag_days") > max_lag_days)


def hourly_windows(silver: DataFrame, lateness: str = "100 days", spec: RidershipSpec = RIDERSHIP) -> DataFrame:
    """Trips and passengers per route in one-hour windows of departure time
    (service date plus departure time, after-midnight hours rolling over).
    Files hold a month each and operators deliver at different times, so
    ``lateness`` spans three months; only trips further behind the newest
    departure seen are dropped by the watermark."""
    secs = departure_seconds(spec.time)
    event = F.timestamp_seconds(F.unix_date(F.col(spec.date)).cast(LongType()) * 86400 + secs)
    rows = silver.withColumn("_event", event).where(F.col("_event").isNotNull()).withWatermark("_event", lateness)
    return rows.groupBy(F.window("_event", "1 hour").alias("window"), spec.route).agg(
        F.count(F.lit(1)).cast(LongType()).alias("trips"), F.sum(spec.count).cast(LongType()).alias("passengers")
    )
