"""Delivered files as a Spark data source, read from their URLs.

``spark.read.format("deliveries")`` and ``spark.readStream`` give the lines of
files that a manifest announces, one partition per file, so that executors
download them side by side and the driver never holds a file's body.  A
manifest is a folder with one subfolder of JSON lines (``url``, ``location``)
per announcement.  Later announcements sort last by name; a stream's offset is
the name of the last one it took.
"""

from __future__ import annotations

import json
import logging
import urllib.request
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from ridelake.sinks.lineage import cut_lineage
from ridelake.sinks.loads import LoadLog
from ridelake.sources import feeds
from ridelake.spec import RIDERSHIP

log = logging.getLogger(__name__)

#: Bytes of a file that a task reads at a time.
CHUNK_BYTES = 1 << 20


@dataclass(frozen=True)
class Delivery(InputPartition):
    """A file: ``url`` names it, ``location`` is the URL that it is read from."""

    url: str
    location: str


def announce(deliveries: DataFrame, manifest: str, name: str) -> None:
    """Adds files (``url``, ``location``) to a manifest as announcement ``name``."""
    deliveries.select("url", "location").write.mode("overwrite").json(f"{manifest.rstrip('/')}/{name}")


class _Deliveries:
    """What the batch and the stream reader share: the manifest and the download."""

    def __init__(self, options: dict[str, str]):
        self.manifest = options["manifest"]
        self.timeout = float(options.get("timeout", "120"))

    def announcements(self) -> list[str]:
        """Names in order, up to the first that is still being written."""
        from pyarrow.fs import FileSelector, FileSystem, FileType

        fs, root = FileSystem.from_uri(self.manifest)
        names = []
        for x in sorted(fs.get_file_info(FileSelector(root, allow_not_found=True)), key=lambda x: x.base_name):
            if x.type == FileType.Directory:
                if fs.get_file_info(f"{x.path}/_SUCCESS").type == FileType.NotFound:
                    break
                names.append(x.base_name)
        return names

    def listed(self, names: Sequence[str]) -> list[Delivery]:
        from pyarrow.fs import FileSelector, FileSystem

        fs, root = FileSystem.from_uri(self.manifest)
        out = []
        for name in names:
            for x in sorted(fs.get_file_info(FileSelector(f"{root.rstrip('/')}/{name}")), key=lambda x: x.base_name):
                if x.base_name.endswith(".json"):
                    with fs.open_input_stream(x.path) as f:
                        out += [Delivery(**json.loads(line)) for line in f.read().splitlines()]
        return out

    def read(self, delivery: Delivery) -> Iterator[pa.RecordBatch]:
        def rows(lines: list[bytes], first: int, error: str | None = None) -> pa.RecordBatch:
            texts = pa.array([x.decode("utf-8", "replace") for x in lines] or [None], pa.string())
            numbers = pa.array(range(first, first + len(lines)) if lines else [None], pa.int64())
            same = [pa.array([x] * len(texts), pa.string()) for x in (delivery.url, error)]
            return pa.record_batch([same[0], numbers, texts, same[1]], ["url", "line_no", "text", "error"])

        at, rest = 1, []
        try:
            with urllib.request.urlopen(delivery.location, timeout=self.timeout) as body:
                while chunk := body.read(CHUNK_BYTES):
                    if b"\n" not in chunk:
                        rest.append(chunk)
                        continue
                    lines = b"".join([*rest, chunk]).split(b"\n")
                    rest = [lines.pop()]
                    yield rows(lines, at)
                    at += len(lines)
            if last := b"".join(rest):
                yield rows([last], at)
            yield rows([], 0)
        except (OSError, ValueError) as e:
            yield rows([], 0, f"{type(e).__name__}: {e}")


class DeliveryReader(_Deliveries, DataSourceReader):
    def partitions(self) -> list[Delivery]:
        return self.listed(self.announcements())


class DeliveryStreamReader(_Deliveries, DataSourceStreamReader):
    def initialOffset(self) -> dict:
        return {"announcement": ""}

    def latestOffset(self) -> dict:
        return {"announcement": max(self.announcements(), default="")}

    def partitions(self, start: dict, end: dict) -> list[Delivery]:
        return self.listed([x for x in self.announcements() if start["announcement"] < x <= end["announcement"]])


class DeliverySource(DataSource):
    """Lines of announced files: ``url``, ``line_no`` (from 1), ``text`` and ``error``.

    A file's last row has no line: without ``error`` the file was read to its
    end, else the lines before it are incomplete.
    Options: ``manifest`` (a folder) and ``timeout`` (seconds, 120)."""

    @classmethod
    def name(cls) -> str:
        return "deliveries"

    def schema(self) -> str:
        return "url string, line_no long, text string, error string"

    def reader(self, schema) -> DeliveryReader:
        return DeliveryReader(self.options)

    def streamReader(self, schema) -> DeliveryStreamReader:
        return DeliveryStreamReader(self.options)


def as_uri(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme that Spark reads it by, for readers outside Spark."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    uri = at.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(at).toString()
    return uri.replace("file:/", "file:///", 1) if "://" not in uri else uri


def read_deliveries(spark: SparkSession, manifest: str) -> DataFrame:
    """Lines of all files that ``manifest`` announces."""
    spark.dataSource.register(DeliverySource)
    return spark.read.format("deliveries").option("manifest", as_uri(spark, manifest)).load()


def stream_deliveries(spark: SparkSession, manifest: str) -> DataFrame:
    """Lines of the files that ``manifest`` announces, as a stream."""
    spark.dataSource.register(DeliverySource)
    return spark.readStream.format("deliveries").option("manifest", as_uri(spark, manifest)).load()


def load_fetched(sources: DataFrame, lines: DataFrame, loads: LoadLog, load_id: str, now: datetime) -> None:
    """Appends the rows of fetched files as load ``load_id``.

    ``sources`` tells each file's ``separator`` by ``url``; ``lines`` is what
    the data source of deliveries gave, stored.  Files that couldn't be fetched
    are listed in the folder ``_fetch_errors`` beside the load log, and named
    in warnings, as are files without a data row or a required column."""
    ends = lines.where("line_no is null")
    errors = ends.where("error is not null").select("url", "error", F.lit(now).alias("fetched_at"))
    errors.coalesce(1).write.mode("overwrite").parquet(f"{loads.root}/_fetch_errors/load={load_id}")
    for row in errors.toLocalIterator():
        log.warning("delivery not fetched: %s (%s)", row.url, row.error)
    whole = ends.where("error is null").select("url")
    files = sources.select("url", "separator").join(whole, "url", "left_semi").select(
        F.col("url").alias("file_id"), "url", "separator", F.lit(200).alias("http_status"), F.lit(None).cast("string").alias("error")
    )
    text = lines.where("line_no is not null").join(whole, "url", "left_semi").select(F.col("url").alias("file_id"), "line_no", "text")
    loads.write_load(feeds.parse_deliveries(files, text, now, RIDERSHIP), load_id, now)


def ingest_urls(spark: SparkSession, sources: DataFrame, raw: DataFrame, table_root: str, now: datetime) -> DataFrame:
    """Fetches deliveries from their URLs, appends them to the raw table kept
    under ``table_root`` and returns all rows appended there.

    ``sources`` has ``url`` (the delivery's name), ``location`` (where it is
    read) and ``separator``.  Deliveries that the raw table or an earlier load
    holds aren't fetched; those that failed or were rejected are tried again.
    The load's id follows from what is fetched, so a run that is repeated after
    a stop replaces its own unfinished load."""
    loads = LoadLog(spark, table_root)
    pending = cut_lineage(feeds.pending_deliveries(sources, loaded_urls=loads.loaded_urls(raw)))
    digest = pending.agg(F.hex(F.bit_xor(F.xxhash64("url", F.lit(now))))).first()[0]
    if digest is not None:
        manifest = f"{table_root}/_manifests/{uuid.uuid4().hex}"
        announce(pending, manifest, "pending")
        lines = cut_lineage(read_deliveries(spark, manifest))  # each file is fetched once
        load_fetched(pending, lines, loads, digest.lower(), now)
    appended = loads.appended_rows(raw)
    return raw.limit(0) if appended is None else appended
