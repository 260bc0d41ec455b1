"""Stored tables: clustered layout, pruning, partition-only rewrites and
atomic, exactly-once ingestion."""

import os
import tempfile
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
from ridelake.sources import feeds


def local(path: str) -> str:
    return unquote(urlparse(path).path) if path.startswith("file:") else path


def partition_files(path: str) -> dict[str, list[str]]:
    out = {}
    for d in sorted(os.listdir(path)):
        if d.startswith("DATA="):
            out[d] = sorted(f for f in os.listdir(os.path.join(path, d)) if f.endswith(".parquet"))
    return out


def file_stamps(path: str) -> dict[str, list[tuple[str, float]]]:
    return {
        d: [(f, os.stat(os.path.join(path, d, f)).st_mtime_ns) for f in fs] for d, fs in partition_files(path).items()
    }


def test_a_date_that_loses_all_rows_ends_up_empty(spark, scratch):
    import glob
    import tempfile
    from datetime import date

    from ridelake.sinks.tables import replace_partitions

    path = tempfile.mkdtemp(dir=scratch) + "/t"
    days = [date(2025, 5, d) for d in (1, 2, 3)]
    spark.createDataFrame([("A", d) for d in [*days, None]], "LINHA string, DATA date").write.partitionBy("DATA").parquet(path)
    untouched = glob.glob(f"{path}/DATA=2025-05-01/*.parquet")
    listed = spark.createDataFrame([(days[1],), (days[2],), (None,)], "DATA date")
    replace_partitions(spark.createDataFrame([("B", days[1])], "LINHA string, DATA date"), path, "DATA", listed, ["LINHA"])
    assert sorted(map(tuple, spark.read.parquet(path).collect())) == [("A", days[0]), ("B", days[1])]
    assert glob.glob(f"{path}/DATA=2025-05-01/*.parquet") == untouched
