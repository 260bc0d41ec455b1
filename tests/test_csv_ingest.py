"""Fetching deliveries from local file URLs (no server) and scanning them."""

import logging
import os
import tempfile
from datetime import datetime, timezone

import pytest
from ridelake.sources import csv_files, deliveries, feeds
from ridelake.sources.tables import read_table
from tests.conftest import data_dir

NOW = datetime(2025, 7, 8, 2, 0, tzinfo=timezone.utc)


def write(path: str, text: str) -> str:
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return "file://" + path


@pytest.fixture
def published(spark, scratch, monkeypatch):
    """Made-up deliveries: layouts that differ, an empty file, a header alone,
    one without a required column and one that isn't there."""
    monkeypatch.setattr(deliveries, "CHUNK_BYTES", 7)
    folder = tempfile.mkdtemp(dir=scratch)
    texts = {
        "a": "linha,data,qtde_passageiros\nK1,2024-01-01,10\n\nK1,2024-01-01,10",
        "b": "QTDE_PASSAGEIROS;Linha;data;hora\n\"7\";K2;2024-01-02;08:00\n",
        "c": "\ufefflinha,data,qtde_passageiros\nK3 é,2024-01-03,\"1,5\"\n",
        "empty": "", "header": "linha,data,qtde_passageiros\n", "short": "linha,data\nK4,2024-01-04\n",
    }
    rows = [(n, write(f"{folder}/{n}.csv", t), ";" if n == "b" else ",") for n, t in texts.items()]
    rows.append(("gone", f"file://{folder}/gone.csv", ","))
    return folder, spark.createDataFrame(rows, "url string, location string, separator string")


WANT = [("a", 2, "K1", "10", None), ("a", 4, "K1", "10", None), ("b", 2, "K2", "7", "08:00"), ("c", 2, "K3 é", "1,5", None)]


def values(rows):
    return sorted((r._source_url, r._line_no, r.linha, r.qtde_passageiros, r.hora) for r in rows.collect())


def test_urls_are_ingested_by_column_name(spark, published, caplog):
    folder, sources = published
    raw = read_table(spark, data_dir("sf0.001"), "ridership_raw").limit(0)
    with caplog.at_level(logging.WARNING):
        rows = deliveries.ingest_urls(spark, sources, raw, f"{folder}/raw", NOW)
    assert values(rows) == WANT and rows.columns == raw.columns
    assert {str(r._ingestion_date) for r in rows.collect()} == {"2025-07-08"}
    for said in ("not fetched: gone", "no data row in empty", "no data row in header", "missing columns QTDE_PASSAGEIROS in short"):
        assert said in caplog.text
    assert [r.url for r in spark.read.parquet(f"{folder}/raw/_fetch_errors").collect()] == ["gone"]


def test_later_runs_fetch_only_what_is_missing(spark, published):
    folder, sources = published
    raw = read_table(spark, data_dir("sf0.001"), "ridership_raw").limit(0)
    deliveries.ingest_urls(spark, sources, raw, f"{folder}/raw", NOW)
    # What is stored changes at its source, and the missing file appears.
    write(f"{folder}/a.csv", "linha,data,qtde_passageiros\nK9,2024-01-01,99\n")
    write(f"{folder}/gone.csv", "linha,data,qtde_passageiros\nK5,2024-01-05,5\n")
    for _ in range(2):
        rows = deliveries.ingest_urls(spark, sources, raw, f"{folder}/raw", NOW)
        assert values(rows) == [*WANT, ("gone", 2, "K5", "5", None)]


def test_union_evolving_fills_missing_columns(spark):
    march = spark.createDataFrame([("B52", "18")], "linha string, lotacao string")
    april = spark.createDataFrame([("diesel", "B60")], "motor string, linha string")
    rows = feeds.union_evolving(march, april).select("linha", "lotacao", "motor").collect()
    assert {tuple(r) for r in rows} == {("B52", "18", None), ("B60", None, "diesel")}


def test_header_without_separator_misses_every_required_column(spark):
    # Made-up manifest and lines: a fetched file whose separator is unknown.
    files = spark.createDataFrame([(1, "u1", None, 200, None)], "file_id long, url string, separator string, http_status int, error string")
    lines = spark.createDataFrame([(1, 1, "LINHA,DATA,QTDE_PASSAGEIROS"), (1, 2, "A,2024-01-01,3")], "file_id long, line_no long, text string")
    audit = feeds.header_audit(files, lines).first()
    assert audit.missing_required == ["LINHA", "DATA", "QTDE_PASSAGEIROS"]
    assert feeds.parse_deliveries(files, lines, NOW).count() == 0


def test_line_numbers_do_not_depend_on_splits(spark, scratch):
    # Made-up lines, some blank; small blocks cut each file many times.
    d = tempfile.mkdtemp(dir=scratch)
    texts = {f"{k}.csv": ["" if i % 7 == 3 else f"line {i} of {k}" for i in range(300 + 50 * k)] for k in range(3)}
    for name, lines in texts.items():
        write(os.path.join(d, name), "".join(t + "\n" for t in lines))
    want = {(name, i + 1, t) for name, lines in texts.items() for i, t in enumerate(lines)}
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in ("700b", "128m"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            rows = [tuple(r) for r in csv_files.numbered_lines(spark, d).collect()]
            assert len(rows) == len(want) and set(rows) == want
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
