"""Delivered files: fetch outcomes, header audits and parsing of file lines
into raw trip rows.

Deliveries arrive as a manifest (``feed_files``: one row per delivery
attempt) and the text of fetched files (``feed_lines``: one row per
physical line).  Lines are parsed with Spark's CSV parser (``from_csv``),
one expression per field separator, so quoted separators and doubled quotes
are handled by the JVM inside the scan stage; no line is sent to Python.
"""

from __future__ import annotations

import logging
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from ridelake.functions.parsing import utc_date
from ridelake.operators.cleaning import audit_time
from ridelake.spec import RIDERSHIP, RidershipSpec

log = logging.getLogger(__name__)

BOM = "﻿"
# Largest manifest (files) whose per-file tables are broadcast to the line scans.
MAX_BROADCAST_FILES = 200_000
# Header names a delivery must carry (any letter case).
REQUIRED_HEADER = ("LINHA", "DATA", "QTDE_PASSAGEIROS")


def add_lineage(df: DataFrame, source: Column, now: datetime | None = None, spec: RidershipSpec = RIDERSHIP) -> DataFrame:
    """Append the ingestion timestamp, the source and the ingestion date (UTC)."""
    ts = audit_time(now)
    return df.withColumns({spec.raw(spec.ingested_at): ts, spec.raw(spec.source_url): source, spec.raw(spec.ingestion_date): utc_date(ts)})


def union_evolving(*dfs: DataFrame) -> DataFrame:
    """Union by column name, keeping repeats; a column missing from one side
    is NULL there."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def pending_deliveries(files: DataFrame, raw: DataFrame | None = None, spec: RidershipSpec = RIDERSHIP,
                       loaded_urls: DataFrame | None = None) -> DataFrame:
    """Manifest rows whose URL never appears in the raw table (or, when
    given, among ``loaded_urls``, a one-column ``url`` list)."""
    if loaded_urls is None:
        loaded_urls = raw.select(F.col(spec.raw(spec.source_url)).alias("url")).distinct()
    loaded = loaded_urls.select(F.col("url").alias("_loaded"))
    return files.join(loaded, F.col("url") == F.col("_loaded"), "left_anti")


def line_totals(lines: DataFrame) -> DataFrame:
    """Lines and bytes (UTF-8 text plus one line break each) per file."""
    return lines.groupBy("file_id").agg(
        F.count(F.lit(1)).cast(LongType()).alias("n_lines"),
        F.sum(F.octet_length("text") + 1).cast(LongType()).alias("n_bytes"),
    )


def fetch_outcomes(files: DataFrame, lines: DataFrame, raw: DataFrame | None, spec: RidershipSpec = RIDERSHIP,
                   loaded_urls: DataFrame | None = None) -> DataFrame:
    """Outcome of fetching every pending delivery.

    The error is the manifest's fetch error when there is one, else
    ``'no response'`` without an HTTP status, ``'HTTP <status>'`` for a
    status other than 200, ``'empty body'`` for a file with no bytes; a
    header-only file is fine here.  ``ok`` is true exactly when there is no
    error; the ingestion skips every delivery that is not ok.
    """
    pend = pending_deliveries(files, raw, spec, loaded_urls)
    j = pend.join(line_totals(lines), "file_id", "left").select(
        "file_id",
        "url",
        "error",
        "http_status",
        F.coalesce("n_lines", F.lit(0)).cast(LongType()).alias("n_lines"),
        F.coalesce("n_bytes", F.lit(0)).cast(LongType()).alias("n_bytes"),
    )
    err = (
        F.when(F.col("error").isNotNull(), F.col("error"))
        .when(F.col("http_status").isNull(), F.lit("no response"))
        .when(F.col("http_status") != 200, F.concat(F.lit("HTTP "), F.col("http_status").cast("string")))
        .when(F.col("n_bytes") == 0, F.lit("empty body"))
    )
    return j.select("file_id", "url", err.isNull().alias("ok"), "n_lines", "n_bytes", err.alias("error"))


def _split_literal(text: Column, sep: Column) -> Column:
    """Split ``text`` on the literal separator held in ``sep``."""
    return F.split(text, F.concat(F.lit("\\Q"), sep, F.lit("\\E")), -1)


def per_file(df: DataFrame, n_files: int) -> DataFrame:
    """Mark a table with one row per delivered file for broadcast when the
    manifest is small enough; the lines then never move to meet it."""
    return F.broadcast(df) if n_files <= MAX_BROADCAST_FILES else df


def header_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Line 1 of every file with its byte-order mark removed and its names
    split by the file's separator."""
    h = lines.where(F.col("line_no") == 1).select("file_id", F.col("text").alias("_h"))
    h = h.join(files.select("file_id", "url", "separator", "http_status", "error"), "file_id")
    clean = F.regexp_replace(F.col("_h"), "^" + BOM, "")
    return h.select(
        "file_id",
        "url",
        "separator",
        "http_status",
        "error",
        F.col("_h").startswith(BOM).alias("has_bom"),
        _split_literal(clean, F.col("separator")).alias("columns"),
    )


def missing_required(columns: Column) -> Column:
    """Required header names absent from ``columns`` (any case), in the order
    LINHA, DATA, QTDE_PASSAGEIROS; all of them when there is no header."""
    required = F.array(*[F.lit(n) for n in REQUIRED_HEADER])
    found = F.filter(required, lambda n: ~F.exists(F.coalesce(columns, F.array().cast("array<string>")),
                                                   lambda c: F.upper(c) == n))
    return found


def _index_of(columns: Column, name: str) -> Column:
    """1-based position of ``name`` among header names (any case), 0 if absent."""
    return F.array_position(F.transform(columns, lambda c: F.upper(c)), name.upper()).cast(IntegerType())


def is_blank(text: Column) -> Column:
    """True for lines that are empty or only white space."""
    return text.rlike(r"^\s*$")


def header_audit(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per file with a header: byte-order mark, column names as written,
    required columns missing (in the order LINHA, DATA, QTDE_PASSAGEIROS),
    whether a time column exists and how many non-empty data lines follow."""
    h = header_lines(files, lines)
    h = per_file(h, files.count())
    missing = missing_required(F.col("columns"))
    data = lines.where(F.col("line_no") > 1).groupBy("file_id").agg(
        F.count(F.when(F.col("text") != "", 1)).cast(LongType()).alias("n_data_lines")
    )
    out = h.join(data, "file_id", "left").select(
        "file_id",
        "has_bom",
        "columns",
        missing.alias("missing_required"),
        (_index_of(F.col("columns"), "HORA") > 0).alias("has_hora"),
        F.coalesce("n_data_lines", F.lit(0)).cast(LongType()).alias("n_data_lines"),
    )
    return out


def field_count(text: Column, sep: Column) -> Column:
    """Fields of a CSV line: separators outside double-quoted fields plus one."""
    # Unrolled form of a quoted field: no backtracking stack on long lines.
    unquoted = F.regexp_replace(text, r'"[^"]*(?:""[^"]*)*"', "")
    return (F.length(unquoted) - F.length(F.replace(unquoted, sep, F.lit(""))) + 1).cast(IntegerType())


def malformed_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Data lines that are empty or whose field count differs from the header's."""
    h = header_lines(files, lines).select("file_id", "separator", F.size("columns").cast(IntegerType()).alias("expected"))
    body = lines.where(F.col("line_no") > 1).join(per_file(h, files.count()), "file_id")
    n = F.when(F.col("text") == "", F.lit(0)).otherwise(field_count(F.col("text"), F.col("separator")))
    out = body.select("file_id", "line_no", n.alias("n_fields"), "expected")
    problem = (
        F.when(F.col("n_fields") == 0, "blank")
        .when(F.col("n_fields") < F.col("expected"), "short")
        .when(F.col("n_fields") > F.col("expected"), "long")
    )
    return out.withColumn("problem", problem).where(F.col("problem").isNotNull())


def _parse_plan(headers: DataFrame) -> tuple[list[str], int, int]:
    """Distinct separators, the widest header and the number of files.

    All are tiny (one value per separator, two numbers); they fix the shape
    of the parsing expression and whether the per-file table is broadcast."""
    row = headers.agg(
        F.collect_set("separator").alias("seps"), F.max(F.size("columns")).alias("width"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    seps = sorted(s for s in (row["seps"] or []) if s)
    return seps, int(row["width"] or 0), int(row["n"])


def parse_fields(text: Column, sep: Column, seps: list[str], width: int) -> Column:
    """Fields of a CSV line as an array of ``width`` strings.

    Quoted fields may hold separators and doubled quotes; empty fields are
    NULL; values keep their spaces; missing trailing fields are NULL and
    extra fields are dropped."""
    schema = ", ".join(f"_c{i} string" for i in range(width))
    expr = None
    for s in seps:
        parsed = F.from_csv(text, schema, {"sep": s, "quote": '"', "escape": '"', "mode": "PERMISSIVE"})
        arr = F.array(*[parsed[f"_c{i}"] for i in range(width)])
        expr = F.when(sep == s, arr) if expr is None else expr.when(sep == s, arr)
    return expr


def delivery_rejections(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Fetched files that cannot be ingested, with the reason: no data row
    (zero bytes or a header only) or required columns missing."""
    data = lines.where((F.col("line_no") > 1) & ~is_blank(F.col("text"))).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("_rows")
    )
    missing = missing_required(F.col("columns"))
    h = headers.join(data, "file_id", "left")
    reason = F.when(F.coalesce("_rows", F.lit(0)) == 0, F.concat(F.lit("no data row in "), F.col("url"))).when(
        F.size(missing) > 0, F.concat(F.lit("missing columns "), F.array_join(missing, ","), F.lit(" in "), F.col("url"))
    )
    return h.select("file_id", "url", reason.alias("reason")).where(F.col("reason").isNotNull())


def fetched_files(files: DataFrame) -> DataFrame:
    """Manifest rows of deliveries fetched without error (HTTP 200)."""
    return files.where((F.col("http_status") == 200) & F.col("error").isNull())


def parse_deliveries(
    files: DataFrame,
    lines: DataFrame,
    now: datetime | None,
    spec: RidershipSpec = RIDERSHIP,
    report_rejections: bool = True,
) -> DataFrame:
    """Raw all-text trip rows with lineage from the lines of ``files``.

    Header names (any case, byte-order mark removed) place each field, so
    files with different layouts align by name, never by position; absent
    columns are NULL.  Every later non-blank line gives a row, repeats
    included.  Files without a data row or without the required columns
    are rejected and, with ``report_rejections``, logged by URL.
    """
    ok_files = fetched_files(files)
    headers = header_lines(ok_files, lines)
    no_lines = ok_files.join(lines.select("file_id"), "file_id", "left_anti")
    no_lines = no_lines.select("file_id", "url", F.concat(F.lit("no data row in "), F.col("url")).alias("reason"))
    rejected = delivery_rejections(headers, lines).unionByName(no_lines)
    if report_rejections:
        for r in rejected.collect():
            log.warning("delivery rejected: %s", r["reason"])
    good = headers.join(rejected.select("file_id"), "file_id", "left_anti")
    seps, width, n_files = _parse_plan(good)
    cols = list(spec.raw_text_columns)
    idx = good.select(
        "file_id", "url", "separator", *[_index_of(F.col("columns"), c).alias(f"_i_{c}") for c in cols]
    )
    body = lines.where((F.col("line_no") > 1) & ~is_blank(F.col("text"))).join(per_file(idx, n_files), "file_id")
    if width == 0:
        fields = F.array().cast("array<string>")
    else:
        fields = parse_fields(F.col("text"), F.col("separator"), seps, width)
    parsed = body.withColumn("_f", fields)
    values = [F.when(F.col(f"_i_{c}") > 0, F.try_element_at("_f", F.col(f"_i_{c}"))).alias(c) for c in cols]
    line = spec.raw(spec.line_no)
    rows = add_lineage(parsed.select(*values, F.col("url").alias("_url"), F.col("line_no").cast(LongType()).alias("_n")), F.col("_url"), now, spec)
    return rows.withColumn(line, F.col("_n")).drop("_url", "_n")


def ingest_pending(
    files: DataFrame, lines: DataFrame, raw: DataFrame, now: datetime | None, spec: RidershipSpec = RIDERSHIP
) -> DataFrame:
    """Rows of every fetched delivery that is not in the raw table yet."""
    return parse_deliveries(pending_deliveries(files, raw, spec), lines, now, spec)
