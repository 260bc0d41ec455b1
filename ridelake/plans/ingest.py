"""Raw ingestion of delivered files: fetch outcomes, header audits,
malformed lines and parsing into raw rows with lineage.

Each job takes ``(spark, tables_dir)``; each ``*_SQL`` constant states the
same result in plain SQL over the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelake.plans.common import RUN_TIME, lake_root, raw_rows
from ridelake.sinks.loads import LoadLog
from ridelake.plans.layers import RUN_TIME_SQL
from ridelake.sources import csv_files, feeds
from ridelake.sources.tables import FEED_FILES, FEED_LINES, read_table
from ridelake.spec import RIDERSHIP

FETCH_OUTCOMES_SQL = r"""
WITH pend AS (SELECT * FROM feed_files WHERE url NOT IN (SELECT DISTINCT _source_url FROM ridership_raw)),
tot AS (SELECT file_id, count(*) AS n_lines, CAST(sum(octet_length(encode(text)) + 1) AS BIGINT) AS n_bytes
        FROM feed_lines GROUP BY 1),
j AS (SELECT p.file_id, p.url, p.error, p.http_status, coalesce(t.n_lines, 0) AS n_lines, coalesce(t.n_bytes, 0) AS n_bytes
      FROM pend p LEFT JOIN tot t USING (file_id)),
e AS (SELECT *, CASE WHEN error IS NOT NULL THEN error WHEN http_status IS NULL THEN 'no response'
                     WHEN http_status <> 200 THEN 'HTTP ' || CAST(http_status AS VARCHAR)
                     WHEN n_bytes = 0 THEN 'empty body' END AS err FROM j)
SELECT file_id, url, err IS NULL AS ok, n_lines, n_bytes, err AS error FROM e"""

HEADER_AUDIT_SQL = r"""
WITH h AS (SELECT l.file_id, l.text, f.separator FROM feed_lines l JOIN feed_files f USING (file_id) WHERE l.line_no = 1),
c AS (SELECT file_id, starts_with(text, chr(65279)) AS has_bom,
             string_split(regexp_replace(text, '^' || chr(65279), ''), separator) AS columns FROM h),
d AS (SELECT file_id, count(*) FILTER (WHERE text <> '') AS n FROM feed_lines WHERE line_no > 1 GROUP BY 1)
SELECT c.file_id, has_bom, columns,
       list_filter(['LINHA', 'DATA', 'QTDE_PASSAGEIROS'], lambda r: NOT list_contains(list_transform(columns, lambda x: upper(x)), r))
         AS missing_required,
       list_contains(list_transform(columns, lambda x: upper(x)), 'HORA') AS has_hora, coalesce(d.n, 0) AS n_data_lines
FROM c LEFT JOIN d USING (file_id)"""

MALFORMED_LINES_SQL = r"""
WITH h AS (SELECT l.file_id, f.separator,
                  CAST(len(string_split(regexp_replace(l.text, '^' || chr(65279), ''), f.separator)) AS INTEGER) AS expected
           FROM feed_lines l JOIN feed_files f USING (file_id) WHERE l.line_no = 1),
b AS (SELECT l.file_id, l.line_no, h.expected,
             CASE WHEN l.text = '' THEN 0 ELSE CAST(
               length(regexp_replace(l.text, '"[^"]*(?:""[^"]*)*"', '', 'g'))
               - length(replace(regexp_replace(l.text, '"[^"]*(?:""[^"]*)*"', '', 'g'), h.separator, '')) + 1 AS INTEGER) END AS n_fields
      FROM feed_lines l JOIN h USING (file_id) WHERE l.line_no > 1)
SELECT file_id, line_no, n_fields, expected,
       CASE WHEN n_fields = 0 THEN 'blank' WHEN n_fields < expected THEN 'short' ELSE 'long' END AS problem
FROM b WHERE n_fields = 0 OR n_fields <> expected"""


def _field_sql(i: str) -> str:
    """SQL for the raw text of column ``i`` of a parsed line."""
    pos = f"list_position(list_transform(cols, lambda x: upper(x)), '{i.upper()}')"
    v = f"f[{pos}]"
    unq = f"CASE WHEN starts_with({v}, '\"') THEN replace(substring({v}, 2, length({v}) - 2), '\"\"', '\"') ELSE {v} END"
    return f"CASE WHEN {pos} > 0 AND {pos} <= len(f) THEN nullif({unq}, '') END AS {i}"




def ingest_sql(pending_only: bool = True) -> str:
    """SQL of the raw rows parsed from fetched deliveries, by default only
    those whose URL is not in the raw table yet."""
    pending = "url NOT IN (SELECT DISTINCT _source_url FROM ridership_raw) AND " if pending_only else ""
    return INGEST_SQL_TEMPLATE.replace("{pending}", pending)


INGEST_SQL_TEMPLATE = r"""
WITH pend AS (SELECT * FROM feed_files WHERE {pending}http_status = 200 AND error IS NULL),
hdr AS (SELECT l.file_id, p.url, p.separator,
               string_split(regexp_replace(l.text, '^' || chr(65279), ''), p.separator) AS cols
        FROM feed_lines l JOIN pend p USING (file_id) WHERE l.line_no = 1),
nrows AS (SELECT file_id, count(*) AS n FROM feed_lines
          WHERE line_no > 1 AND NOT regexp_full_match(text, '\s*') GROUP BY 1),
good AS (SELECT h.* FROM hdr h JOIN nrows USING (file_id)
         WHERE list_contains(list_transform(cols, lambda x: upper(x)), 'LINHA')
           AND list_contains(list_transform(cols, lambda x: upper(x)), 'DATA')
           AND list_contains(list_transform(cols, lambda x: upper(x)), 'QTDE_PASSAGEIROS')),
body AS (SELECT g.url, g.cols, l.line_no,
                CASE g.separator
                  WHEN ',' THEN regexp_extract_all(l.text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
                  WHEN ';' THEN regexp_extract_all(l.text || ';', '("(?:[^"]|"")*"|[^";]*);', 1) END AS f
         FROM feed_lines l JOIN good g USING (file_id)
         WHERE l.line_no > 1 AND NOT regexp_full_match(l.text, '\s*'))
SELECT """ + ",\n       ".join(_field_sql(c) for c in RIDERSHIP.raw_text_columns) + r""",
       """ + RUN_TIME_SQL + r""" AS _ingestion_timestamp, url AS _source_url, DATE '2025-07-08' AS _ingestion_date,
       line_no AS _line_no
FROM body"""

INGEST_PENDING_SQL = ingest_sql(True)


def fetch_pending_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetch outcome (ok, lines, bytes, error) of every delivery not yet ingested."""
    return feeds.fetch_outcomes(
        read_table(spark, tables_dir, FEED_FILES), read_table(spark, tables_dir, FEED_LINES), raw_rows(spark, tables_dir)
    )


def delivery_header_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header layout, byte-order mark and required columns per fetched file."""
    return feeds.header_audit(read_table(spark, tables_dir, FEED_FILES), read_table(spark, tables_dir, FEED_LINES))


def malformed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blank data lines and lines whose field count differs from the header's."""
    return feeds.malformed_lines(read_table(spark, tables_dir, FEED_FILES), read_table(spark, tables_dir, FEED_LINES))


def ingest_pending_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parses every fetched delivery not yet ingested and appends its rows, with
    lineage, to the raw table as one load; returns the appended rows."""
    raw = raw_rows(spark, tables_dir)
    rows = feeds.ingest_pending(
        read_table(spark, tables_dir, FEED_FILES), read_table(spark, tables_dir, FEED_LINES), raw, RUN_TIME, RIDERSHIP
    )
    loads = LoadLog(spark, f"{lake_root(spark, tables_dir)}/bronze/pending")
    loads.append(rows, ["pending"], RUN_TIME)
    appended = loads.appended_rows(raw)
    return raw.limit(0) if appended is None else appended


def ingest_landed_files(spark: SparkSession, folder: str, files: DataFrame, raw: DataFrame, table_root: str) -> DataFrame:
    """Appends the rows of the CSV files in ``folder`` (listed in ``files``) to the
    raw table kept under ``table_root`` as one load; returns the appended rows."""
    loads = LoadLog(spark, table_root)
    loads.append(csv_files.ingest_folder(spark, folder, files, RUN_TIME, RIDERSHIP), ["landed"], RUN_TIME)
    appended = loads.appended_rows(raw)
    return raw.limit(0) if appended is None else appended
