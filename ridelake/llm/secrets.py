"""Secrets in texts: fixed patterns, and strings that look random.

Patterns catch assignments to names like ``password``, access key ids and
long hexadecimal strings.  Other strings are judged by two character Markov
models, one of random strings and one of ordinary identifiers: a string whose
characters follow each other as in random ones is taken for a secret.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.texts import blocks, kind_of

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: What the Markov models learn from and judge.
IDENTIFIER = re.compile(r"[A-Za-z0-9+/_=-]{6,}")
#: Plain words and numbers, also several with marks between them.
ORDINARY = re.compile(r"[+/_=-]*(?:(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]+)(?:[+/_=-]+|$))+")
#: Odds of about 160,000 to 1, as a log-likelihood ratio.
LEAST_RATIO = 12.0
#: At most this share of held-out ordinary words may be taken for random.
MISTAKEN = 1e-5
KINDS = ("assign", "access", "hex", "random")
SPANS = "array<struct<kind:string,start:bigint,end:bigint>>"


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """Spans of the fixed patterns as (start, kind's number, end)."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    return found + [(m.start(), 2, m.end()) for m in HEX.finditer(text)]


def _outside(text: str, spans: list[tuple[int, int, int]], pattern: re.Pattern) -> Iterator[re.Match]:
    """Matches that touch none of the spans."""
    spans = sorted(spans)
    k, reach = 0, 0
    for m in pattern.finditer(text):
        while k < len(spans) and spans[k][0] < m.end():
            reach = max(reach, spans[k][2])
            k += 1
        if reach <= m.start():
            yield m


def transitions(words: Iterable[str]) -> np.ndarray:
    """How often each ASCII character follows each other one; 0 is a word's edge."""
    codes = np.frombuffer(("\0" + "\0".join(words) + "\0").encode("ascii"), np.uint8).astype(np.int64)
    return np.bincount(codes[:-1] * 128 + codes[1:], minlength=128 * 128)


def random_strings(count: int = 4_000, seed: int = 7) -> list[str]:
    """Labelled samples of random strings: hexadecimal, base 64 and alphanumeric."""
    draw = random.Random(seed)
    letters = string.ascii_letters + string.digits
    alphabets = ("0123456789abcdef", letters, letters + "+/", letters + "_-", string.ascii_uppercase + string.digits)
    return ["".join(draw.choices(alphabets[k % len(alphabets)], k=draw.randint(20, 64))) for k in range(count)]


class Model(NamedTuple):
    """``ratios`` holds the log-likelihood ratio (random against ordinary) of each
    character pair; a string whose ratios reach ``threshold`` in all is random."""

    ratios: np.ndarray
    threshold: float


def train(docs: DataFrame) -> Model:
    """Fits the character models and sets the threshold.

    Ordinary strings are the identifiers and words of all texts outside the
    spans of the fixed patterns; what the patterns find there joins the
    generated random strings.  Pairs never seen count once.  An empty table
    leaves the generated strings as only evidence.
    A quarter of the texts is held out; the threshold lies above their ordinary
    words, but for a share of ``MISTAKEN``, and is at least ``LEAST_RATIO``.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plain, secret = np.zeros((2, 128 * 128), np.int64)
        for batch in blocks(batches, 0):
            for text in batch.column(0).to_pylist():
                spans = pattern_spans(text)
                plain += transitions(m[0] for m in _outside(text, spans, IDENTIFIER))
                secret += transitions(text[a:b] for a, kind, b in spans if kind)
        for name, table in (("plain", plain), ("secret", secret)):
            at = np.flatnonzero(table)
            yield pa.record_batch([pa.array([name] * len(at), pa.string()), at, table[at]], ["label", "pair", "n"])

    texts = docs.where(F.col("text").isNotNull()).select("text")
    held_out = F.crc32(F.col("text").cast("binary")) % 4 == 0
    counted = texts.where(~held_out).mapInArrow(count, "label string, pair long, n long").groupBy("label", "pair").agg(F.sum("n").alias("n"))
    tables = {"plain": np.ones((128, 128)), "secret": transitions(random_strings()).reshape(128, 128) + 1.0}
    for row in counted.collect():  # at most two rows for each pair of ASCII characters
        tables[row.label][divmod(row.pair, 128)] += row.n
    logs = {k: np.log(t / t.sum(axis=1, keepdims=True)) for k, t in tables.items()}
    ratios = logs["secret"] - logs["plain"]

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, 0):
            words = [m[0] for text in batch.column(0).to_pylist() for m in _outside(text, pattern_spans(text), IDENTIFIER)]
            found = np.ceil(word_ratios([w for w in words if ORDINARY.fullmatch(w)], ratios))
            values, n = np.unique(np.maximum(found, LEAST_RATIO - 1), return_counts=True)
            yield pa.record_batch([values, n], ["ratio", "n"])

    judged = texts.where(held_out).mapInArrow(judge, "ratio double, n long").groupBy("ratio").agg(F.sum("n").alias("n"))
    rows = sorted(judged.collect(), reverse=True)  # whole numbers, and one for all that are too low
    spare = MISTAKEN * sum(row.n for row in rows)
    for row in rows:
        if row.ratio < LEAST_RATIO:
            break
        spare -= row.n
        if spare < 0:
            return Model(ratios, row.ratio + 1)
    return Model(ratios, LEAST_RATIO)


def word_ratios(words: list[str], ratios: np.ndarray) -> np.ndarray:
    """Log-likelihood ratio of each word."""
    if not words:
        return np.empty(0)
    codes = np.frombuffer(("\0" + "\0".join(words) + "\0").encode("ascii"), np.uint8)
    return np.add.reduceat(ratios[codes[:-1], codes[1:]], np.flatnonzero(codes[:-1] == 0))


def all_spans(text: str | None, model: Model) -> list[tuple[int, int, int]]:
    """Every secret of a text as (start, kind's number, end), in that order."""
    if not text:
        return []
    spans = pattern_spans(text)
    words = [*_outside(text, spans, IDENTIFIER)]
    random_ones = np.flatnonzero(word_ratios([m[0] for m in words], model.ratios) >= model.threshold)
    return sorted(spans + [(words[k].start(), 3, words[k].end()) for k in random_ones])


def find_secrets(spark: SparkSession, docs: DataFrame, model: Model, id_col: str = "doc_id") -> DataFrame:
    """Secrets of each whole text: ``id_col`` and ``spans`` (kind, start, end).

    Positions count code points, the end is exclusive.  Spans are ordered by
    start, then by kind as in ``KINDS``; fixed patterns may overlap each other,
    a ``random`` span overlaps nothing.  A null or empty text has no spans.  One
    row comes out per row in; other columns are not read.
    """
    shared = spark.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in blocks(batches):
            found = (all_spans(t, shared.value) for t in batch.column(1).to_pylist())
            rows = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in spans] for spans in found]
            yield pa.record_batch([batch.column(0), pa.array(rows, kind)], [id_col, "spans"])

    return docs.select(id_col, "text").mapInArrow(run, f"`{id_col}` {kind_of(docs, id_col)}, spans {SPANS}")


def redact(spark: SparkSession, docs: DataFrame, model: Model) -> DataFrame:
    """The same rows and columns with each secret in ``text`` replaced by
    ``<secret>``; overlapping secrets become one mark."""
    shared = spark.sparkContext.broadcast(model)
    at = docs.columns.index("text")

    def clean(text: str | None) -> str | None:
        out, done = [], 0
        for a, _, b in all_spans(text, shared.value):
            if a >= done:
                out += [text[done:a], "<secret>"]
            done = max(done, b)
        return "".join([*out, text[done:]]) if out else text

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, at):
            columns = batch.columns
            columns[at] = pa.array(map(clean, columns[at].to_pylist()), pa.string())
            yield pa.record_batch(columns, batch.schema.names)

    return docs.mapInArrow(run, docs.schema)


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts of the fixed patterns, a digest of
    their positions, and all spans as text."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = find_secrets(spark, docs, train(docs))

    def of(*kinds: str):
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    def written(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        *(F.size(of(k)).cast("long").alias(f"n_{k}") for k in KINDS),
        F.sha2(written(of(*KINDS[:3])), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )
