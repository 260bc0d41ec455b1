"""Language identification by prediction by partial matching.

Each language gets a tree of byte contexts up to ``ORDER`` bytes long.  A byte
seen after the current context costs its frequency there; an unseen one costs
the context's escape probability and is looked up in the next shorter context,
down to a flat distribution over bytes.  The counts are frozen after training,
so a text's code length is an exact sum over its bytes, and the language with
the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.llm.context_tables import ContextTables, Level, count_grams, marginals
from ridelake.llm.texts import blocks, kind_of

ORDER = 4
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    languages: list[str]
    tables: ContextTables


def _sample(labelled: DataFrame, per_language: int, max_chars: int) -> DataFrame:
    """At most ``per_language`` different labelled texts of each language, the ones
    with the smallest hashes, so the same rows give the same sample and copies
    don't fill it."""
    rows = labelled.where(F.col("lang").isNotNull() & F.length("text").between(1, max_chars)).select(
        "lang", "text", F.xxhash64("text").alias("_h")
    )
    sizes = rows.groupBy("lang").agg(F.approx_count_distinct("_h").alias("count"))
    # Thins out large languages first; the window then cuts exactly.
    share = F.least(F.lit(1.0), F.lit(2.0 * per_language) / F.col("count"))
    thin = rows.join(F.broadcast(sizes), "lang").where(F.pmod("_h", F.lit(1_000_000)) < share * 1_000_000)
    thin = thin.dropDuplicates(["lang", "_h"])
    first = Window.partitionBy("lang").orderBy("_h")
    return thin.withColumn("_n", F.row_number().over(first)).where(F.col("_n") <= per_language).select("lang", "text")


def _counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        by: dict[str, list[bytes]] = {}
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            by.setdefault(lang, []).append(text.lower().encode())
        for lang, texts in by.items():
            grams, counts = count_grams(texts, ORDER)
            yield pa.record_batch(
                [pa.array([lang] * len(grams), pa.string()), grams.view(np.int64), counts], ["lang", "gram", "n"]
            )


def train(labelled: DataFrame, per_language: int = 600, max_chars: int = 20_000) -> LanguageModel:
    """Fits the context trees to labelled rows (``text``, ``lang``).

    The fit uses whole texts of a bounded sample: ``per_language`` texts of
    each language, none longer than ``max_chars``, so what reaches the Spark
    driver is bounded by their product.  Rows with a null or empty text or a
    null language teach nothing.  Without any usable row the model knows no
    language and every text is undetermined.
    """
    counts = (
        _sample(labelled, per_language, max_chars)
        .mapInArrow(_counted, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    languages = sorted(counts["lang"].unique())
    grams, at = np.unique(counts["gram"].to_numpy(np.int64).view(np.uint64), return_inverse=True)
    table = np.zeros((len(grams), len(languages)))
    table[at, np.searchsorted(np.array(languages, object), counts["lang"].to_numpy(object))] = counts["n"]
    return LanguageModel(languages, escape_tables(grams, table, ORDER))


def escape_tables(grams: np.ndarray, counts: np.ndarray, order: int) -> ContextTables:
    """Context trees with escape probabilities: after a context seen C times
    with T different bytes, a byte seen c times has probability c / (C + T)
    and the escape T / (C + T)."""
    levels: list[Level] = []
    below_keys, below = np.empty(0, np.uint64), np.empty((0, counts.shape[1]))
    for depth in range(order + 1 if len(grams) else 0):
        keys, c = marginals(grams, counts, depth)
        contexts, at = np.unique(keys >> np.uint64(8), return_inverse=True)
        total, kinds = np.zeros((2, len(contexts), c.shape[1]))
        np.add.at(total, at, c)
        np.add.at(kinds, at, c > 0)
        escapes = np.log(np.where(total > 0, kinds / np.maximum(total + kinds, 1), 1))
        if depth:
            shorter = below[np.searchsorted(below_keys, keys & np.uint64((1 << 8 * depth) - 1))]
        else:
            shorter = np.full(c.shape, -np.log(256))
        values = np.where(c > 0, np.log(np.maximum(c, 1) / np.maximum(total + kinds, 1)[at]), escapes[at] + shorter)
        levels.insert(0, Level(depth, keys, values, contexts, escapes))
        below_keys, below = keys, values
    return ContextTables(order, counts.shape[1], levels)


def has_letter(text: str | None) -> bool:
    return bool(text) and any(map(str.isalpha, text))


def classify(model: LanguageModel, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Language, posterior probability and bits per byte of each text."""
    good = np.array([bool(model.languages) and has_letter(t) for t in texts], bool)
    if not good.any():
        return [UNDETERMINED] * len(texts), np.zeros(len(texts)), np.full(len(texts), np.nan)
    coded = [t.lower().encode() if ok else b"" for t, ok in zip(texts, good)]
    logs = model.tables.text_log_probs(coded)
    best = logs.argmax(axis=1)
    top = logs[np.arange(len(logs)), best]
    score = np.where(good, 1 / np.exp(logs - top[:, None]).sum(axis=1), 0)
    bits = np.where(good, -top / np.log(2) / np.maximum([len(b) for b in coded], 1), np.nan)
    return [model.languages[k] if ok else UNDETERMINED for k, ok in zip(best, good)], score, bits


def identify(spark: SparkSession, docs: DataFrame, model: LanguageModel, id_col: str = "doc_id") -> DataFrame:
    """Language of each whole text: ``id_col``, ``lang_pred``, ``score``,
    ``bits_per_byte``.

    ``score`` is the language's posterior probability among the learned ones
    if all were equally likely before; ``bits_per_byte`` is the length of the
    text's code per byte.  A null text, or one without any letter, gives
    ``und``, score 0 and null bits.  Equal code lengths go to the language
    that sorts first.  One row comes out per row in, whatever its id; other
    columns are not read.
    """
    shared = spark.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            lang, score, bits = classify(shared.value, batch.column(1).to_pylist())
            columns = [batch.column(0), pa.array(lang, pa.string()), pa.array(score), pa.array(bits, from_pandas=True)]
            yield pa.record_batch(columns, [id_col, "lang_pred", "score", "bits_per_byte"])

    return docs.select(id_col, "text").mapInArrow(
        run, f"`{id_col}` {kind_of(docs, id_col)}, lang_pred string, score double, bits_per_byte double"
    )


def keep_identified(spark: SparkSession, docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows, with all their columns, whose text is in some language."""
    shared, at = spark.sparkContext.broadcast(model), docs.columns.index("text")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, at):
            lang, _, _ = classify(shared.value, batch.column(at).to_pylist())
            yield batch.filter(pa.array([x != UNDETERMINED for x in lang]))

    return docs.mapInArrow(run, docs.schema)


def language_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document.

    Learns from the labelled documents outside a third that is held out by a
    checksum of the id, so accuracy can be measured on ``held_out`` rows."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = train(docs.where(~held_out))
    return identify(spark, docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte")
