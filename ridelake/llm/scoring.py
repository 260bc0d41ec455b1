"""Language-model scores of texts by a probabilistic suffix tree.

A text is its lower-cased words, each closed by a space, and an end.  The tree
holds contexts of up to ``ORDER`` bytes.  A context stays if it is frequent
enough to trust and if the bytes after it differ from those after its shorter
context by a divergence test; the next byte is predicted by the longest suffix
that stayed, smoothed with the shorter ones.  Beside it, word frequencies give
a plain baseline.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.context_tables import ContextTables, Level, count_grams, marginals, packed
from ridelake.llm.texts import blocks, kind_of
from ridelake.sinks.lineage import cut_lineage

ORDER = 5
END = b"\n"
#: Starts the keys of grams among the words; no word has a space.
MARK = b"  "
#: Bytes that must follow a context in training, however large the corpus is.
MIN_SEEN = 4
#: Nats that a context's own distribution must save over its parent's, in all.
MIN_GAIN = 12.0
#: Words with at least this share of all tokens are scored from a table that
#: every task has; there are at most ``1 / HEAD_SHARE`` of them.
HEAD_SHARE = 1e-6
#: Every task has the most frequent contexts, with up to this many grams in all;
#: texts meet the others in a join.
TABLE_GRAMS = 3_000_000


def tokens(text: bytes | None) -> list[bytes]:
    """Words of a text, parted by ASCII white space, with A-Z lower-cased."""
    return (text or b"").lower().split()


def _sequence(words: list[bytes]) -> bytes:
    return b" ".join([*words, END])


def count_words(docs: DataFrame) -> DataFrame:
    """How often each ``word`` (binary) occurs in all texts: ``word``, ``n``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def flush() -> pa.RecordBatch:
            rows = pa.record_batch([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"])
            counts.clear()
            return rows

        for batch in blocks(batches, 0):
            for text in batch.column(0).cast(pa.binary()).to_pylist():
                counts.update(tokens(text))
            if len(counts) > 400_000:
                yield flush()
        yield flush()

    return docs.select("text").mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def count_contexts(docs: DataFrame) -> DataFrame:
    """How often each byte follows each context of ``ORDER`` bytes: ``gram``, ``n``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def flush() -> pa.RecordBatch:
            grams, n = count_grams(held, ORDER)
            held.clear()
            return pa.record_batch([grams.view(np.int64), n.astype(np.int64)], ["gram", "n"])

        for batch in blocks(batches, 0):
            texts = [_sequence(tokens(t)) for t in batch.column(0).cast(pa.binary()).to_pylist()]
            held += texts
            size += sum(map(len, texts))
            if size > 6_000_000:
                yield flush()
                size = 0
        yield flush()

    return docs.select("text").mapInArrow(run, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def fit(grams: np.ndarray, n: np.ndarray, depths: Iterable[int], below: tuple[np.ndarray, np.ndarray] | None = None) -> Iterator[dict[str, np.ndarray]]:
    """Fits the contexts of each length, given all grams that end in them.

    ``below`` has the sorted grams and log probabilities of the length before.
    Yields a row per gram: its log probability (``value``) and the one by the
    shorter context (``shorter``), and of its context how many bytes follow it
    (``seen``) and what an unseen byte costs (``escape``)."""
    for depth in depths:
        keys, counts = marginals(grams, n[:, None], depth)
        _, at = np.unique(keys >> np.uint64(8), return_inverse=True)
        often = (np.bincount(at, counts[:, 0])[at] >= MIN_SEEN) | (depth == 0)
        keys, counts = keys[often], counts[often, 0]
        _, at = np.unique(keys >> np.uint64(8), return_inverse=True)
        seen, kinds = np.bincount(at, counts), np.bincount(at)
        if below:
            # A frequent context's suffix is frequent too, and so has each of its bytes.
            shorter = below[1][np.searchsorted(below[0], keys & np.uint64((1 << 8 * depth) - 1))]
        else:
            shorter = np.full(len(keys), -np.log(256))
        # Unseen bytes share what the context's number of different bytes suggests.
        own = np.log((counts + kinds[at] * np.exp(shorter)) / (seen + kinds)[at])
        stays = (np.bincount(at, counts * (own - shorter)) >= MIN_GAIN) | (depth == 0)
        value, escape = np.where(stays[at], own, shorter), np.where(stays, np.log(kinds / (seen + kinds)), 0)[at]
        yield {"depth": np.full(len(keys), depth), "gram": keys.view(np.int64), "seen": seen[at].astype(np.int64), "value": value, "shorter": shorter, "escape": escape}
        below = keys, value


def suffix_tree(spark: SparkSession, grams: DataFrame) -> tuple[ContextTables, DataFrame, bool]:
    """Fits the tree to the corpus's context counts.

    Contexts with the same last two bytes are fitted together in one task.
    Returns the tables of the most frequent contexts; a table of what all others
    change (``word``, a key as by ``beyond``, and ``log``, to be added to a log10
    score for each time that the key occurs); and whether there are any others."""
    grams = cut_lineage(grams)
    pairs = F.col("gram").bitwiseAND(F.lit(0xFFFF).cast("long"))
    short = grams.groupBy(pairs.alias("gram")).agg(F.sum("n").alias("n")).toArrow()  # at most 65,536 rows
    top = [*fit(short["gram"].to_numpy().view(np.uint64), short["n"].to_numpy(), (0, 1))]
    below = spark.sparkContext.broadcast((top[1]["gram"].view(np.uint64), top[1]["value"]))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = pa.Table.from_batches(batches, pa.schema([("gram", pa.int64()), ("n", pa.int64())]))
        for level in fit(held["gram"].to_numpy().view(np.uint64), held["n"].to_numpy(), range(2, ORDER + 1), below.value):
            yield pa.record_batch(level)

    ends = F.shiftright("gram", 8).bitwiseAND(F.lit(0xFFFF).cast("long"))
    schema = "depth long, gram long, seen long, value double, shorter double, escape double"
    nodes = cut_lineage(grams.select("gram", "n").repartition(ends).mapInArrow(run, schema))
    sizes = nodes.groupBy(F.floor(F.log2("seen")).alias("power")).count().orderBy(F.desc("power")).collect()
    least, room = 1 << 62, TABLE_GRAMS
    for row in sizes:
        room -= row["count"]
        if room < 0:
            break
        least = 1 << row.power
    frequent = nodes.where(F.col("seen") >= least).select("depth", "gram", "value", "escape").toArrow()
    levels = []
    for depth in range(ORDER, -1, -1):
        rows = pa.table(top[depth]) if depth < 2 else frequent.filter(pc.field("depth") == depth)
        keys = rows["gram"].to_numpy().view(np.uint64)
        contexts, first = np.unique(keys >> np.uint64(8), return_index=True)
        levels.append(Level(depth, keys, rows["value"].to_numpy()[:, None], contexts, rows["escape"].to_numpy()[first][:, None]))
    others = nodes.where(F.col("seen") < least)

    def named(kind: int, gram: Column) -> Column:
        number = F.col("depth") * F.lit(1 << 56) + F.lit(kind << 55) + gram
        return F.concat(F.lit(MARK), F.unhex(F.lpad(F.hex(number), 16, "0"))).alias("word")

    # A known gram pays its context's escape as well, so its own part makes up for that.
    own = others.select(named(0, F.col("gram")), (F.col("value") - F.col("shorter") - F.col("escape")).alias("log"))
    escapes = others.select(named(1, F.shiftright("gram", 8)), F.col("escape").alias("log")).distinct()
    changes = own.unionByName(escapes).where("log != 0").withColumn("log", F.col("log") / float(np.log(10)))
    return ContextTables(ORDER, 1, levels), changes, room < 0


def beyond(tree: ContextTables, texts: list[bytes]) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Grams and contexts of texts that the tables lack: which text has them,
    their keys and how often they occur."""
    owners, keys = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
    for grams, starts, texts_of in packed(texts, ORDER):
        owner = np.repeat(texts_of, np.diff(np.append(starts, len(grams))))
        for level in tree.levels:
            # A context that the tables have has all its suffixes there too.
            absent = level.contexts.find((grams & level.mask) >> np.uint64(8)) < 0
            grams, owner = grams[absent], owner[absent]
            if level.depth < 2 or not len(grams):
                break
            short = grams & level.mask
            depth = np.uint64(level.depth << 56)
            keys += [depth + short, depth + np.uint64(1 << 55) + (short >> np.uint64(8))]
            owners += [owner, owner]
    owners, keys = np.concatenate(owners), np.concatenate(keys)
    order = np.lexsort((keys, owners))
    owners, keys = owners[order], keys[order]
    new = np.flatnonzero(np.append(True, (np.diff(owners) != 0) | (keys[1:] != keys[:-1]))) if len(keys) else np.empty(0, np.int64)
    times = np.diff(np.append(new, len(keys)))
    raw = np.empty((len(new), len(MARK) + 8), np.uint8)
    raw[:, : len(MARK)] = np.frombuffer(MARK, np.uint8)
    raw[:, len(MARK) :] = keys[new].astype(">u8").view(np.uint8).reshape(-1, 8)
    words = pa.Array.from_buffers(pa.binary(raw.shape[1]), len(new), [None, pa.py_buffer(raw.tobytes())])
    return owners[new], words.cast(pa.binary()), times


def score(spark: SparkSession, docs: DataFrame, training: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Scores each whole text by models of the training texts.

    Returns ``id_col``, ``n_tokens`` (words and one end), ``n_known`` (tokens
    that occur in training), ``train_tokens``, ``base_score`` (log10 of the
    text's probability by add-one word frequencies) and ``score`` (log10 by the
    suffix tree).  A null or empty text is its end alone.  Without training
    texts every token is unknown and every byte equally likely.  One row comes
    out per row in, also for repeated ids; other columns are not read.

    Frequent words and contexts are scored within the tasks, the others join
    the full word counts and the rest of the tree.
    """
    words = cut_lineage(count_words(training))
    texts = training.count()
    n, v = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    n, v = n + texts, v + (texts > 0)
    head = words.where(F.col("n") >= HEAD_SHARE * n).select("word", F.log10(F.col("n") + 1).alias("log")).toArrow()
    head = dict(zip(head["word"].to_pylist(), head["log"].to_pylist()))
    tables, changes, more_contexts = suffix_tree(spark, count_contexts(training))
    model = spark.sparkContext.broadcast((head, tables))
    lookup = words.withColumn("log", F.lit(None).cast("double"))
    if more_contexts:
        lookup = lookup.unionByName(changes.withColumn("n", F.lit(None).cast("long")))
    end = float(np.log10(texts + 1))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        logs, tree = model.value
        row = TaskContext.get().partitionId() << 40
        for batch in blocks(batches):
            split = [tokens(t) for t in batch.column(1).cast(pa.binary()).to_pylist()]
            texts_of = [_sequence(w) for w in split]
            scores = tree.text_log_probs(texts_of)[:, 0] / np.log(10)
            base, known, rare = [], [], []
            for w in split:
                found = [*map(logs.get, w)]
                if None in found:
                    rare.append(Counter(x for x, f in zip(w, found) if f is None))
                    found = [f for f in found if f is not None]
                else:
                    rare.append({})
                base.append(sum(found) + end)
                known.append(len(found) + (texts > 0))
            rows = np.arange(row, row + len(split))
            row += len(split)
            # A text's own row has a word that no text can have, so that these rows spread over the join too.
            own = [b" %d" % r for r in rows]
            more = np.repeat(np.arange(len(split)), [len(r) for r in rare])
            keys = pa.array(own + [x for r in rare for x in r], pa.binary())
            times = np.array([0] * len(split) + [c for r in rare for c in r.values()], np.int64)
            if more_contexts:
                owners, grams, often = beyond(tree, texts_of)
                more, keys, times = np.concatenate([more, owners]), pa.concat_arrays([keys, grams]), np.concatenate([times, often])
            pad = pa.nulls(len(more), pa.float64())
            size = pa.array([len(w) + 1 for w in split], pa.int64())
            ids = batch.column(0)
            yield pa.record_batch(
                {
                    "row": np.concatenate([rows, rows[more]]),
                    "id": pa.concat_arrays([ids, pa.nulls(len(more), ids.type)]),
                    "word": keys,
                    "times": times,
                    "n_tokens": pa.concat_arrays([size, pa.nulls(len(more), pa.int64())]),
                    "known": pa.concat_arrays([pa.array(known, pa.int64()), pa.nulls(len(more), pa.int64())]),
                    "base": pa.concat_arrays([pa.array(base, pa.float64()), pad]),
                    "score": pa.concat_arrays([pa.array(scores), pad]),
                }
            )

    schema = f"row long, id {kind_of(docs, id_col)}, word binary, times long, n_tokens long, known long, base double, score double"
    parts = docs.select(id_col, "text").mapInArrow(run, schema).join(lookup, "word", "left")
    rare = F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 1)
    sums = parts.groupBy("row").agg(
        F.max("id").alias(id_col),
        F.max("n_tokens").alias("n_tokens"),
        (F.max("known") + F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0))).alias("n_known"),
        (F.max("base") + F.sum(rare)).alias("known_logs"),
        (F.max("score") + F.sum(F.col("times") * F.coalesce("log", F.lit(0.0)))).alias("score"),
    )
    base = F.col("known_logs") - F.col("n_tokens") * float(np.log10(n + v + 1))
    return sums.select(id_col, "n_tokens", "n_known", F.lit(n).cast("long").alias("train_tokens"), base.alias("base_score"), "score")


def score_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of every document; a seventh of them, by a checksum of the id,
    is held out of training."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score(spark, docs, docs.where(~held_out)).withColumn("held_out", held_out)
