"""Removal of repeated passages by sorting suffixes.

Every position of a text starts a suffix; two suffixes with the same first
``LENGTH`` bytes are a repeated passage.  The first bytes of a suffix hold an
anchor, the smallest hash among their short runs, which is the same one
wherever these bytes occur.  Neighbouring suffixes mostly share it, so they
travel together as one stretch of text, and only if the anchor is found twice.

Spark samples splitters and deals the stretches out by the bytes at their
anchors.  Each task takes its range in chunks and sorts the suffixes in them by
multikey quicksort; equal neighbours are repeats of the first one.  Suffixes
whose anchor may go on in another chunk or range are compared across these
borders afterwards, only the first of each kind in a chunk.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.llm.texts import blocks
from ridelake.sinks.lineage import cut_lineage

LENGTH = 100
RUN = 40
PLACE_BITS = 24
#: Stretches that a task sorts at a time.
CHUNK = 5_000
#: Bytes of text hashed at a time.
BLOCK = 1 << 17
_BASE = np.uint64(0x9E3779B97F4A7C15)


def run_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of each run of ``size`` bytes, by doubling shorter runs."""
    h, span = (data.astype(np.uint64) + np.uint64(1)) * _BASE, 1
    h ^= h >> np.uint64(32)
    while span < size:
        step = min(span, size - span)
        longer = h[:-step] * np.uint64(pow(int(_BASE), step, 1 << 64))
        longer += h[step:]
        h, span = longer, span + step
    h ^= h >> np.uint64(31)
    return h * _BASE


def stretches(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Neighbouring suffixes with one anchor, in texts that follow one another
    and end at ``ends``: start of the first suffix, number of suffixes, place
    and hash of the anchor.

    An anchor is the smallest hash of a run in the first ``LENGTH`` bytes; among
    equal hashes the rightmost counts, so equal bytes elsewhere take the same
    one of theirs."""
    most, low = 1 << (PLACE_BITS - 1), np.uint64((1 << PLACE_BITS) - 1)
    if len(data) > most:
        step = most - LENGTH + 1
        head, tail = stretches(data[:most], np.minimum(ends, most)), stretches(data[step:], np.maximum(ends - step, 0))
        return tuple(np.concatenate([a, b + step * (k in (0, 2))]) for k, (a, b) in enumerate(zip(head, tail)))
    if len(data) < LENGTH:
        return (np.empty(0, np.int64),) * 4
    h = run_hashes(data, RUN) | low
    h -= np.arange(len(h), dtype=np.uint64)  # the low bits hold the place, counted down
    span, size = 1, LENGTH - RUN + 1
    while span < size:
        step = min(span, size - span)
        h = np.minimum(h[:-step], h[step:])
        span += step
    whole = np.ones(len(data) + 1, bool)  # suffixes with LENGTH bytes in their text
    for end in ends.tolist():
        whole[max(end - LENGTH + 1, 0) : end] = False
    sizes = np.diff(ends, prepend=0)
    for k in np.flatnonzero(sizes < LENGTH).tolist():
        whole[ends[k] - sizes[k] : ends[k]] = False
    at = np.flatnonzero(whole[: len(h)])
    h = h[at]
    new = np.flatnonzero(np.append(True, (h[1:] != h[:-1]) | (np.diff(at) != 1))[: len(at)])
    h = h[new]
    return at[new], np.diff(np.append(new, len(at))), (low - (h & low)).astype(np.int64), (h >> np.uint64(PLACE_BITS)).astype(np.int64)


def joined(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text ends."""
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]], ends[1:] - ends[0]


def multikey_order(words: np.ndarray) -> np.ndarray:
    """Stable order of byte strings given as rows of 64-bit words: rows are
    sorted by one word, and only those still equal by the next one."""
    order, group = np.arange(len(words)), np.zeros(len(words), np.int64)
    open_ = np.arange(len(words))
    for column in range(words.shape[1]):
        rows = order[open_]
        by = np.lexsort((words[rows, column], group[open_]))
        order[open_] = rows = rows[by]
        value, old = words[rows, column], group[open_]
        new = np.append(True, (value[1:] != value[:-1]) | (old[1:] != old[:-1]))
        group[open_] = open_[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
        tied = ~new | np.append(~new[1:], False)
        open_ = open_[tied]
        if not len(open_):
            break
    return order


def sorted_chunk(doc: np.ndarray, start: np.ndarray, place: np.ndarray, span: pa.Array) -> pa.RecordBatch:
    """Repeats among stretches sorted by the bytes at their anchors, id and start.

    Rows are ``doc_id``, ``start`` and ``n``, for ``n`` repeated suffixes in a
    row, or have the ``lead`` of a suffix that is the first of its kind here but
    may have an earlier one elsewhere, as its anchor is that of the first or
    the last stretch."""
    text = np.frombuffer(span.buffers()[2], np.uint8)
    ends = np.frombuffer(span.buffers()[1], np.int32)[span.offset : span.offset + len(span) + 1].astype(np.int64)
    base, count = ends[:-1], np.diff(ends) - LENGTH + 1
    at_anchor = np.lib.stride_tricks.sliding_window_view(text, RUN)[base + place]
    anchor = np.cumsum(np.append(False, (at_anchor[1:] != at_anchor[:-1]).any(axis=1)))
    open_ = (anchor == 0) | (anchor == anchor[-1])
    # Of equal stretches only the first is sorted; the others are repeats as a whole.
    same = span.dictionary_encode().indices.to_numpy().astype(np.int64) * LENGTH + place
    _, first, kind = np.unique(same, return_index=True, return_inverse=True)
    copy = first[kind] != np.arange(len(same))
    rows = np.flatnonzero(~copy & (open_ | (np.bincount(anchor[~copy], minlength=anchor[-1] + 1)[anchor] > 1)))
    row = np.repeat(rows, count[rows])
    step = np.arange(len(row)) - np.repeat(np.cumsum(count[rows]) - count[rows], count[rows])
    lead = np.lib.stride_tricks.sliding_window_view(text, LENGTH)[base[row] + step]
    words = np.pad(lead, ((0, 0), (0, -LENGTH % 8))).view(">u8").astype(np.uint64)
    # Equal suffixes are equally far from their anchors.
    words = np.column_stack([(anchor[row] * LENGTH + place[row] - step).astype(np.uint64), words])
    order = multikey_order(words)
    again = np.zeros(len(row), bool)
    again[order[1:]] = (words[order[1:]] == words[order[:-1]]).all(axis=1)
    found = np.flatnonzero(again)
    cut = np.flatnonzero(np.append(True, (np.diff(found) != 1) | (np.diff(row[found]) != 0))[: len(found)])
    runs, left = found[cut], np.flatnonzero(~again & open_[row])
    docs = np.concatenate([doc[copy], doc[row[runs]], doc[row[left]]])
    starts = np.concatenate([start[copy], start[row[runs]] + step[runs], start[row[left]] + step[left]])
    sizes = np.concatenate([count[copy], np.diff(np.append(cut, len(found))), np.ones(len(left), np.int64)])
    leads = [None] * (len(docs) - len(left)) + [x.tobytes() for x in lead[left]]
    return pa.record_batch([docs, starts, sizes, pa.array(leads, pa.binary())], ["doc_id", "start", "n", "lead"])


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Where texts repeat earlier ones: ``doc_id`` and ``runs``, each the first
    (``start``) of ``n`` neighbouring byte positions whose next ``LENGTH`` bytes
    also start earlier.

    ``docs`` has unique ``doc_id``, binary ``data`` and ``copy``; rows with a true
    ``copy`` are passed over.  Earlier means a smaller id, or the same one and an
    earlier start.  Documents without repeats and empty ones have no row.
    """

    def anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.and_(pc.is_null(batch.column(2)), batch.column(0).is_valid()))
            for block in blocks([batch], size=BLOCK):
                data, ends = joined(block.column(1))
                start, _, _, anchor = stretches(data, ends)
                yield pa.record_batch([block.column(0).take(pa.array(np.searchsorted(ends, start, "right"))), anchor], ["doc_id", "anchor"])

    found = docs.select("doc_id", "data", "copy").mapInArrow(anchors, "doc_id long, anchor long")
    twice = found.groupBy("anchor").count().where("count > 1").select("anchor")
    shared = found.join(twice, "anchor").groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors"))

    def shared_stretches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks([batch.filter(batch.column(2).is_valid())], size=BLOCK):
                data, ends = joined(block.column(1))
                start, count, place, anchor = stretches(data, ends)
                doc, keep = np.searchsorted(ends, start, "right"), block.column(2)
                # An anchor that only another text of the block shares does no harm.
                kept, text = np.flatnonzero(np.isin(anchor, keep.flatten().to_numpy())), data.tobytes()
                for some in np.array_split(kept, len(kept) // CHUNK + 1):
                    spans = [text[a : a + n + LENGTH - 1] for a, n in zip(start[some].tolist(), count[some].tolist())]
                    own = start[some] - np.append(0, ends)[doc[some]]
                    ids = block.column(0).take(pa.array(doc[some]))
                    yield pa.record_batch([ids, own, (place - start)[some].astype(np.int32), pa.array(spans, pa.binary())], ["doc_id", "start", "place", "span"])

    # Outer joins leave the shuffled texts as they are, so Spark uses them again.
    rows = docs.join(shared, "doc_id", "left").select("doc_id", "data", "anchors")
    rows = rows.mapInArrow(shared_stretches, "doc_id long, start long, place int, span binary")
    # An anchor may fall into several ranges: the id and start are part of the order.
    key = [F.substring("span", F.col("place") + 1, F.lit(RUN)), "doc_id", "start"]
    ranges = rows.repartitionByRange(*key).sortWithinPartitions(*key)

    def repeats(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in (batch.slice(a, CHUNK) for a in range(0, len(batch), CHUNK)):
                doc, start, place, span = some.columns
                yield sorted_chunk(doc.to_numpy(), start.to_numpy(), place.to_numpy().astype(np.int64), span)

    found = ranges.mapInArrow(repeats, "doc_id long, start long, n long, lead binary")
    # Of the suffixes left open, the first of each kind is no repeat.  Others have a key of their own.
    kind = F.coalesce("lead", F.concat(F.hex("doc_id"), F.lit(":"), F.hex("start")).cast("binary"))
    place = F.row_number().over(Window.partitionBy(kind).orderBy("doc_id", "start"))
    found = found.withColumn("place", place).where("lead is null or place > 1")
    return found.groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("runs"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """Removes each byte of ``text`` that a repeated passage covers.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed
    bytes) and ``kept`` (the other bytes).  Passages are judged on the texts as
    they came in.  Null texts count as empty.  Ids are unique.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("data"))
    first = cut_lineage(texts.groupBy(F.sha2("data", 256).alias("digest")).agg(F.min("doc_id").alias("doc_id")))
    copies = cut_lineage(texts.select("doc_id").join(first.select("doc_id"), "doc_id", "left_anti").withColumn("copy", F.lit(True)))
    texts = texts.join(copies, "doc_id", "left")
    runs = repeated_passages(texts)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            out = []
            for data, at, copy in zip(batch.column(1).to_pylist(), batch.column(2), batch.column(3).to_pylist()):
                gone = np.zeros(len(data) + 1, np.int64)
                if copy and len(data) >= LENGTH:
                    gone[0], gone[-1] = 1, -1
                elif at.is_valid:
                    start, n = (x.to_numpy() for x in at.values.flatten())
                    np.add.at(gone, start, 1)
                    np.add.at(gone, start + n + LENGTH - 1, -1)
                gone = np.cumsum(gone)[:-1] > 0
                spans = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
                out.append((len(data), int(gone.sum()), spans, np.frombuffer(data, np.uint8)[~gone].tobytes()))
            yield pa.record_batch([batch.column(0), *map(pa.array, zip(*out))], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    return texts.join(runs, "doc_id", "left").select("doc_id", "data", "runs", "copy").mapInArrow(cut, schema)


def repeat_report(spark, tables_dir: str) -> DataFrame:
    """What removing repeated passages takes from every document."""
    kept = without_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
