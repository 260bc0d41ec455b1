"""Alignment of two tokenizers' tokens, for moving token-level data between models.

A byte-level vocabulary (A) and a SentencePiece vocabulary (B) cut the same
bytes into tokens.  Tokens of A and B that overlap belong together, and so do
their other partners: the smallest groups of tokens that cover the same bytes
on both sides end where a token of A and one of B end together.

The groups are found by pointer jumping.  Every token points to the token of
the other side that reaches farthest to the right among those it overlaps, or
to itself if none reaches farther.  Then every pointer is replaced by that of
the token it points to, which doubles its reach, until nothing changes: all
tokens of a group now point to its last token.  A block of texts is one array,
so that a step is one array operation for all of them.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.pieces import MARK, ChunkTable
from ridelake.llm.texts import blocks, kind_of
from ridelake.sinks.lineage import stored

#: Tokens that a task holds in arrays at a time, and bytes of text.
BLOCK_TOKENS, BLOCK_BYTES = 1 << 20, 1 << 18


def byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: printable
    characters stand for themselves, all others for those from 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class ByteTokenizer:
    """The byte-level vocabulary of a ``tokenizers`` file, run by tiktoken.

    tiktoken merges by rank, which is the same if the file lists its merges by
    rising id.  It is several times faster and needs less memory.  Its pattern
    fails on very long white space, so texts with that go to ``tokenizers``.
    """

    #: How such vocabularies cut a text into words before merging bytes.
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    longest_gap = 100_000

    def __init__(self, byte_file: str):
        from tiktoken import Encoding

        with open(byte_file, encoding="utf-8") as f:
            rules = json.load(f)
        letters, names = byte_letters(), rules["model"]["vocab"]
        for token in rules["added_tokens"]:
            names.pop(token["content"], None)  # within a text, such names are plain text
        self.ranks = {bytes(map(letters.__getitem__, token)): at for token, at in names.items()}
        pairs = (m.split(" ") if isinstance(m, str) else m for m in rules["model"]["merges"])
        merged = [names[x + y] for x, y in pairs]
        if merged != sorted(merged) or any(bytes([b]) not in self.ranks for b in range(256)):
            raise ValueError(f"{byte_file}: not a byte-level vocabulary with merges by rising id")
        self.byte_file = byte_file
        self.model = Encoding("bytes", pat_str=self.pattern, mergeable_ranks=self.ranks, special_tokens={})
        self.gap = re.compile(rf"\s{{{self.longest_gap}}}")

    def encode(self, text: str) -> np.ndarray:
        if len(text) > self.longest_gap and self.gap.search(text):
            return self._encode_gaps(text)
        return self.model.encode_to_numpy(text, disallowed_special=()).astype(np.int32)

    def _encode_gaps(self, text: str) -> np.ndarray:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer

        model = Tokenizer.from_file(self.byte_file)
        model.encode_special_tokens = True
        return np.array(model.encode(text, add_special_tokens=False).ids, np.int32)


class TokenizerPair:
    """Both tokenizers, with the bytes of all their tokens."""

    def __init__(self, byte_file: str, piece_file: str):
        self.a = ByteTokenizer(byte_file)
        self.a_bytes = [b""] * (max(self.a.ranks.values()) + 1)
        for token, at in self.a.ranks.items():
            self.a_bytes[at] = token
        self.b = ChunkTable(piece_file, max_chunks=100_000)
        model = self.b.model
        names = [(model.is_byte(i), model.id_to_piece(i)) for i in range(model.get_piece_size())]
        self.b_bytes = [bytes([int(x[1:-1], 16)]) if byte else x.replace(MARK, " ").encode() for byte, x in names]
        self.a_sizes, self.b_sizes = (np.array([len(x) for x in side]) for side in (self.a_bytes, self.b_bytes))

    def encode(self, texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids of A and B for each text, both of the text after a space; none
        where B's bytes aren't exactly those of the text (A's always are)."""
        filled = [t or "" for t in texts]
        for text, ids in zip(filled, self.b.encode(filled)):
            ids = np.frombuffer(ids, np.int32)[:-1]  # without the end id
            if text and b"".join(map(self.b_bytes.__getitem__, ids.tolist())) == f" {text}".encode():
                yield self.a.encode(f" {text}"), ids
            else:
                yield np.zeros(0, np.int32), np.zeros(0, np.int32)


@lru_cache(maxsize=1)
def _pair(byte_file: str, piece_file: str) -> TokenizerPair:
    """The tokenizers of this Python worker, kept from task to task."""
    return TokenizerPair(byte_file, piece_file)


def group_sizes(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of A and of B in each group, in order, given where the tokens
    end.  Both sides must cover the same bytes."""
    a, b = len(a_ends), len(b_ends)
    # The token of the other side that holds a token's last byte reaches farthest.
    over_a, over_b = np.searchsorted(b_ends, a_ends), np.searchsorted(a_ends, b_ends)
    to = np.concatenate([np.where(b_ends[over_a] > a_ends, a + over_a, np.arange(a)), over_b]) if a else np.zeros(0, np.int64)
    while (to != (farther := to[to])).any():
        to = farther
    last = np.flatnonzero(to[:a] == np.arange(a))
    group = np.searchsorted(last, to)
    return np.bincount(group[:a], minlength=len(last)), np.bincount(group[a:], minlength=len(last))


def _lists(sizes: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), pa.array(values.astype(np.int32)))


def _aligned(batches: Iterable[pa.RecordBatch], byte_file: str, piece_file: str) -> Iterator[pa.RecordBatch]:
    """Id, ``a_ids``, ``b_ids``, ``a_sizes`` and ``b_sizes`` for batches of id and text."""
    pair = _pair(byte_file, piece_file)
    for batch in blocks(batches, size=BLOCK_BYTES):
        sides = list(zip(*pair.encode(batch.column(1).to_pylist())))
        a, b = map(np.concatenate, sides)
        a_ends = np.cumsum(pair.a_sizes[a])
        sizes = group_sizes(a_ends, np.cumsum(pair.b_sizes[b]))
        # Texts end where groups do: count the groups that end within each.
        tokens = np.cumsum([0, *map(len, sides[0])])
        groups = np.diff(np.searchsorted(np.cumsum(sizes[0]), tokens, "right"))
        columns = [_lists([len(x) for x in side], ids) for side, ids in zip(sides, (a, b))]
        columns += [_lists(groups, x) for x in sizes]
        yield pa.record_batch([batch.column(0), *columns], ["id", "a_ids", "b_ids", "a_sizes", "b_sizes"])


def _linked(aligned: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What ``links`` returns, for batches of ``_aligned``."""
    written: list[str] = []
    for batch in aligned:
        a, b, a_sizes, b_sizes = (batch.column(k).flatten().to_numpy() for k in range(1, 5))
        a_end, b_end = np.cumsum(a_sizes), np.cumsum(b_sizes)
        # Every id with the sign that follows it: "," within a side, "|" after A, ";" after B.
        most = 1 + max(a.max(initial=0), b.max(initial=0), len(written) // 3 - 1)
        if 3 * most > len(written):
            written = [f"{k}{sign}" for sign in ",|;" for k in range(most)]
        a_code, b_code = a.copy(), b.copy()
        a_code[a_end - 1] += most
        b_code[b_end - 1] += 2 * most
        codes = np.empty(len(a) + len(b), np.int32)
        codes[np.arange(len(a)) + np.repeat(b_end - b_sizes, a_sizes)] = a_code
        codes[np.arange(len(b)) + np.repeat(a_end, b_sizes)] = b_code
        n = [np.diff(batch.column(k).offsets.to_numpy()) for k in (1, 2, 3)]
        ends = np.cumsum([0, *(n[0] + n[1])])
        texts = ("".join(map(written.__getitem__, codes[x:y].tolist()))[:-1] for x, y in zip(ends, ends[1:]))
        digests = [sha256(t.encode()).hexdigest() if t else "" for t in texts]
        columns = [pa.array(n[0], pa.int64()), pa.array(n[1], pa.int64()), _lists(n[2], a[a_end - 1]), _lists(n[2], b[b_end - 1])]
        yield pa.record_batch([batch.column(0), *columns, pa.array(digests, pa.string())], ["id", "n_a", "n_b", "a_last", "b_last", "groups_sha256"])


def align(docs: DataFrame, byte_file: str, piece_file: str, id_col: str = "doc_id") -> DataFrame:
    """Token groups of each whole text, as arrays of int: ``a_ids`` and
    ``b_ids`` in order, and each group's number of tokens in ``a_sizes`` and
    ``b_sizes``.

    All arrays are empty for texts that are null or empty, and for those that
    a tokenizer can't give back byte by byte.  One row comes out per row in;
    other columns aren't read.
    """
    arrays = ", ".join(f"{x} array<int>" for x in ("a_ids", "b_ids", "a_sizes", "b_sizes"))
    rows = docs.select(id_col, "text").mapInArrow(lambda x: _aligned(x, byte_file, piece_file), f"id {kind_of(docs, id_col)}, {arrays}")
    return rows.withColumnRenamed("id", id_col)


def links(docs: DataFrame, byte_file: str, piece_file: str, id_col: str = "doc_id") -> DataFrame:
    """For each text, from the groups that ``align`` gives: numbers of tokens
    (``n_a``, ``n_b``), the ids that end together, one of A and one of B for
    each group (``a_last``, ``b_last``), and ``groups_sha256``, a digest of
    ``a1,a2|b1;a3|b2,b3``: the groups' ids of A and of B.  Without tokens the
    digest is empty."""
    columns = "n_a long, n_b long, a_last array<int>, b_last array<int>, groups_sha256 string"
    rows = docs.select(id_col, "text").mapInArrow(lambda x: _linked(_aligned(x, byte_file, piece_file)), f"id {kind_of(docs, id_col)}, {columns}")
    return rows.withColumnRenamed("id", id_col)


def _parts(batches: Iterable[pa.RecordBatch], column: int) -> Iterator[pa.RecordBatch]:
    """The rows in blocks with about ``BLOCK_TOKENS`` entries in a list column."""
    for batch in batches:
        block = batch.column(column).offsets.to_numpy()[:-1] // BLOCK_TOKENS
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(batch)]
        yield from (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a)


def _pairs(batch: pa.RecordBatch, first: int) -> np.ndarray:
    a, b = (batch.column(k).flatten().to_numpy().astype(np.int64) for k in (first, first + 1))
    return b << 32 | a


def count_links(linked: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """All id pairs that end together somewhere (B's id in the upper half) and
    how often they do.

    Of two tokens that end together, one ends with the whole other one.  So a
    token of n bytes has at most n shorter or equal partners, and the table
    can't outgrow the bytes of both vocabularies, however large the corpus."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches, 0):
            yield pa.record_batch([*map(pa.array, np.unique(_pairs(batch, 0), return_counts=True))], ["pair", "n"])

    counts = linked.select("a_last", "b_last").mapInArrow(run, "pair long, n long")
    rows = counts.groupBy("pair").agg(F.sum("n").alias("n")).toPandas().sort_values("pair")
    return rows["pair"].to_numpy(np.int64), rows["n"].to_numpy(np.int64)


def with_link_counts(spark: SparkSession, linked: DataFrame) -> DataFrame:
    """Replaces ``a_last`` and ``b_last`` by ``n_groups``, ``n_links``,
    ``n_best`` (links that are the most frequent ones of their id of B, ties
    included) and ``count_sum`` (sum of all links' frequencies)."""
    pairs, n = count_links(linked)
    starts = np.flatnonzero(np.diff(pairs >> 32, prepend=-1))
    best = n == np.repeat(np.maximum.reduceat(n, starts), np.diff([*starts, len(n)])) if len(n) else n
    shared = spark.sparkContext.broadcast((pairs, n, best))
    kept = [c for c in linked.columns if c not in ("a_last", "b_last")]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, n, best = shared.value
        for batch in _parts(batches, len(kept)):
            ends = batch.column(len(kept)).offsets.to_numpy()
            at = np.searchsorted(pairs, _pairs(batch, len(kept)))
            sums = (np.concatenate([[0], np.cumsum(x[at])]) for x in (best.astype(np.int64), n))
            links = pa.array(np.diff(ends), pa.int64())
            found = [links, links, *(pa.array(x[ends[1:] - ends[0]] - x[ends[:-1] - ends[0]]) for x in sums)]
            yield pa.record_batch([*batch.columns[: len(kept)], *found], [*kept, "n_groups", "n_links", "n_best", "count_sum"])

    schema = ", ".join(f"`{c}` {kind_of(linked, c)}" for c in kept) + ", n_groups long, n_links long, n_best long, count_sum long"
    return linked.select(*kept, "a_last", "b_last").mapInArrow(run, schema)


def alignment_report(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token groups of every document, with how usual its links are in the corpus.

    ``tokenizer_dir`` holds both vocabularies; it defaults to the folder that
    the environment variable TOKENIZER_DIR names."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    linked = links(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    linked = stored(linked, "alignment")
    return with_link_counts(spark, linked).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
