"""SentencePiece encoding and decoding with a table of distinct chunks.

The library marks every space as ``▁`` and merges pieces greedily.  When no
piece of the vocabulary has a marker after another character, merges never
reach from one marked word into the next.  A text then falls into chunks (the
markers before a word, and the word), and each distinct chunk has to be
segmented only once; a text's ids are its chunks' ids in order.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.texts import blocks, kind_of

MARK = "▁"
_SPACED = re.compile(f"{MARK}({MARK}*[^{MARK}]+|{MARK}*)")


def _chunks(text: str) -> list[str]:
    """A text's chunks in order, each without its first marker."""
    if not text:
        return []
    if MARK not in text and "  " not in text and text[0] != " " and text[-1] != " ":
        return text.split(" ")
    return _SPACED.findall(MARK + text.replace(" ", MARK))


@lru_cache(maxsize=1)
def _table(model_file: str) -> ChunkTable:
    """The table of this Python worker, kept from task to task."""
    return ChunkTable(model_file)


class ChunkTable:
    """Ids of distinct chunks, segmented on first use.

    The table keeps the first ``max_chunks`` distinct chunks of up to
    ``max_chars`` characters; later ones are segmented once per block of
    texts.  That bounds its memory and doesn't change any id.
    """

    def __init__(self, model_file: str, max_chunks: int = 200_000, max_chars: int = 60):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=model_file)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        if any(re.search(f"[^{MARK}]{MARK}", p) for p in pieces) or self.model.encode("a", out_type=str)[0][0] != MARK:
            raise ValueError(f"{model_file}: pieces cross word markers, so words can't be segmented one by one")
        self.marked = np.array([self.model.id_to_piece(i)[0] == MARK for i in range(self.model.get_piece_size())])
        self.end = array("i", [self.model.eos_id()]).tobytes()
        self.max_chunks, self.max_chars = max_chunks, max_chars
        self.chunks: dict[str, bytes] = {"": array("i", [self.model.piece_to_id(MARK)]).tobytes()}

    def _segment(self, keys: list[str]) -> Iterator[tuple[str, bytes]]:
        """Ids of chunks given without their first marker, which the library
        puts before every text by itself."""
        single = [k for k in keys if MARK not in k]
        for i in range(0, len(single), 200):
            # One call for many words: a new one starts where a piece has the marker.
            some = single[i : i + 200]
            ids = np.array(self.model.encode(" ".join(some)), np.int32)
            data, cuts = ids.tobytes(), [*(4 * np.flatnonzero(self.marked[ids])).tolist(), 4 * len(ids)]
            yield from ((k, data[a:b]) for k, a, b in zip(some, cuts, cuts[1:]))
        yield from ((k, array("i", self.model.encode(k)).tobytes()) for k in keys if MARK in k)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of whole texts as 32-bit numbers, each closed by the end id."""
        parts = [_chunks(t) for t in texts]
        ids = dict(self._segment(list(set(chain.from_iterable(parts)).difference(self.chunks))))
        room = max(0, self.max_chunks - len(self.chunks))
        for k in list(islice((k for k in ids if len(k) <= self.max_chars), room)):
            self.chunks[k] = ids.pop(k)
        if not ids:
            return [b"".join(map(self.chunks.__getitem__, p)) + self.end for p in parts]
        return [b"".join([self.chunks.get(k) or ids[k] for k in p]) + self.end for p in parts]

    def decode(self, ids: bytes) -> str:
        return self.model.decode(np.frombuffer(ids, np.int32).tolist())


def encode(docs: DataFrame, model_file: str, id_col: str = "doc_id") -> DataFrame:
    """Piece ids of each whole text: ``id_col`` and ``ids`` (array of int).

    The ids equal those of the library with an end id and no start id.  A null
    or empty text has the end id alone.  One row comes out per row in; other
    columns are not read.
    """

    return _encoded(docs, model_file, id_col, decode=False)


def encode_and_decode(docs: DataFrame, model_file: str, id_col: str = "doc_id") -> DataFrame:
    """``encode`` and, from the same ids, the library's decoding as ``decoded``."""
    return _encoded(docs, model_file, id_col, decode=True)


def _encoded(docs: DataFrame, model_file: str, id_col: str, decode: bool) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _table(model_file)
        for batch in blocks(batches):
            coded = table.encode([t or "" for t in batch.column(1).to_pylist()])
            ends = np.cumsum([0, *map(len, coded)]) // 4
            ids = pa.array(np.frombuffer(b"".join(coded), np.int32))
            columns = {id_col: batch.column(0), "ids": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids)}
            if decode:
                columns["decoded"] = pa.array([table.decode(x) for x in coded], pa.string())
            yield pa.record_batch(columns)

    out = f"`{id_col}` {kind_of(docs, id_col)}, ids array<int>" + ", decoded string" * decode
    return docs.select(id_col, "text").mapInArrow(run, out)


def piece_digests(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text
    they decode to, for comparing encoders without moving texts.

    ``model_file`` defaults to the vocabulary in the folder that the
    environment variable TOKENIZER_DIR names."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_and_decode(docs, model_file).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
