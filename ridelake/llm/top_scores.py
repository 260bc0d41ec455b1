"""Exact top-k search by inner product, without random access.

The rows lie in blocks.  Each block has two sorted lists per dimension: its
entries from the largest down, for queries that are positive there, and from
the smallest up, for the others.  A query reads all its lists to the same
depth.  An entry not read yet lies between the last one read and the end of
its list, which gives every row a lower and an upper bound on its score.  Rows
whose upper bound stays below the query's k-th best score can't be in the
result.  Once few others are left, the query stops reading and only their
scores are completed; else it reads on, in the end the whole lists.

A task carries each query's best scores from block to block, so queries stop
early in all blocks but the first.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.llm.texts import kind_of
from ridelake.llm.vectors import fixed_point, usable
from ridelake.sinks.lineage import cut_lineage

#: Most entries of a block: rows to search, and queries.
ROW_ENTRIES, QUERY_ENTRIES = 1 << 18, 1 << 16
#: Shares of the lists after which the bounds are compared.
DEPTHS = (0.25, 0.5, 1.0)
#: A query stops reading when at most this share of a block is left.
FEW = 1 / 32
#: Pairs whose scores are completed at a time.
PAIRS = 1 << 16


def packed(rows: DataFrame, id_col: str, vector_col: str, scale: int, entries: int, name: str) -> DataFrame:
    """The vectors in numbered blocks: columns ``<name>_block``, ``<name>_ids``
    and ``<name>_data`` (64-bit numbers, row by row)."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widest = max(1, np.diff(batch.column(1).offsets.to_numpy()).max(initial=0))
            step = max(1, entries // widest)
            for at in range(0, len(batch), step):
                part = batch.slice(at, step)
                ids = pa.concat_arrays([part.column(0)])
                ids = pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids)
                data = pa.array([fixed_point(part.column(1), scale).tobytes()], pa.binary())
                yield pa.record_batch([ids, data], [f"{name}_ids", f"{name}_data"])

    out = rows.select(id_col, vector_col).mapInArrow(run, f"{name}_ids array<{kind_of(rows, id_col)}>, {name}_data binary")
    return out.withColumn(f"{name}_block", F.monotonically_increasing_id())


def k_best(query: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` highest scores of each query, best first; ties go to the smaller id."""
    order = np.lexsort((ids, -score, query))
    query = query[order]
    kept = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[kept], score[order][kept], ids[order][kept]


def candidates(
    rows: np.ndarray, ids: np.ndarray, lists: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, least: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, row) that can be among a query's ``k`` best of this block
    and reach ``least``, its k-th best score elsewhere.

    ``lists`` holds each column of ``rows`` sorted upwards."""
    n, left, found = len(rows), np.arange(len(queries)), []
    up, down = np.maximum(queries, 0).astype(float), np.minimum(queries, 0).astype(float)
    rounding = 1e-12 * (np.abs(queries).astype(float) @ np.abs(rows).max(axis=0, initial=0).astype(float))
    for share in DEPTHS:
        last = int(np.ceil(share * n)) - 1
        top, bottom = lists[n - 1 - last], lists[last]
        # Entries beyond the last one read count as that one, or as the list's end.
        high = up[left] @ np.maximum(rows, top).T + down[left] @ np.minimum(rows, bottom).T
        low = up[left] @ np.where(rows >= top, rows, lists[0]).T + down[left] @ np.where(rows <= bottom, rows, lists[-1]).T
        own = query_ids[left, None] == ids
        low[own] = -np.inf
        limit = least[left]
        if n >= k:
            limit = np.maximum(limit, np.partition(low, n - k, axis=1)[:, n - k])
        possible = (high >= (limit - 2 * rounding[left])[:, None]) & ~own
        done = (possible.sum(axis=1) <= FEW * n) | (share == DEPTHS[-1])
        query, row = np.nonzero(possible & done[:, None])
        found.append((left[query], row))
        left = left[~done]
        if not len(left):
            break
    return tuple(map(np.concatenate, zip(*found)))


def top_scores(rows: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows with the highest inner product for each query:
    ``query_id``, ``rank`` (from 1), ``id_col`` and ``score``.

    Entries are read as ``floor(scale * entry)``, so scores are whole numbers.
    Rows with the query's own id don't count, ties go to the smaller id, and a
    query has fewer results only if there are fewer rows.  Vectors that are
    null or hold null or non-finite entries take no part, nor do rows without
    an id; shorter vectors end in zeros.  Of several queries with one id, the
    smallest vector is asked.  Other columns aren't read.
    """

    def whole(df: DataFrame) -> DataFrame:
        return df.where(usable(vector_col) & F.col(id_col).isNotNull()).select(id_col, vector_col)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, tuple] = {}
        asked: dict[int, pa.Array] = {}
        at = None
        for batch in batches:
            for i in range(len(batch)):
                row_block, row_ids, row_data, block, query_ids, query_data = (batch.column(c)[i] for c in range(6))
                if row_block != at:
                    at, ids = row_block, row_ids.values.to_numpy(zero_copy_only=False)
                    block_rows = np.frombuffer(row_data.as_buffer(), np.int64).reshape(len(ids), -1)
                    lists = np.sort(block_rows, axis=0)
                names = query_ids.values.to_numpy(zero_copy_only=False)
                vectors = np.frombuffer(query_data.as_buffer(), np.int64).reshape(len(names), -1)
                width = min(vectors.shape[1], block_rows.shape[1])  # beyond it, one side has zeros
                vectors, block = vectors[:, :width], block.as_py()
                held = best.get(block, (np.zeros(0, np.int64), np.zeros(0, np.int64), ids[:0]))
                least = np.full(len(names), -np.inf)
                ends = np.flatnonzero(np.bincount(held[0], minlength=len(names)) == k)
                least[ends] = held[1][np.searchsorted(held[0], ends, "right") - 1]
                query, row = candidates(block_rows[:, :width], ids, lists[:, :width], vectors, names, least, k)
                for a in range(0, len(query), PAIRS):
                    q, r = query[a : a + PAIRS], row[a : a + PAIRS]
                    score = np.einsum("ij,ij->i", vectors[q], block_rows[r, :width])
                    held = k_best(*map(np.concatenate, zip(held, (q, score, ids[r]))), k)
                best[block] = held
                asked[block] = names
        for block, (query, score, ids) in best.items():
            yield pa.record_batch([pa.array(asked[block][query]), pa.array(ids), pa.array(score)], ["query_id", id_col, "score"])

    asked = whole(queries).groupBy(id_col).agg(F.min(vector_col).alias(vector_col))
    asked = cut_lineage(packed(asked, id_col, vector_col, scale, QUERY_ENTRIES, "query"))
    pairs = packed(whole(rows), id_col, vector_col, scale, ROW_ENTRIES, "row").crossJoin(asked)
    kind = kind_of(rows, id_col)
    found = pairs.select("row_block", "row_ids", "row_data", "query_block", "query_ids", "query_data").mapInArrow(
        run, f"query_id {kind}, `{id_col}` {kind}, score long"
    )
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), id_col)
    found = found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
    return found.select("query_id", "rank", id_col, "score")


def top_score_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches, among all embeddings, of every fiftieth one."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return top_scores(vectors, vectors.where("vec_id % 50 = 0"))
