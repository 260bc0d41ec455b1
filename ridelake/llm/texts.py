"""Helpers that several text operators share."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 1 << 20
BROADCAST_ROWS = 500_000


def blocks(batches: Iterable[pa.RecordBatch], column: int | str = 1, size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows in blocks whose texts have about ``size`` bytes together (one
    row at least), so memory doesn't depend on how many rows a batch has."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        block = np.cumsum(lengths.astype(np.int64)) // size
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(batch)]
        yield from (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a)


def join_small(df: DataFrame, small: DataFrame, on: list[str], how: str = "inner") -> DataFrame:
    """Joins a materialised table that is usually small: broadcast if it has at
    most ``BROADCAST_ROWS`` rows, by a shuffle otherwise."""
    if small.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS:
        small = F.broadcast(small)
    return df.join(small, on, how)


def kind_of(df: DataFrame, column: str) -> str:
    return df.schema[column].dataType.simpleString()
