"""Embedding vectors as fixed-point numbers, which add up alike in any order."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Largest 64-bit number that is also a double; larger entries are set to it.
LARGEST = 2.0**63 - 1024


def usable(vector_col: str) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    return F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))


def fixed_point(vectors: pa.Array, scale: int, width: int = 0) -> np.ndarray:
    """One row of ``floor(scale * entry)`` for each vector.

    Rows have at least ``width`` columns; shorter vectors end in zeros."""
    sizes = pc.list_value_length(vectors).to_numpy(zero_copy_only=False).astype(np.int64)
    entries = np.floor(vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False) * scale)
    out = np.zeros((len(sizes), max(width, sizes.max(initial=0))), np.int64)
    row = np.repeat(np.arange(len(sizes)), sizes)
    out[row, np.arange(len(row)) - (np.cumsum(sizes) - sizes)[row]] = np.clip(entries, -LARGEST, LARGEST)
    return out
