"""Vector columns as numpy matrices.

Tasks that go over the same vectors again and again read them as one binary
value a row, which becomes a matrix without a copy.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(vector: Column) -> Column:
    """Whether a vector is there and holds neither nulls nor non-finite numbers."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    return F.coalesce(vector.isNotNull() & usable, F.lit(False))


def longest(vectors: DataFrame) -> int:
    """Greatest length of the column `vector`; 0 without rows."""
    return vectors.agg(F.max(F.size("vector"))).first()[0] or 0


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Rows of a list column as doubles, filled up with zeros to `width`."""
    lengths = np.diff(vectors.offsets.to_numpy())
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if (lengths == width).all():
        return values.reshape(-1, width)
    rows = np.zeros((len(lengths), width))
    rows[np.arange(width) < lengths[:, None]] = values
    return rows


def to_binary(rows: np.ndarray) -> pa.Array:
    """One binary value for each row of a matrix."""
    rows = np.ascontiguousarray(rows)
    ends = np.arange(len(rows) + 1, dtype=np.int32) * np.int32(rows.itemsize * rows.shape[1])
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(rows)])


def from_binary(column: pa.Array, kind: type, width: int) -> np.ndarray:
    """The matrix that `to_binary` made a column from."""
    if not len(column):
        return np.zeros((0, width), kind)
    _, ends, data = column.buffers()
    ends = np.frombuffer(ends, np.int32)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[ends[0] : ends[-1]].view(kind).reshape(-1, width)
