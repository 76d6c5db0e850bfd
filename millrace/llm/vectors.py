"""Vector columns as NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: str) -> Column:
    """True for a vector that isn't null or empty and has only finite components."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(F.col(vector).isNotNull() & (F.size(vector) > 0) & ~odd, F.lit(False))


def matrix(column: pa.Array, width: int, kind: type = np.float64) -> np.ndarray:
    """One row per vector; shorter ones are filled up with zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = pc.list_value_length(column).to_numpy(zero_copy_only=False).astype(np.int64)
    values = pc.list_flatten(column).to_numpy(zero_copy_only=False)
    if (sizes == width).all():
        return values.reshape(-1, width).astype(kind)
    out = np.zeros((len(sizes), width), kind)
    out[np.arange(width) < sizes[:, None]] = values
    return out
