"""Vectors as whole numbers, so that sums and products are exact in any order."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Scaled components stay within this on either side; sums of products then fit 64 bits.
LIMIT = 1 << 24


def usable_vectors(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Rows whose vector has no null or non-finite component and the most common length."""
    rows = vectors.where(whole(F.col(column)))
    usual = (rows.groupBy(F.size(column).alias("length")).count()
             .orderBy(F.desc("count"), "length").first())
    return rows.where(F.size(column) == (usual["length"] if usual else 0))


def whole(vector: Column) -> Column:
    """Whether a vector is neither null nor empty and all of its components are finite."""
    return F.coalesce((F.size(vector) > 0) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def integer_matrix(column: pa.Array, scale: int) -> np.ndarray:
    """``floor(scale * x)`` of each component x, one row per vector of a list column."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.clip(np.floor(values * scale), -LIMIT, LIMIT).astype(np.int64).reshape(len(column), -1)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the integer rows of ``a`` with those of ``b``."""
    if len(a) and len(b) and int(np.abs(a).max()) * int(np.abs(b).max()) * a.shape[1] < 1 << 53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)  # doubles hold these exactly
    return a @ b.T
