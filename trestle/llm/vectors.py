"""Checks and conversions of vector columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def complete(column: str) -> Column:
    """Whether there is a vector with components that are all finite numbers."""
    usable = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(usable & (F.size(column) > 0), F.lit(False))


def same_width(df: DataFrame, column: str) -> DataFrame:
    """The rows with zeros after each vector that is shorter than the longest one."""
    widest = df.agg(F.max(F.size(column))).first()[0] or 0
    kind = df.schema[column].dataType.elementType
    return df.withColumn(column, F.concat(column, F.array_repeat(F.lit(0).cast(kind), F.lit(widest) - F.size(column))))


def matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one width as the rows of an array of doubles."""
    flat = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return flat.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(vectors), -1)
