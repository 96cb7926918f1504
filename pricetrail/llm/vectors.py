"""Embeddings as vectors of integers, so that sums and products are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEPS = 256
LARGEST = 1 << 22


def integer_vectors(table: DataFrame) -> DataFrame:
    """Add ``point``, the embedding with each component x as ``floor(256 * x)``.

    Leaves out rows whose embedding is null or has a component that is null, not
    finite or beyond 2^22 steps in size (16,384); such products would not be
    exact in double precision.
    """
    fits = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) * STEPS <= LARGEST))
    return table.where(fits).withColumn("point", F.transform(
        "embedding", lambda x: F.floor(x.cast("double") * STEPS).cast("int")))


def matrix(column: pa.Array, size: int) -> np.ndarray:
    """Lists of ``size`` numbers as the rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), size)
