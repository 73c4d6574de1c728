"""Tables of embedding vectors: which rows are usable, and blocks of them as NumPy arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Entries of this size or more count as broken, like infinity: squared distances would not fit a long.
TOO_LARGE = float(1 << 19)


def usable(rows: DataFrame, vector_col: str = "embedding", dimension: int | None = None) -> DataFrame:
    """Rows whose vector is complete: not null, without null, non-finite or broken entries.

    All vectors must be equally long to be compared. ``dimension`` names that
    length; without it, the commonest length is counted in a pass of its own.
    Empty vectors are never usable.
    """
    vector = F.col(vector_col)
    sound = rows.filter(F.coalesce(F.forall(vector, _sound), F.lit(False)) & (F.size(vector) > 0))
    if dimension is None:
        commonest = sound.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), "length").first()
        dimension = commonest["length"] if commonest else 1
    return sound.filter(F.size(vector) == dimension)


def _sound(entry: Column) -> Column:
    # a comparison with null is null, and NaN is greater than any number
    return F.coalesce(F.abs(entry) < TOO_LARGE, F.lit(False))


def matrix(column: pa.Array) -> np.ndarray:
    """A batch of equally long vectors as doubles, one row per vector."""
    flat = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)
