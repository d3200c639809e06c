"""Reading embedding columns, shared by the operators on vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def all_finite(vector: Column) -> Column:
    """Whether a vector is there and none of its entries is null, infinite or not a number."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(whole, F.lit(False))


def common_size(vectors: DataFrame, column: str) -> int:
    """The length that most vectors have, the greater one of two as frequent; 0 without any."""
    sizes = vectors.groupBy(F.size(column).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return sizes["size"] if sizes else 0


def matrix(lists: pa.ListArray) -> np.ndarray:
    """Vectors of equal length as rows of a matrix."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)
