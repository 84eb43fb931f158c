"""Vector columns: which rows take part, and how they reach numpy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """Whether a vector and all its components are there and finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite, F.lit(False))


def filled(vector: Column, size: int, zero: Column) -> Column:
    """``vector`` with zeros added up to ``size`` components."""
    return F.concat(vector, F.array_repeat(zero, F.lit(size) - F.size(vector)))


def matrix(lists: pa.ListArray, size: int) -> np.ndarray:
    """The rows of a batch as a matrix; each list has ``size`` components."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), size)
