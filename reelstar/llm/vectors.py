"""Small helpers shared by the operators on vectors of whole numbers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def fixed_point(vector: Column, steps: int = 256) -> Column:
    """A vector's components in whole ``steps``-ths, rounded down. Null if the
    vector is null or empty, or holds a null or non-finite component."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when((F.size(vector) > 0) & finite, F.transform(vector, lambda x: F.floor(x.cast("double") * steps)))


def matrix(column: pa.ListArray, kind: type) -> np.ndarray:
    """A column of lists of one length, without nulls, as the rows of a matrix."""
    return column.flatten().to_numpy().astype(kind, copy=False).reshape(len(column), -1)
