"""Columns of vectors: which can be used, their whole parts, and their matrix inside a task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Whole parts are held to this size, so that inner products and squared
#: distances of some hundred components stay exact in doubles.
LARGEST = 2.0**22


def finite(values: Column) -> Column:
    """Whether a vector exists and none of its components is null, NaN or infinite."""
    known = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(known, F.lit(False))


def whole_parts(values: Column, scale: int, largest: float = LARGEST) -> Column:
    """``floor(scale * x)`` of every component of ``finite`` vectors; those beyond ``largest`` count as that."""
    return F.transform(
        values,
        lambda x: F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(largest)), F.lit(-largest))).cast("double"),
    )


def matrix(lists: pa.ListArray, width: int, dtype: type = np.float64) -> np.ndarray:
    """The vectors as rows of ``dtype``, shorter ones filled up with zeros."""
    sizes = lists.value_lengths().to_numpy()
    values = lists.flatten().to_numpy().astype(dtype, copy=False)
    if (sizes == width).all():
        return values.reshape(len(sizes), width)
    rows = np.zeros((len(sizes), width), dtype)
    rows[np.arange(width) < sizes[:, None]] = values
    return rows
