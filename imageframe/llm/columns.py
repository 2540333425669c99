"""Keeping the columns that an operation doesn't know from getting in its way."""

from __future__ import annotations

from pyspark.sql import DataFrame


def plain_names(docs: DataFrame, *used: str) -> DataFrame:
    """``docs`` with every column but the ``used`` ones named by its place.

    An operation can then add columns of any name, and names may hold dots or
    spaces.  ``toDF`` gives the old names back.
    """
    return docs.toDF(*(name if name in used else f"column_{i}" for i, name in enumerate(docs.columns)))
