"""Relational views of Spark ML vectors.

Spark ML stores a vector as a user-defined type over a struct (``type``,
``size``, ``indices``, ``values``), so a sparse vector can be unpacked into index
and value arrays without leaving the JVM or materialising the dense width.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def vector_arrays(vec: Column) -> tuple[Column, Column]:
    """The indices and the values of a vector's stored entries, as two arrays of equal length.

    Sparse vectors keep their stored entries (explicit zeros included); dense
    vectors list every position.
    """
    s = F.unwrap_udt(vec)
    dense_idx = F.sequence(F.lit(0), F.greatest(F.size(s["values"]) - 1, F.lit(0)))
    idx = F.when(s["type"] == 0, s["indices"]).otherwise(
        F.when(F.size(s["values"]) > 0, dense_idx).otherwise(F.array().cast("array<int>"))
    )
    return idx, s["values"]


def vector_entries(vec: Column) -> Column:
    """The entries of ``vector_arrays`` as ``array<struct<index:int, value:double>>``."""
    idx, values = vector_arrays(vec)
    return F.arrays_zip(idx.alias("index"), values.alias("value"))

