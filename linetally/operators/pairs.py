"""Integer-pair operators: total order with duplicates dropped, and group minima.

Order is true signed 64-bit order on both columns. The sort is a range
exchange followed by parallel sorts, so no single task orders all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sort_distinct_pairs(pairs: DataFrame) -> DataFrame:
    """Each distinct (k, v) once, ascending by k then v."""
    return pairs.select("k", "v").distinct().orderBy("k", "v")


def group_min(pairs: DataFrame) -> DataFrame:
    """One row per k with ``min_v``, the least v of its group."""
    return pairs.groupBy("k").agg(F.min("v").alias("min_v"))
