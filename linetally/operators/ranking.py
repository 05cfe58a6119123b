"""Top-K rules.

Ranking is by value descending with ties broken by the greater key in byte
(code-point) order, the rule of the project's checker. A global top K is an
``orderBy(...).limit(k)``, which Spark runs as a per-partition top K followed
by a merge of at most K rows per partition. A top K per group uses
``row_number() <= k``, which Spark plans with a partial group limit before
the shuffle, so a hot group never sends more than K rows per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _check_k(k: int) -> int:
    if k < 0:
        raise ValueError(f"K must not be negative, got {k}")
    return int(k)


def top_k(counts: DataFrame, k: int = 10, key: str = "ip", value: str = "visits") -> DataFrame:
    """The ``k`` rows with the greatest ``value``; ties go to the greater ``key``.

    Rows are candidates as they are: repeated keys are not merged and two
    equal rows take two slots. Ordered by value, then key, both descending.
    K = 0 gives no rows; a negative K raises ``ValueError``.
    """
    k = _check_k(k)
    return counts.select(key, value).orderBy(F.desc_nulls_last(value), F.desc_nulls_last(key)).limit(k)


def top_k_distinct_counts(counts: DataFrame, k: int = 10, key: str = "ip", value: str = "visits") -> DataFrame:
    """The ``k`` greatest distinct values, each with the greatest key holding it."""
    k = _check_k(k)
    per_value = counts.groupBy(value).agg(F.max(key).alias(key))
    return per_value.select(key, value).orderBy(F.desc_nulls_last(value)).limit(k)


def top_k_per_group(
    df: DataFrame,
    group: str,
    k: int = 10,
    key: str = "ip",
    value: str = "visits",
    rank: str = "rank",
) -> DataFrame:
    """Ranks 1..k of ``key`` by ``value`` within each ``group`` (ties: greater key)."""
    k = _check_k(k)
    w = Window.partitionBy(group).orderBy(F.desc_nulls_last(value), F.desc_nulls_last(key))
    ranked = df.withColumn(rank, F.row_number().over(w))
    return ranked.where(F.col(rank) <= k).select(group, key, value, F.col(rank).cast("int").alias(rank))
