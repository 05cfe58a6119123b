"""Approximate aggregates with stated error bounds.

* Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``), a
  mergeable sketch: repeats, row order and partitioning do not change it.
* Quantiles use ``percentile_approx`` (Greenwald-Khanna summaries merged
  across tasks); the result is always a value present in the data.
* Frequent items use ``approx_top_k``, a mergeable sketch of at most ``capacity``
  keys per task, so one key holding a third of all rows is harmless. It names only
  keys that stand out from its error; ``approx_top`` counts some others as well, so
  flat data gives full results too.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_CAPACITY = 10_000


def approx_distinct(df: DataFrame, key: str, rsd: float = 0.01, name: str = "estimate") -> DataFrame:
    """One row: estimated number of distinct ``key`` values (double)."""
    return df.agg(F.approx_count_distinct(key, rsd).cast("double").alias(name))


def approx_distinct_by(df: DataFrame, group: str, key: str, rsd: float = 0.01, name: str = "estimate") -> DataFrame:
    """Per ``group``: estimated number of distinct ``key`` values (double)."""
    return df.groupBy(group).agg(F.approx_count_distinct(key, rsd).cast("double").alias(name))


def approx_quantiles(
    df: DataFrame, value: str, qs: Sequence[float] = (0.5, 0.9, 0.99), accuracy: int = 10000, name: str | None = None
) -> DataFrame:
    """One row per ``q``: a value of ``value`` whose rank is within N/accuracy of q·N."""
    out = name or value
    arr = df.agg(F.percentile_approx(value, list(qs), accuracy).alias("_v"))
    qarr = F.array(*[F.lit(float(q)) for q in qs])
    zipped = arr.select(F.explode(F.arrays_zip(qarr.alias("q"), F.col("_v").alias("v"))).alias("z"))
    return zipped.select(F.col("z.q").alias("q"), F.col("z.v").cast("bigint").alias(out))


def frequent_items(df: DataFrame, key: str, k: int, capacity: int = DEFAULT_CAPACITY) -> DataFrame:
    """Up to ``k`` most frequent keys with estimated counts ``est``, and the number of rows ``total``."""
    top = F.expr(f"approx_top_k(cast(`{key}` as string), {int(k)}, {int(max(k, capacity))})")
    found = df.agg(top.alias("top"), F.count(F.lit(1)).alias("total"))
    return found.select(F.explode("top").alias("top"), "total").select(
        F.col("top.item").alias("key"), F.col("top.count").cast("bigint").alias("est"), "total"
    )


def heavy_hitters(
    df: DataFrame, key: str, share: float = 0.01, capacity: int = DEFAULT_CAPACITY, name: str = "est"
) -> DataFrame:
    """Keys holding at least ``share`` of all rows, with estimated counts.

    The cut lies at three quarters of ``share``, so no key is missed and none
    below half of it appears as long as the sketch errs by less than a quarter.
    """
    items = frequent_items(df, key, int(2 / share), capacity)
    return items.where(F.col("est") >= F.col("total") * (0.75 * share)).select(F.col("key").alias(key), F.col("est").alias(name))


def some_counts(df: DataFrame, key: str, n: int) -> DataFrame:
    """Exact counts ``est`` of at least ``n`` keys, whichever they are, if ``df`` has twice as many.

    The keys fall into buckets by their hash, and the least hash of each bucket is
    counted. So memory is bounded by the buckets, not by the number of keys.
    """
    hashed = df.select(F.col(key).cast("string").alias("key")).withColumn("h", F.xxhash64("key"))
    chosen = hashed.groupBy(F.pmod("h", F.lit(8 * n + 1000)).alias("bucket")).agg(F.min("h").alias("h")).select("h")
    return hashed.join(F.broadcast(chosen), "h").groupBy("key").agg(F.count(F.lit(1)).alias("est"))


def approx_top(df: DataFrame, key: str, k: int = 10, capacity: int = DEFAULT_CAPACITY, name: str = "est") -> DataFrame:
    """Approximate top ``k`` keys by count (ties: greater key); fewer rows only if there are fewer keys."""
    if k < 0:
        raise ValueError(f"K must not be negative, got {k}")
    n = max(k, 1)
    found = frequent_items(df, key, n, max(2 * n, capacity)).select("key", "est", F.lit(False).alias("exact"))
    others = some_counts(df, key, n).select("key", "est", F.lit(True).alias("exact"))
    # A key that both name keeps its exact count.
    best = found.unionByName(others).groupBy("key").agg(F.max(F.struct("exact", "est"))["est"].alias("est"))
    top = best.orderBy(F.desc("est"), F.desc("key")).limit(k)
    return top.select(F.col("key").alias(key), F.col("est").alias(name))


def sampled_counts(
    df: DataFrame, key: str, fraction: float = 0.01, seed: int = 42, position: Sequence[str] = ("path", "offset")
) -> DataFrame:
    """Counts per key over a sample of rows, with the scaled-up estimate.

    A seeded hash of the row's ``position`` decides whether it is kept, so the
    same rows and seed give the same sample in any layout; copies of a row share
    its fate. Returns ``key``, ``sampled`` and ``est_visits`` = sampled / fraction.
    """
    if not 0.0 < fraction <= 1.0:
        raise ValueError(f"fraction must be in (0, 1], got {fraction}")
    scale = round(1.0 / fraction)
    lot = F.pmod(F.xxhash64(F.lit(seed), *position), F.lit(1_000_000))
    counted = df.where(lot < round(fraction * 1_000_000)).groupBy(key).agg(F.count(F.lit(1)).alias("sampled"))
    return counted.withColumn("est_visits", (F.col("sampled") * F.lit(scale)).cast("bigint"))
