"""Idempotent streaming sinks built on ``foreachBatch``.

A changelog sink writes the rows each micro-batch emits (in update mode: the
keys whose values changed) to ``<root>/epoch=<id>/``. Each epoch is written to
a hidden staging folder and renamed into place, and an epoch already present
is skipped, so a micro-batch replayed after a failure is written once. The
current table is the latest row per key over all epochs. Every
``compact_every`` epochs the writer also folds the log into
``<root>/base=<id>/`` (latest row per key up to that epoch); readers take the
newest base and only the epochs after it, so reads do not grow with the
age of the stream.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.sinks import fs


def epoch_dir(root: str, epoch: int) -> str:
    return f"{root.rstrip('/')}/epoch={epoch:012d}"


def write_epoch(df: DataFrame, root: str, epoch: int) -> None:
    """Write one micro-batch's rows atomically, once per epoch."""
    spark = df.sparkSession
    target = epoch_dir(root, epoch)
    if fs.exists(spark, target):
        return
    staging = f"{root.rstrip('/')}/_staging-{epoch}-{uuid.uuid4().hex[:8]}"
    try:
        df.write.mode("errorifexists").parquet(staging)
        fs.mkdirs(spark, root)
        fs.rename(spark, staging, target)
    finally:
        fs.delete_own(spark, staging)


def reused(fn: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """Run a multi-write ``foreachBatch`` function on a persisted micro-batch.

    Without it, every action on the micro-batch DataFrame recomputes the
    batch: the scan and the stateful aggregation. The persisted rows are
    the keys that changed in the batch, and are released afterwards.
    """

    def run(df: DataFrame, epoch: int) -> None:
        df.persist()
        try:
            fn(df, epoch)
        finally:
            df.unpersist()

    return run


def changelog_writer(
    root: str, schema: str | None = None, keys: Sequence[str] | None = None, compact_every: int = 100
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each micro-batch to a changelog.

    With ``schema`` and ``keys``, the log is compacted every ``compact_every``
    epochs by the same writer, between micro-batches.
    """

    def write(df: DataFrame, epoch: int) -> None:
        write_epoch(df, root, epoch)
        if keys and schema and (epoch + 1) % compact_every == 0:
            compact_changelog(df.sparkSession, root, schema, keys, epoch)

    return write


def _marks(spark: SparkSession, root: str, prefix: str) -> list[int]:
    return sorted(int(n.split("=", 1)[1]) for n in fs.list_names(spark, root) if n.startswith(prefix + "="))


def compact_changelog(spark: SparkSession, root: str, schema: str, keys: Sequence[str], upto: int) -> None:
    """Write the latest row per key up to epoch ``upto`` as ``base=<upto>``."""
    target = f"{root.rstrip('/')}/base={upto:012d}"
    if fs.exists(spark, target):
        return
    latest = latest_per_key(spark, root, schema, keys, upto=upto)
    staging = f"{root.rstrip('/')}/_staging-base-{uuid.uuid4().hex[:8]}"
    try:
        latest.write.mode("errorifexists").parquet(staging)
        fs.rename(spark, staging, target)
    finally:
        fs.delete_own(spark, staging)


def epochs(spark: SparkSession, root: str) -> list[int]:
    return _marks(spark, root, "epoch")


def read_changelog(spark: SparkSession, root: str, schema: str, upto: int | None = None) -> DataFrame:
    """Every row still needed to know the current table, with its ``epoch``.

    That is the newest base (rows tagged with the base's epoch) and the epochs
    after it, up to ``upto`` if given.
    """
    root = root.rstrip("/")
    bases = [b for b in _marks(spark, root, "base") if upto is None or b <= upto]
    base = bases[-1] if bases else -1
    parts = []
    if bases:
        parts.append(spark.read.schema(schema).parquet(f"{root}/base={base:012d}").withColumn("epoch", F.lit(base).cast("long")))
    later = [e for e in epochs(spark, root) if e > base and (upto is None or e <= upto)]
    if later:
        paths = [epoch_dir(root, e) for e in later]
        parts.append(spark.read.schema(schema + ", epoch long").option("basePath", root).parquet(*paths))
    if not parts:
        return spark.createDataFrame([], schema + ", epoch long")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def latest_per_key(spark: SparkSession, root: str, schema: str, keys: Sequence[str], upto: int | None = None) -> DataFrame:
    """The current table: for each key, its row from the latest epoch that emitted it."""
    log = read_changelog(spark, root, schema, upto)
    values = [c for c in log.columns if c not in keys and c != "epoch"]
    return log.groupBy(*keys).agg(*[F.max_by(c, "epoch").alias(c) for c in values])


def latest_epoch(spark: SparkSession, root: str, schema: str, before: int | None = None) -> DataFrame:
    """Rows of the newest epoch (older than ``before`` if given); empty if none."""
    found = [e for e in epochs(spark, root) if before is None or e < before]
    if not found:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(epoch_dir(root, found[-1]))
