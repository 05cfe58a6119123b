"""A folder-based store of committed batches for incremental and upsert jobs.

Layout under the store's root::

    commits/<seq>/<part>/    rows contributed by the commit, per named part (Parquet)
    commits/<seq>/batches/   ids of the input batches the commit applied
    compactions/<seq>/       merged parts and batch ids of commits 1..seq

A commit is written into a hidden staging folder and published with one
folder rename, so a stop or a failed task leaves either the whole commit or
nothing. Batch ids recorded with a commit make re-applying a batch a no-op.
Readers merge the committed rows (for example, summing counts per key), so
a commit costs work in proportion to its own batches, not to the store.
Compaction writes the merged rows once; readers then take the newest
compaction and only the commits after it.
Rename is atomic on HDFS and local file systems; object stores need a
committer that provides the same guarantee.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.sinks import fs

BATCH_SCHEMA = "batch_id string"
KEPT_SCHEMA = "slice string, seq long"

# Batch-id lists up to this many rows are broadcast to the input scan (a few
# tens of MB at most); larger lists are joined with a shuffle, where
# adaptive execution splits skewed batches.
BROADCAST_BATCH_IDS = 200_000


def with_batch_ids(df: DataFrame, ids: DataFrame, how: str, col: str = "batch_id", n: int | None = None) -> DataFrame:
    """Semi- or anti-join rows to a batch-id list, broadcasting the list when its size is checked small.

    Broadcasting keeps the (large, possibly skewed) input from being
    shuffled by batch id.
    """
    count = ids.count() if n is None else n
    side = F.broadcast(ids) if count <= BROADCAST_BATCH_IDS else ids
    return df.join(side, col, how)


class BatchStore:
    """Committed batches of rows under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _seqs(self, kind: str) -> list[int]:
        return sorted(int(n) for n in fs.list_names(self.spark, f"{self.root}/{kind}") if n.isdigit())

    def _base(self) -> int:
        """Sequence number covered by the newest compaction (0 if none)."""
        seqs = self._seqs("compactions")
        return seqs[-1] if seqs else 0

    def _sources(self, part: str) -> list[str]:
        base = self._base()
        paths = [f"{self.root}/compactions/{base:08d}/{part}"] if base else []
        return paths + [f"{self.root}/commits/{s:08d}/{part}" for s in self._seqs("commits") if s > base]

    def applied_batches(self) -> DataFrame:
        """One row per batch id already committed."""
        paths = self._sources("batches")
        if not paths:
            return self.spark.createDataFrame([], BATCH_SCHEMA)
        return self.spark.read.schema(BATCH_SCHEMA).parquet(*paths).distinct()

    def pending(self, df: DataFrame, batch_col: str = "batch_id") -> DataFrame:
        """Rows of ``df`` whose batch has not been committed yet."""
        done = self.applied_batches().withColumnRenamed("batch_id", batch_col)
        return with_batch_ids(df, done, "left_anti", batch_col)

    def _publish(self, kind: str, write: Callable[[str], None]) -> int:
        staging = f"{self.root}/_staging-{uuid.uuid4().hex[:12]}"
        try:
            write(staging)
            fs.mkdirs(self.spark, f"{self.root}/{kind}")
            for _ in range(100):
                seqs = self._seqs(kind)
                seq = (seqs[-1] + 1) if seqs else 1
                target = f"{self.root}/{kind}/{seq:08d}"
                if fs.rename(self.spark, staging, target):
                    return seq
                if not fs.exists(self.spark, target):
                    raise OSError(f"could not publish {staging} as {target}")
                # Another writer took this number first; try the next one.
            raise OSError(f"could not publish {staging}: too many concurrent commits")
        finally:
            fs.delete_own(self.spark, staging)

    def commit(self, parts: dict[str, DataFrame], batch_ids: DataFrame) -> int:
        """Atomically add named parts of rows and record ``batch_ids`` (column ``batch_id``).

        Each part is its own folder in the commit (for example one per
        output route), so parts stay apart and are read back by name. A name
        that ends with ``=`` is a column: one write makes a part
        ``<column>=<value>`` of the rows with each value.
        """

        def write(staging: str) -> None:
            for name, data in parts.items():
                if name.endswith("="):
                    data.write.mode("append").partitionBy(name[:-1]).parquet(staging)
                else:
                    data.write.mode("errorifexists").parquet(f"{staging}/{name}")
            batch_ids.select(F.col("batch_id").cast("string")).distinct().write.parquet(
                f"{staging}/batches"
            )

        return self._publish("commits", write)

    def committed_rows(self, schema: str, part: str = "data") -> DataFrame:
        """All rows committed so far to the part ``part`` (newest compaction plus later commits)."""
        paths = [p for p in self._sources(part) if fs.exists(self.spark, p)]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def compact(self, merged: dict[str, DataFrame]) -> int | None:
        """Publish merged parts covering every commit so far; returns the covered sequence.

        ``merged`` maps each part to its merged rows, computed by the caller
        from :meth:`committed_rows` with the store's merge rule. Commits that
        arrive later are read on top of the compaction. Run it from the
        store's single writer, between commits: a commit landing while the
        merged rows are computed would be covered without being included.
        """
        seqs = self._seqs("commits")
        if not seqs or seqs[-1] == self._base():
            return None
        upto = seqs[-1]
        batches = self.applied_batches()
        staging = f"{self.root}/_staging-{uuid.uuid4().hex[:12]}"
        try:
            for name, df in merged.items():
                df.write.mode("errorifexists").parquet(f"{staging}/{name}")
            batches.write.parquet(f"{staging}/batches")
            fs.mkdirs(self.spark, f"{self.root}/compactions")
            if not fs.rename(self.spark, staging, f"{self.root}/compactions/{upto:08d}"):
                return None
        finally:
            fs.delete_own(self.spark, staging)
        return upto

    def latest_part(self, schema: str, part: str) -> DataFrame:
        """Rows of ``part`` in the newest commit only (for stores rewritten whole)."""
        seqs = self._seqs("commits")
        if not seqs:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.root}/commits/{seqs[-1]:08d}/{part}")

    def slices(self, column: str) -> dict[str, int]:
        """For a table rewritten slice by slice: each value of ``column`` and the commit that holds its rows.

        Such a commit has a part ``<column>=`` with the slices it wrote and a part
        ``kept`` (see :meth:`kept_slices`) that names the commits of all others.
        """
        seqs = self._seqs("commits")
        if not seqs:
            return {}
        newest = f"{self.root}/commits/{seqs[-1]:08d}"
        kept = self.spark.read.schema(KEPT_SCHEMA).parquet(f"{newest}/kept").collect()
        names = [n for n in fs.list_names(self.spark, newest) if n.startswith(f"{column}=")]
        return {r["slice"]: r["seq"] for r in kept} | {n.partition("=")[2]: seqs[-1] for n in names}

    def kept_slices(self, slices: dict[str, int]) -> DataFrame:
        """The part ``kept`` of a commit that leaves ``slices`` as they are."""
        return self.spark.createDataFrame(sorted(slices.items()), KEPT_SCHEMA).coalesce(1)

    def slice_folders(self, column: str, slices: dict[str, int]) -> list[str]:
        """Folders of ``slices`` in the order of their values."""
        return [f"{self.root}/commits/{seq:08d}/{column}={value}" for value, seq in sorted(slices.items())]
