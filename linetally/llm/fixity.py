"""WARC fixity audit: two replicas of an archive set are compared by Merkle trees.

A record is known by its archive file and byte offset. The leaves of a tree are
digests of the records; above them stand ordered ranges of offsets, archive
files, groups of files and the root, each a digest of its ordered children. The
audit compares the roots and then goes down only where digests differ, so the
work below the leaves' digests follows the damage, not the size of the set.

Each damaged record gives one row: ``changed``, ``missing`` (only in the first
replica) or ``extra`` (only in the second). Repeated rows are part of a digest with
their number, so a record that one replica holds twice is ``changed``. A NULL
record differs from any text. Rows without a file are compared like any others; those
without an offset are compared by content, so a changed one is ``missing`` and ``extra``. Other columns are ignored. Two empty sets are equal.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.sinks.workspace import saved

#: Bytes of an offset range; an archive of 1 GB has about four thousand.
RANGE_BYTES = 1 << 18
FILE_GROUPS = 1024

#: Keys of the tree's levels from the leaves' parents to the root.
LEVELS = (["team", "archive", "part"], ["team", "archive"], ["team"], [])


def record_digests(records: DataFrame) -> DataFrame:
    """One row for each record (``archive``, ``offset``, ``record_id``): its digest and its place in the tree."""
    digest = F.coalesce(F.sha2(F.col("record").cast("binary"), 256), F.lit("no record"))
    archive, offset = F.coalesce("archive", F.lit("")), F.coalesce("offset", F.lit(-1))
    # Records without an offset are spread over ranges of their own by their digest.
    part = F.when(F.col("offset") >= 0, F.floor(F.col("offset") / RANGE_BYTES)).otherwise(-1 - F.pmod(F.xxhash64("digest"), F.lit(FILE_GROUPS)))
    one = records.select(archive.alias("archive"), offset.alias("offset"), "record_id", digest.alias("digest"))
    return one.groupBy("archive", "offset", "digest").agg(F.min("record_id").alias("record_id"), F.count("*").alias("n")).select(
        F.pmod(F.xxhash64("archive"), F.lit(FILE_GROUPS)).alias("team"), "archive",
        part.alias("part"), "offset", "record_id",
        F.concat_ws("x", "digest", "n").alias("digest"),
    )


def _above(children: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Digests of the ordered children that share ``keys``."""
    ordered = F.array_sort(F.collect_list(F.struct(*order, "digest")))
    text = F.array_join(F.transform(ordered, lambda x: F.concat_ws(":", *[x[c].cast("string") for c in order], x["digest"])), ",")
    return children.groupBy(*keys).agg(F.sha2(text.cast("binary"), 256).alias("digest"))


def merkle_levels(leaves: DataFrame) -> list[DataFrame]:
    """The inner nodes of the tree, level by level, the root last; each level is computed once, from the one below."""
    levels, below, order = [], leaves, ["offset"]
    for keys in LEVELS:
        below = saved(_above(below, keys, order), "tree-level")
        levels.append(below)
        order = keys[-1:]
    return levels


def _differing(one: DataFrame, two: DataFrame, keys: list[str]) -> DataFrame:
    """Keys whose digests differ or that only one side has."""
    a, b = (x.select(*keys, F.col("digest").alias(n)) for x, n in ((one, "a"), (two, "b")))
    return a.join(b, keys, "full").where(~F.col("a").eqNullSafe(F.col("b")))


def audit(first: DataFrame, second: DataFrame) -> DataFrame:
    """The records that differ between two replicas: ``archive``, ``offset``, ``record_id``, ``state``."""
    leaves = [saved(record_digests(x), "record-digests") for x in (first, second)]
    trees = [merkle_levels(x) for x in leaves]
    roots = [t.pop().first()["digest"] for t in trees]
    if roots[0] == roots[1]:
        leaves = [x.limit(0) for x in leaves]
    bad: DataFrame | None = None
    for k in range(len(LEVELS) - 2, -1, -1):
        sides = [t[k] if bad is None else t[k].join(bad, LEVELS[k + 1], "left_semi") for t in trees]
        bad = _differing(*sides, LEVELS[k]).select(*LEVELS[k])
    keys = ["archive", "offset", "loose"]

    def side(x: DataFrame, name: str) -> DataFrame:
        loose = F.when(F.col("offset") < 0, F.substring_index("digest", "x", 1)).otherwise(F.lit(""))
        found = x.join(bad, LEVELS[0], "left_semi").groupBy("archive", "offset", loose.alias("loose"))
        return found.agg(F.min("record_id").alias(f"{name}_id"), F.array_sort(F.collect_list("digest")).alias(name))

    state: Column = F.when(F.col("b").isNull(), "missing").when(F.col("a").isNull(), "extra").otherwise("changed")
    both = reduce(lambda a, b: a.join(b, keys, "full"), (side(x, n) for x, n in zip(leaves, "ab")))
    return both.where(~F.col("a").eqNullSafe(F.col("b"))).select(*keys[:2], F.coalesce("a_id", "b_id").alias("record_id"), state.alias("state"))
