"""Operators over file-system listings (``path``, ``kind``, ``length``, ...)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linetally.operators.aggregates import checked_sum
from linetally.sources.listing import data_files


def file_inventory(entries: DataFrame, root: str | None = None) -> DataFrame:
    """Data files (non-empty, no hidden name on the path) as ``path``, ``length``."""
    return data_files(entries, root)


def ancestor_folders(path: Column) -> Column:
    """Every folder path that has ``path`` below it, as written in a listing.

    For ``s://a/x/y/f`` that is ``s://a/``, ``s://a/x`` and ``s://a/x/y``: each
    prefix ending just before a '/', and the same prefix with its '/' kept, so
    that a root listed with a trailing slash is found too. Built with array
    functions, so the expansion stays in generated code.
    """
    parts = F.split(path, "/", -1)
    n = F.size(parts)
    idx = F.sequence(F.lit(1), n - 1)
    bare = F.transform(idx, lambda i: F.array_join(F.slice(parts, 1, i), "/"))
    slashed = F.transform(bare, lambda p: F.concat(p, F.lit("/")))
    return F.array_distinct(F.concat(bare, slashed))


def dir_usage(entries: DataFrame) -> DataFrame:
    """Per directory: ``files`` and ``bytes`` of all files below it at any depth.

    Files are first added up per folder that holds them. Only these folders are
    expanded to their ancestor paths (bounded by path depth) and added up again;
    the directory list is then joined on equality.
    """
    name = F.substring_index("path", "/", -1)
    folder = F.substring(F.col("path"), F.lit(1), F.length("path") - F.length(name))
    files = entries.where((F.col("kind") == F.lit("File")) & F.col("path").contains("/"))
    held = files.groupBy(folder.alias("folder")).agg(F.count(F.lit(1)).alias("files"), checked_sum("length", "bytes"))
    above = held.select(F.explode(ancestor_folders(F.col("folder"))).alias("dir"), "files", "bytes")
    usage = above.groupBy("dir").agg(F.sum("files").alias("files"), checked_sum("bytes"))
    dirs = entries.where(F.col("kind") == F.lit("Directory")).select(F.col("path").alias("dir"))
    joined = dirs.join(usage, "dir", "left")
    return joined.select(
        "dir",
        F.coalesce("files", F.lit(0)).cast("bigint").alias("files"),
        F.coalesce("bytes", F.lit(0)).cast("bigint").alias("bytes"),
    )


def largest_files(entries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest files, hidden ones included; ties go to the smaller path."""
    if k < 0:
        raise ValueError(f"K must not be negative, got {k}")
    files = entries.where(F.col("kind") == F.lit("File")).select(
        "path",
        "length",
        "replication",
        (F.col("length") * F.col("replication").cast("bigint")).alias("stored"),
    )
    return files.orderBy(F.desc("length"), F.asc("path")).limit(k)


def small_file_plan(files: DataFrame, target: int = 134_217_728, chunks: int = 1024) -> DataFrame:
    """Which small files (under half of ``target`` bytes) of a folder and ending to merge into which new file.

    All small files of a folder and ending are laid end to end; those that start within
    the same half of ``target`` become one new file. So none is longer than ``target``, and B bytes
    give at most 1 + 2·B/``target`` new files. The running total is taken over hashed chunks
    first and then within each chunk, so one huge folder is spread over many tasks.
    """
    name = F.substring_index("path", "/", -1)
    folder = F.substring(F.col("path"), F.lit(1), F.length("path") - F.length(name) - 1)
    ending = F.when(name.contains("."), F.concat(F.lit("."), F.substring_index(name, ".", -1))).otherwise(F.lit(""))
    small = files.where(F.col("length") * 2 < target).select(
        "path", "length", folder.alias("folder"), ending.alias("ending"), F.pmod(F.xxhash64("path"), F.lit(chunks)).alias("chunk")
    )
    sums = small.groupBy("folder", "ending", "chunk").agg(F.sum("length").alias("bytes"))
    earlier = Window.partitionBy("folder", "ending").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("folder", "ending", "chunk", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("start"))
    before = Window.partitionBy("folder", "ending", "chunk").orderBy("path").rowsBetween(Window.unboundedPreceding, -1)
    placed = small.withColumn("before", F.coalesce(F.sum("length").over(before), F.lit(0))).join(starts, ["folder", "ending", "chunk"])
    return placed.select("path", "length", "folder", "ending", F.expr(f"(start + before) * 2 div {target}").alias("new_file"))
