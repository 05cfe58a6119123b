"""File-system listings as tables.

A listing table has one row per entry: ``path`` (full URI), ``kind``
('Directory' or 'File'), ``permission``, ``replication``, ``length`` and
``modified``. :func:`list_files` builds the data-file part of such a table
from a real file system with Spark's ``binaryFile`` source, never reading
file contents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _below(root: str, path: Column) -> Column:
    """True for paths strictly below ``root``."""
    base = root if root.endswith("/") else root + "/"
    return path.startswith(base)


def relative_segments(path: Column) -> Column:
    """Path segments after ``scheme://authority/`` (or after a leading '/')."""
    no_scheme = F.regexp_replace(path, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/]*", "")
    return F.filter(F.split(no_scheme, "/", -1), lambda s: s != F.lit(""))


def is_hidden_name(name: Column) -> Column:
    """Hadoop's hidden-file rule: a leading '_' or '.', unless an '_' name holds '='."""
    return name.startswith(".") | (name.startswith("_") & ~name.contains("="))


def has_hidden_segment(path: Column) -> Column:
    """True when the entry's name or any folder on its path is hidden."""
    return F.exists(relative_segments(path), is_hidden_name)


def list_entries(entries: DataFrame, root: str) -> DataFrame:
    """Every directory and file below ``root`` at any depth, the root excluded.

    Hidden and empty entries are included. Columns: kind, permission,
    replication, length, path.
    """
    return entries.where(_below(root, F.col("path"))).select("kind", "permission", "replication", "length", "path")


def data_files(entries: DataFrame, root: str | None = None, with_modified: bool = False) -> DataFrame:
    """Data files of a listing: non-empty files with no hidden name on their path.

    ``root`` limits the result to entries below it (``None`` keeps the whole
    namespace). Returns ``path`` and ``length`` (and ``modified`` if asked).
    """
    cond = (F.col("kind") == F.lit("File")) & (F.col("length") > 0) & ~has_hidden_segment(F.col("path"))
    if root is not None:
        cond = cond & _below(root, F.col("path"))
    cols = ["path", "length"] + (["modified"] if with_modified else [])
    return entries.where(cond).select(*cols)


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Data files under ``root`` on a real file system: path, length, modified.

    Uses the ``binaryFile`` source with recursive lookup and selects only
    metadata columns, so file contents are never read. Like any Spark file
    scan it skips hidden names and directories; the file list itself is built
    on the driver, so its size is bounded by the number of files.
    """
    df = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    return df.where(F.col("length") > 0).select(
        "path", "length", F.col("modificationTime").alias("modified")
    )
