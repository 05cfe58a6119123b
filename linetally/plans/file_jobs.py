"""Jobs over the ``fs_entries`` file-system listing table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linetally.operators import files
from linetally.sources import listing
from linetally.sources.tables import read_table

FS_ENTRIES = "fs_entries"
# Folder listed by the recursive-listing job.
LISTING_ROOT = "hdfs://nn1.cluster.test:8020/data/weblogs"


def _entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, FS_ENTRIES)


def file_inventory(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Data files below ``root`` (default: the whole namespace): path and length."""
    return files.file_inventory(_entries(spark, tables_dir), root)


# A path is hidden when any segment after the authority starts with '.' or
# with '_' without holding '='.
FILE_INVENTORY_SQL = (
    "SELECT path, length FROM fs_entries WHERE kind = 'File' AND length > 0 AND NOT list_bool_or(list_transform("
    "list_filter(string_split(regexp_replace(path, '^[A-Za-z][A-Za-z0-9+.-]*://[^/]*', ''), '/'), lambda s: s <> ''), "
    "lambda s: starts_with(s, '.') OR (starts_with(s, '_') AND NOT contains(s, '='))))"
)


def list_entries(spark: SparkSession, tables_dir: str, root: str = LISTING_ROOT) -> DataFrame:
    """Every entry below ``root``, hidden and empty ones included."""
    return listing.list_entries(_entries(spark, tables_dir), root)


LIST_ENTRIES_SQL = (
    "SELECT kind, permission, replication, length, path FROM fs_entries WHERE starts_with(path, '" + LISTING_ROOT + "/')"
)


def dir_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files and bytes below each directory at any depth."""
    return files.dir_usage(_entries(spark, tables_dir))


DIR_USAGE_SQL = (
    "SELECT d.path AS dir, count(f.path) AS files, coalesce(sum(f.length), 0)::BIGINT AS bytes "
    "FROM (SELECT path FROM fs_entries WHERE kind = 'Directory') d "
    "LEFT JOIN (SELECT path, length FROM fs_entries WHERE kind = 'File') f "
    "ON starts_with(f.path, CASE WHEN ends_with(d.path, '/') THEN d.path ELSE d.path || '/' END) GROUP BY d.path"
)


def largest_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten largest files with their stored size."""
    return files.largest_files(_entries(spark, tables_dir), 10)


LARGEST_FILES_SQL = (
    "SELECT path, length, replication, (length * replication)::BIGINT AS stored FROM fs_entries WHERE kind = 'File' "
    "ORDER BY length DESC, path ASC LIMIT 10"
)


def small_file_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which small data files to merge, so that later jobs open fewer files and start fewer tasks."""
    return files.small_file_plan(file_inventory(spark, tables_dir))
