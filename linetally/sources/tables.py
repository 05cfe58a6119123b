"""Access to named Parquet tables kept side by side in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` (``<tables_dir>/<name>.parquet``) lazily.

    Column pruning and filter pushdown reach the Parquet scan, so callers
    should select only the columns they use.
    """
    return spark.read.parquet(table_path(tables_dir, name))
