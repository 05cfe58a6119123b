"""Streaming reads of line tables stored as Parquet files in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linetally.sinks.fs import is_folder
from linetally.sources.tables import table_path

ACCESS_LOG_SCHEMA = "path string, offset long, line string, received timestamp"
LINE_SCHEMA = "path string, offset long, line string"


def read_line_stream(
    spark: SparkSession,
    folder: str,
    schema: str = LINE_SCHEMA,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files of ``folder`` (optionally only names matching ``file_glob``).

    The file source records every file it has handed to a micro-batch in the
    query's checkpoint, so after a restart each file is read exactly once.
    """
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(int(max_files_per_trigger)))
    return reader.parquet(folder)


def table_stream(spark: SparkSession, tables_dir: str, name: str, schema: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream one named table (``<name>.parquet``, a file or a folder of part files) of a tables folder."""
    if is_folder(spark, table_path(tables_dir, name)):
        return read_line_stream(spark, table_path(tables_dir, name), schema, None, max_files_per_trigger)
    return read_line_stream(spark, tables_dir, schema, f"{name}.parquet", max_files_per_trigger)
