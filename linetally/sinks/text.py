"""Raw text sinks.

Lines are written with Spark's text writer: no header, quoting, escaping or
trimming. Every value is checked first: a NULL or a line break inside a value
fails the job, because either would shift or split fields when the output is
read back by position. Output is produced in a hidden staging folder next to
the target and renamed into place only after the write has committed, so a
failed job leaves nothing at the target, and an existing target is refused.

Spark's text reader takes a U+FEFF at the start of a file for a byte-order mark and
drops it. So if any written line starts with one, the lines are returned from a
second copy in Parquet, which keeps them whole.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from linetally.sinks import fs
from linetally.sinks.workspace import saved

BYTE_ORDER_MARK = "\ufeff"


def tsv_line(cols: Sequence[str]) -> Column:
    """``c1<TAB>c2...`` in plain decimal for numbers. NULLs must be checked first."""
    return F.concat_ws("\t", *[F.col(c).cast("string") for c in cols])


def _checked(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Raise on a NULL in any column, or a line break in a string column."""
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    bad = None
    for c in cols:
        cond = F.col(c).isNull()
        if types.get(c) == "string":
            cond = cond | F.col(c).contains("\n") | F.col(c).contains("\r")
        bad = cond if bad is None else (bad | cond)
    check = F.when(bad, F.raise_error(F.lit("text sink: NULL value or line break in a field")))
    return df.where(check.isNull())


def _publish(df_writer_fn, spark, path: str) -> None:
    if fs.exists(spark, path):
        raise FileExistsError(f"output folder already exists: {path}")
    parent, _, name = path.rstrip("/").rpartition("/")
    staging = f"{parent}/_staging-{name}-{uuid.uuid4().hex[:12]}"
    try:
        df_writer_fn(staging)
        if not fs.rename(spark, staging, path):
            raise FileExistsError(f"output folder already exists: {path}")
    finally:
        fs.delete_own(spark, staging)


def _write_back(out: DataFrame, path: str, compression: str | None, route: str | None = None) -> DataFrame:
    """Publish ``line`` (in one folder for each ``route``, if given) at ``path`` and return what was written."""
    spark, seen = out.sparkSession, Observation()
    watched = out.observe(seen, F.count_if(F.col("line").startswith(BYTE_ORDER_MARK)).alias("marked"))

    def write(folder: str) -> None:
        writer = _writer(watched, compression)
        (writer.partitionBy(route) if route else writer).text(folder)

    _publish(write, spark, path)
    if seen.get["marked"]:
        return saved(out, "written-lines")
    if route and not any(n.startswith(f"{route}=") for n in fs.list_names(spark, path)):
        return spark.createDataFrame([], out.schema)
    return spark.read.text(path).withColumnRenamed("value", "line")


def _writer(df: DataFrame, compression: str | None):
    w = df.write.mode("errorifexists")
    return w.option("compression", compression) if compression else w


def write_lines(
    lines: DataFrame,
    path: str,
    order_by: Sequence[str] | None = None,
    line: str = "line",
    compression: str | None = None,
) -> DataFrame:
    """Write one text line per row into the new folder ``path``.

    With ``order_by``, rows are globally sorted first (range partitioning and
    a parallel sort), so part files in name order hold the lines in order.
    Returns the written lines, read back.
    """
    checked = _checked(lines, [line])
    if order_by:
        checked = checked.orderBy(*order_by)
    return _write_back(checked.select(F.col(line).alias("line")), path, compression)


def write_tsv(
    df: DataFrame,
    path: str,
    columns: Sequence[str] | None = None,
    order_by: Sequence[str] | None = None,
    compression: str | None = None,
) -> DataFrame:
    """Save ``columns`` (default: all) as raw tab-separated lines in a new folder.

    ``order_by`` defaults to no ordering; pass the key columns for key order
    (byte order for strings). ``compression`` is any codec of Spark's text
    writer (for example ``gzip``). Returns the written lines, read back.
    """
    cols = list(columns or df.columns)
    checked = _checked(df, cols)
    if order_by:
        checked = checked.orderBy(*order_by)
    return _write_back(checked.select(tsv_line(cols).alias("line")), path, compression)


def write_routed(
    df: DataFrame,
    path: str,
    columns: Sequence[str],
    route: str = "route",
    key: str = "msisdn",
    route_type: str = "int",
    compression: str | None = None,
) -> DataFrame:
    """Write each route's rows as TSV lines under ``path/<route>=<value>/``.

    Rows are range-partitioned on (route, key) and sorted, so a large route
    is spread over many writers and, within a route folder, files in name
    order hold their lines in ascending key order. A route with no rows gets
    no folder. Returns ``line`` and ``route`` read back from the output.
    """
    cols = list(columns)
    checked = _checked(df, cols + [route]).orderBy(route, key)
    back = _write_back(checked.select(tsv_line(cols).alias("line"), F.col(route)), path, compression, route)
    return back.select("line", F.col(route).cast(route_type).alias(route))
