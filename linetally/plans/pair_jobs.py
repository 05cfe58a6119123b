"""Integer-pair jobs over the ``int_pairs`` line table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linetally.operators import pairs
from linetally.plans.readback import split_fields
from linetally.sinks.text import write_tsv
from linetally.sinks.workspace import new_output_dir
from linetally.sources import records
from linetally.sources.lines import read_line_table

INT_PAIRS = "int_pairs"

PAIRS_SQL = (
    "SELECT path, \"offset\", CAST(split_part(line, chr(9), 1) AS BIGINT) AS k, "
    "CAST(split_part(line, chr(9), 2) AS BIGINT) AS v FROM int_pairs"
)


def _pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.scan_pairs(read_line_table(spark, tables_dir, INT_PAIRS))


def scan_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pair lines as validated (k, v) longs."""
    return _pairs(spark, tables_dir)


SCAN_PAIRS_SQL = PAIRS_SQL


def pair_line_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pair lines the pair jobs would reject, with the reason."""
    return records.pair_line_check(read_line_table(spark, tables_dir, INT_PAIRS))


PAIR_LINE_CHECK_SQL = (
    "SELECT DISTINCT path, \"offset\", CASE WHEN len(string_split(line, chr(9))) < 2 THEN 'too_few_fields' ELSE 'bad_number' END AS reason FROM int_pairs WHERE len(string_split(line, chr(9))) < 2 OR NOT regexp_full_match(split_part(line, chr(9), 1), '[+-]?[0-9]+') OR TRY_CAST(split_part(line, chr(9), 1) AS BIGINT) IS NULL OR NOT regexp_full_match(split_part(line, chr(9), 2), '[+-]?[0-9]+') OR TRY_CAST(split_part(line, chr(9), 2) AS BIGINT) IS NULL"
)


def sort_distinct_pairs(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct pairs in numeric order, saved as ``k<TAB>v`` lines in that order.

    The sorted result is checkpointed to the shared folder once; the text
    output and the returned rows both come from it, still in order.
    """
    out = out_dir or new_output_dir(spark, "sort_distinct_pairs")
    ordered = pairs.sort_distinct_pairs(_pairs(spark, tables_dir)).checkpoint(eager=True)
    write_tsv(ordered, out, ["k", "v"])
    return ordered


SORT_DISTINCT_PAIRS_SQL = "SELECT DISTINCT k, v FROM (" + PAIRS_SQL + ") ORDER BY k, v"


DISTINCT_PAIRS_SQL = "SELECT DISTINCT k, v FROM (" + PAIRS_SQL + ")"


def group_min(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Least v per k, saved as ``k<TAB>min_v`` lines in k order."""
    out = out_dir or new_output_dir(spark, "group_min")
    written = write_tsv(pairs.group_min(_pairs(spark, tables_dir)), out, ["k", "min_v"], order_by=["k"])
    return split_fields(written, ["k", "min_v"], ["bigint", "bigint"])


GROUP_MIN_SQL = "SELECT k, min(v) AS min_v FROM (" + PAIRS_SQL + ") GROUP BY k"
