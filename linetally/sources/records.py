"""Typed positional records read from lines, with strict validation.

Each reader splits a line on TAB once, checks the fields it reads and casts
them. The check sits in a filter whose condition raises on a bad row, so it
survives column pruning: even a bare ``count()`` of the typed table
evaluates it, and a malformed line fails the job instead of being dropped.
The companion ``*_line_check`` functions return the same decisions as a
report instead of failing. ``validate=False`` is only for rows that already
passed the same check in an earlier pass (see the incremental jobs).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.functions.columns import field, fields, is_long_text, parse_long

# Field positions of a mobile traffic record (0-based, TAB-separated).
TRAFFIC_MSISDN = 1
TRAFFIC_MEASURES = {"up_packets": 6, "down_packets": 7, "up_bytes": 8, "down_bytes": 9}
TRAFFIC_MIN_FIELDS = 10

MEASURES = list(TRAFFIC_MEASURES)


def _reason(parts: Column, min_fields: int, long_fields: Sequence[int]) -> Column:
    """NULL for a good line, otherwise 'too_few_fields' or 'bad_number'.

    A NULL line has no fields, so it is rejected as 'too_few_fields'.
    """
    ok_numbers = None
    for i in long_fields:
        ok = F.coalesce(is_long_text(field(parts, i)), F.lit(False))
        ok_numbers = ok if ok_numbers is None else (ok_numbers & ok)
    return (
        F.when(parts.isNull() | (F.size(parts) < min_fields), F.lit("too_few_fields"))
        .when(~ok_numbers, F.lit("bad_number"))
        .otherwise(F.lit(None).cast("string"))
    )


def _fail_on(df: DataFrame, reason: Column, what: str) -> DataFrame:
    """Keep every row, but raise on the first row whose ``reason`` is set."""
    where = [F.lit(what), F.lit(": "), reason]
    if "path" in df.columns:
        where += [F.lit(" at "), F.coalesce(F.col("path"), F.lit("?"))]
    if "offset" in df.columns:
        where += [F.lit(":"), F.coalesce(F.col("offset").cast("string"), F.lit("?"))]
    check = F.when(reason.isNotNull(), F.raise_error(F.concat(*where)))
    return df.where(check.isNull())


def _keep(df: DataFrame, names: Sequence[str]) -> list[str]:
    return [c for c in names if c in df.columns]


def _split_once(lines: DataFrame, keep: Sequence[str]) -> DataFrame:
    """``keep`` columns and ``_f``, the TAB-split fields, computed once per line.

    The array comes out of a one-element ``explode``: filters on ``_f`` cannot
    be pushed below the generator, so the validation filter reads the array
    instead of re-splitting the line for every field it checks (about 3x less
    CPU per traffic line).
    """
    return lines.select(*keep, F.explode(F.array(fields("line"))).alias("_f"))


def scan_traffic(lines: DataFrame, validate: bool = True, texts: dict[str, int] | None = None) -> DataFrame:
    """Mobile traffic lines as typed records.

    ``msisdn`` is field 1 as exact text; ``up_packets``, ``down_packets``,
    ``up_bytes`` and ``down_bytes`` are fields 6 to 9 as longs. A line with
    fewer than ten fields, or a bad number among fields 6 to 9, fails the job.
    Other fields are never checked; ``texts`` names those to return as text.
    ``path`` and ``offset`` pass through.
    """
    keep = _keep(lines, ["path", "offset"])
    parts = _split_once(lines, keep)
    reason = _reason(F.col("_f"), TRAFFIC_MIN_FIELDS, list(TRAFFIC_MEASURES.values()))
    checked = _fail_on(parts, reason, "malformed traffic record") if validate else parts
    return checked.select(
        *keep,
        field(F.col("_f"), TRAFFIC_MSISDN).alias("msisdn"),
        *[parse_long(field(F.col("_f"), i)).alias(name) for name, i in TRAFFIC_MEASURES.items()],
        *[field(F.col("_f"), i).alias(name) for name, i in (texts or {}).items()],
    )


def scan_pairs(lines: DataFrame, validate: bool = True) -> DataFrame:
    """Integer-pair lines as ``k`` and ``v``, two signed 64-bit integers.

    Fields 0 and 1 must each match ``[+-]?[0-9]+`` in full and fit a long;
    '+5' is 5 and '07' is 7. Further fields are ignored. A line with fewer
    than two fields or a bad number fails the job.
    """
    keep = _keep(lines, ["path", "offset"])
    parts = _split_once(lines, keep)
    checked = _fail_on(parts, _reason(F.col("_f"), 2, [0, 1]), "malformed pair line") if validate else parts
    return checked.select(
        *keep,
        parse_long(field(F.col("_f"), 0)).alias("k"),
        parse_long(field(F.col("_f"), 1)).alias("v"),
    )


def scan_key_counts(lines: DataFrame, key: str = "ip", count: str = "visits", validate: bool = True) -> DataFrame:
    """Saved ``key<TAB>count`` lines of earlier count jobs, not merged.

    The key is field 0 as exact text, possibly empty; the count is field 1 as
    a long. Further fields are ignored; a line with fewer than two fields or
    a bad count fails the job.
    """
    keep = _keep(lines, ["path", "offset"])
    parts = _split_once(lines, keep)
    checked = _fail_on(parts, _reason(F.col("_f"), 2, [1]), "malformed count line") if validate else parts
    return checked.select(
        *keep,
        field(F.col("_f"), 0).alias(key),
        parse_long(field(F.col("_f"), 1)).alias(count),
    )


def traffic_reject_reason(line: Column | str = "line") -> Column:
    """NULL for a valid traffic line, else why :func:`scan_traffic` rejects it."""
    c = F.col(line) if isinstance(line, str) else line
    return _reason(fields(c), TRAFFIC_MIN_FIELDS, list(TRAFFIC_MEASURES.values()))


def pair_reject_reason(line: Column | str = "line") -> Column:
    """NULL for a valid pair line, else why :func:`scan_pairs` rejects it."""
    c = F.col(line) if isinstance(line, str) else line
    return _reason(fields(c), 2, [0, 1])


def key_count_reject_reason(line: Column | str = "line") -> Column:
    """NULL for a valid saved count line, else why :func:`scan_key_counts` rejects it."""
    c = F.col(line) if isinstance(line, str) else line
    return _reason(fields(c), 2, [1])


def _line_check(lines: DataFrame, min_fields: int, long_fields: Sequence[int]) -> DataFrame:
    parts = _split_once(lines, ["path", "offset"])
    rejected = parts.select("path", "offset", _reason(F.col("_f"), min_fields, long_fields).alias("reason"))
    # Copies of a line share (path, offset) and text, so one row per position.
    return rejected.where(F.col("reason").isNotNull()).dropDuplicates(["path", "offset"])


def traffic_line_check(lines: DataFrame) -> DataFrame:
    """Report of traffic lines that :func:`scan_traffic` would reject.

    One row per rejected (path, offset) with ``reason`` 'too_few_fields' or
    'bad_number'; empty when every line is valid.
    """
    return _line_check(lines, TRAFFIC_MIN_FIELDS, list(TRAFFIC_MEASURES.values()))


def pair_line_check(lines: DataFrame) -> DataFrame:
    """Report of pair lines that :func:`scan_pairs` would reject."""
    return _line_check(lines, 2, [0, 1])


def key_count_line_check(lines: DataFrame) -> DataFrame:
    """Report of saved count lines that :func:`scan_key_counts` would reject."""
    return _line_check(lines, 2, [1])
