"""Scalar column expressions for positional text records.

Everything here returns a ``Column`` built from Spark SQL functions, so the
expressions run inside whole-stage code generation and never call Python per
row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TAB = "\t"
SPACE = " "

# A signed decimal integer, anchored at both ends of the field. ``\z`` rather
# than ``$`` so that a trailing line terminator inside a field does not match.
LONG_TEXT_PATTERN = r"^[+-]?[0-9]+\z"

# The bracketed request time of a combined-format access-log line,
# ``[dd/Mon/yyyy:HH:MM:SS +0000]``, and its datetime format (English months).
REQUEST_TIME_PATTERN = r"\[(\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2} \+0000)\]"
REQUEST_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def client_key(line: Column | str = "line") -> Column:
    """The text before the first space of a line.

    A line with no space is its own key, and an empty line or one starting
    with a space gives ``''``. Nothing is trimmed or validated.
    """
    return F.substring_index(_col(line), SPACE, 1)


def line_tokens(line: Column | str = "line") -> Column:
    """Split a line on single spaces as ``String.split(" ")`` does.

    Leading and inner empty tokens are kept as ``''`` and trailing empty
    tokens are dropped, so an empty line gives one ``''`` token and a line of
    spaces gives none. Tabs and other white space stay inside tokens.
    """
    c = _col(line)
    trimmed = F.rtrim(c)  # removes trailing U+0020 only
    return F.when((c != F.lit("")) & (trimmed == F.lit("")), F.array().cast("array<string>")).otherwise(
        F.split(trimmed, SPACE, -1)
    )


def contains_term(line: Column | str, term: str) -> Column:
    """True when the line holds ``term`` as a literal, case-sensitive substring.

    NULL lines count as not flagged.
    """
    return F.coalesce(_col(line).contains(F.lit(term)), F.lit(False))


def fields(line: Column | str, sep: str = TAB) -> Column:
    """All ``sep``-separated fields of a line, empty fields kept in place."""
    return F.split(_col(line), sep, -1)


def field(parts: Column, index: int) -> Column:
    """Field ``index`` (0-based) of a split line, NULL when it is missing."""
    return F.get(parts, F.lit(index))


def is_long_text(text: Column) -> Column:
    """True when ``text`` is a whole signed decimal integer that fits 64 bits."""
    return text.rlike(LONG_TEXT_PATTERN) & text.try_cast("bigint").isNotNull()


def parse_long(text: Column) -> Column:
    """The 64-bit value of a field already checked with :func:`is_long_text`."""
    return text.try_cast("bigint")


def route_of(key: Column | str = "msisdn", length: int = 11) -> Column:
    """Route 0 for keys of exactly ``length`` code points, 1 for anything else.

    Digits are not checked; a NULL key takes route 1.
    """
    return F.when(F.length(_col(key)) == F.lit(length), F.lit(0)).otherwise(F.lit(1)).cast("int")


def file_name(path: Column | str = "path") -> Column:
    """The last segment of a path."""
    return F.substring_index(_col(path), "/", -1)


def parent_folder(path: Column | str = "path") -> Column:
    """The path without its file name (no trailing slash)."""
    return F.regexp_extract(_col(path), r"^(.*)/[^/]*$", 1)


def server_of(path: Column | str = "path", marker: str = "/data/weblogs/") -> Column:
    """The path segment right after ``marker``, e.g. the web server's folder."""
    after = F.substring_index(_col(path), marker, -1)
    return F.when(_col(path).contains(marker), F.substring_index(after, "/", 1))


def receive_day(path: Column | str = "path", prefix: str = "access.log-") -> Column:
    """The ``yyyymmdd`` receive day in a log file named ``<prefix><yyyymmdd>``, else ''."""
    return F.regexp_extract(file_name(path), "^" + prefix.replace(".", "\\.") + r"([0-9]{8})$", 1)


def strip_bom(line: Column | str = "line") -> Column:
    """The line with one leading byte-order mark (U+FEFF) removed."""
    return F.regexp_replace(_col(line), "^\ufeff", "")


def request_time(line: Column | str = "line") -> Column:
    """UTC request time from the first ``[dd/Mon/yyyy:HH:MM:SS +0000]`` of a line.

    NULL when the line has none, the month is not an English abbreviation or
    the date does not exist. The offset is parsed with the time, so the
    result does not depend on the session time zone.
    """
    text = F.regexp_extract(_col(line), REQUEST_TIME_PATTERN, 1)
    return F.try_to_timestamp(text, F.lit(REQUEST_TIME_FORMAT))


def request_hour(line: Column | str = "line") -> Column:
    """The request time truncated to its UTC hour, independent of the session time zone."""
    secs = F.unix_seconds(request_time(line))
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(3600)))
