"""Typed requests from web access-log lines, and what they say about the site's use.

A well-formed line reads, as a whole and with single spaces between its parts:
``client identity user [dd/Mon/yyyy:HH:MM:SS +0000] "request" status bytes "referer" "agent"``.
Repeated deliveries of a line (equal path and offset) count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linetally.functions.columns import REQUEST_TIME_FORMAT, client_key, request_time
from linetally.operators.aggregates import checked_sum
from linetally.operators.weblog import dedupe_lines

REQUEST_COLUMNS = ["path", "offset", "ip", "user", "requested", "request", "status", "bytes", "referer", "agent"]

_TIME = r"^\[\d{2}/(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/\d{4}:\d{2}:\d{2}:\d{2} \+0000\] \z"
_STATUS_AND_BYTES = r"^ \d{3} (?:-|\d+) \z"


def utc_day(time: Column | str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Every distinct line with its request columns and ``well_formed``.

    A line is cut at its first three spaces and the rest at its quotes. Both
    cuts come out of one-element explodes, so each is made once for a line.
    """
    once = dedupe_lines(lines.select("path", "offset", "line"))
    words = once.select("*", F.explode(F.array(F.split("line", " ", 4))).alias("w"))
    parts = words.select("*", F.explode(F.array(F.split(F.get("w", F.lit(3)), '"', -1))).alias("q"))

    def word(i: int) -> Column:
        return F.get("w", F.lit(i))

    def quoted(i: int) -> Column:
        return F.get("q", F.lit(i))

    size = F.get(F.split(quoted(2), " ", -1), F.lit(2))
    requested = F.try_to_timestamp(F.substring(quoted(0), 2, 26), F.lit(REQUEST_TIME_FORMAT))
    shape = (
        (F.size("q") == 7) & (word(0) != "") & (word(1) != "") & (word(2) != "") & (quoted(4) == " ") & (quoted(6) == "")
        & quoted(0).rlike(_TIME) & quoted(2).rlike(_STATUS_AND_BYTES)
    )
    fits = (size == "-") | size.try_cast("bigint").isNotNull()
    return parts.select(
        "path", "offset", "line",
        word(0).alias("ip"), word(2).alias("user"), requested.alias("requested"), quoted(1).alias("request"),
        F.substring(quoted(2), 2, 3).try_cast("int").alias("status"), size.try_cast("bigint").alias("bytes"),
        quoted(3).alias("referer"), quoted(5).alias("agent"),
        F.coalesce(shape & fits & requested.isNotNull(), F.lit(False)).alias("well_formed"),
    )


def requests(lines: DataFrame) -> DataFrame:
    """One typed row per well-formed line; ``bytes`` is NULL for '-'."""
    return parsed_lines(lines).where("well_formed").select(*REQUEST_COLUMNS)


def daily_site_report(typed: DataFrame) -> DataFrame:
    """Per UTC day: requests, clients, clients never seen before, server errors and bytes sent.

    Requests are first added up per day and client, so the step that finds each
    client's first day sees at most one row for each day of that client.
    """
    rows = typed.select(utc_day("requested").alias("day"), "ip", "status", "bytes")
    per_client = rows.groupBy("day", "ip").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status").between(500, 599)).alias("errors"),
        checked_sum("bytes"),
    )
    first = F.min("day").over(Window.partitionBy("ip"))
    return per_client.withColumn("is_new", F.col("day") == first).groupBy("day").agg(
        F.sum("requests").cast("bigint").alias("requests"),
        F.count(F.lit(1)).alias("clients"),
        F.count_if("is_new").cast("bigint").alias("new_clients"),
        F.sum("errors").cast("bigint").alias("server_errors"),
        F.coalesce(checked_sum("bytes"), F.lit(0).cast("bigint")).alias("bytes"),
    )


def client_sessions(lines: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Each client's visits to the site; a pause of more than ``gap_seconds`` starts a new one.

    Lines without a valid request time are left out. Requests in the same slot of
    ``gap_seconds`` always belong together, so they are added up per slot first:
    the ordered step then sees a few dozen rows a day for a client, however busy.
    """
    times = lines.select("path", "offset", client_key("line").alias("ip"), F.explode(F.array(F.unix_seconds(request_time("line")))).alias("at"))
    once = times.where("at is not null").distinct()
    slot = (F.col("at") - F.pmod("at", F.lit(gap_seconds))).alias("slot")
    slots = once.groupBy("ip", slot).agg(F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("n"))
    in_order = Window.partitionBy("ip").orderBy("slot")
    pause = F.col("first") - F.lag("last").over(in_order)
    marked = slots.withColumn("starts", F.when(pause <= gap_seconds, 0).otherwise(1))
    return marked.withColumn("session", F.sum("starts").over(in_order)).groupBy("ip", "session").agg(
        F.timestamp_seconds(F.min("first")).alias("session_start"),
        F.timestamp_seconds(F.max("last")).alias("session_end"),
        F.sum("n").cast("bigint").alias("requests"),
    ).drop("session")
