"""Web access-log operators.

The client key of a line is the text before its first space, compared as an
exact string. Counting is a two-phase aggregate: each task pre-counts its
keys before the shuffle, so a client holding a large share of all lines
costs one row per task, not one per line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.functions.columns import client_key, receive_day, request_hour, server_of
from linetally.operators.aggregates import checked_sum
from linetally.operators.ranking import top_k, top_k_per_group
from linetally.sources.lines import scan_union


def client_ips(lines: DataFrame) -> DataFrame:
    """One row per line: its position and its client key ``ip``."""
    keep = [c for c in ("path", "offset") if c in lines.columns]
    return lines.select(*keep, client_key("line").alias("ip"))


def visits_per_ip(lines: DataFrame) -> DataFrame:
    """Number of lines per client key: ``ip``, ``visits``."""
    return lines.select(client_key("line").alias("ip")).groupBy("ip").agg(F.count(F.lit(1)).alias("visits"))


def top_visitors(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest clients of a raw log, counted and ranked in one plan."""
    return top_k(visits_per_ip(lines), k, key="ip", value="visits")


def distinct_client_count(lines: DataFrame) -> DataFrame:
    """Exact number of distinct client keys and the number of lines.

    Counts per key first (pre-aggregated per task), then counts the keys and
    adds up their lines, so no single task sees all keys' raw lines.
    """
    per_key = visits_per_ip(lines)
    return per_key.agg(
        F.count(F.lit(1)).alias("clients"),
        F.coalesce(checked_sum("visits"), F.lit(0).cast("bigint")).alias("lines"),
    )


def visit_count_histogram(counts: DataFrame) -> DataFrame:
    """For each visit count, how many keys have exactly that many visits."""
    return counts.groupBy("visits").agg(F.count(F.lit(1)).alias("clients"))


def top_visitors_per_server(lines: DataFrame, k: int = 10, marker: str = "/data/weblogs/") -> DataFrame:
    """Ranks 1..k of client keys by visits within each server's log folder."""
    keyed = lines.select(server_of("path", marker).alias("server"), client_key("line").alias("ip"))
    counts = keyed.groupBy("server", "ip").agg(F.count(F.lit(1)).alias("visits"))
    return top_k_per_group(counts, "server", k, key="ip", value="visits")


def dedupe_lines(lines: DataFrame) -> DataFrame:
    """One row per (path, offset): repeated deliveries of a line count once.

    Copies of a position carry the same line, so whole rows are compared. That
    plans as a hash aggregate, which drops copies within each task before the
    shuffle and never sorts the lines.
    """
    return lines.select(*[c for c in ("path", "offset", "line", "received") if c in lines.columns]).distinct()


def visits_per_ip_deduped(lines: DataFrame) -> DataFrame:
    """Visits per client key counting each (path, offset) once; only the short key is shuffled."""
    return client_positions(lines).groupBy("ip").agg(F.count(F.lit(1)).alias("visits"))


def client_positions(lines: DataFrame) -> DataFrame:
    """The client key of each distinct (path, offset)."""
    return lines.select("path", "offset", client_key("line").alias("ip")).distinct()


def lines_per_file(lines: DataFrame) -> DataFrame:
    """Ingest audit per file: rows delivered, distinct lines, bytes, lines without receive time.

    Positions are settled first (one shuffle on path and offset), then the
    per-file totals are pre-aggregated per task before the shuffle on path,
    so one very large file does not pile its raw rows onto one task.
    """
    per_pos = lines.groupBy("path", "offset").agg(
        F.count(F.lit(1)).alias("rows"),
        F.first(F.octet_length("line") + F.lit(1)).alias("bytes"),
        F.max(F.col("received").isNull().cast("int")).alias("no_received"),
    )
    return per_pos.groupBy("path").agg(
        F.sum("rows").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_lines"),
        checked_sum("bytes", "n_bytes"),
        F.sum("no_received").cast("bigint").alias("n_no_received"),
    )


def union_visits_per_ip(inputs: Sequence[DataFrame]) -> DataFrame:
    """Visits per client key over the bag union of several line inputs."""
    return visits_per_ip(scan_union([i.select("line") for i in inputs]))


def visit_count_runs(lines: DataFrame, marker: str = "/data/weblogs/") -> DataFrame:
    """Visits per client key within each count run: one run per receive day and server.

    ``run`` is ``<yyyymmdd>-<server>``, from the log file's name and folder,
    the layout in which saved count runs are kept. Returns run, ip, visits.
    """
    run = F.concat_ws("-", receive_day("path"), server_of("path", marker))
    keyed = lines.select(run.alias("run"), client_key("line").alias("ip"))
    return keyed.groupBy("run", "ip").agg(F.count(F.lit(1)).alias("visits"))


# A line counts for its request hour only if received at most this long after the hour ends.
LATE_LIMIT = "2 hours"


def hours_if_timely(lines: DataFrame) -> DataFrame:
    """``hour`` and ``received`` of every line; the hour is NULL if the line does not count for it.

    A line counts when it has a request time and a receive time, and was
    received at most two hours after its hour ended. The rule reads only the
    row's own values, so counts built on it do not depend on arrival order.
    """
    # The hour comes out of a one-element explode so that the rule reads it
    # instead of re-parsing the line once per reference.
    rows = lines.select(F.explode(F.array(request_hour("line"))).alias("hour"), "received")
    deadline = F.col("hour") + F.expr("INTERVAL 1 HOUR") + F.expr(f"INTERVAL {LATE_LIMIT}")
    return rows.select(F.when(F.col("received") <= deadline, F.col("hour")).alias("hour"), "received")


def timely_hours(lines: DataFrame) -> DataFrame:
    """``hour`` and ``received`` of the lines that count for their request hour."""
    return hours_if_timely(lines).where("hour is not null")


def hourly_visits(lines: DataFrame) -> DataFrame:
    """Visits per request hour (UTC), late lines left out."""
    return timely_hours(lines).groupBy("hour").agg(F.count(F.lit(1)).alias("visits"))
