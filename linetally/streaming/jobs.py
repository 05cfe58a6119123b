"""Streaming jobs: running counts, totals, minima, de-duplication and hourly visits.

Each ``start_*`` function takes a streaming DataFrame of lines and an output
folder and starts the query; its checkpoint (``<out>/_checkpoint``) holds the
source progress and the aggregation state, so a restarted query resumes
without losing or recounting rows. Stateful aggregates run in update mode
and append the changed rows of every micro-batch to a changelog
(``<out>/changes``); ``current_*`` functions read the latest value per key.
The job functions taking ``(spark, tables_dir)`` stream a whole table with
an available-now trigger and return the final table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linetally.functions.columns import client_key, contains_term, file_name, line_tokens, parent_folder, request_time, route_of
from linetally.operators import weblog
from linetally.operators.aggregates import checked_sum
from linetally.operators.ranking import top_k
from linetally.operators.text import DEFAULT_TERM
from linetally.plans import weblog_jobs
from linetally.sinks.workspace import new_output_dir
from linetally.sources import records
from linetally.streaming.sinks import (
    changelog_writer,
    compact_changelog,
    latest_epoch,
    latest_per_key,
    read_changelog,
    reused,
    write_epoch,
)
from linetally.streaming.sources import ACCESS_LOG_SCHEMA, LINE_SCHEMA, table_stream

COMPACT_EVERY = 100

VISITS = "ip string, visits long"
WORDS = "word string, n long"
COUNTER = "term string, n_lines long"
TOTALS = "msisdn string, up_packets long, down_packets long, up_bytes long, down_bytes long"
MINIMA = "k long, min_v long"
PAIRS = "k long, v long"
HOURS = "hour timestamp, visits long"
SUMS = ["up_packets", "down_packets", "up_bytes", "down_bytes"]



def _start(df: DataFrame, out: str, mode: str, batch_fn: Callable | None, trigger: dict | None, name: str) -> StreamingQuery:
    w = df.writeStream.outputMode(mode).option("checkpointLocation", f"{out}/_checkpoint").queryName(
        f"{name}_{uuid.uuid4().hex[:8]}"
    )
    w = w.trigger(**(trigger or {"availableNow": True}))
    if batch_fn is not None:
        return w.foreachBatch(batch_fn).start()
    return w.format("parquet").option("path", f"{out}/rows").start()


def _finish(q: StreamingQuery) -> None:
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


# Running visits per client ---------------------------------------------------


def visit_counts(lines: DataFrame) -> DataFrame:
    return lines.select(client_key("line").alias("ip")).groupBy("ip").agg(F.count(F.lit(1)).alias("visits"))


def start_visits_per_ip(lines: DataFrame, out: str, trigger: dict | None = None) -> StreamingQuery:
    """Running visits per client key; changed counts go to the changelog."""
    return _start(visit_counts(lines), out, "update", changelog_writer(f"{out}/changes", VISITS, ["ip"]), trigger, "visits")


def current_visits(spark: SparkSession, out: str) -> DataFrame:
    return latest_per_key(spark, f"{out}/changes", VISITS, ["ip"])


def visits_per_ip_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Stream the access log into running visits per client; returns the final counts."""
    out = out_dir or new_output_dir(spark, "visits_per_ip_stream")
    _finish(start_visits_per_ip(table_stream(spark, tables_dir, "access_log", ACCESS_LOG_SCHEMA, max_files), out))
    return current_visits(spark, out)


# Continuously updated top ten -----------------------------------------------


def top_ten_writer(root: str, k: int = 10) -> Callable[[DataFrame, int], None]:
    """After each micro-batch, write the full top ``k`` so far to ``root/epoch=<id>``.

    Counts only grow, so a key outside the previous top ``k`` whose count did
    not change cannot enter it: the new top ``k`` is the best ``k`` of the
    previous top ``k`` (minus keys that changed) and the changed keys.
    """

    def write(changed: DataFrame, epoch: int) -> None:
        spark = changed.sparkSession
        previous = latest_epoch(spark, root, VISITS, before=epoch)
        kept = previous.join(changed.select("ip"), "ip", "left_anti")
        best = top_k(kept.unionByName(changed.select("ip", "visits")), k)
        write_epoch(best, root, epoch)

    return write


def start_top_visitors(lines: DataFrame, out: str, k: int = 10, trigger: dict | None = None) -> StreamingQuery:
    return _start(visit_counts(lines), out, "update", reused(top_ten_writer(f"{out}/top", k)), trigger, "top")


def current_top_visitors(spark: SparkSession, out: str, k: int = 10) -> DataFrame:
    return top_k(latest_epoch(spark, f"{out}/top", VISITS), k)


def top_visitors_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Stream the access log; the ten busiest clients after the last micro-batch."""
    out = out_dir or new_output_dir(spark, "top_visitors_stream")
    _finish(start_top_visitors(table_stream(spark, tables_dir, "access_log", ACCESS_LOG_SCHEMA, max_files), out))
    return current_top_visitors(spark, out)


# Running word counts and the sensitive-line counter -------------------------


def start_word_count(lines: DataFrame, out: str, trigger: dict | None = None) -> StreamingQuery:
    words = lines.select(F.explode(line_tokens("line")).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return _start(words, out, "update", changelog_writer(f"{out}/changes", WORDS, ["word"]), trigger, "words")


def word_count_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Stream the corpus into running word counts; returns the final counts."""
    out = out_dir or new_output_dir(spark, "word_count_stream")
    _finish(start_word_count(table_stream(spark, tables_dir, "text_lines", LINE_SCHEMA, max_files), out))
    return latest_per_key(spark, f"{out}/changes", WORDS, ["word"])


def start_sensitive_line_count(lines: DataFrame, out: str, term: str = DEFAULT_TERM, trigger: dict | None = None) -> StreamingQuery:
    counted = lines.agg(F.count_if(contains_term("line", term)).alias("n_lines")).select(
        F.lit(term).alias("term"), F.col("n_lines").cast("bigint")
    )
    return _start(counted, out, "update", changelog_writer(f"{out}/changes", COUNTER, ["term"]), trigger, "sensitive")


def current_sensitive_line_count(spark: SparkSession, out: str, term: str = DEFAULT_TERM) -> DataFrame:
    latest = latest_per_key(spark, f"{out}/changes", COUNTER, ["term"]).where(F.col("term") == term)
    return latest.agg(F.coalesce(F.max("n_lines"), F.lit(0)).cast("bigint").alias("n_lines")).select(
        F.lit(term).alias("term"), "n_lines"
    )


def sensitive_line_count_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Stream the corpus into a running count of lines holding 'never'."""
    out = out_dir or new_output_dir(spark, "sensitive_line_count_stream")
    _finish(start_sensitive_line_count(table_stream(spark, tables_dir, "text_lines", LINE_SCHEMA, max_files), out))
    return current_sensitive_line_count(spark, out)


# Running traffic totals, plain and routed ------------------------------------


def _totals(lines: DataFrame) -> DataFrame:
    return records.scan_traffic(lines.select("path", "offset", "line")).groupBy("msisdn").agg(
        *[checked_sum(c) for c in SUMS]
    )


def start_traffic_totals(lines: DataFrame, out: str, trigger: dict | None = None) -> StreamingQuery:
    """Running per-subscriber sums; a malformed line fails the micro-batch and stops the query."""
    return _start(_totals(lines), out, "update", changelog_writer(f"{out}/changes", TOTALS, ["msisdn"]), trigger, "traffic")


def traffic_totals_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Stream traffic records into running per-subscriber totals; returns the final totals."""
    out = out_dir or new_output_dir(spark, "traffic_totals_stream")
    _finish(start_traffic_totals(table_stream(spark, tables_dir, "traffic_log", LINE_SCHEMA, max_files), out))
    return latest_per_key(spark, f"{out}/changes", TOTALS, ["msisdn"])


def routed_writer(out: str) -> Callable[[DataFrame, int], None]:
    """Write each route's changed totals to its own changelog, ``route=<r>/epoch=<id>``."""

    def write(changed: DataFrame, epoch: int) -> None:
        routed = changed.withColumn("route", route_of("msisdn"))
        for r in (0, 1):
            write_epoch(routed.where(F.col("route") == r).drop("route"), f"{out}/route={r}", epoch)
            if (epoch + 1) % COMPACT_EVERY == 0:
                compact_changelog(changed.sparkSession, f"{out}/route={r}", TOTALS, ["msisdn"], epoch)

    return write


def start_routed_traffic_totals(lines: DataFrame, out: str, trigger: dict | None = None) -> StreamingQuery:
    return _start(_totals(lines), out, "update", reused(routed_writer(out)), trigger, "routed")


def current_routed_totals(spark: SparkSession, out: str) -> DataFrame:
    parts = [
        latest_per_key(spark, f"{out}/route={r}", TOTALS, ["msisdn"]).withColumn("route", F.lit(r).cast("int"))
        for r in (0, 1)
    ]
    return parts[0].unionByName(parts[1])


def routed_traffic_totals_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Stream traffic records into running totals kept per route; returns both routes' final totals."""
    out = out_dir or new_output_dir(spark, "routed_traffic_totals_stream")
    _finish(start_routed_traffic_totals(table_stream(spark, tables_dir, "traffic_log", LINE_SCHEMA, max_files), out))
    return current_routed_totals(spark, out)


# Running group minima and first-seen pairs ----------------------------------


def start_group_min(lines: DataFrame, out: str, trigger: dict | None = None) -> StreamingQuery:
    minima = records.scan_pairs(lines.select("line")).groupBy("k").agg(F.min("v").alias("min_v"))
    return _start(minima, out, "update", changelog_writer(f"{out}/changes", MINIMA, ["k"]), trigger, "minima")


def group_min_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Stream the pairs into running minima per first number; returns the final minima."""
    out = out_dir or new_output_dir(spark, "group_min_stream")
    _finish(start_group_min(table_stream(spark, tables_dir, "int_pairs", LINE_SCHEMA, max_files), out))
    return latest_per_key(spark, f"{out}/changes", MINIMA, ["k"])


def start_distinct_pairs(lines: DataFrame, out: str, trigger: dict | None = None) -> StreamingQuery:
    """Emit each (k, v) the first time it is seen, into an exactly-once Parquet sink."""
    firsts = records.scan_pairs(lines.select("line")).dropDuplicates(["k", "v"])
    return _start(firsts, out, "append", None, trigger, "pairs")


def distinct_pairs_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Stream the pairs, emitting each distinct (k, v) once; returns the emitted pairs."""
    out = out_dir or new_output_dir(spark, "distinct_pairs_stream")
    _finish(start_distinct_pairs(table_stream(spark, tables_dir, "int_pairs", LINE_SCHEMA, max_files), out))
    return spark.read.schema(PAIRS).parquet(f"{out}/rows")


def start_dedupe_lines(lines: DataFrame, out: str, trigger: dict | None = None) -> StreamingQuery:
    """Pass each (path, offset) once, however late its copies arrive."""
    firsts = lines.select("path", "offset", "line", "received").dropDuplicates(["path", "offset"])
    return _start(firsts, out, "append", None, trigger, "dedupe")


def dedupe_lines_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Stream the access log, passing each (path, offset) once; returns the emitted rows."""
    out = out_dir or new_output_dir(spark, "dedupe_lines_stream")
    _finish(start_dedupe_lines(table_stream(spark, tables_dir, "access_log", ACCESS_LOG_SCHEMA, max_files), out))
    return spark.read.schema(ACCESS_LOG_SCHEMA).parquet(f"{out}/rows")


# Hourly visits with a lateness limit ----------------------------------------

PROGRESS = "high_water timestamp"
# An hour can still gain lines until this long after its start (1 h + lateness).
HOUR_OPEN_FOR = "INTERVAL 3 HOURS"


def hourly_visits(lines: DataFrame) -> DataFrame:
    """Visits per request hour with the lateness rule of :func:`weblog.timely_hours`.

    Lines that do not count form a group without an hour, because their receive time
    still tells how far the collector is. There is no watermark, because it would drop
    lines of older files that arrive after newer ones; the state is one row per hour.
    """
    return weblog.hours_if_timely(lines).groupBy("hour").agg(
        F.count(F.lit(1)).alias("visits"), F.max("received").alias("last_received")
    )


def hourly_writer(out: str) -> Callable[[DataFrame, int], None]:
    """Changelog of hourly counts, plus each hour appended once to ``closed/`` when due.

    An hour is due when the latest receive time of any line so far is past the hour's
    end plus the lateness limit. If lines come in receive order, no later line can count for it.
    An hour whose first line comes later than that is appended with that line's
    micro-batch. The changelog keeps every update, so the final table is complete in
    any order, and for hours that are not due when the input ends.
    """
    changes, progress, closed = f"{out}/changes", f"{out}/progress", f"{out}/closed"

    def write(changed: DataFrame, epoch: int) -> None:
        spark = changed.sparkSession
        write_epoch(changed.where("hour is not null").select("hour", "visits"), changes, epoch)
        if (epoch + 1) % COMPACT_EVERY == 0:
            compact_changelog(spark, changes, HOURS, ["hour"], epoch)
        before = latest_epoch(spark, progress, PROGRESS, before=epoch)
        mark = before.unionByName(changed.select(F.col("last_received").alias("high_water"))).agg(
            F.max("high_water").alias("high_water")
        )
        write_epoch(mark, progress, epoch)
        now = spark.read.schema(PROGRESS).parquet(f"{progress}/epoch={epoch:012d}").first()["high_water"]
        due = latest_per_key(spark, changes, HOURS, ["hour"], upto=epoch).where(F.col("hour") + F.expr(HOUR_OPEN_FOR) < F.lit(now))
        write_epoch(due.join(read_changelog(spark, closed, HOURS, upto=epoch - 1), "hour", "left_anti"), closed, epoch)

    return write


def start_hourly_visits(lines: DataFrame, out: str, trigger: dict | None = None) -> StreamingQuery:
    return _start(hourly_visits(lines), out, "update", reused(hourly_writer(out)), trigger, "hourly")


def closed_hours(spark: SparkSession, out: str) -> DataFrame:
    """Hours emitted once when due, with the micro-batch that closed them."""
    return read_changelog(spark, f"{out}/closed", HOURS)


def hourly_visits_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Stream the access log into visits per request hour with the lateness rule; returns the final counts."""
    out = out_dir or new_output_dir(spark, "hourly_visits_stream")
    _finish(start_hourly_visits(table_stream(spark, tables_dir, "access_log", ACCESS_LOG_SCHEMA, max_files), out))
    return latest_per_key(spark, f"{out}/changes", HOURS, ["hour"])


# Silent servers ---------------------------------------------------------------

SLOTS = "server string, slot long, first long, last long"
NEWEST = "server string, newest timestamp"


def server_slots(lines: DataFrame, silence_seconds: int) -> DataFrame:
    """First and last request second of each server in each slot of ``silence_seconds``.

    Two requests in one slot are never too far apart, so these rows are all that the
    silences depend on, and lines may come in any order.
    """
    times = lines.select(file_name(parent_folder("path")).alias("server"), F.explode(F.array(F.unix_seconds(request_time("line")))).alias("at"))
    slot = F.floor(F.col("at") / silence_seconds).alias("slot")
    return times.where("at is not null").groupBy("server", slot).agg(F.min("at").alias("first"), F.max("at").alias("last"))


def silence_writer(out: str, silence_seconds: int) -> Callable[[DataFrame, int], None]:
    """Changelog of the servers' slots, and alerts on servers that have fallen silent.

    ``newest/`` holds the newest request time of each server. A server more than
    ``silence_seconds`` behind the newest request of all is appended to ``alerts/``, once
    for each newest time of its own.
    """
    changes, newest, alerts = f"{out}/changes", f"{out}/newest", f"{out}/alerts"

    def write(changed: DataFrame, epoch: int) -> None:
        spark = changed.sparkSession
        write_epoch(changed, changes, epoch)
        if (epoch + 1) % COMPACT_EVERY == 0:
            compact_changelog(spark, changes, SLOTS, ["server", "slot"], epoch)
        seen = changed.select("server", F.timestamp_seconds("last").alias("newest"))
        both = latest_epoch(spark, newest, NEWEST, before=epoch).unionByName(seen)
        write_epoch(both.groupBy("server").agg(F.max("newest").alias("newest")), newest, epoch)
        now = latest_epoch(spark, newest, NEWEST, before=epoch + 1)
        latest = now.agg(F.max("newest")).first()[0]
        silent = now.where(F.unix_seconds(F.lit(latest)) - F.unix_seconds("newest") > silence_seconds)
        write_epoch(silent.join(read_changelog(spark, alerts, NEWEST, upto=epoch - 1), ["server", "newest"], "left_anti"), alerts, epoch)

    return write


def start_server_silences(lines: DataFrame, out: str, silence_seconds: int = 1800, trigger: dict | None = None) -> StreamingQuery:
    return _start(server_slots(lines, silence_seconds), out, "update", reused(silence_writer(out, silence_seconds)), trigger, "silence")


def server_silences(spark: SparkSession, out: str, silence_seconds: int = 1800) -> DataFrame:
    """All silences in the lines read so far: successive requests of a server that lie too far apart."""
    slots = latest_per_key(spark, f"{out}/changes", SLOTS, ["server", "slot"])
    before = F.lag("last").over(Window.partitionBy("server").orderBy("slot"))
    gaps = slots.select("server", before.alias("before"), "first").where(F.col("first") - F.col("before") > silence_seconds)
    return gaps.select("server", F.timestamp_seconds("before").alias("silent_from"), F.timestamp_seconds("first").alias("silent_until"))


def silence_alerts(spark: SparkSession, out: str) -> DataFrame:
    """Alerts in the order of their micro-batches: the server and its newest request time then."""
    return read_changelog(spark, f"{out}/alerts", NEWEST)


def server_silence_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Watch the access log for servers silent for more than 30 minutes; returns all silences."""
    out = out_dir or new_output_dir(spark, "server_silence_stream")
    _finish(start_server_silences(table_stream(spark, tables_dir, "access_log", ACCESS_LOG_SCHEMA, max_files), out))
    return server_silences(spark, out)


# Expected-result SQL for the final tables (DuckDB) -------------------------

HOURLY_VISITS_STREAM_SQL = weblog_jobs.HOURLY_VISITS_SQL

SERVER_SILENCE_STREAM_SQL = (
    "SELECT server, silent_from, silent_until FROM (SELECT server, lag(t) OVER (PARTITION BY server ORDER BY t) AS silent_from, t AS silent_until FROM ("
    "SELECT DISTINCT string_split(path, '/')[-2] AS server, try_strptime(regexp_extract(line, "
    "'\\[(\\d{2}/[A-Za-z]{3}/\\d{4}:\\d{2}:\\d{2}:\\d{2}) \\+0000\\]', 1), '%d/%b/%Y:%H:%M:%S')::TIMESTAMP AS t FROM access_log) WHERE t IS NOT NULL) "
    "WHERE silent_until - silent_from > INTERVAL 30 MINUTE"
)
