"""Web access-log jobs over the ``access_log`` line table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.operators import requests, weblog
from linetally.operators.ranking import top_k
from linetally.plans.readback import split_last_tab
from linetally.sinks import text as sink
from linetally.sinks.workspace import new_output_dir
from linetally.sources.lines import lines_of_day, read_line_table, select_paths
from linetally.sources.lines import scan_lines as read_text_files
from linetally.sources.lines import scan_union as bag_union
from linetally.sources.records import scan_key_counts

ACCESS_LOG = "access_log"
# Day and server folder used by the single-day and multi-pattern reads.
SAMPLE_DAY = "20240305"
SAMPLE_SERVER = "edge0000"
# The two path patterns of the multi-pattern read: one day's files on every
# server, then every file of one server.
PATTERN_DAY = "*://*/data/weblogs/*/access.log-" + SAMPLE_DAY
PATTERN_SERVER = "*://*/data/weblogs/" + SAMPLE_SERVER + "/*"


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_line_table(spark, tables_dir, ACCESS_LOG)


def client_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each log row's position and client key."""
    return weblog.client_ips(_log(spark, tables_dir))


CLIENT_IPS_SQL = "SELECT path, \"offset\", split_part(line, ' ', 1) AS ip FROM access_log"


def visits_per_ip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Count lines per client and save ``ip<TAB>visits`` lines in ip order."""
    out = out_dir or new_output_dir(spark, "visits_per_ip")
    written = sink.write_tsv(weblog.visits_per_ip(_log(spark, tables_dir)), out, ["ip", "visits"], order_by=["ip"])
    return split_last_tab(written, "ip", "visits")


VISITS_PER_IP_SQL = (
    "SELECT split_part(line, ' ', 1) AS ip, count(*) AS visits FROM access_log GROUP BY 1"
)


def top_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten busiest clients of the whole log, in one plan."""
    return weblog.top_visitors(_log(spark, tables_dir), 10)


TOP_VISITORS_SQL = (
    "SELECT split_part(line, ' ', 1) AS ip, count(*) AS visits FROM access_log GROUP BY 1 "
    "ORDER BY visits DESC, ip DESC LIMIT 10"
)


def two_job_top_visitors(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Counts saved as text by one job, read back and ranked by a second job."""
    out = out_dir or new_output_dir(spark, "two_job_top_visitors")
    counts_dir, top_dir = f"{out}/counts", f"{out}/top"
    sink.write_tsv(weblog.visits_per_ip(_log(spark, tables_dir)), counts_dir, ["ip", "visits"], order_by=["ip"])
    saved = scan_key_counts(read_text_files(spark, counts_dir))
    best = top_k(saved, 10, key="ip", value="visits")
    written = sink.write_tsv(best, top_dir, ["ip", "visits"], order_by=[best.visits.desc(), best.ip.desc()])
    return split_last_tab(written, "ip", "visits").orderBy(F.desc("visits"), F.desc("ip"))


TWO_JOB_TOP_VISITORS_SQL = TOP_VISITORS_SQL


def distinct_client_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact number of distinct client keys and of lines."""
    return weblog.distinct_client_count(_log(spark, tables_dir))


DISTINCT_CLIENT_COUNT_SQL = (
    "SELECT count(DISTINCT split_part(line, ' ', 1)) AS clients, count(*) AS lines FROM access_log"
)


def visit_count_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many clients have each visit count."""
    return weblog.visit_count_histogram(weblog.visits_per_ip(_log(spark, tables_dir)))


VISIT_COUNT_HISTOGRAM_SQL = (
    "SELECT visits, count(*) AS clients FROM (SELECT split_part(line, ' ', 1) AS ip, count(*) AS visits "
    "FROM access_log GROUP BY 1) GROUP BY visits"
)


def top_visitors_per_server(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten busiest clients of each server's folder."""
    return weblog.top_visitors_per_server(_log(spark, tables_dir), 10)


TOP_VISITORS_PER_SERVER_SQL = (
    "SELECT server, ip, visits, CAST(rank AS INTEGER) AS rank FROM ("
    "SELECT server, ip, visits, row_number() OVER (PARTITION BY server ORDER BY visits DESC, ip DESC) AS rank "
    "FROM (SELECT split_part(split_part(path, '/data/weblogs/', 2), '/', 1) AS server, "
    "split_part(line, ' ', 1) AS ip, count(*) AS visits FROM access_log GROUP BY 1, 2)) WHERE rank <= 10"
)


def dedupe_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per file position, saved as a Parquet table and returned from it."""
    out = out_dir or new_output_dir(spark, "dedupe_lines")
    weblog.dedupe_lines(_log(spark, tables_dir)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


DEDUPE_LINES_SQL = (
    "SELECT path, \"offset\", any_value(line) AS line, any_value(received) AS received "
    "FROM access_log GROUP BY path, \"offset\""
)


def visits_per_ip_deduped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits per client counting each file position once."""
    return weblog.visits_per_ip_deduped(_log(spark, tables_dir))


VISITS_PER_IP_DEDUPED_SQL = (
    "SELECT split_part(line, ' ', 1) AS ip, count(*) AS visits FROM "
    "(SELECT DISTINCT path, \"offset\", line FROM access_log) GROUP BY 1"
)


def lines_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: rows delivered, distinct lines, bytes and lines without receive time."""
    return weblog.lines_per_file(_log(spark, tables_dir))


LINES_PER_FILE_SQL = (
    "SELECT path, sum(n)::BIGINT AS n_rows, count(*) AS n_lines, sum(b)::BIGINT AS n_bytes, "
    "count(*) FILTER (WHERE nr) AS n_no_received FROM ("
    "SELECT path, \"offset\", count(*) AS n, any_value(octet_length(encode(line)) + 1) AS b, "
    "bool_or(received IS NULL) AS nr FROM access_log GROUP BY path, \"offset\") GROUP BY path"
)


def scan_lines(spark: SparkSession, tables_dir: str, day: str = SAMPLE_DAY) -> DataFrame:
    """The lines of one receive day's files (``access.log-<day>``) from every server."""
    return lines_of_day(_log(spark, tables_dir), day)


SCAN_LINES_SQL = (
    "SELECT path, \"offset\", line FROM access_log WHERE path LIKE '%/access.log-" + SAMPLE_DAY + "'"
)


def _union_inputs(spark: SparkSession, tables_dir: str, patterns: tuple[str, ...]) -> list[DataFrame]:
    log = _log(spark, tables_dir).select("path", "offset", "line")
    return [select_paths(log, p) for p in patterns]


def scan_union(spark: SparkSession, tables_dir: str, patterns: tuple[str, ...] = (PATTERN_DAY, PATTERN_SERVER)) -> DataFrame:
    """Bag union of the files matched by each glob, in order; overlaps are read twice."""
    return bag_union(_union_inputs(spark, tables_dir, patterns))


SCAN_UNION_SQL = (
    "SELECT path, \"offset\", line FROM access_log WHERE path LIKE '%/data/weblogs/%/access.log-" + SAMPLE_DAY + "' "
    "UNION ALL SELECT path, \"offset\", line FROM access_log WHERE path LIKE '%/data/weblogs/" + SAMPLE_SERVER + "/%'"
)


def union_visits_per_ip(
    spark: SparkSession, tables_dir: str, patterns: tuple[str, ...] = (PATTERN_DAY, PATTERN_SERVER)
) -> DataFrame:
    """Visits per client over the bag union of the globs' files."""
    return weblog.union_visits_per_ip(_union_inputs(spark, tables_dir, patterns))


UNION_VISITS_PER_IP_SQL = (
    "SELECT split_part(line, ' ', 1) AS ip, count(*) AS visits FROM (" + SCAN_UNION_SQL + ") GROUP BY 1"
)


def write_tsv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-client counts saved as raw ``ip<TAB>visits`` lines; returns the lines."""
    out = out_dir or new_output_dir(spark, "write_tsv")
    return sink.write_tsv(weblog.visits_per_ip(_log(spark, tables_dir)), out, ["ip", "visits"], order_by=["ip"])


WRITE_TSV_SQL = (
    "SELECT concat(split_part(line, ' ', 1), chr(9), CAST(count(*) AS VARCHAR)) AS line FROM access_log GROUP BY split_part(line, ' ', 1)"
)


def visit_count_runs(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Saved count runs from the raw log: ``ip<TAB>visits`` lines under ``run=<day>-<server>/``.

    Each run folder holds its clients in ascending byte order, as a count
    job's reducer output does, so the saved runs can be merged later like any
    other count runs. Returns run, ip, visits read back from the output.
    """
    out = out_dir or new_output_dir(spark, "visit_count_runs")
    runs = weblog.visit_count_runs(_log(spark, tables_dir))
    written = sink.write_routed(runs, out, ["ip", "visits"], route="run", key="ip", route_type="string")
    return split_last_tab(written, "ip", "visits", keep=["run"])


VISIT_COUNT_RUNS_SQL = (
    "SELECT regexp_extract(regexp_extract(path, '[^/]*$'), '^access\\.log-([0-9]{8})$', 1) || '-' || "
    "split_part(split_part(path, '/data/weblogs/', 2), '/', 1) AS run, split_part(line, ' ', 1) AS ip, "
    "count(*) AS visits FROM access_log GROUP BY 1, 2"
)


def hourly_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits per request hour over the whole log, leaving out lines received too late."""
    return weblog.hourly_visits(_log(spark, tables_dir))


HOURLY_VISITS_SQL = (
    "SELECT hour, count(*) AS visits FROM (SELECT date_trunc('hour', "
    "try_strptime(regexp_extract(line, '\\[(\\d{2}/[A-Za-z]{3}/\\d{4}:\\d{2}:\\d{2}:\\d{2}) \\+0000\\]', 1), "
    "'%d/%b/%Y:%H:%M:%S')::TIMESTAMP) AS hour, received FROM access_log) "
    "WHERE hour IS NOT NULL AND received IS NOT NULL AND received::TIMESTAMP <= hour + INTERVAL 3 HOUR GROUP BY hour"
)


def load_access_log(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed requests saved by UTC request day; all other lines go to a quarantine with their positions.

    One write makes both: ``kind=request/day=<date>/`` holds the requests and
    ``kind=quarantine/`` the unchanged lines. Large days are spread over several
    writers and small ones share files. Returns the requests.
    """
    out = out_dir or new_output_dir(spark, "load_access_log")
    well_formed = F.col("well_formed")
    rows = requests.parsed_lines(_log(spark, tables_dir)).select(
        "path", "offset", F.when(~well_formed, F.col("line")).alias("line"),
        *[F.when(well_formed, F.col(c)).alias(c) for c in requests.REQUEST_COLUMNS[2:]],
        F.when(well_formed, F.lit("request")).otherwise(F.lit("quarantine")).alias("kind"),
        F.when(well_formed, requests.utc_day("requested")).alias("day"),
    )
    rows.hint("rebalance", F.col("kind"), F.col("day")).write.partitionBy("kind", "day").parquet(out)
    return spark.read.schema(rows.schema).parquet(out).where("kind = 'request'").select(*requests.REQUEST_COLUMNS)


def quarantined_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """The lines that :func:`load_access_log` could not read as requests: path, offset, line."""
    schema = "path string, offset long, line string, kind string"
    return spark.read.schema(schema).parquet(out_dir).where("kind = 'quarantine'").drop("kind")


LOAD_ACCESS_LOG_SQL = (
    "SELECT path, \"offset\", e.ip AS ip, e.user AS user, try_strptime(e.at, '%d/%b/%Y:%H:%M:%S')::TIMESTAMP AS requested, "
    "e.request AS request, TRY_CAST(e.status AS INTEGER) AS status, TRY_CAST(e.bytes AS BIGINT) AS bytes, e.referer AS referer, e.agent AS agent "
    "FROM (SELECT path, \"offset\", regexp_extract(any_value(line), "
    "'^([^ ]+) ([^ ]+) ([^ ]+) \\[([0-9]{2}/(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}) \\+0000\\] "
    "\"([^\"]*)\" ([0-9]{3}) (-|[0-9]+) \"([^\"]*)\" \"([^\"]*)\"$', "
    "['ip', 'identity', 'user', 'at', 'request', 'status', 'bytes', 'referer', 'agent']) AS e FROM access_log GROUP BY path, \"offset\") "
    "WHERE try_strptime(e.at, '%d/%b/%Y:%H:%M:%S') IS NOT NULL AND (e.bytes = '-' OR TRY_CAST(e.bytes AS BIGINT) IS NOT NULL)"
)


def daily_site_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, clients, first-time clients, server errors and bytes sent for each day."""
    return requests.daily_site_report(requests.requests(_log(spark, tables_dir)))


DAILY_SITE_REPORT_SQL = (
    "SELECT day, count(*) AS requests, count(DISTINCT ip) AS clients, count(DISTINCT ip) FILTER (WHERE day = first_day) AS new_clients, "
    "count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_errors, coalesce(sum(bytes), 0)::BIGINT AS bytes FROM ("
    "SELECT *, requested::DATE AS day, min(requested::DATE) OVER (PARTITION BY ip) AS first_day FROM (" + LOAD_ACCESS_LOG_SQL + ")) GROUP BY day"
)


def client_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each client's requests grouped into sessions that end after 30 minutes without one."""
    return requests.client_sessions(_log(spark, tables_dir))


CLIENT_SESSIONS_SQL = (
    "SELECT ip, min(t) AS session_start, max(t) AS session_end, count(*) AS requests FROM ("
    "SELECT ip, t, sum(fresh) OVER (PARTITION BY ip ORDER BY t) AS session FROM ("
    "SELECT ip, t, CASE WHEN t - lag(t) OVER (PARTITION BY ip ORDER BY t) <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS fresh FROM ("
    "SELECT split_part(line, ' ', 1) AS ip, try_strptime(regexp_extract(line, "
    "'\\[(\\d{2}/[A-Za-z]{3}/\\d{4}:\\d{2}:\\d{2}:\\d{2}) \\+0000\\]', 1), '%d/%b/%Y:%H:%M:%S')::TIMESTAMP AS t "
    "FROM (SELECT DISTINCT path, \"offset\", line FROM access_log)) WHERE t IS NOT NULL)) GROUP BY ip, session"
)
