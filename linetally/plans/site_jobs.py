"""Jobs on the use of a web site, over the ``access_log`` line table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linetally.operators import addresses, requests, sessions
from linetally.operators.weblog import dedupe_lines
from linetally.plans.weblog_jobs import ACCESS_LOG, CLIENT_SESSIONS_SQL, LOAD_ACCESS_LOG_SQL
from linetally.sources.lines import read_line_table


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.requests(read_line_table(spark, tables_dir, ACCESS_LOG))


def peak_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For capacity planning: the most client sessions open at once on each day, and when."""
    return sessions.peak_sessions(requests.client_sessions(read_line_table(spark, tables_dir, ACCESS_LOG)))


PEAK_SESSIONS_SQL = (
    "WITH parts AS (SELECT unnest(generate_series(session_start::DATE, session_end::DATE, INTERVAL 1 DAY))::TIMESTAMP AS day, session_start, session_end FROM ("
    + CLIENT_SESSIONS_SQL + ")), steps AS (SELECT day, greatest(session_start, day) AS t, 1 AS step FROM parts UNION ALL "
    "SELECT day, least(session_end + INTERVAL 1 SECOND, day + INTERVAL 1 DAY), -1 FROM parts), "
    "seconds AS (SELECT day, t, sum(step) AS step FROM steps GROUP BY ALL), "
    "opened AS (SELECT day, t, sum(step) OVER (PARTITION BY day ORDER BY t) AS open FROM seconds) "
    "SELECT day::DATE AS day, max(open)::BIGINT AS peak, arg_min(t, (-open, t)) AS peak_at FROM opened GROUP BY opened.day"
)


def returning_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retention: of the clients first seen in a week, how many came back in each later week."""
    return sessions.returning_clients(_requests(spark, tables_dir))


RETURNING_CLIENTS_SQL = (
    "SELECT first_week::DATE AS first_week, (date_diff('day', first_week, week) // 7)::INTEGER AS weeks_later, count(DISTINCT ip) AS clients FROM ("
    "SELECT ip, date_trunc('week', requested) AS week, min(date_trunc('week', requested)) OVER (PARTITION BY ip) AS first_week FROM ("
    + LOAD_ACCESS_LOG_SQL + ")) GROUP BY ALL"
)


def error_lead_ups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each server error the last request of the same client that worked before it, to help reproduce the error."""
    return sessions.error_lead_ups(_requests(spark, tables_dir))


ERROR_LEAD_UPS_SQL = (
    "WITH typed AS (" + LOAD_ACCESS_LOG_SQL + "), worked AS (SELECT ip, requested, arg_max(request, (path, \"offset\")) AS request "
    "FROM typed WHERE status < 400 GROUP BY ip, requested) "
    "SELECT e.path, e.\"offset\", e.ip, e.requested, e.request, w.requested AS last_requested, w.request AS last_request "
    "FROM (SELECT * FROM typed WHERE status BETWEEN 500 AND 599) e ASOF LEFT JOIN worked w ON e.ip = w.ip AND e.requested > w.requested"
)


def click_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page sequences that at least one in a hundred sessions, and five of them, request in the same order."""
    return sessions.click_paths(_requests(spark, tables_dir))


def page_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where visitors end up when they follow the moves that all visitors make from page to page."""
    return sessions.page_importance(_requests(spark, tables_dir))


def endpoint_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, clients, server errors and bytes of each endpoint, such as ``/user/*/cart``."""
    return sessions.endpoint_report(_requests(spark, tables_dir))


def busy_address_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client addresses and address blocks that send at least a hundredth of all lines, busy smaller blocks apart."""
    return addresses.busy_address_blocks(dedupe_lines(read_line_table(spark, tables_dir, ACCESS_LOG)))


def _level(size: int, below: str) -> str:
    """One wider block level: its lines, and those outside the busy blocks below."""
    block = " || '.' || ".join([f"p[{i}]" for i in range(1, size + 1)] + ["'0'"] * (4 - size))
    return (
        f"l{size} AS (SELECT p[1:{size}] AS p, {block} || '/{8 * size}' AS block, sum(requests) AS requests, sum(rest) AS own, "
        f"CASE WHEN sum(rest) * 100 >= (SELECT count(*) FROM keys) THEN 0 ELSE sum(rest) END AS rest FROM {below} GROUP BY 1, 2)"
    )


BUSY_ADDRESS_BLOCKS_SQL = (
    "WITH keys AS (SELECT string_split(regexp_replace(split_part(line, ' ', 1), '^::ffff:', '', 'i'), '.') AS p FROM ("
    "SELECT any_value(line) AS line FROM access_log GROUP BY path, \"offset\") WHERE regexp_full_match(split_part(line, ' ', 1), "
    "'(?i)(::ffff:)?((25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\\.){3}(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])')), "
    + ", ".join([_level(4, "(SELECT p, 1 AS requests, 1 AS rest FROM keys)"), _level(3, "l4"), _level(2, "l3"), _level(1, "l2")])
    + " SELECT block, requests::BIGINT AS requests, own::BIGINT AS own FROM ("
    + " UNION ALL ".join(f"SELECT * FROM l{i}" for i in range(1, 5))
    + ") WHERE own * 100 >= (SELECT count(*) FROM keys)"
)
