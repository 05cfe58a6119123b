"""Jobs over saved visit counts in the ``visit_counts`` line table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.operators import counts, ranking
from linetally.plans.readback import split_last_tab
from linetally.sinks.text import write_tsv
from linetally.sinks.workspace import new_output_dir
from linetally.sources import records
from linetally.sources.lines import read_line_table

VISIT_COUNTS = "visit_counts"

KEY_COUNTS_SQL = (
    "SELECT path, \"offset\", split_part(line, chr(9), 1) AS ip, "
    "CAST(split_part(line, chr(9), 2) AS BIGINT) AS visits FROM visit_counts"
)


def _key_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.scan_key_counts(read_line_table(spark, tables_dir, VISIT_COUNTS))


def scan_key_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved count lines as (ip, visits) rows, not merged."""
    return _key_counts(spark, tables_dir)


SCAN_KEY_COUNTS_SQL = KEY_COUNTS_SQL


def count_line_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved count lines that the count readers would reject, with the reason."""
    return records.key_count_line_check(read_line_table(spark, tables_dir, VISIT_COUNTS))


COUNT_LINE_CHECK_SQL = (
    "SELECT DISTINCT path, \"offset\", CASE WHEN len(string_split(line, chr(9))) < 2 THEN 'too_few_fields' ELSE 'bad_number' END AS reason FROM visit_counts WHERE len(string_split(line, chr(9))) < 2 OR NOT regexp_full_match(split_part(line, chr(9), 2), '[+-]?[0-9]+') OR TRY_CAST(split_part(line, chr(9), 2) AS BIGINT) IS NULL"
)


def top_k(spark: SparkSession, tables_dir: str, k: int = 10, out_dir: str | None = None) -> DataFrame:
    """The K greatest saved lines by visits (ties: greater client).

    Saves the result as ``ip<TAB>visits`` lines in result order into a new
    folder and returns the K rows in that order.
    """
    out = out_dir or new_output_dir(spark, "top_k")
    best = ranking.top_k(_key_counts(spark, tables_dir), k)
    order = [F.desc("visits"), F.desc("ip")]
    written = write_tsv(best, out, ["ip", "visits"], order_by=order)
    return split_last_tab(written, "ip", "visits").orderBy(*order)


TOP_K_SQL = "SELECT ip, visits FROM (" + KEY_COUNTS_SQL + ") ORDER BY visits DESC, ip DESC LIMIT 10"


def top_k_distinct_counts(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The K greatest distinct visit values, each with its greatest client."""
    return ranking.top_k_distinct_counts(_key_counts(spark, tables_dir), k)


TOP_K_DISTINCT_COUNTS_SQL = (
    "SELECT max(ip) AS ip, visits FROM (" + KEY_COUNTS_SQL + ") GROUP BY visits ORDER BY visits DESC LIMIT 10"
)


def merged_visit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One total per client over all saved runs, with the number of runs."""
    return counts.merged_visit_counts(_key_counts(spark, tables_dir))


MERGED_VISIT_COUNTS_SQL = (
    "SELECT ip, sum(visits)::BIGINT AS visits, count(DISTINCT regexp_extract(path, '^(.*)/[^/]*$', 1)) AS runs "
    "FROM (" + KEY_COUNTS_SQL + ") GROUP BY ip"
)


def merged_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten clients after merging all saved runs."""
    return counts.merged_top_k(_key_counts(spark, tables_dir), 10)


MERGED_TOP_K_SQL = (
    "SELECT ip, sum(visits)::BIGINT AS visits FROM (" + KEY_COUNTS_SQL + ") GROUP BY ip "
    "ORDER BY visits DESC, ip DESC LIMIT 10"
)


def saved_count_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clients whose saved visits differ from a fresh count of the same log file."""
    return counts.saved_count_audit(_key_counts(spark, tables_dir), read_line_table(spark, tables_dir, "access_log"))


SAVED_COUNT_AUDIT_SQL = (
    "WITH s AS (SELECT regexp_extract(path, '([^/]*)/[^/]*$', 1) AS run, ip, sum(visits)::BIGINT AS saved FROM (" + KEY_COUNTS_SQL + ") GROUP BY 1, 2), "
    "c AS (SELECT concat_ws('-', regexp_extract(path, 'access\\.log-([^/]*)$', 1), regexp_extract(path, '([^/]*)/access\\.log-[^/]*$', 1)) AS run, "
    "split_part(line, ' ', 1) AS ip, count(*) AS counted FROM access_log GROUP BY 1, 2) "
    "SELECT run, ip, coalesce(saved, 0) AS saved, coalesce(counted, 0) AS counted FROM s FULL JOIN c USING (run, ip) "
    "WHERE run IN (SELECT run FROM s) AND coalesce(saved, 0) <> coalesce(counted, 0)"
)
