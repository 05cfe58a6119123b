"""Typed requests, sessions, the daily report, busy hours, and jobs on raw text from the command line."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from linetally.operators import counts, requests, traffic
from linetally.plans import weblog_jobs
from tests.conftest import lines_df

# Log lines made up for the test.
GOOD = '192.0.2.1 - - [05/Mar/2024:10:00:00 +0000] "GET / HTTP/1.1" 200 12 "-" "agent"'


def test_only_complete_entries_are_requests(spark):
    bad = [
        GOOD.replace("Mar", "MAR"), GOOD.replace("05/Mar", "31/Feb"), GOOD.replace(":00 +", ":60 +"),
        GOOD.replace(" - - ", "  - "), GOOD + " ", " " + GOOD, GOOD.replace(" 12 ", " 99999999999999999999 "),
        GOOD.replace(" 200 ", " 20 "), GOOD.replace("/ HTTP", '/" HTTP'), "", None,
    ]
    good = [GOOD, GOOD.replace(" 12 ", " - "), GOOD.replace("GET / HTTP/1.1", ""), GOOD.replace("192.0.2.1", 'a"b')]
    rows = [("file:/l/access.log", i, line) for i, line in enumerate(good + bad)]
    lines = spark.createDataFrame(rows + rows[:2], "path string, offset long, line string")
    got = {r["offset"]: r for r in requests.requests(lines).collect()}
    assert sorted(got) == [0, 1, 2, 3]
    assert got[1]["bytes"] is None and got[0]["bytes"] == 12 and got[2]["request"] == "" and got[3]["ip"] == 'a"b'


def test_every_line_is_loaded_or_quarantined(spark, small, out_dir):
    loaded = weblog_jobs.load_access_log(spark, small, out_dir)
    left = weblog_jobs.quarantined_lines(spark, out_dir)
    positions = spark.read.parquet(f"{small}/access_log.parquet").select("path", "offset").distinct().count()
    assert loaded.count() + left.count() == positions
    assert left.where(F.col("line").isNull()).count() == 0


def test_session_ends_after_more_than_the_gap(spark):
    def at(*times):
        return [GOOD.replace("10:00:00", t) for t in times]

    got = requests.client_sessions(lines_df(spark, at("10:29:59", "10:59:59", "11:30:00", "10:00:00", "11:30:00")))
    assert [(r["session_start"].minute, r["session_end"].minute, r["requests"]) for r in got.orderBy("session_start").collect()] == [(0, 59, 3), (30, 30, 2)]


def test_busy_hour_ties_repeats_and_bad_lines(spark):
    def record(ms, up, down):
        return f"{ms}\t123\ta\tb\t\t\t1\t1\t{up}\t{down}"

    first, second = 1_699_999_200_000, 1_700_002_800_000
    lines = lines_df(spark, [record(first, 5, 5), record(second, 9, 1), record("late", 99, 99)], "file:/t/p1/a.dat")
    again = lines_df(spark, ["\ufeff" + record(first, 5, 5)], "file:/t/p1/b.dat")
    rows = traffic.probe_busy_hours(lines.unionByName(again)).withColumn("busy_hour", F.unix_millis("busy_hour")).collect()
    assert [(r["probe"], r["busy_hour"], r["hour_bytes"], r["day_bytes"]) for r in rows] == [("p1", first, 10, 20)]
    with pytest.raises(Exception, match="malformed"):
        traffic.probe_busy_hours(lines_df(spark, ["late\tshort"], "file:/t/p1/a.dat")).collect()


def test_saved_counts_that_match_are_not_listed(spark):
    log = lines_df(spark, ["a x", "a y", "b z"], "file:/w/edge1/access.log-20240305")
    other = lines_df(spark, ["q"], "file:/w/edge2/access.log-20240305")
    saved = spark.createDataFrame(
        [("file:/c/20240305-edge1/p", "a", 2), ("file:/c/20240305-edge1/p", "c", 4), ("file:/c/20240306-edge1/p", "a", 1)],
        "path string, ip string, visits long",
    )
    got = {tuple(r) for r in counts.saved_count_audit(saved, log.unionByName(other)).collect()}
    assert got == {("20240305-edge1", "b", 0, 1), ("20240305-edge1", "c", 4, 0), ("20240306-edge1", "a", 1, 0)}
