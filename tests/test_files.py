"""Raw text files through the text source, file listings from a real folder, partition independence."""

from __future__ import annotations

import collections
import gzip
import os

import pytest
from pyspark.sql import functions as F

from linetally.operators import pairs, traffic, weblog
from linetally.sources import list_files, records, scan_lines
from linetally.sources.lines import glob_regex
from tests.conftest import lines_df


def test_traffic_file_with_bom_and_crlf(spark, tmp_path):
    # Invented records with invented phone numbers, made up for the test.
    rows = [
        "1700000000000 \t10000000001\tap:net\t192.0.2.1\texample.com\t测试\t1\t2\t30\t3000000000\t200",
        "1700000000001 \t10000000001\tap:net\t192.0.2.1\t\t\t4\t0\t50\t3000000000\t200",
        "1700000000002 \t00000042\tap:net\t192.0.2.2\t\t\t7\t8\t9\t10\t200",
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "HTTP_1.dat").write_bytes(("\ufeff" + "\r\n".join(rows) + "\r\n").encode("utf-8"))
    with gzip.open(tmp_path / "in" / "HTTP_2.dat.gz", "wt", encoding="utf-8") as f:
        f.write(rows[2] + "\n")
    (tmp_path / "in" / "_hidden.dat").write_text("not\ta\trecord\n")
    lines = scan_lines(spark, str(tmp_path / "in"))
    got = sorted(tuple(r) for r in traffic.traffic_totals(records.scan_traffic(lines)).collect())
    assert got == [("00000042", 14, 16, 18, 20), ("10000000001", 5, 2, 80, 6000000000)]


def test_same_path_twice_is_read_twice(spark, tmp_path):
    p = tmp_path / "log.txt"
    p.write_text("10.0.0.1 - a\n10.0.0.2 - b\n")
    lines = scan_lines(spark, [str(p), str(p)])
    assert sorted(tuple(r) for r in weblog.visits_per_ip(lines).collect()) == [("10.0.0.1", 2), ("10.0.0.2", 2)]


def test_list_files_sizes_equal_bytes_written(spark, tmp_path):
    root = tmp_path / "root"
    (root / "a" / "b").mkdir(parents=True)
    (root / "a" / "x.txt").write_bytes(b"12345")
    (root / "a" / "b" / "y.txt").write_bytes(b"1" * 1000)
    (root / "a" / "empty.txt").write_bytes(b"")
    (root / "a" / "_SUCCESS").write_bytes(b"")
    got = {os.path.basename(r["path"]): r["length"] for r in list_files(spark, str(root)).collect()}
    assert got == {"x.txt": 5, "y.txt": 1000}


def test_glob_never_crosses_a_slash():
    import re

    rx = re.compile(glob_regex("*://*/data/weblogs/*/access.log-2024030[5-6]").replace(r"\z", r"\Z"))
    assert rx.match("hdfs://nn:8020/data/weblogs/edge0001/access.log-20240305")
    assert not rx.match("hdfs://nn:8020/data/weblogs/edge0001/sub/access.log-20240305")
    assert not rx.match("hdfs://nn:8020/data/weblogs/edge0001/access.log-20240307")


@pytest.mark.parametrize("parts", [1, 3, 13])
def test_results_do_not_depend_on_partitioning(spark, small, parts):
    from linetally.sources.lines import read_line_table

    log = read_line_table(spark, small, "access_log")
    base = collections.Counter(tuple(r) for r in weblog.visits_per_ip(log).collect())
    again = collections.Counter(tuple(r) for r in weblog.visits_per_ip(log.repartition(parts)).collect())
    assert base == again
    pl = records.scan_pairs(read_line_table(spark, small, "int_pairs"))
    ordered = [tuple(r) for r in pairs.sort_distinct_pairs(pl).collect()]
    assert ordered == [tuple(r) for r in pairs.sort_distinct_pairs(pl.repartition(parts)).collect()]
    assert ordered == sorted(set(ordered))


def test_visits_add_up_and_routes_partition(spark, small):
    from linetally.sources.lines import read_line_table

    log = read_line_table(spark, small, "access_log")
    assert weblog.visits_per_ip(log).agg(F.sum("visits")).first()[0] == log.count()
    rec = records.scan_traffic(read_line_table(spark, small, "traffic_log"))
    routed = traffic.routed_traffic_totals(rec)
    assert routed.count() == traffic.traffic_totals(rec).count() == routed.select("msisdn").distinct().count()
    assert {r["route"] for r in routed.collect()} <= {0, 1}


def test_flagged_lines_match_counter(spark):
    lines = lines_df(spark, ["never", "whenever", "Never", "", "a never b"])
    from linetally.operators import text

    flagged = text.flag_lines(lines).where("flagged").count()
    assert flagged == text.sensitive_line_count(lines).first()["n_lines"] == 3


def test_glob_literals_are_implied_by_the_pattern():
    from linetally.sources.lines import glob_literals

    assert glob_literals("*://*/data/weblogs/*/access.log-20240305") == ("", ["://", "/data/weblogs/", "/access.log-20240305"])
    assert glob_literals("hdfs://nn/logs/{a,b}/x-[0-9].log") == ("hdfs://nn/logs/", ["hdfs://nn/logs/", "/x-", ".log"])
    assert glob_literals("file:/plain/path.txt") == ("file:/plain/path.txt", ["file:/plain/path.txt"])


def test_union_patterns_push_literal_hints(spark, small):
    from linetally.plans import weblog_jobs

    plan = weblog_jobs.scan_union(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "StringContains(path,/access.log-20240305)" in plan


def _ops():
    from linetally.operators import counts, ranking, text

    return [
        ("text_lines", lambda l: text.word_count(l)),
        ("text_lines", lambda l: text.sensitive_lines_per_file(l)),
        ("traffic_log", lambda l: traffic.traffic_totals(records.scan_traffic(l))),
        ("traffic_log", lambda l: traffic.route_summary(records.scan_traffic(l))),
        ("access_log", lambda l: weblog.top_visitors(l, 10)),
        ("access_log", lambda l: weblog.top_visitors_per_server(l, 5)),
        ("access_log", lambda l: weblog.lines_per_file(l)),
        ("visit_counts", lambda l: ranking.top_k_distinct_counts(records.scan_key_counts(l), 10)),
        ("visit_counts", lambda l: counts.merged_visit_counts(records.scan_key_counts(l))),
    ]


@pytest.mark.parametrize("i", range(9))
def test_operators_do_not_depend_on_partitioning(spark, small, i):
    from linetally.sources.lines import read_line_table

    table, op = _ops()[i]
    lines = read_line_table(spark, small, table)
    base = collections.Counter(tuple(r) for r in op(lines).collect())
    for parts in (1, 7):
        assert collections.Counter(tuple(r) for r in op(lines.repartition(parts)).collect()) == base
