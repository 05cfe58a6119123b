"""Approximate jobs stay within their stated bounds of the exact answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from linetally.operators import sketches, text, traffic, weblog
from linetally.plans import estimate_jobs as est
from linetally.sources import records
from linetally.sources.lines import read_line_table


@pytest.fixture(scope="module")
def log(spark, medium):
    return read_line_table(spark, medium, "access_log")


def test_distinct_clients(spark, medium, log):
    exact = weblog.distinct_client_count(log).first()["clients"]
    got = est.approx_distinct_clients(spark, medium).first()["est_clients"]
    assert abs(got - exact) <= 0.05 * exact


def test_distinct_words_and_subscribers(spark, medium):
    lines = read_line_table(spark, medium, "text_lines")
    exact = text.word_count(lines).count()
    assert abs(est.approx_distinct_words(spark, medium).first()["est_words"] - exact) <= 0.05 * exact
    rec = records.scan_traffic(read_line_table(spark, medium, "traffic_log"))
    exact_r = {r["route"]: r["subscribers"] for r in traffic.route_summary(rec).collect()}
    for r in est.approx_distinct_subscribers(spark, medium).collect():
        assert abs(r["est_subscribers"] - exact_r[r["route"]]) <= 0.05 * exact_r[r["route"]]


def test_heavy_hitters(spark, medium, log):
    n = log.count()
    exact = {r["ip"]: r["visits"] for r in weblog.visits_per_ip(log).collect()}
    got = {r["ip"]: r["est_visits"] for r in est.approx_heavy_hitters(spark, medium).collect()}
    assert {k for k, v in exact.items() if v >= 0.01 * n} <= set(got)
    for k, v in got.items():
        assert exact[k] >= 0.005 * n
        assert abs(v - exact[k]) <= 0.001 * n


def test_heavy_hitters_tiny_capacity_skewed(spark):
    # One key holds a third of the rows; it stays first with few tracked keys.
    keys = spark.range(0, 30000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise((F.col("id") % 997).cast("string")).alias("k")
    ).repartition(7)
    rows = sketches.frequent_items(keys, "k", 5, capacity=50).orderBy(F.desc("est")).collect()
    assert rows[0]["key"] == "hot" and rows[0]["total"] == 30000
    assert abs(rows[0]["est"] - 10000) <= 30000 * 4 / 64


def test_top_words(spark, medium):
    lines = read_line_table(spark, medium, "text_lines")
    exact = {r["word"]: r["n"] for r in text.word_count(lines).collect()}
    t = sum(exact.values())
    c10 = sorted(exact.values(), reverse=True)[9]
    got = est.approx_top_words(spark, medium).collect()
    assert len(got) == 10
    assert [r["est_n"] for r in got] == sorted((r["est_n"] for r in got), reverse=True)
    returned = {r["word"] for r in got}
    for r in got:
        assert exact[r["word"]] >= c10 - 0.001 * t
        assert abs(r["est_n"] - exact[r["word"]]) <= 0.001 * t
    assert {w for w, c in exact.items() if c > c10 + 0.001 * t} <= returned


def _check_quantiles(values, rows, col):
    values = sorted(values)
    m = len(values)
    last = None
    for r in rows:
        v = r[col]
        assert v in values
        # With tied values the rank of v is any position in its tie range.
        below = sum(1 for x in values if x < v)
        upto = sum(1 for x in values if x <= v)
        assert below <= r["q"] * m + 0.01 * m + 1 and upto >= r["q"] * m - 0.01 * m - 1
        assert last is None or v >= last
        last = v


def test_quantiles(spark, medium, log):
    visits = [r["visits"] for r in weblog.visits_per_ip(log).collect()]
    _check_quantiles(visits, est.approx_visit_quantiles(spark, medium).orderBy("q").collect(), "visits")
    rec = records.scan_traffic(read_line_table(spark, medium, "traffic_log"))
    totals = [r["total_bytes"] for r in traffic.with_total_bytes(traffic.traffic_totals(rec)).collect()]
    _check_quantiles(totals, est.approx_traffic_quantiles(spark, medium).orderBy("q").collect(), "total_bytes")


def test_sample(spark, medium, log):
    n = log.count()
    exact = {r["ip"]: r["visits"] for r in weblog.visits_per_ip(log).collect()}
    a = est.sampled_visits_per_ip(spark, medium, seed=7).collect()
    b = est.sampled_visits_per_ip(spark, medium, seed=7).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    total = sum(r["sampled"] for r in a)
    assert abs(total - 0.01 * n) <= 5 * math.sqrt(0.01 * n)
    for r in a:
        assert r["sampled"] <= exact[r["ip"]] and r["est_visits"] == 100 * r["sampled"]


def test_approx_top_on_flat_distribution_keeps_k_rows(spark):
    keys = spark.range(0, 5000).select((F.col("id") % 1000).cast("string").alias("k"))
    got = sketches.approx_top(keys.repartition(5), "k", 10).collect()
    assert len(got) == 10 and all(r["est"] == 5 for r in got)
    assert sketches.approx_top(keys, "k", 0).collect() == []


@pytest.mark.parametrize("n_keys", [20_000, 200_000])
def test_approx_top_with_more_keys_than_the_sketch_tracks(spark, n_keys):
    keys = spark.range(0, 2 * n_keys, 1, 5).select((F.col("id") % n_keys).cast("string").alias("k"))
    got = sketches.approx_top(keys, "k", 10).collect()
    assert len({r["k"] for r in got}) == 10 and all(r["est"] == 2 for r in got)


def test_approx_top_fills_up_below_one_frequent_key(spark):
    key = F.when(F.col("id") % 2 == 0, F.lit("hot")).otherwise(F.col("id").cast("string"))
    got = sketches.approx_top(spark.range(0, 60_000, 1, 5).select(key.alias("k")), "k", 10).collect()
    assert len({r["k"] for r in got}) == 10 and got[0]["k"] == "hot"
    assert abs(got[0]["est"] - 30_000) <= 60 and all(r["est"] == 1 for r in got[1:])
