"""Text sinks: raw lines, key order across files, refusal of bad values and existing folders."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from linetally.operators import traffic
from linetally.plans import pair_jobs, weblog_jobs
from linetally.sinks import text as sink
from linetally.sinks.text import write_routed, write_tsv
from linetally.sources import records
from tests.conftest import lines_df


def part_lines(folder):
    out = []
    for name in sorted(os.listdir(folder)):
        if name.startswith("part-"):
            with open(os.path.join(folder, name), encoding="utf-8") as f:
                out += f.read().split("\n")[:-1]
    return out


def test_tsv_raw_and_sorted(spark, out_dir):
    df = spark.createDataFrame([("b", 2), ("", 1), ("a b", 3), ('"q"', 4)], "ip string, visits long").repartition(3)
    written = write_tsv(df, out_dir, ["ip", "visits"], order_by=["ip"])
    assert part_lines(out_dir) == ["\t1", '"q"\t4', "a b\t3", "b\t2"]
    assert sorted(r["line"] for r in written.collect()) == sorted(part_lines(out_dir))


def test_tsv_refuses_existing_folder(spark, out_dir):
    df = spark.createDataFrame([("a", 1)], "ip string, visits long")
    write_tsv(df, out_dir)
    with pytest.raises(FileExistsError):
        write_tsv(df, out_dir)


@pytest.mark.parametrize("value", [None, "a\nb", "a\rb"])
def test_tsv_fails_before_writing(spark, out_dir, value):
    df = spark.createDataFrame([("ok", 1), (value, 2)], "ip string, visits long")
    with pytest.raises(Exception):
        write_tsv(df, out_dir, order_by=["visits"])
    assert not os.path.exists(out_dir)
    assert not [n for n in os.listdir(os.path.dirname(out_dir)) if n.startswith("_staging")]


def test_large_sorted_output_spans_files_in_order(spark, out_dir):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"), F.lit(1).alias("v"))
        write_tsv(df, out_dir, ["k", "v"], order_by=["k"])
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    files = [n for n in os.listdir(out_dir) if n.startswith("part-")]
    assert len(files) > 1
    keys = [int(x.split("\t")[0]) for x in part_lines(out_dir)]
    assert keys == list(range(5000))


def test_routed_layout_and_order(spark, out_dir):
    # Invented phone numbers, made up for the test.
    raw = [f"0\t{n}\ta\tb\t\t\t1\t2\t3\t4" for n in ["10000000003", "10000000001", "00000042", "+8610000000001", "", "10000000002"]]
    totals = traffic.routed_traffic_totals(records.scan_traffic(lines_df(spark, raw)))
    got = write_routed(totals, out_dir, ["msisdn", "up_packets", "down_packets", "up_bytes", "down_bytes"])
    assert sorted(n for n in os.listdir(out_dir) if not n.startswith(".")) == ["_SUCCESS", "route=0", "route=1"]
    r0 = [x.split("\t")[0] for x in part_lines(os.path.join(out_dir, "route=0"))]
    r1 = [x.split("\t")[0] for x in part_lines(os.path.join(out_dir, "route=1"))]
    assert r0 == ["10000000001", "10000000002", "10000000003"]
    assert r1 == sorted(["00000042", "+8610000000001", ""])
    assert got.count() == 6


def test_empty_route_has_no_folder(spark, out_dir):
    raw = ["0\t10000000001\ta\tb\t\t\t1\t2\t3\t4"]
    totals = traffic.routed_traffic_totals(records.scan_traffic(lines_df(spark, raw)))
    write_routed(totals, out_dir, ["msisdn", "up_packets", "down_packets", "up_bytes", "down_bytes"])
    assert "route=1" not in os.listdir(out_dir)


def test_visits_job_output_is_sorted(spark, small, out_dir):
    weblog_jobs.visits_per_ip(spark, small, out_dir)
    keys = [x.split("\t")[0] for x in part_lines(out_dir)]
    assert keys == sorted(keys, key=lambda s: s.encode("utf-8"))


def test_sorted_pairs_job_output_in_numeric_order(spark, small, out_dir):
    ret = pair_jobs.sort_distinct_pairs(spark, small, out_dir)
    got = [tuple(int(v) for v in x.split("\t")) for x in part_lines(out_dir)]
    assert got == sorted(set(got))
    assert [tuple(r) for r in ret.collect()] == got


def test_word_count_job_writes_counter(spark, small, out_dir):
    from linetally.operators import text
    from linetally.plans import text_jobs
    from linetally.sources.lines import read_line_table

    text_jobs.word_count_with_counter(spark, small, out_dir)
    c = text_jobs.read_counters(spark, out_dir).collect()[0]
    expect = text.sensitive_line_count(read_line_table(spark, small, "text_lines")).first()["n_lines"]
    assert (c["group"], c["name"], c["value"]) == ("Sensitive Words:", "never", expect)


def test_top_k_job_writes_result_order(spark, small, out_dir):
    from linetally.plans import count_jobs

    ret = [tuple(r) for r in count_jobs.top_k(spark, small, 10, out_dir).collect()]
    lines = part_lines(out_dir)
    assert [(x.rsplit("\t", 1)[0], int(x.rsplit("\t", 1)[1])) for x in lines] == ret
    assert [v for _, v in ret] == sorted((v for _, v in ret), reverse=True)


def test_saved_count_runs_round_trip(spark, small, out_dir):
    from linetally.operators import counts, weblog
    from linetally.plans import weblog_jobs
    from linetally.sources import scan_lines
    from linetally.sources.lines import read_line_table

    weblog_jobs.visit_count_runs(spark, small, out_dir)
    runs = [n for n in os.listdir(out_dir) if n.startswith("run=")]
    assert runs
    for r in runs:
        keys = [x.rsplit("\t", 1)[0] for x in part_lines(os.path.join(out_dir, r))]
        assert keys == sorted(keys, key=lambda s: s.encode("utf-8")) and len(keys) == len(set(keys))
    saved = records.scan_key_counts(scan_lines(spark, out_dir))
    merged = {r["ip"]: (r["visits"], r["runs"]) for r in counts.merged_visit_counts(saved).collect()}
    direct = {r["ip"]: r["visits"] for r in weblog.visits_per_ip(read_line_table(spark, small, "access_log")).collect()}
    assert {k: v for k, (v, _) in merged.items()} == direct
    assert all(1 <= n <= len(runs) for _, n in merged.values())


def test_counter_exact_without_adaptive_execution(spark, small, out_dir):
    from linetally.operators import text
    from linetally.plans import text_jobs
    from linetally.sources.lines import read_line_table

    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text_jobs.word_count_with_counter(spark, small, out_dir)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    got = text_jobs.read_counters(spark, out_dir).first()["value"]
    assert got == text.sensitive_line_count(read_line_table(spark, small, "text_lines")).first()["n_lines"]


def test_routed_output_spans_files_in_key_order(spark, out_dir):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = spark.range(0, 6000).select(
            F.format_string("%011d", F.col("id") * 7919 % 6000).alias("msisdn"),
            F.when(F.col("id") % 3 == 0, 1).otherwise(0).alias("route"),
            F.lit(1).alias("n"),
        )
        write_routed(df, out_dir, ["msisdn", "n"])
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    for r in ("route=0", "route=1"):
        folder = os.path.join(out_dir, r)
        assert len([n for n in os.listdir(folder) if n.startswith("part-")]) > 1
        keys = [x.split("\t")[0] for x in part_lines(folder)]
        assert keys == sorted(keys) and len(keys) == len(set(keys))
    assert len(part_lines(os.path.join(out_dir, "route=0"))) == 4000


def test_compressed_tsv_round_trip(spark, out_dir):
    from linetally.sources import scan_lines

    df = spark.createDataFrame([("b", 2), ("a", 1)], "ip string, visits long")
    write_tsv(df, out_dir, ["ip", "visits"], order_by=["ip"], compression="gzip")
    names = [n for n in os.listdir(out_dir) if n.startswith("part-")]
    assert names and all(n.endswith(".gz") for n in names)
    assert sorted(r["line"] for r in scan_lines(spark, out_dir).collect()) == ["a\t1", "b\t2"]


def test_visits_job_refuses_existing_folder(spark, small, tmp_path):
    from linetally.plans import weblog_jobs

    out = tmp_path / "taken"
    out.mkdir()
    (out / "keep.txt").write_text("x")
    with pytest.raises(FileExistsError):
        weblog_jobs.visits_per_ip(spark, small, str(out))
    assert sorted(os.listdir(out)) == ["keep.txt"]


def test_lines_that_start_with_a_byte_order_mark_come_back_whole(spark, tmp_path):
    rows = [("\ufeffa", 1, 0), ("b", 2, 0), ("\ufeff\ufeffc", 3, 1)]
    df = spark.createDataFrame(rows, "ip string, visits long, route int").repartition(3)
    expected = {f"{ip}\t{n}" for ip, n, _ in rows}
    written = sink.write_tsv(df, str(tmp_path / "a"), ["ip", "visits"], order_by=["ip"])
    assert {r["line"] for r in written.collect()} == expected
    assert {r["line"] for r in sink.write_lines(written, str(tmp_path / "b")).collect()} == expected
    routed = sink.write_routed(df, str(tmp_path / "c"), ["ip", "visits"], key="ip").collect()
    assert {(r["line"], r["route"]) for r in routed} == {(f"{ip}\t{n}", route) for ip, n, route in rows}
    saved = "".join(f.read_text("utf-8") for f in sorted((tmp_path / "a").glob("part-*")))
    assert set(saved.splitlines()) == expected
