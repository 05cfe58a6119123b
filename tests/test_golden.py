"""Small hand-made inputs with known answers, including odd lines."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from linetally.operators import counts, pairs, ranking, text, traffic, weblog
from linetally.sources import records
from tests.conftest import lines_df


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_client_keys_and_visits(spark):
    lines = lines_df(
        spark,
        [
            '192.0.2.1 - - [01/Jan/2024:00:00:01 +0000] "GET / HTTP/1.1" 200 12',
            '192.0.2.1 - - [01/Jan/2024:00:00:02 +0000] "GET /a HTTP/1.1" 404 0',
            '2001:db8::1 - - [01/Jan/2024:00:00:03 +0000] "GET / HTTP/1.1" 200 12',
            "garbage",
            " 192.0.2.7 -",
            "",
        ],
    )
    got = rows(weblog.visits_per_ip(lines), "ip", "visits")
    assert got == [("", 2), ("192.0.2.1", 2), ("2001:db8::1", 1), ("garbage", 1)]
    assert rows(weblog.distinct_client_count(lines), "clients", "lines") == [(4, 6)]


def test_top_k_tie_rules(spark):
    lines = lines_df(spark, ["10.0.0.1\t9", "10.0.0.10\t5", "10.0.0.2\t9", "10.0.0.3\t1", "10.0.0.9\t5"])
    c = records.scan_key_counts(lines)
    assert [tuple(r) for r in ranking.top_k(c, 3).collect()] == [("10.0.0.2", 9), ("10.0.0.1", 9), ("10.0.0.9", 5)]
    assert [tuple(r) for r in ranking.top_k_distinct_counts(c, 3).collect()] == [
        ("10.0.0.2", 9),
        ("10.0.0.9", 5),
        ("10.0.0.3", 1),
    ]
    assert ranking.top_k(c, 0).count() == 0
    with pytest.raises(ValueError):
        ranking.top_k(c, -1)


def test_top_k_is_prefix_of_next(spark):
    lines = lines_df(spark, [f"10.0.{i % 7}.{i % 5}\t{(i * 37) % 11}" for i in range(60)])
    c = records.scan_key_counts(lines)
    for k in range(0, 12):
        a = [tuple(r) for r in ranking.top_k(c, k).collect()]
        b = [tuple(r) for r in ranking.top_k(c, k + 1).collect()]
        assert b[:k] == a


def test_word_count_and_counter(spark):
    lines = lines_df(spark, ["never say never", "Never  again ", " whenever", "", "  ", "a\tb"])
    got = rows(text.word_count(lines), "word", "n")
    assert got == [("", 3), ("Never", 1), ("a\tb", 1), ("again", 1), ("never", 2), ("say", 1), ("whenever", 1)]
    assert rows(text.sensitive_line_count(lines), "term", "n_lines") == [("never", 2)]
    wc, counter = text.word_count_with_counter(lines)
    assert sorted(tuple(r) for r in wc.collect()) == got
    assert counter.value() == 2
    assert counter.as_dict() == {"group": "Sensitive Words:", "name": "never", "value": 2}


@pytest.mark.parametrize("content", [[], ["  ", "   "]])
def test_counter_without_tokens(spark, content):
    lines = lines_df(spark, content) if content else spark.createDataFrame([], "path string, offset long, line string")
    wc, counter = text.word_count_with_counter(lines)
    assert wc.count() == 0
    assert counter.value() == 0


def test_tokenize_positions_round_trip(spark):
    samples = ["a  b ", " a", "", "   ", "x\ty z", "é é ü"]
    lines = lines_df(spark, samples)
    toks = text.tokenize(lines).collect()
    by_offset = {}
    for r in toks:
        by_offset.setdefault(r["offset"], []).append((r["pos"], r["word"]))
    offset = 0
    for s in samples:
        words = [w for _, w in sorted(by_offset.get(offset, []))]
        expect = [] if (s and not s.rstrip(" ")) else s.rstrip(" ").split(" ")
        assert words == expect
        offset += len(s.encode()) + 1


def test_flag_lines_case_and_substring(spark):
    lines = lines_df(spark, ["never", "whenever", "Never", "NEVER", "nevertheless", ""])
    got = [r["flagged"] for r in text.flag_lines(lines).orderBy("offset").collect()]
    assert got == [True, True, False, False, True, False]


def test_traffic_totals_and_routes(spark):
    # Invented phone numbers and addresses, made up for the test.
    raw = [
        "\ufeff1700000000000 \t10000000001\tap:net\t192.0.2.1\texample.com\t测试\t1\t2\t30\t3000000000\t200",
        "1700000000001 \t10000000001\tap:net\t192.0.2.1\t\t\t4\t0\t50\t3000000000\t200",
        "1700000000002 \t00000042\tap:net\t192.0.2.2\t\t\t7\t8\t9\t10\t200",
        "1700000000003 \t100000000012\tap:net\t192.0.2.3\t\t\t1\t1\t1\t1",
        "1700000000004 \t \tap:net\t192.0.2.3\t\t\t007\t+1\t0\t0\t404",
    ]
    rec = records.scan_traffic(lines_df(spark, raw))
    got = rows(traffic.routed_traffic_totals(rec), "msisdn", "up_packets", "down_packets", "up_bytes", "down_bytes", "route")
    assert got == sorted(
        [
            ("10000000001", 5, 2, 80, 6000000000, 0),
            ("00000042", 7, 8, 9, 10, 1),
            ("100000000012", 1, 1, 1, 1, 1),
            (" ", 7, 1, 0, 0, 1),
        ]
    )
    summary = rows(traffic.route_summary(rec), "route", "subscribers", "records")
    assert summary == [(0, 1, 2), (1, 3, 3)]


def test_traffic_dedupe_strips_bom(spark):
    line = "1700000000000 \t10000000001\ta\tb\t\t\t1\t2\t3\t4\t200"
    lines = lines_df(spark, ["\ufeff" + line, line, line], path="file:/a.dat")
    got = rows(traffic.traffic_totals_deduped(lines), "msisdn", "up_packets")
    assert got == [("10000000001", 1)]


def test_pairs_sort_and_group_min(spark):
    lines = lines_df(spark, ["10\t1", "2\t10", "2\t9", "2\t9", "-1\t+5\textra", "-1\t-7", "4294967298\t0", "07\t3"])
    p = records.scan_pairs(lines)
    assert [tuple(r) for r in pairs.sort_distinct_pairs(p).collect()] == [
        (-1, -7),
        (-1, 5),
        (2, 9),
        (2, 10),
        (7, 3),
        (10, 1),
        (4294967298, 0),
    ]
    assert rows(pairs.group_min(p), "k", "min_v") == [(-1, -7), (2, 9), (7, 3), (10, 1), (4294967298, 0)]


def test_pair_extremes(spark):
    lines = lines_df(spark, ["-9223372036854775808\t9223372036854775807", "9223372036854775807\t-9223372036854775808"])
    p = records.scan_pairs(lines)
    assert [tuple(r) for r in pairs.sort_distinct_pairs(p).collect()] == [
        (-9223372036854775808, 9223372036854775807),
        (9223372036854775807, -9223372036854775808),
    ]


@pytest.mark.parametrize("bad", ["", "1", "1\t", "1\tx", "1\t1.5", "1\t 12 ", "1\t9223372036854775808", "1\t12\n"])
def test_bad_pair_lines_fail_even_when_counted(spark, bad):
    lines = lines_df(spark, ["1\t2", bad])
    with pytest.raises(Exception):
        records.scan_pairs(lines).count()
    assert records.pair_line_check(lines).count() == 1


def test_bad_traffic_line_fails_and_is_reported(spark):
    nine = "1\t2\t3\t4\t5\t6\t7\t8\t9"
    lines = lines_df(spark, [nine, "0\t1\t2\t3\t4\t5\t6\t7\t8\tx"])
    with pytest.raises(Exception):
        records.scan_traffic(lines).count()
    got = rows(records.traffic_line_check(lines), "offset", "reason")
    assert [r for _, r in got] == ["too_few_fields", "bad_number"]


def test_overflowing_sum_fails(spark):
    big = "9223372036854775807"
    raw = [f"0\t123\ta\tb\t\t\t1\t1\t{big}\t1" for _ in range(2)]
    rec = records.scan_traffic(lines_df(spark, raw))
    with pytest.raises(Exception):
        traffic.traffic_totals(rec).collect()


def test_merged_visit_counts_runs(spark):
    a = lines_df(spark, ["x\t1", "y\t2"], path="file:/counts/run1/part-r-00000")
    b = lines_df(spark, ["x\t5"], path="file:/counts/run2/part-r-00000")
    c = lines_df(spark, ["x\t1"], path="file:/counts/run2/part-r-00001")
    kc = records.scan_key_counts(a.unionByName(b).unionByName(c))
    assert rows(counts.merged_visit_counts(kc), "ip", "visits", "runs") == [("x", 7, 2), ("y", 2, 1)]


def test_request_time(spark):
    from linetally.functions.columns import request_time

    df = lines_df(
        spark,
        [
            '1.2.3.4 - - [05/Mar/2024:13:45:01 +0000] "GET / HTTP/1.1" 200 1',
            "1.2.3.4 - - [31/Feb/2024:13:45:01 +0000] x",
            "1.2.3.4 - - [05/Foo/2024:13:45:01 +0000] x",
            "no time",
        ],
    )
    got = [r["t"] for r in df.orderBy("offset").select(request_time("line").alias("t")).collect()]
    assert str(got[0]) == "2024-03-05 13:45:01"
    assert got[1:] == [None, None, None]


def test_request_hour_ignores_session_zone(spark):
    from linetally.functions.columns import request_hour

    df = lines_df(spark, ['1.2.3.4 - - [05/Mar/2024:13:45:01 +0000] "GET / HTTP/1.1" 200 1'])
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        got = df.select(F.date_format(request_hour("line"), "yyyy-MM-dd HH:mm").alias("h")).first()["h"]
        assert got == "2024-03-05 18:30"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_null_line_is_malformed(spark):
    df = spark.createDataFrame([("f", 0, "1\t2"), ("f", 1, None)], "path string, offset long, line string")
    with pytest.raises(Exception):
        records.scan_pairs(df).count()
    assert [r["reason"] for r in records.pair_line_check(df).collect()] == ["too_few_fields"]


def test_listing_usage_and_largest(spark):
    from datetime import datetime

    from linetally.operators import files as listing_ops

    # An invented listing, made up for the test.
    t = datetime(2024, 3, 1)
    rows = [
        ("s://nn/", "Directory", 0),
        ("s://nn/a", "Directory", 0),
        ("s://nn/a/b", "Directory", 0),
        ("s://nn/empty", "Directory", 0),
        ("s://nn/a/x.txt", "File", 10),
        ("s://nn/a/b/y.txt", "File", 5),
        ("s://nn/a/b/_SUCCESS", "File", 0),
        ("s://nn/a/.hidden", "File", 7),
        ("s://nn/ab.txt", "File", 10),
    ]
    entries = spark.createDataFrame(
        [(p, i, k, "rw-r--r--", 3 if k == "File" else 0, n, t) for i, (p, k, n) in enumerate(rows)],
        "path string, file_id long, kind string, permission string, replication smallint, length long, modified timestamp",
    )
    usage = {r["dir"]: (r["files"], r["bytes"]) for r in listing_ops.dir_usage(entries).collect()}
    assert usage == {"s://nn/": (5, 32), "s://nn/a": (4, 22), "s://nn/a/b": (2, 5), "s://nn/empty": (0, 0)}
    top = [(r["path"], r["stored"]) for r in listing_ops.largest_files(entries, 3).collect()]
    assert top == [("s://nn/a/x.txt", 30), ("s://nn/ab.txt", 30), ("s://nn/a/.hidden", 21)]
    inv = sorted(r["path"] for r in listing_ops.file_inventory(entries).collect())
    assert inv == ["s://nn/a/b/y.txt", "s://nn/a/x.txt", "s://nn/ab.txt"]
