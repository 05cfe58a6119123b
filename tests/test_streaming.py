"""Streaming jobs over a table split into several files, with stops and restarts."""

from __future__ import annotations

import collections
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from linetally.operators import pairs, text, traffic, weblog
from linetally.sources import records
from linetally.sources.lines import read_line_table
from linetally.streaming import jobs
from linetally.streaming.sources import ACCESS_LOG_SCHEMA, LINE_SCHEMA, read_line_stream


def split_table(src: str, dst, parts: int, reverse: bool = False):
    """Write a table as ``parts`` Parquet files, optionally in reverse row order."""
    table = pq.read_table(src)
    if reverse:
        table = table.take(list(range(table.num_rows - 1, -1, -1)))
    dst.mkdir()
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), str(dst / f"part-{i:03d}.parquet"))
    return str(dst)


def bag(df):
    return collections.Counter(tuple(r) for r in df.collect())


def run_in_two_legs(start, stream_fn, out):
    """Run a query on the first files, stop, then restart it from its checkpoint."""
    q = start(stream_fn(2), out, trigger={"availableNow": True})
    q.awaitTermination()
    q = start(stream_fn(None), out, trigger={"availableNow": True})
    q.awaitTermination()


@pytest.fixture(scope="module")
def access_parts(small, tmp_path_factory):
    return split_table(f"{small}/access_log.parquet", tmp_path_factory.mktemp("a") / "log", 5, reverse=True)


@pytest.fixture(scope="module")
def traffic_parts(small, tmp_path_factory):
    return split_table(f"{small}/traffic_log.parquet", tmp_path_factory.mktemp("t") / "log", 4)


@pytest.fixture(scope="module")
def text_parts(small, tmp_path_factory):
    return split_table(f"{small}/text_lines.parquet", tmp_path_factory.mktemp("x") / "log", 4)


@pytest.fixture(scope="module")
def pair_parts(small, tmp_path_factory):
    return split_table(f"{small}/int_pairs.parquet", tmp_path_factory.mktemp("p") / "log", 3)


def test_visits_restart(spark, small, access_parts, tmp_path):
    out = str(tmp_path / "o")
    stream = lambda n: read_line_stream(spark, access_parts, ACCESS_LOG_SCHEMA, max_files_per_trigger=n or 1)
    run_in_two_legs(jobs.start_visits_per_ip, stream, out)
    expect = weblog.visits_per_ip(read_line_table(spark, small, "access_log"))
    assert bag(jobs.current_visits(spark, out)) == bag(expect)


def test_top_visitors_every_batch(spark, small, access_parts, tmp_path):
    out = str(tmp_path / "o")
    stream = lambda n: read_line_stream(spark, access_parts, ACCESS_LOG_SCHEMA, max_files_per_trigger=1)
    run_in_two_legs(jobs.start_top_visitors, stream, out)
    got = [tuple(r) for r in jobs.current_top_visitors(spark, out).collect()]
    expect = [tuple(r) for r in weblog.top_visitors(read_line_table(spark, small, "access_log")).collect()]
    assert got == expect


def test_word_and_sensitive_counts(spark, small, text_parts, tmp_path):
    lines = read_line_table(spark, small, "text_lines")
    out_w, out_s = str(tmp_path / "w"), str(tmp_path / "s")
    stream = lambda n: read_line_stream(spark, text_parts, LINE_SCHEMA, max_files_per_trigger=1)
    run_in_two_legs(jobs.start_word_count, stream, out_w)
    from linetally.streaming.sinks import latest_per_key

    assert bag(latest_per_key(spark, f"{out_w}/changes", jobs.WORDS, ["word"])) == bag(text.word_count(lines))
    run_in_two_legs(jobs.start_sensitive_line_count, stream, out_s)
    assert bag(jobs.current_sensitive_line_count(spark, out_s)) == bag(text.sensitive_line_count(lines))


def test_routed_totals_keep_routes_apart(spark, small, traffic_parts, tmp_path):
    out = str(tmp_path / "o")
    stream = lambda n: read_line_stream(spark, traffic_parts, LINE_SCHEMA, max_files_per_trigger=1)
    run_in_two_legs(jobs.start_routed_traffic_totals, stream, out)
    got = jobs.current_routed_totals(spark, out)
    expect = traffic.routed_traffic_totals(records.scan_traffic(read_line_table(spark, small, "traffic_log")))
    assert bag(got.select(*expect.columns)) == bag(expect)
    from linetally.streaming.sinks import latest_per_key

    r0 = latest_per_key(spark, f"{out}/route=0", jobs.TOTALS, ["msisdn"])
    assert all(len(r["msisdn"]) == 11 for r in r0.collect())


def test_minima_and_first_seen_pairs(spark, small, pair_parts, tmp_path):
    p = records.scan_pairs(read_line_table(spark, small, "int_pairs"))
    out_m, out_p = str(tmp_path / "m"), str(tmp_path / "p")
    stream = lambda n: read_line_stream(spark, pair_parts, LINE_SCHEMA, max_files_per_trigger=1)
    run_in_two_legs(jobs.start_group_min, stream, out_m)
    from linetally.streaming.sinks import latest_per_key

    assert bag(latest_per_key(spark, f"{out_m}/changes", jobs.MINIMA, ["k"])) == bag(pairs.group_min(p))
    run_in_two_legs(jobs.start_distinct_pairs, stream, out_p)
    emitted = spark.read.schema(jobs.PAIRS).parquet(f"{out_p}/rows")
    assert bag(emitted) == bag(p.select("k", "v").distinct())


def test_dedupe_stream_matches_batch(spark, small, access_parts, tmp_path):
    out = str(tmp_path / "o")
    stream = lambda n: read_line_stream(spark, access_parts, ACCESS_LOG_SCHEMA, max_files_per_trigger=2)
    run_in_two_legs(jobs.start_dedupe_lines, stream, out)
    got = spark.read.schema(ACCESS_LOG_SCHEMA).parquet(f"{out}/rows")
    assert bag(got) == bag(weblog.dedupe_lines(read_line_table(spark, small, "access_log")))


def test_bad_traffic_line_stops_stream(spark, tmp_path):
    import pandas as pd

    folder = tmp_path / "in"
    folder.mkdir()
    pd.DataFrame({"path": ["f"], "offset": [0], "line": ["1\t2\t3"]}).to_parquet(folder / "a.parquet")
    q = jobs.start_traffic_totals(read_line_stream(spark, str(folder), LINE_SCHEMA), str(tmp_path / "o"))
    with pytest.raises(Exception):
        jobs._finish(q)


def _received_parts(small, folder, count, newest_first=False):
    """The access log in files of receive order, with modification times in the order they are to be read."""
    import os

    import pyarrow.compute as pc

    table = pq.read_table(f"{small}/access_log.parquet")
    table = table.filter(pc.is_valid(table.column("received")))
    table = table.take(pc.sort_indices(table, sort_keys=[("received", "ascending")]))
    folder.mkdir()
    step = -(-table.num_rows // count)
    for i in range(count):
        part = str(folder / f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), part)
        seconds = 1_700_000_000 + (count - i if newest_first else i) * 10
        os.utime(part, (seconds, seconds))


@pytest.mark.parametrize("newest_first", [False, True])
def test_hourly_visits_close_each_hour_once(spark, small, tmp_path, newest_first):
    _received_parts(small, tmp_path / "in", 6, newest_first)
    out = str(tmp_path / "o")
    stream = lambda n: read_line_stream(spark, str(tmp_path / "in"), ACCESS_LOG_SCHEMA, max_files_per_trigger=1)
    run_in_two_legs(jobs.start_hourly_visits, stream, out)
    from linetally.streaming.sinks import latest_per_key

    final = {r["hour"]: r["visits"] for r in latest_per_key(spark, f"{out}/changes", jobs.HOURS, ["hour"]).collect()}
    closed = {r["hour"]: r for r in jobs.closed_hours(spark, out).collect()}
    assert len(closed) == jobs.closed_hours(spark, out).count()
    newest = spark.read.parquet(f"{small}/access_log.parquet").agg({"received": "max"}).first()[0]
    assert set(closed) == {h for h in final if h + timedelta(hours=3) < newest}
    for hour, r in closed.items():
        assert r["visits"] <= final[hour] if newest_first else r["visits"] == final[hour]


def test_late_lines_move_the_receive_mark(spark, tmp_path):
    """A line that is too late for its own hour still shows that an earlier hour is over."""
    import datetime as dt

    import pyarrow as pa

    def line(hour):
        return f'192.0.2.1 - - [05/Mar/2024:{hour:02d}:30:00 +0000] "GET / HTTP/1.1" 200 1 "-" "made up"'

    folder = tmp_path / "in"
    folder.mkdir()
    at = [dt.datetime(2024, 3, 5, h, 40, tzinfo=dt.timezone.utc) for h in (10, 20)]
    received = pa.array(at, pa.timestamp("us", "UTC"))
    pq.write_table(pa.table({"path": ["f", "f"], "offset": [0, 1], "line": [line(10), line(9)], "received": received}), folder / "a.parquet")
    out = str(tmp_path / "o")
    jobs._finish(jobs.start_hourly_visits(read_line_stream(spark, str(folder), ACCESS_LOG_SCHEMA), out))
    assert [r["visits"] for r in jobs.closed_hours(spark, out).collect()] == [1]


def test_silences_do_not_depend_on_order_and_alerts_come_once(spark, small, tmp_path):
    found = []
    for newest_first in (False, True):
        folder = tmp_path / f"in{newest_first}"
        _received_parts(small, folder, 4, newest_first)
        out = str(tmp_path / f"o{newest_first}")
        run_in_two_legs(jobs.start_server_silences, lambda n: read_line_stream(spark, str(folder), ACCESS_LOG_SCHEMA, max_files_per_trigger=1), out)
        found.append(bag(jobs.server_silences(spark, out)))
        alerts = jobs.silence_alerts(spark, out)
        assert alerts.count() == alerts.select("server", "newest").distinct().count() > 0
    assert found[0] == found[1] and found[0]


def test_changelog_compaction(spark, small, access_parts, tmp_path):
    from linetally.streaming.sinks import changelog_writer, latest_per_key

    out = str(tmp_path / "o")
    lines = read_line_stream(spark, access_parts, ACCESS_LOG_SCHEMA, max_files_per_trigger=1)
    q = (
        jobs.visit_counts(lines)
        .writeStream.outputMode("update")
        .option("checkpointLocation", f"{out}/_checkpoint")
        .foreachBatch(changelog_writer(f"{out}/changes", jobs.VISITS, ["ip"], compact_every=2))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    import os

    names = os.listdir(f"{out}/changes")
    assert any(n.startswith("base=") for n in names)
    expect = weblog.visits_per_ip(read_line_table(spark, small, "access_log"))
    assert bag(latest_per_key(spark, f"{out}/changes", jobs.VISITS, ["ip"])) == bag(expect)
