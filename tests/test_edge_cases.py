"""Inputs at the edge: tables stored as folders, files in any order, sums near 64 bits, empty tables."""

from __future__ import annotations

import pytest
from tests.conftest import data_dir, lines_df
from pyspark.sql import functions as F

from linetally.operators import weblog
from linetally.operators.aggregates import checked_sum
from linetally.plans import incremental_jobs, weblog_jobs
from linetally.sinks.batch_store import BatchStore
from linetally.sinks.text import write_routed
from linetally.streaming import jobs, sinks


def _log_by_file(spark, tmp_path, newest_first):
    """The access log as a folder of part files, read one file per micro-batch in the order of their times."""
    log = spark.read.parquet(data_dir("sf0.001") + "/access_log.parquet")
    rows = log.orderBy(F.desc("received") if newest_first else F.asc("received")).collect()
    total = len(rows)
    for k in range(3):
        part = spark.createDataFrame(rows[k * total // 3 : (k + 1) * total // 3], log.schema)
        part.coalesce(1).write.mode("append").parquet(str(tmp_path / "access_log.parquet"))
    return str(tmp_path)


@pytest.mark.parametrize("newest_first", [False, True])
def test_streams_read_folder_tables_in_any_order(spark, tmp_path, newest_first):
    tables = _log_by_file(spark, tmp_path, newest_first)
    for stream, batch in ((jobs.hourly_visits_stream, weblog_jobs.hourly_visits), (jobs.visits_per_ip_stream, weblog_jobs.visits_per_ip)):
        got = sorted(map(tuple, stream(spark, tables, max_files=1).collect()))
        assert got and got == sorted(map(tuple, batch(spark, tables).collect()))


def test_partial_sums_may_leave_the_range(spark):
    big = 2**63 - 1
    for values in ([big, 5, -10], [5, big, -10], [-10, 5, big]):
        df = spark.createDataFrame([(v,) for v in values], "v long").repartition(1)
        assert df.agg(checked_sum("v")).first()[0] == big - 5
    with pytest.raises(Exception, match="64-bit overflow"):
        spark.createDataFrame([(big,), (1,)], "v long").agg(checked_sum("v")).collect()
    assert spark.createDataFrame([], "v long").agg(checked_sum("v")).first()[0] is None


def test_batch_that_would_overflow_is_refused(spark, out_dir):
    line = "1363157985066 \t13726230503\t00-FD:CMCC\t120.196.100.82\t\t\t1\t1\t{}\t1\t200"
    store = BatchStore(spark, out_dir)
    incremental_jobs.merge_traffic_files(store, lines_df(spark, [line.format(2**63 - 1)], "file:/a"))
    with pytest.raises(Exception, match="64-bit overflow"):
        incremental_jobs.merge_traffic_files(store, lines_df(spark, [line.format(1)], "file:/b"))
    assert incremental_jobs.stored_traffic_totals(store).first()["up_bytes"] == 2**63 - 1
    other = lines_df(spark, [line.format(7).replace("13726230503", "13726230504")], "file:/c")
    assert incremental_jobs.merge_traffic_files(store, other).merged == 1
    incremental_jobs.compact_traffic_totals(store)
    with pytest.raises(Exception, match="64-bit overflow"):
        incremental_jobs.merge_traffic_files(store, lines_df(spark, [line.format(1)], "file:/b"))


def test_commits_do_not_read_the_stored_totals(spark, small, out_dir, monkeypatch):
    """Only totals near the 64-bit range need a look at each subscriber."""
    lines = incremental_jobs.read_line_table(spark, small, "traffic_log")
    first = F.pmod(F.xxhash64("path"), F.lit(2)) == 0
    jobs_of = {
        "stored_traffic_totals": incremental_jobs.merge_traffic_files,
        "stored_routed_totals": incremental_jobs.merge_routed_traffic_files,
    }
    for name, merge in jobs_of.items():
        monkeypatch.setattr(incremental_jobs, name, lambda store: pytest.fail("the whole store was read"))
        store = BatchStore(spark, f"{out_dir}/{name}")
        assert merge(store, lines.where(first)).merged and merge(store, lines).merged


def test_routed_output_of_no_rows(spark, out_dir):
    empty = spark.createDataFrame([], "msisdn string, n long, route int")
    back = write_routed(empty, out_dir, ["msisdn", "n"])
    assert back.columns == ["line", "route"] and back.collect() == []


def test_no_sort_aggregates(spark, tmp_path):
    log = spark.read.parquet(data_dir("sf0.001") + "/access_log.parquet")
    sinks.write_epoch(spark.createDataFrame([("a", 1)], "ip string, visits long"), str(tmp_path / "c"), 0)
    latest = sinks.latest_per_key(spark, str(tmp_path / "c"), "ip string, visits long", ["ip"])
    for df in (weblog.dedupe_lines(log), weblog.visits_per_ip_deduped(log), latest):
        assert "SortAggregate" not in df._jdf.queryExecution().toString()


def test_compacted_store_equals_a_full_count(spark, small):
    got = sorted(map(tuple, incremental_jobs.compact_batch_store(spark, small).collect()))
    assert got == sorted(map(tuple, weblog_jobs.visits_per_ip(spark, small).collect()))
