"""Incremental and upsert jobs: exactly-once per batch, any order, repeatable."""

from __future__ import annotations

import collections
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from linetally.operators import counts, pairs, text, traffic, weblog
from linetally.plans import incremental_jobs as inc
from linetally.sinks.batch_store import BatchStore
from linetally.sources import listing, records
from linetally.sources.lines import read_line_table
from linetally.sources.tables import read_table
from tests.conftest import lines_df


def bag(df):
    return collections.Counter(tuple(r) for r in df.collect())


def test_traffic_upsert_any_order_and_repeats(spark, small, tmp_path):
    lines = read_line_table(spark, small, "traffic_log")
    paths = sorted(r["path"] for r in lines.select("path").distinct().collect())
    store = BatchStore(spark, str(tmp_path / "s"))
    later, first = paths[: len(paths) // 2], paths[len(paths) // 2 :]
    inc.merge_traffic_files(store, lines.where(F.col("path").isin(first)))
    inc.merge_traffic_files(store, lines.where(F.col("path").isin(first[:3])))
    report = inc.merge_traffic_files(store, lines)
    assert report.merged == len(later)
    assert inc.merge_traffic_files(store, lines).merged == 0
    expect = traffic.traffic_totals(records.scan_traffic(lines))
    assert bag(inc.stored_traffic_totals(store)) == bag(expect)


def test_bad_file_is_rejected_and_store_unchanged(spark, tmp_path):
    good = lines_df(spark, ["0\t123\ta\tb\t\t\t1\t1\t1\t1"], path="file:/t/good.dat")
    bad = lines_df(spark, ["0\t123\ta\tb\t\t\t1\t1\tx\t1"], path="file:/t/bad.dat")
    store = BatchStore(spark, str(tmp_path / "s"))
    report = inc.merge_traffic_files(store, good.unionByName(bad))
    assert report.rejected == ["file:/t/bad.dat"]
    assert [tuple(r) for r in inc.stored_traffic_totals(store).collect()] == [("123", 1, 1, 1, 1)]


def test_visit_counts_upsert_counts_runs(spark, small, tmp_path):
    lines = read_line_table(spark, small, "visit_counts")
    store = BatchStore(spark, str(tmp_path / "s"))
    inc.merge_visit_counts(store, lines)
    inc.merge_visit_counts(store, lines)
    assert bag(inc.stored_visit_totals(store)) == bag(counts.merged_visit_counts(records.scan_key_counts(lines)))


def test_group_min_and_sorted_pairs(spark, small, tmp_path):
    lines = read_line_table(spark, small, "int_pairs")
    p = records.scan_pairs(lines)
    s1, s2 = BatchStore(spark, str(tmp_path / "a")), BatchStore(spark, str(tmp_path / "b"))
    inc.merge_pair_batches(s1, lines)
    inc.merge_pair_batches(s1, lines)
    assert bag(inc.stored_minima(s1)) == bag(pairs.group_min(p))
    inc.append_pair_batches(s2, lines)
    inc.append_pair_batches(s2, lines)
    got = [tuple(r) for r in inc.stored_pairs(s2).orderBy("k", "v").collect()]
    assert got == [tuple(r) for r in pairs.sort_distinct_pairs(p).collect()]


def _pairs_in_file_order(store):
    """Stored pairs, read file by file in the order of the ranges and file names."""
    rows = []
    for folder in store.slice_folders("low", store.slices("low")):
        for f in sorted(p for p in Path(folder).iterdir() if p.name.endswith(".parquet")):
            t = pq.ParquetFile(f).read()
            rows += list(zip(t.column("k").to_pylist(), t.column("v").to_pylist()))
    return rows


def test_sorted_pairs_files_in_name_order(spark, tmp_path):
    store = BatchStore(spark, str(tmp_path / "s"))
    a = lines_df(spark, [f"{i}\t{-i}" for i in range(0, 400, 2)], path="file:/p/b1/part-m-00000")
    b = lines_df(spark, [f"{i}\t{-i}" for i in range(1, 400, 2)] + ["0\t0"], path="file:/p/b2/part-m-00000")
    inc.append_pair_batches(store, b)
    inc.append_pair_batches(store, a.unionByName(b))
    rows = _pairs_in_file_order(store)
    assert rows == sorted(set(rows)) and len(rows) == 400


def test_sorted_pairs_rewrite_only_ranges_with_new_pairs(spark, tmp_path):
    store = BatchStore(spark, str(tmp_path / "s"))
    ends = [-(2**63), -(2**63) + 1, 2**63 - 1, 2**63 - 2]
    batches = [
        [(k, v) for k in range(100) for v in range(3)] + [(7, v) for v in range(200)] + [(k, 0) for k in ends],
        [(k, 5) for k in range(40, 44)] + [(7, 1)],
        [(2**63 - 1, v) for v in range(90)] + [(-5, 1), (2**40, 2)],
        [(7, 3)],
    ]
    seen, before = set(), {}
    for i, batch in enumerate(batches):
        inc.append_pair_batches(store, lines_df(spark, [f"{k}\t{v}" for k, v in batch], path=f"file:/p/b{i}/part"), range_pairs=50)
        seen |= set(batch)
        assert _pairs_in_file_order(store) == sorted(seen)
        now = store.slices("low")
        assert set(before) <= set(now)
        if i:
            assert any(seq <= i for seq in now.values())
        before = now
    assert len(before) > 5 and sum(seq == 4 for seq in before.values()) == 1


def test_word_count_incremental_with_counter(spark, small, tmp_path):
    lines = read_line_table(spark, small, "text_lines")
    store = BatchStore(spark, str(tmp_path / "s"))
    inc.merge_text_files(store, lines.where(F.col("path") < "hdfs://nn1.cluster.test:8020/data/corpus/shard0001"))
    inc.merge_text_files(store, lines)
    assert bag(inc.stored_word_counts(store)) == bag(text.word_count(lines))
    assert bag(inc.stored_counter(store)) == bag(text.sensitive_line_count(lines))


def test_visits_incremental_and_routed(spark, small, tmp_path):
    log = read_line_table(spark, small, "access_log")
    s = BatchStore(spark, str(tmp_path / "v"))
    inc.merge_log_files(s, log.where(F.col("path").contains("edge0000")))
    inc.merge_log_files(s, log)
    assert bag(inc.stored_visits(s)) == bag(weblog.visits_per_ip(log))
    t = read_line_table(spark, small, "traffic_log")
    r = BatchStore(spark, str(tmp_path / "r"))
    inc.merge_routed_traffic_files(r, t)
    expect = traffic.routed_traffic_totals(records.scan_traffic(t))
    assert bag(inc.stored_routed_totals(r).select(*expect.columns)) == bag(expect)


def test_inventory_refresh_actions(spark, small, tmp_path):
    entries = read_table(spark, small, "fs_entries")
    store = BatchStore(spark, str(tmp_path / "s"))
    _, first = inc.refresh_inventory(store, entries)
    assert {r["action"] for r in first.collect()} == {"insert"}
    some = [r["path"] for r in listing.data_files(entries).limit(3).collect()]
    changed = entries.withColumn(
        "length", F.when(F.col("path") == some[0], F.col("length") + 1).otherwise(F.col("length"))
    ).where(F.col("path") != some[1])
    _, second = inc.refresh_inventory(store, changed)
    acts = {r["path"]: r["action"] for r in second.collect()}
    assert acts[some[0]] == "update" and acts[some[1]] == "delete" and acts[some[2]] == "keep"
    stored = store.latest_part(inc.INVENTORY, "files")
    assert bag(stored) == bag(listing.data_files(changed, with_modified=True))


def test_compaction_keeps_results_and_idempotence(spark, small, tmp_path):
    lines = read_line_table(spark, small, "traffic_log")
    paths = sorted(r["path"] for r in lines.select("path").distinct().collect())
    store = BatchStore(spark, str(tmp_path / "s"))
    third = len(paths) // 3
    inc.merge_traffic_files(store, lines.where(F.col("path").isin(paths[:third])))
    inc.merge_traffic_files(store, lines.where(F.col("path").isin(paths[third : 2 * third])))
    assert inc.compact_traffic_totals(store) == 2
    assert inc.compact_traffic_totals(store) is None
    assert inc.merge_traffic_files(store, lines.where(F.col("path").isin(paths[:third]))).merged == 0
    inc.merge_traffic_files(store, lines)
    expect = traffic.traffic_totals(records.scan_traffic(lines))
    assert bag(inc.stored_traffic_totals(store)) == bag(expect)
    assert inc.compact_traffic_totals(store) == 3
    assert bag(inc.stored_traffic_totals(store)) == bag(expect)
    assert inc.merge_traffic_files(store, lines).merged == 0


def test_compaction_of_routed_and_word_stores(spark, small, tmp_path):
    t = read_line_table(spark, small, "traffic_log")
    r = BatchStore(spark, str(tmp_path / "r"))
    inc.merge_routed_traffic_files(r, t.where(F.col("path").contains("probe000")))
    inc.compact_routed_totals(r)
    inc.merge_routed_traffic_files(r, t)
    expect = traffic.routed_traffic_totals(records.scan_traffic(t))
    assert bag(inc.stored_routed_totals(r).select(*expect.columns)) == bag(expect)
    lines = read_line_table(spark, small, "text_lines")
    w = BatchStore(spark, str(tmp_path / "w"))
    inc.merge_text_files(w, lines.where(F.col("path").contains("shard0000")))
    inc.compact_word_counts(w)
    inc.merge_text_files(w, lines)
    assert bag(inc.stored_word_counts(w)) == bag(text.word_count(lines))
    assert bag(inc.stored_counter(w)) == bag(text.sensitive_line_count(lines))
