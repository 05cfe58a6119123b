"""Incremental and upsert jobs: fold input batches into stored tables exactly once.

A batch is one input file (``path``) or one folder of files (the path without
its file name). Every run looks only at batches not yet recorded in the
store, validates each of them, and commits the valid ones together in one
atomic commit; a batch with a malformed line is left out, leaving the store
as it was for that batch, and is reported. Running a job again, or over
batches in another order, changes nothing that is already committed.
Stored tables are read by merging the committed partial results per key.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions.columns import parent_folder
from linetally.operators import pairs, text, traffic, weblog
from linetally.plans import file_jobs
from linetally.operators.aggregates import checked_sum
from linetally.sinks.batch_store import BatchStore, with_batch_ids
from linetally.sinks.workspace import new_output_dir
from linetally.sources import listing, records
from linetally.sources.lines import read_line_table
from linetally.sources.tables import read_table


class BatchRejected(RuntimeError):
    """Some batches held malformed lines and were not merged."""


# At most this many rejected batch ids are brought to the driver for a report.
REPORTED_REJECTS = 1000


@dataclass
class MergeReport:
    """What one run of an incremental job did.

    ``rejected`` lists the first rejected batch ids in id order (at most
    ``REPORTED_REJECTS``); ``n_rejected`` counts all of them and
    ``rejected_ids`` holds them all (column ``batch_id``).
    """

    commit: int | None
    merged: int
    rejected: list[str]
    n_rejected: int = 0
    rejected_ids: DataFrame | None = None


def merge_batches(
    store: BatchStore,
    lines: DataFrame,
    batch_id: Column,
    reject_reason: Column | None,
    build_parts: Callable[[DataFrame], dict[str, DataFrame]],
) -> MergeReport:
    """Validate and atomically commit every batch of ``lines`` not yet in ``store``.

    One pass counts the bad lines of every pending batch (checkpointed: one row per
    batch); a second builds the commit from the valid batches only. Rows of
    valid batches passed ``reject_reason`` in the first pass, so the second
    pass parses them without raising: a raising check could otherwise be
    evaluated below the join that removes rejected batches.
    """
    tagged = lines.withColumn("batch_id", batch_id)
    pending = store.pending(tagged)
    bad = F.count_if(reject_reason.isNotNull()) if reject_reason is not None else F.lit(0)
    per_batch = pending.groupBy("batch_id").agg(bad.alias("bad")).checkpoint(eager=True)
    good_ids = per_batch.where(F.col("bad") == 0).select("batch_id")
    bad_ids = per_batch.where(F.col("bad") > 0).select("batch_id")
    n_rejected = bad_ids.count()
    rejected = [r["batch_id"] for r in bad_ids.orderBy("batch_id").limit(REPORTED_REJECTS).collect()]
    merged = good_ids.count()
    seq = None
    if merged:
        good = with_batch_ids(pending, good_ids, "left_semi", n=merged)
        seq = store.commit(build_parts(good), good_ids)
    return MergeReport(seq, merged, rejected, n_rejected, bad_ids)


def _store(spark: SparkSession, name: str, store_dir: str | None) -> BatchStore:
    return BatchStore(spark, store_dir or new_output_dir(spark, name))


def _raise_rejected(report: MergeReport) -> None:
    if report.n_rejected:
        raise BatchRejected(f"{report.n_rejected} batches rejected, first: {report.rejected[0]}")


# Saved visit counts, one batch per run folder ------------------------------

VISIT_TOTALS = "ip string, visits long, runs long"


def merge_visit_counts(store: BatchStore, lines: DataFrame) -> MergeReport:
    """Upsert each pending run folder: add visits per client and count the run."""

    def parts(good: DataFrame) -> dict[str, DataFrame]:
        kc = records.scan_key_counts(good.select("path", "offset", "line"), validate=False)
        per_run = kc.groupBy(parent_folder("path").alias("run"), "ip").agg(checked_sum("visits"))
        return {"data": per_run.groupBy("ip").agg(checked_sum("visits"), F.count(F.lit(1)).alias("runs"))}

    return merge_batches(store, lines, parent_folder("path"), records.key_count_reject_reason("line"), parts)


def stored_visit_totals(store: BatchStore) -> DataFrame:
    rows = store.committed_rows(VISIT_TOTALS)
    return rows.groupBy("ip").agg(checked_sum("visits"), F.sum("runs").cast("bigint").alias("runs"))


def visit_counts_upsert(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Fold every saved count run into the stored per-client totals; returns the table."""
    store = _store(spark, "visit_counts_upsert", store_dir)
    _raise_rejected(merge_visit_counts(store, read_line_table(spark, tables_dir, "visit_counts")))
    return stored_visit_totals(store)


# Traffic totals, one batch per file -----------------------------------------

TRAFFIC_TOTALS = "msisdn string, up_packets long, down_packets long, up_bytes long, down_bytes long"
SUMS = ["up_packets", "down_packets", "up_bytes", "down_bytes"]


def _within_range(new: DataFrame, stored: DataFrame) -> DataFrame:
    """``new`` sums, raising if one added to the stored total leaves the 64-bit range, so such a batch is never published."""
    old = stored.select("msisdn", *[F.col(c).alias(f"old_{c}") for c in SUMS])

    def checked(c: str) -> Column:
        total = F.try_add(F.col(c), F.coalesce(F.col(f"old_{c}"), F.lit(0)))
        return F.when(total.isNull(), F.raise_error(F.lit(f"64-bit overflow in stored {c}"))).otherwise(F.col(c)).cast("bigint").alias(c)

    rest = [c for c in new.columns if c not in ("msisdn", *SUMS)]
    return new.join(old, "msisdn", "left").select("msisdn", *[checked(c) for c in SUMS], *rest)


PEAKS = ", ".join(f"{c} decimal(38,0)" for c in SUMS)


def _peaks(totals: DataFrame) -> DataFrame:
    """One row: the greatest size of each sum, whatever its sign."""
    sizes = {c: F.max(F.abs(F.col(c).cast("decimal(38,0)"))) for c in SUMS}
    return totals.agg(*[F.coalesce(size, F.lit(0)).cast("decimal(38,0)").alias(c) for c, size in sizes.items()])


def _with_peaks(store: BatchStore, new: DataFrame, stored: Callable[[BatchStore], DataFrame]) -> tuple[DataFrame, DataFrame]:
    """The new sums, which fit the 64-bit range together with the stored ones, and their peaks.

    No stored total can be greater than the peaks of all commits together. Only
    when those leave the range are the new sums compared with each subscriber's
    stored total; otherwise a commit does not read the totals at all.
    """
    new = new.checkpoint()
    peaks = _peaks(new)
    most = store.committed_rows(PEAKS, "peaks").unionByName(peaks).agg(*[F.sum(c) for c in SUMS]).first()
    return (_within_range(new, stored(store)) if max(most) >= 2**63 else new), peaks


def merge_traffic_files(store: BatchStore, lines: DataFrame) -> MergeReport:
    """Add each pending traffic file's sums per subscriber."""

    def parts(good: DataFrame) -> dict[str, DataFrame]:
        new = traffic.traffic_totals(records.scan_traffic(good.select("path", "offset", "line"), validate=False))
        data, peaks = _with_peaks(store, new, stored_traffic_totals)
        return {"data": data, "peaks": peaks}

    return merge_batches(store, lines, F.col("path"), records.traffic_reject_reason("line"), parts)


def stored_traffic_totals(store: BatchStore, part: str = "data") -> DataFrame:
    rows = store.committed_rows(TRAFFIC_TOTALS, part)
    return rows.groupBy("msisdn").agg(*[checked_sum(c) for c in SUMS])


def traffic_totals_upsert(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Fold every traffic file into stored per-subscriber sums; returns the table."""
    store = _store(spark, "traffic_totals_upsert", store_dir)
    _raise_rejected(merge_traffic_files(store, read_line_table(spark, tables_dir, "traffic_log")))
    return stored_traffic_totals(store)


def merge_routed_traffic_files(store: BatchStore, lines: DataFrame) -> MergeReport:
    """Add each pending file's sums, kept in one part per route."""

    def parts(good: DataFrame) -> dict[str, DataFrame]:
        routed = traffic.routed_traffic_totals(records.scan_traffic(good.select("path", "offset", "line"), validate=False))
        data, peaks = _with_peaks(store, routed, stored_routed_totals)
        return {"route=": data, "peaks": peaks}

    return merge_batches(store, lines, F.col("path"), records.traffic_reject_reason("line"), parts)


def stored_routed_totals(store: BatchStore) -> DataFrame:
    per_route = [stored_traffic_totals(store, f"route={r}").withColumn("route", F.lit(r).cast("int")) for r in (0, 1)]
    return per_route[0].unionByName(per_route[1])


def routed_traffic_totals_incremental(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Keep the two routed totals outputs current as traffic files arrive."""
    store = _store(spark, "routed_traffic_totals_incremental", store_dir)
    _raise_rejected(merge_routed_traffic_files(store, read_line_table(spark, tables_dir, "traffic_log")))
    return stored_routed_totals(store)


# Access-log visits, one batch per file --------------------------------------

VISITS = "ip string, visits long"


def merge_log_files(store: BatchStore, lines: DataFrame) -> MergeReport:
    """Add each pending log file's visits per client."""

    def parts(good: DataFrame) -> dict[str, DataFrame]:
        return {"data": weblog.visits_per_ip(good.select("line"))}

    return merge_batches(store, lines, F.col("path"), None, parts)


def stored_visits(store: BatchStore) -> DataFrame:
    return store.committed_rows(VISITS).groupBy("ip").agg(checked_sum("visits"))


def visits_per_ip_incremental(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Keep stored visits per client current as log files arrive."""
    store = _store(spark, "visits_per_ip_incremental", store_dir)
    merge_log_files(store, read_line_table(spark, tables_dir, "access_log"))
    return stored_visits(store)


def compact_batch_store(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Merge a store of many commits into one snapshot and keep committing on top; returns visits per client.

    About half of the log files are committed first, then the store is
    compacted and the others are committed. At last all files are offered again
    and skipped, those from before the compaction too.
    """
    store = _store(spark, "compact_batch_store", store_dir)
    log = read_line_table(spark, tables_dir, "access_log")
    early = F.coalesce(F.pmod(F.xxhash64("path"), F.lit(2)) == 0, F.lit(False))
    merge_log_files(store, log.where(early))
    compact_visits(store)
    merge_log_files(store, log.where(~early))
    again = merge_log_files(store, log)
    if again.merged:
        raise RuntimeError(f"{again.merged} log files were merged twice")
    return stored_visits(store)


# Word counts and the sensitive-line counter, one batch per file -------------

WORDS = "word string, n long"
COUNTER = "term string, n_lines long"


def merge_text_files(store: BatchStore, lines: DataFrame, term: str = text.DEFAULT_TERM) -> MergeReport:
    """Add each pending file's word counts and flagged-line count in one commit."""

    def parts(good: DataFrame) -> dict[str, DataFrame]:
        words, counter = text.word_count_with_counter(good.select("line"), term)
        return {"words": words, "counter": store.spark.createDataFrame([(term, counter.value())], COUNTER)}

    return merge_batches(store, lines, F.col("path"), None, parts)


def stored_word_counts(store: BatchStore) -> DataFrame:
    return store.committed_rows(WORDS, "words").groupBy("word").agg(checked_sum("n"))


def stored_counter(store: BatchStore, term: str = text.DEFAULT_TERM) -> DataFrame:
    rows = store.committed_rows(COUNTER, "counter").where(F.col("term") == term)
    return rows.agg(F.coalesce(F.sum("n_lines"), F.lit(0)).cast("bigint").alias("n_lines")).select(
        F.lit(term).alias("term"), "n_lines"
    )


def word_count_incremental(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Keep stored word counts (and the 'never' counter) current as text files arrive."""
    store = _store(spark, "word_count_incremental", store_dir)
    merge_text_files(store, read_line_table(spark, tables_dir, "text_lines"))
    return stored_word_counts(store)


# Group minima, one batch per folder -----------------------------------------

MINIMA = "k long, min_v long"


def merge_pair_batches(store: BatchStore, lines: DataFrame) -> MergeReport:
    """Fold each pending pair folder's per-key minima into the store."""

    def parts(good: DataFrame) -> dict[str, DataFrame]:
        return {"data": pairs.group_min(records.scan_pairs(good.select("line"), validate=False))}

    return merge_batches(store, lines, parent_folder("path"), records.pair_reject_reason("line"), parts)


def stored_minima(store: BatchStore) -> DataFrame:
    return store.committed_rows(MINIMA).groupBy("k").agg(F.min("min_v").alias("min_v"))


def group_min_upsert(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Fold every pair folder into the stored per-key minima; returns the table."""
    store = _store(spark, "group_min_upsert", store_dir)
    _raise_rejected(merge_pair_batches(store, read_line_table(spark, tables_dir, "int_pairs")))
    return stored_minima(store)


# Sorted distinct pairs, one batch per folder --------------------------------

PAIRS = "k long, v long"
# A range of keys with more pairs than this is split when it is next rewritten.
RANGE_PAIRS = 20_000_000
# Most ranges that one range is split into at once.
SPLITS = 32


def _low_name(key: float) -> str:
    """Name of the range that starts at ``key``; names sort like their keys."""
    return f"{int(key) + 2**63:020d}"


def _with_range(table: DataFrame, lows: list[str]) -> DataFrame:
    """Adds ``range``, the position in ``lows`` of the range that holds ``k``.

    Keys are compared as doubles. Neighbouring keys that are equal as doubles share a range.
    """
    # The last border lies above all keys: a Bucketizer wants at least two buckets.
    borders = [float("-inf"), *[float(int(low) - 2**63) for low in lows[1:]], 2.0**64, float("inf")]
    return Bucketizer(splits=borders, inputCol="k", outputCol="range").transform(table)


def _split_ranges(table: DataFrame, lows: list[str], most: int) -> list[str]:
    """``lows`` and the starts of new ranges, where a range has more than ``most`` rows of ``table``.

    Starts are keys of the table above the least key of the range, so no range is
    empty. One very frequent key stays in one range, which many tasks write.
    """
    cuts = F.percentile_approx("k", [i / SPLITS for i in range(1, SPLITS)], 10_000).alias("cuts")
    sizes = _with_range(table, lows).groupBy("range").agg(F.count(F.lit(1)).alias("n"), F.min("k").alias("least"), cuts)
    starts = set(lows)
    for r in sizes.where(F.col("n") > most).collect():
        parts = min(SPLITS, -(-r["n"] // most))
        keys = [float(r["cuts"][i * SPLITS // parts - 1]) for i in range(1, parts)]
        starts |= {_low_name(key) for key in keys if key > float(r["least"])}
    return sorted(starts)


def append_pair_batches(store: BatchStore, lines: DataFrame, range_pairs: int = RANGE_PAIRS) -> MergeReport:
    """Merge pending pair folders into the stored sorted set, without repeats.

    The set is kept in ranges of keys, each in a folder named after its start. A commit
    rewrites only the ranges that new pairs fall into. Within a range, files in name
    order are in ascending (k, v) order, and so are the ranges.
    """

    def parts(good: DataFrame) -> dict[str, DataFrame]:
        new = records.scan_pairs(good.select("line"), validate=False).select("k", "v").distinct().checkpoint()
        held = store.slices("low")
        lows = sorted(held) or [_low_name(-(2**63))]
        touched = {lows[int(r["range"])] for r in _with_range(new, lows).select("range").distinct().collect()}
        both = _read_ranges(store, {low: seq for low, seq in held.items() if low in touched}).unionByName(new)
        lows = _split_ranges(both, lows, range_pairs)
        names = store.spark.createDataFrame([(float(i), low) for i, low in enumerate(lows)], "range double, low string")
        rows = _with_range(both.distinct(), lows).join(names, "range").select("low", "k", "v").orderBy("low", "k", "v")
        return {"low=": rows, "kept": store.kept_slices({low: seq for low, seq in held.items() if low not in touched})}

    return merge_batches(store, lines, parent_folder("path"), records.pair_reject_reason("line"), parts)


def _read_ranges(store: BatchStore, ranges: dict[str, int]) -> DataFrame:
    if not ranges:
        return store.spark.createDataFrame([], PAIRS)
    return store.spark.read.schema(PAIRS).parquet(*store.slice_folders("low", ranges))


def stored_pairs(store: BatchStore) -> DataFrame:
    """The stored set. Spark may read its files in any order; sort the rows where their order matters."""
    return _read_ranges(store, store.slices("low"))


def sorted_pairs_append(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Add every pair folder to the stored sorted set; returns the set in order."""
    store = _store(spark, "sorted_pairs_append", store_dir)
    _raise_rejected(append_pair_batches(store, read_line_table(spark, tables_dir, "int_pairs")))
    return stored_pairs(store).orderBy("k", "v")


# File inventory refresh -----------------------------------------------------

INVENTORY = "path string, length long, modified timestamp"


def refresh_inventory(store: BatchStore, entries: DataFrame, root: str | None = None) -> tuple[int, DataFrame]:
    """Merge a new listing into the stored data-file table, keyed by path.

    New paths are inserted, paths whose length or modification time changed
    are updated, unchanged rows are kept and stored paths that are no longer
    data files are deleted. The new version is published atomically; the
    returned change set has one row per path with ``action``.
    """
    current = listing.data_files(entries, root, with_modified=True)
    stored = store.latest_part(INVENTORY, "files")
    old = stored.select("path", F.col("length").alias("old_length"), F.col("modified").alias("old_modified"))
    joined = old.join(current, "path", "full_outer")
    action = (
        F.when(F.col("length").isNull(), F.lit("delete"))
        .when(F.col("old_length").isNull(), F.lit("insert"))
        .when((F.col("length") != F.col("old_length")) | (F.col("modified") != F.col("old_modified")), F.lit("update"))
        .otherwise(F.lit("keep"))
    )
    changes = joined.withColumn("action", action)
    new_version = changes.where(F.col("action") != "delete").select("path", "length", "modified")
    listing_id = store.spark.createDataFrame([(f"listing-{uuid.uuid4().hex[:12]}",)], "batch_id string")
    seq = store.commit({"files": new_version}, listing_id)
    return seq, changes.select("path", "action")


# After a refresh the store equals the data files of the listing, with their modification times.
FILE_INVENTORY_REFRESH_SQL = file_jobs.FILE_INVENTORY_SQL.replace(
    "SELECT path, length FROM", "SELECT path, length, modified FROM"
)


def file_inventory_refresh(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Refresh the stored data-file table from the listing; returns the stored table."""
    store = _store(spark, "file_inventory_refresh", store_dir)
    refresh_inventory(store, read_table(spark, tables_dir, "fs_entries"))
    return store.latest_part(INVENTORY, "files")


# Compaction -----------------------------------------------------------------


def compact_traffic_totals(store: BatchStore) -> int | None:
    """Write the merged per-subscriber sums once, so later reads skip old commits."""
    totals = stored_traffic_totals(store)
    return store.compact({"data": totals, "peaks": _peaks(totals)})


def compact_visit_totals(store: BatchStore) -> int | None:
    return store.compact({"data": stored_visit_totals(store)})


def compact_visits(store: BatchStore) -> int | None:
    return store.compact({"data": stored_visits(store)})


def compact_minima(store: BatchStore) -> int | None:
    return store.compact({"data": stored_minima(store)})


def compact_word_counts(store: BatchStore) -> int | None:
    return store.compact({"words": stored_word_counts(store), "counter": stored_counter(store)})


def compact_routed_totals(store: BatchStore) -> int | None:
    routes = {f"route={r}": stored_traffic_totals(store, f"route={r}") for r in (0, 1)}
    return store.compact(routes | {"peaks": _peaks(stored_routed_totals(store))})
