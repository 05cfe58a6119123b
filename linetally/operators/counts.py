"""Operators over saved visit counts (``ip``, ``visits`` rows from earlier runs)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.functions.columns import client_key, file_name, parent_folder
from linetally.operators.aggregates import checked_sum
from linetally.operators.ranking import top_k


def merged_visit_counts(key_counts: DataFrame) -> DataFrame:
    """One row per client: summed ``visits`` and ``runs``, the folders holding it.

    Sums per (client, run folder) first and then per client, both with a
    map-side phase, so a client present in every run stays cheap.
    """
    per_run = key_counts.groupBy("ip", parent_folder("path").alias("run")).agg(checked_sum("visits"))
    return per_run.groupBy("ip").agg(checked_sum("visits"), F.count(F.lit(1)).alias("runs"))


def merged_top_k(key_counts: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` clients after summing their visits over all saved runs."""
    totals = key_counts.groupBy("ip").agg(checked_sum("visits"))
    return top_k(totals, k, key="ip", value="visits")


def saved_count_audit(saved: DataFrame, log: DataFrame) -> DataFrame:
    """Clients whose saved count in a run differs from a fresh count of the run's log file.

    ``saved`` has ``path``, ``ip`` and ``visits``; the run ``<day>-<server>`` is the
    folder of its file and belongs to the log file ``<server>/access.log-<day>``.
    A client that is missing on one side has 0 there. Both sides are added up in
    one aggregate, and only the differing rows are checked against the saved runs.
    """
    zero = F.lit(0).cast("bigint")
    runs = saved.select(file_name(parent_folder("path")).alias("run"), "ip", F.col("visits").alias("saved"), zero.alias("counted"))
    parts = [F.regexp_extract("path", r"([^/]*)/access\.log-([^/]*)\z", i) for i in (2, 1)]
    fresh = log.select(F.concat_ws("-", *parts).alias("run"), client_key("line").alias("ip"))
    counted = fresh.groupBy("run", "ip").agg(F.count(F.lit(1)).alias("counted")).withColumn("saved", zero)
    both = runs.unionByName(counted).groupBy("run", "ip").agg(checked_sum("saved"), checked_sum("counted"))
    return both.where("saved <> counted").join(runs.select("run").distinct(), "run", "left_semi")
