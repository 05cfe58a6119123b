"""Approximate jobs: distinct counts, frequent items, quantiles and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions.columns import client_key, line_tokens
from linetally.operators import sketches, traffic, weblog
from linetally.sources import records
from linetally.sources.lines import read_line_table

QUANTILES = (0.5, 0.9, 0.99)
SAMPLE_SEED = 42


def _keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_line_table(spark, tables_dir, "access_log").select(client_key("line").alias("ip"))


def _words(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = read_line_table(spark, tables_dir, "text_lines")
    return lines.select(F.explode(line_tokens("line")).alias("word"))


def _traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.scan_traffic(read_line_table(spark, tables_dir, "traffic_log"))


def approx_distinct_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct client keys (HyperLogLog++, 1% standard error)."""
    return sketches.approx_distinct(_keys(spark, tables_dir), "ip", 0.01, "est_clients")


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct tokens."""
    return sketches.approx_distinct(_words(spark, tables_dir), "word", 0.01, "est_words")


def approx_distinct_subscribers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct subscribers per phone-number route."""
    routed = traffic.route_by_key_length(_traffic(spark, tables_dir))
    return sketches.approx_distinct_by(routed, "route", "msisdn", 0.01, "est_subscribers")


def approx_heavy_hitters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client keys with at least 1% of all lines, from bounded per-task summaries."""
    return sketches.heavy_hitters(_keys(spark, tables_dir), "ip", share=0.01, name="est_visits")


def approx_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate ten most frequent tokens, from bounded per-task summaries."""
    return sketches.approx_top(_words(spark, tables_dir), "word", 10, name="est_n")


def approx_visit_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of visits per client key."""
    counts = weblog.visits_per_ip(read_line_table(spark, tables_dir, "access_log"))
    return sketches.approx_quantiles(counts, "visits", QUANTILES, name="visits")


def approx_traffic_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of payload bytes per subscriber."""
    totals = traffic.with_total_bytes(traffic.traffic_totals(_traffic(spark, tables_dir)))
    return sketches.approx_quantiles(totals, "total_bytes", QUANTILES, name="total_bytes")


def sampled_visits_per_ip(spark: SparkSession, tables_dir: str, seed: int = SAMPLE_SEED) -> DataFrame:
    """Visits per client estimated from a 1% sample of lines."""
    lines = read_line_table(spark, tables_dir, "access_log").select("path", "offset", client_key("line").alias("ip"))
    out = sketches.sampled_counts(lines, "ip", 0.01, seed)
    return out.select("ip", "sampled", "est_visits")
