"""Jobs that read raw text files (files, folders or globs) and save raw text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.operators import text, weblog
from linetally.plans.readback import split_last_tab
from linetally.plans.text_jobs import save_word_counts
from linetally.sinks.text import write_tsv
from linetally.sinks.workspace import new_output_dir
from linetally.sources.lines import scan_lines


def top_visitors_from_text(
    spark: SparkSession, text_paths: str | Sequence[str], k: int = 10, out_dir: str | None = None
) -> DataFrame:
    """The K busiest clients of raw log files, saved as ``ip<TAB>visits`` lines in result order."""
    out = out_dir or new_output_dir(spark, "top_visitors_from_text")
    order = [F.desc("visits"), F.desc("ip")]
    best = weblog.top_visitors(scan_lines(spark, text_paths, recursive=True), k)
    return split_last_tab(write_tsv(best, out, ["ip", "visits"], order_by=order), "ip", "visits").orderBy(*order)


def word_count_from_text(
    spark: SparkSession, text_paths: str | Sequence[str], term: str = text.DEFAULT_TERM, out_dir: str | None = None
) -> DataFrame:
    """Words of raw text files, saved as ``word<TAB>n`` lines, and a counter of the lines that hold ``term``."""
    out = out_dir or new_output_dir(spark, "word_count_from_text")
    return save_word_counts(scan_lines(spark, text_paths, recursive=True), out, term)
