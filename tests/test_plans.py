"""Plan shape: built-in expressions only, pushed filters and pruned columns, bounded top K."""

from __future__ import annotations

import pytest

from linetally.plans import count_jobs, pair_jobs, text_jobs, weblog_jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        weblog_jobs.top_visitors,
        weblog_jobs.top_visitors_per_server,
        weblog_jobs.distinct_client_count,
        text_jobs.word_count,
        pair_jobs.scan_pairs,
        count_jobs.merged_top_k,
    ],
)
def test_no_python_evaluation(spark, small, job):
    p = plan(job(spark, small))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_top_k_is_take_ordered(spark, small):
    p = plan(weblog_jobs.top_visitors(spark, small))
    assert "TakeOrderedAndProject" in p


def test_per_group_top_k_limits_before_shuffle(spark, small):
    p = plan(weblog_jobs.top_visitors_per_server(spark, small))
    assert "WindowGroupLimit" in p


def test_day_selection_pushed_to_scan(spark, small):
    p = plan(weblog_jobs.scan_lines(spark, small))
    assert "PushedFilters" in p and "EndsWith" in p


def test_counting_reads_only_the_line(spark, small):
    p = plan(weblog_jobs.top_visitors(spark, small))
    assert "ReadSchema: struct<line:string>" in p


def test_validation_survives_count(spark, small):
    from linetally.sources import records
    from linetally.sources.lines import read_line_table

    typed = records.scan_pairs(read_line_table(spark, small, "int_pairs"))
    assert "raise_error" in plan(typed.groupBy().count())


@pytest.mark.parametrize(
    "job",
    [
        weblog_jobs.distinct_client_count,
        weblog_jobs.top_visitors,
        weblog_jobs.visit_count_histogram,
        weblog_jobs.lines_per_file,
        text_jobs.sensitive_line_count,
        text_jobs.top_words,
        pair_jobs.group_min,
        count_jobs.merged_visit_counts,
    ],
)
def test_single_partition_exchanges_carry_only_partial_aggregates(spark, small, job):
    df = job(spark, small)
    df.collect()
    lines = [l.strip(" +-:*") for l in df._jdf.queryExecution().executedPlan().toString().splitlines()]
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            below = next(l for l in lines[i + 1 :] if l and not l.startswith(("ShuffleQueryStage", "AQEShuffleRead")))
            assert "HashAggregate" in below or "TakeOrderedAndProject" in below, below


def test_global_count_has_a_partial_aggregate_below_its_single_partition_exchange(spark, small):
    df = text_jobs.sensitive_line_count(spark, small)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange SinglePartition" in plan and "partial_count" in plan
