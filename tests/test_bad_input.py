"""Jobs over small tables of malformed and odd lines written for the test."""

from __future__ import annotations

import collections

import pandas as pd
import pytest

from linetally.plans import count_jobs, pair_jobs
from tests.conftest import duck

# Made-up lines for the test, with deliberately malformed numbers and fields.
PAIR_LINES = ["1\t2", "07\t+5\textra", "", "1", "1\t", "1\tx", "1\t1.5", "1\t 12 ", "1\t9223372036854775808", "-9223372036854775808\t0"]
COUNT_LINES = ["10.0.0.1\t9", "\t3", "unknown\t-", "garbage", "a\tb\t7", "x\t+4"]
TRAFFIC_LINES = [
    "0 \t10000000001\ta\tb\t\t\t1\t2\t3\t4\t200",
    "0 \t10000000001\ta\tb\t\t\t1\t2\t3\t4",
    "0 \t123\ta\tb\t\t\t1\t2\t3",
    "0 \t123\ta\tb\t\t\t1\t2\t3\tx",
    "0 \t123\ta\tb\t\t\t1\t2\t3\t99999999999999999999",
]
EMPTY_FS = pd.DataFrame(
    {"path": pd.Series([], dtype="str"), "file_id": pd.Series([], dtype="int64"), "kind": pd.Series([], dtype="str"),
     "permission": pd.Series([], dtype="str"), "replication": pd.Series([], dtype="int16"),
     "length": pd.Series([], dtype="int64"), "modified": pd.Series([], dtype="datetime64[us, UTC]")}
)


def _lines(lines, path):
    return pd.DataFrame({"path": [path] * len(lines), "offset": list(range(len(lines))), "line": lines})


@pytest.fixture(scope="module")
def bad_tables(tmp_path_factory):
    d = tmp_path_factory.mktemp("tables")
    _lines(PAIR_LINES, "file:/p/b/part-m-00000").to_parquet(d / "int_pairs.parquet")
    _lines(COUNT_LINES, "file:/c/r/part-r-00000").to_parquet(d / "visit_counts.parquet")
    _lines(TRAFFIC_LINES, "file:/t/HTTP_1.dat").to_parquet(d / "traffic_log.parquet")
    for t in ("access_log", "text_lines"):
        _lines([], "file:/x").to_parquet(d / f"{t}.parquet")
    EMPTY_FS.to_parquet(d / "fs_entries.parquet")
    return str(d)


@pytest.mark.parametrize(
    "job,sql,expect",
    [
        (pair_jobs.pair_line_check, pair_jobs.PAIR_LINE_CHECK_SQL, 7),
        (count_jobs.count_line_check, count_jobs.COUNT_LINE_CHECK_SQL, 3),
    ],
)
def test_line_checks_match_sql(spark, bad_tables, job, sql, expect):
    got = collections.Counter(tuple(r) for r in job(spark, bad_tables).collect())
    want = collections.Counter(tuple(r) for r in duck(bad_tables).execute(sql).fetchall())
    assert got == want
    assert sum(got.values()) == expect


@pytest.mark.parametrize("job", [pair_jobs.scan_pairs, count_jobs.scan_key_counts])
def test_readers_fail_on_the_same_tables(spark, bad_tables, job):
    with pytest.raises(Exception):
        job(spark, bad_tables).count()
