"""Secret scan against regular expressions in Python; every credential here is made up for the test."""

from __future__ import annotations

import base64
import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from linetally.llm import secret_scan as scan

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
HEX = hashlib.sha1(b"made up").hexdigest()

TEXTS = [
    None, "", " \n", "no secrets here", "password: abc", 'API_KEY = "abcdef"', "token=secret=abcdefgh token:x secret:token:abcdef",
    f"é漢😀 token = '{HEX}' and {HEX}", "AKIA" + "Q7" * 8 + " AKIAAKIA" + "B" * 20 + " AKIA123", f"{HEX}g{HEX[:23]}x{HEX[:24]}",
    "Passwd='aaaaaa'password=bbbbbbb", "x" * 50_000, f"secret = {HEX}\n" * 700, f"secret = {HEX}\n" * 700,
]


def _spans(text):
    text = text or ""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found)


def _random_strings(seed, count):
    pick = random.Random(seed)
    return [base64.b64encode(pick.randbytes(pick.randrange(18, 40))).decode().rstrip("=") for _ in range(count)]


def _identifiers(seed, count):
    pick = random.Random(seed)
    parts = "get set user name list table row count file open close read write path index value request order item customer".split()
    return ["_".join(pick.choice(parts) for _ in range(6)) for _ in range(count)]


@pytest.fixture(scope="module")
def ratio(spark):
    docs = spark.createDataFrame([(i, f"{x} then {x}") for i, x in enumerate(_identifiers(1, 400))], "doc_id long, text string")
    return scan.randomness(docs)


def test_fixed_forms_equal_regular_expressions(spark, ratio):
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(TEXTS)], "doc_id long, text string, start string, kind string")
    rows = scan.find_secrets(docs, ratio).orderBy("doc_id").collect()
    assert len(rows) == len(TEXTS)
    for row, text in zip(rows, TEXTS):
        assert [(s.start, s.kind, s.end) for s in row.secrets if s.kind < 3] == _spans(text)


def test_models_tell_random_strings_from_identifiers(spark, ratio):
    random_ones, names = _random_strings(2, 300), _identifiers(3, 300)
    docs = spark.createDataFrame([(i, f"see {x} here") for i, x in enumerate(random_ones + names)], "doc_id long, text string")
    rows = scan.find_secrets(docs, ratio).orderBy("doc_id").collect()
    flagged = [[(s.start, s.end) for s in r.secrets if s.kind == 3] for r in rows]
    assert sum(f == [(4, 4 + len(x))] for f, x in zip(flagged, random_ones)) >= 290
    assert sum(map(bool, flagged[300:])) <= 3


def test_plan_has_no_python(spark, ratio):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    plan = scan.find_secrets(docs, ratio)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_names_in_any_case_and_texts_without_names(spark, ratio):
    """Only texts that hold a name are searched for assigned values, whatever its case and the letters around it."""
    texts = [f"{before}{name} = abc{i}defg" for before in ("", "x", "\u0130\u212a\U0001f600") for i, name in enumerate(("PassWord", "PASSWD", "sEcret", "tokeN", "ApiKey", "api_KEY", "api__key", "\u017fecret"))]
    found = scan.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), ratio)
    assert "Contains(lower(" in found._jdf.queryExecution().executedPlan().toString()
    for row in found.collect():
        assert [(s.start, s.kind, s.end) for s in row.secrets if s.kind < 3] == _spans(row.text)


def test_neighbours(spark):
    texts = [None, "", "a", "ab", "a\nb-/", "=" * 5000]
    rows = spark.createDataFrame(list(enumerate(texts)), "i long, t string").select("t", scan.neighbours(F.col("t"))).collect()
    assert all(pairs == (None if t is None else [t[i : i + 2] for i in range(len(t) - 1)]) for t, pairs in rows)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert set(scan.randomness(docs).values()) == {0.0}
    assert scan.find_secrets(docs, scan.randomness(docs)).count() == 0
