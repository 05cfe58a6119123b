"""Property tests: column expressions against brute-force Python versions of the same rules."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from linetally.functions.columns import client_key, is_long_text, line_tokens, parse_long

# Lines built from spaces, tabs, letters, accents, CJK and emoji, so that
# empty tokens, all-space lines and non-ASCII text all occur.
ALPHABET = st.sampled_from([" ", " ", "\t", "a", "b", "Z", "é", "é", "中", "😀", ",", "-", "\r"])
LINES = st.lists(st.text(ALPHABET, max_size=12), min_size=1, max_size=40)


def java_split_space(line: str) -> list[str]:
    """``String.split(" ")``: trailing empty tokens dropped; all-empty result means none."""
    parts = line.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    if not parts:
        return [] if line else [""]
    return parts


def first_token(line: str) -> str:
    return line.split(" ", 1)[0]


def long_ok(text: str) -> bool:
    return re.fullmatch(r"[+-]?[0-9]+", text) is not None and -(2**63) <= int(text) < 2**63


SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(lines=LINES)
def test_tokens_match_java_split(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    got = {r["i"]: list(r["t"]) for r in df.select("i", line_tokens("line").alias("t")).collect()}
    assert got == {i: java_split_space(s) for i, s in enumerate(lines)}


@SETTINGS
@given(lines=LINES)
def test_client_key_is_text_before_first_space(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    got = {r["i"]: r["k"] for r in df.select("i", client_key("line").alias("k")).collect()}
    assert got == {i: first_token(s) for i, s in enumerate(lines)}


NUMBERS = st.one_of(
    st.integers(min_value=-(2**64), max_value=2**64).map(str),
    st.integers(min_value=0, max_value=10**6).map(lambda n: "+" + str(n)),
    st.integers(min_value=0, max_value=999).map(lambda n: "00" + str(n)),
    st.text(st.sampled_from(list("0123456789+-. \t")), min_size=0, max_size=22),
)


@SETTINGS
@given(values=st.lists(NUMBERS, min_size=1, max_size=40))
def test_long_fields_match_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    rows = df.select("i", is_long_text(F.col("v")).alias("ok"), parse_long(F.col("v")).alias("n")).collect()
    for r in rows:
        v = values[r["i"]]
        assert bool(r["ok"]) == long_ok(v)
        if long_ok(v):
            assert r["n"] == int(v)


def glob_brute(pattern: str, path: str) -> bool:
    """Reference matcher for '*' and '?' that never cross '/'."""
    if not pattern:
        return not path
    head = pattern[0]
    if head == "*":
        for i in range(len(path) + 1):
            if "/" in path[:i]:
                break
            if glob_brute(pattern[1:], path[i:]):
                return True
        return False
    if not path:
        return False
    if head == "?":
        return path[0] != "/" and glob_brute(pattern[1:], path[1:])
    return head == path[0] and glob_brute(pattern[1:], path[1:])


PATH_CHARS = st.sampled_from(list("ab/.-_x"))


@settings(max_examples=200, deadline=None)
@given(pattern=st.text(st.sampled_from(list("ab/*?.")), max_size=8), path=st.text(PATH_CHARS, max_size=10))
def test_glob_regex_matches_brute_force(pattern, path):
    from linetally.sources.lines import glob_literals, glob_regex

    rx = re.compile(glob_regex(pattern).replace(r"\z", r"\Z"))
    expect = glob_brute(pattern, path)
    assert bool(rx.match(path)) == expect
    if expect:
        prefix, runs = glob_literals(pattern)
        assert path.startswith(prefix) and all(r in path for r in runs)
