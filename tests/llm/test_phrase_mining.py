"""Phrase mining against brute force on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from linetally.llm import phrase_mining as mining

ROWS = "doc_id long, lang string, text string, phrase string, n string, rank string"


def _table(spark, rows):
    return spark.createDataFrame([(i, lang, text, "x", "y", "z") for i, (lang, text) in enumerate(rows)], ROWS)


def _brute(rows, least, top):
    lower = {i: i + 32 for i in range(65, 91)}
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for n in range(1, 6):
                counts[lang].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    found = {}
    for lang, count in counts.items():
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inner = {q for p, a in frequent.items() for n in range(2, len(p)) for i in range(len(p) - n + 1) for q in [p[i : i + n]] if a >= count[q]}
        scores = []
        for p, a in frequent.items():
            if p not in inner:
                score, k = min((1000 * a * total[lang] // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                scores.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scores)[:top], 1):
            found[lang, rank] = (phrase.decode(), -a, left, right, total[lang], -score)
    return found


def _texts(seed, count):
    """Skewed random words with a few fixed phrases among them."""
    pick = random.Random(seed)
    words = [f"w{k}" for k in range(30)] + ["Ähre", "漢字", "X-1"]
    fixed = ["New York City", "at the end of the", "a a a a a a", "a, b", "é\x0bq"]
    out = []
    for _ in range(count):
        parts = [pick.choice(fixed) if pick.random() < 0.2 else words[int(pick.random() ** 3 * len(words))] for _ in range(pick.randrange(60))]
        out.append((pick.choice(["en", "de", None, ""]), pick.choice([" ", "  ", "\t"]).join(parts) + pick.choice(["", ".", "\n"])))
    return out


ODD = [("en", None), ("en", ""), (None, " \t\n"), ("en", "one"), ("und", "same text here"), (None, "same text here"), ("en", "...!?"), ("en", "long " * 20_000)]


@pytest.mark.parametrize("top", [5, 2000])
def test_collocations_equal_brute_force(spark, top):
    rows = _texts(7, 300) + ODD + _texts(8, 40) * 3
    got = mining.collocations(_table(spark, rows).repartition(5), least=6, top=top).collect()
    assert {(r["lang"], r["rank"]): (r.phrase, r.a, r.l, r.r, r.n, r.score) for r in got} == _brute(rows, 6, top)


def test_spilled_runs_give_the_same_counts(spark):
    table = _table(spark, _texts(3, 400)).select("lang", "text").where("lang is not null")
    whole, spilled = (sorted(map(tuple, mining.phrase_counts(table, 4, entries).collect()), key=str) for entries in (1 << 19, 50))
    assert whole == spilled and len(whole) > 50


def test_subtrees_spilled_in_part_give_the_same_counts(spark):
    table = _table(spark, _texts(3, 400)).select("lang", "text").where("lang is not null").coalesce(1)
    rows = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(rows)
    spark.conf.set(rows, "40")
    try:
        whole, spilled = (sorted(map(tuple, mining.phrase_counts(table, 4, entries).collect()), key=str) for entries in (1 << 19, 400))
        runs = [mining.phrase_runs(table, 4, entries).count() for entries in (1 << 19, 400)]
    finally:
        spark.conf.set(rows, before)
    assert whole == spilled and len(whole) > 50
    assert runs[0] < runs[1]


def test_more_parts_of_input_add_no_reports_of_a_phrase(spark):
    cores = spark.sparkContext.defaultParallelism
    texts = [("en", "one two three four five six. one two")] * (40 * cores)
    runs = mining.phrase_runs(_table(spark, texts).select("lang", "text").repartition(8 * cores), 5, 1 << 19)
    reports = Counter(r.phrase for r in runs.collect())
    assert set(reports) == {None, "one two three four five", "two three four five six", "three four five six", "four five six", "five six", "six", "one two", "two"}
    assert max(reports.values()) <= cores


def test_trie_bursts_and_keeps_counts():
    pick = np.random.default_rng(5)
    trie, expected = mining.HatTrie(burst=8), Counter()
    for _ in range(6):
        rows = pick.integers(1, 6, (500, 4)).astype(np.int32)
        trie.add(rows)
        expected.update(map(tuple, rows.tolist()))
    assert any(isinstance(c, mining.HatTrie) for c in trie.children.values())
    assert trie.size == len(expected)
    assert {tuple(r): n for rows, ns in trie.take(0) for r, n in zip(rows.tolist(), ns.tolist())} == expected
    assert trie.size == 0


def test_empty_table_has_no_phrases(spark):
    assert mining.collocations(_table(spark, [])).count() == 0
