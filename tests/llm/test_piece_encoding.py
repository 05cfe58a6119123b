"""Piece encoding: equal to the library, exact round trip, and the lattice against brute force."""

from __future__ import annotations

import itertools
import os

import pytest
import sentencepiece

from linetally.llm import piece_encoding as pe

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
TEXTS = [None, "", " ", "  two  spaces ", "a\n\nb\tc", "Ünï çode 梦 😀", "x" * 300, "the the the", "plain words, here."]


@pytest.mark.skipif(not os.path.exists(MODEL), reason="no tokenizer model")
def test_bpe_equals_the_library(spark):
    docs = spark.createDataFrame([(k, t, "extra") for k, t in enumerate(TEXTS)] * 2, "doc_id long, text string, ids string")
    rows = pe.encode_documents(docs, pe.load_pieces(MODEL)).collect()
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    assert len(rows) == 2 * len(TEXTS)
    for r in rows:
        text = TEXTS[r.doc_id]
        assert r.ids == (None if text is None else library.encode(text))
        assert r.restored is (None if text is None else True)


def test_lattice_finds_the_best_path(spark):
    """Made-up pieces; every way to cut a word is tried."""
    normal = {"a": -3.0, "b": -3.5, "ab": -4.0, "ba": -4.2, "aba": -6.0, "bab": -5.5, "▁": -2.0, "▁a": -4.5}
    texts = [f"<0x{k:02X}>" for k in range(256)] + list(normal)
    pieces = pe.pieces_of(texts, [0.0] * 256 + list(normal.values()), [False] * 256 + [True] * len(normal), True, True)
    words = ["".join(w) for n in (1, 3, 5) for w in itertools.product("ab", repeat=n)] + ["▁ab", "aéb"]

    def best(word):
        ways = []
        for cuts in itertools.product([0, 1], repeat=len(word) - 1):
            at = [0, *[k + 1 for k, c in enumerate(cuts) if c], len(word)]
            parts = [word[a:b] for a, b in zip(at, at[1:])]
            if all(p in normal or len(p) == 1 for p in parts):
                ways.append(sum(normal.get(p, -16.0) for p in parts))
        return max(ways)

    def score(word, ids):
        known = sum(normal[texts[i]] for i in ids if i >= 256)
        return known - 16.0 * sum(c not in normal for c in word)

    units = spark.createDataFrame([(w, 1) for w in words], "unit string, n long")
    rows = {r.unit: r.ids for r in pe.encode_units(units, pieces).collect()}
    known = pe._known(pieces)
    assert set(rows) == set(words)
    for word, ids in rows.items():
        assert score(word, ids) == pytest.approx(best(word)), word
        assert pe.best_path(word, pieces, known) == ids, word


def test_ids_do_not_depend_on_the_dictionary(spark):
    """Made-up pieces; all units frequent, then none."""
    normal = {"a": -3.0, "b": -3.0, "ab": -6.0, "ba": -6.0, "aba": -9.0, "▁": -2.0, "▁a": -5.0, "▁b": -5.0}
    texts = [f"<0x{k:02X}>" for k in range(256)] + list(normal)
    docs = spark.createDataFrame([(1, "abab baab a"), (2, "ab é ba"), (2, "ab é ba"), (3, ""), (None, None)], "doc_id long, text string")
    for unigram in (True, False):
        pieces = pe.pieces_of(texts, [0.0] * 256 + list(normal.values()), [False] * 256 + [True] * len(normal), True, unigram)
        found = [sorted(pe.encode_documents(docs, pieces, hot_units=most).collect(), key=str) for most in (1000, 0)]
        assert found[0] == found[1]
        assert all(r.restored is not False for r in found[0])


def test_frequent_units_stay_within_the_bound(spark):
    counts = spark.createDataFrame([(str(k), 1 + k // 10) for k in range(100)], "unit string, n long")
    assert pe.frequent_units(counts, 1000).count() == 100
    assert {r.n for r in pe.frequent_units(counts, 35).collect()} == {8, 9, 10}
    assert pe.frequent_units(counts, 5).count() == 0
