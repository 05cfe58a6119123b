"""Empty tables, repeated rows, and passages and chats against brute force. All texts are made up."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest

from linetally.llm import chat_format, chunk_dedup, line_quality, near_duplicates, piece_encoding, toxicity

DOCS = "doc_id long, text string, spans string, k1 string"
TURNS = "conv_id long, turn long, role string, text string"
MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in rows], DOCS)


def _words(pick, n):
    return " ".join(f"w{pick.randrange(3000)}" for _ in range(n))


def test_no_rows_give_no_rows(spark):
    none = _docs(spark, [])
    for module in (toxicity, line_quality):
        assert module.score_texts(none, module.train([], np.array([], dtype=np.int64))).count() == 0
    assert chunk_dedup.deduped_passages(none).count() == 0
    assert near_duplicates.similarity_classes(none).count() == 0
    assert near_duplicates.keep_one_of_each(none).count() == 0
    assert chat_format.maximal_conversations(spark.createDataFrame([], TURNS)).count() == 0


@pytest.mark.skipif(not os.path.exists(MODEL), reason="no tokenizer model")
def test_no_rows_give_no_pieces(spark):
    assert piece_encoding.encode_documents(_docs(spark, []), piece_encoding.load_pieces(MODEL)).count() == 0


def test_repeated_rows_are_scored_alike(spark):
    pick = random.Random(1)
    texts = [_words(pick, 60) + extra for extra in (" zorkface", "") * 40]
    labels = np.array([1, 0] * 40)
    for module in (toxicity, line_quality):
        model = module.train([np.frombuffer(t.encode(), np.uint8) for t in texts], labels)
        rows = module.score_texts(_docs(spark, [(5, texts[0]), (6, texts[1]), (None, None)] * 4).repartition(3), model).collect()
        assert len(rows) == 12 and len({(r.doc_id, round(r.score, 9)) for r in rows}) == 3


def _first_chunks(rows, least):
    """Every chunk looked up by its own bytes."""
    cuts = {}
    first = {}
    for doc_id, text in sorted(rows):
        data = text.encode()
        starts = [*chunk_dedup.chunk_starts(np.frombuffer(data, np.uint8)).tolist(), len(data)]
        cuts[doc_id] = [(a, b, data[a:b]) for a, b in zip(starts, starts[1:])]
        for _, _, chunk in cuts[doc_id]:
            first.setdefault(chunk, doc_id)
    spans = {}
    for doc_id, own in cuts.items():
        seen, gone = set(), []
        for a, b, chunk in own:
            if first[chunk] < doc_id or chunk in seen:
                if gone and gone[-1][1] == a:
                    gone[-1][1] = b
                else:
                    gone.append([a, b])
            seen.add(chunk)
        spans[doc_id] = [(a, b) for a, b in gone if b - a >= least]
    return spans


def test_repeated_passages_equal_a_full_lookup(spark):
    pick = random.Random(2)
    passages = [_words(pick, n) for n in (25, 40, 60, 90)]
    rows = [(k, " ".join(x for _ in range(3) for x in (_words(pick, pick.randrange(30)), pick.choice(passages)))) for k in range(40)]
    found = chunk_dedup.deduped_passages(_docs(spark, rows + rows[:9])).collect()
    want = _first_chunks(rows, chunk_dedup.MIN_CHARS)
    assert len(found) == 49 and sum(map(len, want.values())) > 40
    texts = dict(rows)
    for r in found:
        assert [(s.start, s.end) for s in r.spans] == want[r.doc_id]
        left, at = "", 0
        for a, b in want[r.doc_id]:
            left, at = left + texts[r.doc_id][at:a], b
        assert r.text == left + texts[r.doc_id][at:]


def test_maximal_conversations_equal_a_full_comparison(spark):
    pick = random.Random(3)
    chats = {}
    for k in range(120):
        start = list(pick.choice(list(chats.values()))) if chats and pick.random() < 0.6 else []
        start = start[: pick.randrange(len(start) + 1)]
        chats[k] = start + [(pick.choice(["user", "assistant", None]), pick.choice(["a", "b", "", None])) for _ in range(pick.randrange(0 if start else 1, 3))]
    equal = defaultdict(list)
    for k, own in chats.items():
        equal[tuple(own)].append(k)
    want = {
        (min(ids), len(ids)) for own, ids in equal.items()
        if not any(len(other) > len(own) and other[: len(own)] == own for other in equal)
    }
    rows = [(k, n, *turn) for k, own in chats.items() for n, turn in enumerate(own)]
    found = chat_format.maximal_conversations(spark.createDataFrame(rows + rows[::3], TURNS)).collect()
    assert {(r.conv_id, r.copies) for r in found} == want and len(found) == len(want)
