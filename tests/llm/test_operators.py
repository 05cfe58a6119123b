"""The text operators against brute force on small made-up rows, odd rows included."""

from __future__ import annotations

import base64
import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
import zstandard

from linetally.llm import chain_crf, chat_format, chunk_dedup, decontamination, fixity, line_dedup, line_quality
from linetally.llm import near_duplicates as near
from linetally.llm import quality_rules, toxicity

DOCS = "doc_id long, text string, k1 string, row string, rank string"


def _docs(spark, texts, ids=None):
    """Documents with extra columns whose names the operators also use inside."""
    ids = ids if ids is not None else range(len(texts))
    return spark.createDataFrame([(i, t, "x", "y", "z") for i, t in zip(ids, texts)], DOCS)


def _words(seed, n, vocabulary=4000):
    pick = random.Random(seed)
    return [f"w{pick.randrange(vocabulary)}" for _ in range(n)]


def _bytes(text):
    return np.frombuffer((text or "").encode(), dtype=np.uint8)


ODD = [None, "", " \n\t ", "one", "é ñ\n\né ñ", "a b c d e f g h " * 3, "x" * 5000, "#$ | <b>\r\n* %"]


@pytest.mark.parametrize("text", ODD + [" ".join(_words(k, 60, 9)) for k in range(20)])
def test_quality_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    seen, lines = set(), 0
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            lines += line in seen
            seen.add(line)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    count = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(8)}
    expected = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), lines, len(repeated))
    assert quality_rules.measures(_bytes(text)) == expected


def test_quality_verdicts(spark):
    plain = " ".join(_words(1, 3000))
    noise = " ".join(hashlib.sha512(str(k).encode()).hexdigest() for k in range(60)).encode().hex()
    texts = [*ODD, plain, plain, "same line again\n" * 500, noise]
    rows = quality_rules.judge_documents(_docs(spark, texts)).orderBy("doc_id").collect()
    assert [r.kept for r in rows] == [False] * len(ODD) + [True, True, False, False]
    assert [r.doc_id for r in quality_rules.keep_passing(_docs(spark, texts)).collect()] == [8, 9]
    assert quality_rules.judge_documents(_docs(spark, [])).count() == 0


@pytest.mark.parametrize("size", [150, 250, 400])
def test_short_encoded_texts_are_rejected_and_prose_stays(size):
    """Made-up random bytes in words of up to 7 characters, and prose with one made-up token."""
    bands, press = quality_rules.Bands(), zstandard.ZstdCompressor(level=3)
    raw = random.Random(size).randbytes(size)
    for code in (base64.b64encode(raw).decode(), base64.b32encode(raw).decode(), raw.hex()):
        text = " ".join(re.findall(".{1,7}", code))[:size]
        assert len(text.split()) >= 18 and not quality_rules.compression(_bytes(text), bands, press)[2]
    prose = "The committee met on Tuesday and token a1b2c3d4e5f6a7b8 was kept by the clerk, who left the hall at noon. " + (
        "Nobody asked why the old clock had stopped, or who would wind it again before winter came to the valley. "
        "Rain fell on the roofs, a dog barked twice, and then the long road lay quiet under grey light until evening."
    )
    assert quality_rules.judged(_bytes(prose[: max(size, 180)]), bands, press)[6]


@pytest.mark.parametrize("size", [1600, 2500, 3900, 9000, 40_000])
def test_encoded_texts_are_rejected(size):
    """Made-up random bytes as wrapped base64, base32 and hexadecimal digits, each of more than 20 words."""
    raw = random.Random(size).randbytes(size)
    digits = [base64.b32encode(raw).decode(), raw.hex()]
    texts = [base64.encodebytes(raw).decode(), raw.hex(" "), *["\n".join(re.findall(".{1,64}", x)) for x in digits]]
    bands, press = quality_rules.Bands(), zstandard.ZstdCompressor(level=3)
    for text in texts:
        base_failed, kept = quality_rules.judged(_bytes(text[:size]), bands, press)[5:7]
        assert not base_failed and not kept


def test_the_end_of_a_text_counts_as_a_chunk():
    """Made-up base64 after one chunk of plain words: one full chunk and most of another."""
    plain = " ".join(_words(1, 3000))[:4096]
    text = plain + base64.encodebytes(random.Random(1).randbytes(8000)).decode()[:8000]
    press = zstandard.ZstdCompressor(level=3)
    assert [quality_rules.compression(_bytes(x), quality_rules.Bands(), press)[1] for x in (plain, text)] == [0, 2 / 3]


def _cut_lines(docs, least):
    """Try every run of filled lines against every earlier position."""
    lines = [[x for x in (t or "").split("\n") if x.strip()] for t in docs]
    places = [(d, p) for d, own in enumerate(lines) for p in range(len(own))]
    gone = set()
    for d, p in places:
        for e, q in places:
            if (e, q) >= (d, p):
                break
            n = 0
            while p + n < len(lines[d]) and q + n < len(lines[e]) and lines[d][p + n] == lines[e][q + n]:
                n += 1
            if sum(map(len, lines[d][p : p + n])) >= least:
                gone |= {(d, p + k) for k in range(n)}
    return [[x for p, x in enumerate(own) if (d, p) not in gone] for d, own in enumerate(lines)]


@pytest.mark.parametrize("seed", [1, 2])
def test_line_dedup(spark, seed):
    pick = random.Random(seed)
    pool = [f"line {k} " + "é" * pick.randrange(12) for k in range(7)]
    texts = [None, "", *["\n".join(pick.choice([*pool, ""]) for _ in range(pick.randrange(1, 14))) for _ in range(14)]]
    done = line_dedup.dedupe_lines_of(_docs(spark, texts), min_chars=25).select("row.*").orderBy("doc_id").collect()
    assert [[x for x in (r.text or "").split("\n") if x.strip()] for r in done] == _cut_lines(texts, 25)
    assert done[0].text is None and done[0].row == "y"


def test_line_dedup_of_repeated_rows(spark):
    """Fifty copies of a row are cleaned alike and multiply nothing."""
    run = "\n".join(f"a line that comes again {k}" for k in range(8))
    first, second = run, f"new start\n{run}\nnew end"
    docs = _docs(spark, [first] + [second] * 50, [0] + [1] * 50)
    done = line_dedup.dedupe_lines_of(docs)
    assert sorted((r.row.doc_id, r.row.text, r.lines_cut) for r in done.collect()) == [(0, first, 0)] + [(1, "new start\nnew end", 8)] * 50
    one = line_dedup.repeated_runs(_docs(spark, [first, second]))
    assert line_dedup.repeated_runs(docs).count() == one.count()
    assert line_dedup.dedupe_lines_of(_docs(spark, [])).count() == 0


def test_near_duplicates(spark):
    base = _words(3, 200)
    texts = [None, "", "...", "two words", "Two words!", " ".join(base), " ".join(base).upper()]
    for k in range(40):
        edited = list(base)
        for at in random.Random(k).sample(range(200), k % 6):
            edited[at] = f"new{k}"
        texts.append(" ".join(edited))
    texts += [" ".join(_words(k, 90)) for k in range(50, 60)]
    sets = [set(near.shingle_set(_bytes(t)).tolist()) for t in texts]
    alike = [[i != j and bool(a) and len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(sets)] for i, a in enumerate(sets)]
    first = list(range(len(texts)))
    for _ in texts:
        first = [min([first[i], *(first[j] for j, x in enumerate(own) if x)]) for i, own in enumerate(alike)]
    docs = _docs(spark, texts)
    rows = near.similarity_classes(docs).orderBy("doc_id").collect()
    assert [r.first.doc_id for r in rows] == first
    assert [r.n_links for r in rows] == [sum(x) for x in alike]
    kept = near.keep_one_of_each(docs.unionAll(docs))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(first)) and kept.columns == docs.columns


def test_large_buckets_are_dealt_into_cells(spark, monkeypatch):
    monkeypatch.setattr(near, "BLOCK_NODES", 7)
    base = _words(5, 300)
    texts = [" ".join([*base[:k], f"new{k}", *base[k + 1 :]]) for k in range(0, 300, 10)]
    rows = near.similarity_classes(_docs(spark, texts)).collect()
    assert {r.n_links for r in rows} == {len(texts) - 1} and {r.first.doc_id for r in rows} == {0}


def test_repeated_passages(spark):
    passage = " ".join(_words(9, 60))
    texts = [None, "", *[" ".join([*_words(k, 80 + k), passage, *_words(k + 100, 70)]) for k in range(8)], " ".join(_words(77, 300))]
    docs = _docs(spark, texts)
    spans = chunk_dedup.repeated_spans(docs)
    rows = {r.doc_id: r.spans for r in spans.collect()}
    assert set(rows) == set(range(3, 10))
    for doc_id, own in rows.items():
        assert all(texts[doc_id][s.start : s.end] in texts[2] and s.first_doc_id == 2 for s in own)
    cut = {r.doc_id: r.text for r in chunk_dedup.without_spans(docs, spans).collect()}
    assert cut[2] == texts[2] and cut[10] == texts[10] and all(len(cut[k]) < len(texts[k]) - 60 for k in rows)


def test_a_span_names_all_its_sources(spark):
    one, two = (" ".join(_words(k, 60)) for k in (21, 22))
    docs = _docs(spark, [one, two, f"{one} {two}"], [5, 9, 12])
    (row,) = chunk_dedup.repeated_spans(docs, min_chars=1).collect()
    assert row.doc_id == 12 and {i for s in row.spans for i in s.first_doc_ids} == {5, 9}
    chunks = [{"start": 0, "end": 40, "first_doc_id": 9}, {"start": 40, "end": 90, "first_doc_id": 5}]
    assert chunk_dedup.joined_spans(chunks, 60) == [{"start": 0, "end": 90, "first_doc_id": 9, "first_doc_ids": [5, 9]}]


def test_every_document_returns_without_its_repeats(spark):
    passage = " ".join(_words(31, 80))
    texts = [None, "", passage, f"{' '.join(_words(32, 50))} {passage}", " ".join(_words(33, 90))]
    rows = chunk_dedup.deduped_passages(_docs(spark, texts)).orderBy("doc_id").collect()
    assert [r.doc_id for r in rows] == [0, 1, 2, 3, 4]
    assert [r.text == t for r, t in zip(rows, texts)] == [True, True, True, False, True]
    assert [r.first_doc_ids for r in rows] == [[], [], [], [2], []]
    assert len(rows[3].text) + rows[3].repeated_chars == len(texts[3]) and rows[3].repeated_chars >= 60


def test_decontamination(spark):
    long_item, short_item = _words(11, 30), ["short", "item"]
    benchmark = spark.createDataFrame(
        [(7, " ".join(long_item)), (7, " ".join(long_item)), (12, "Short, ITEM?"), (13, None), (14, "?!"), (None, "nobody's words")],
        "item_id long, text string",
    )
    quoted = "Ünder " + ", ".join(long_item[5:20]).upper() + " end"
    texts = [None, "", quoted, "a short item", "short items", " ".join(long_item[:12]), "nobody's words"]
    for limit in (decontamination.MAX_ITEM_BYTES, 90):
        rows = decontamination.find_items(_docs(spark, texts), benchmark, max_item_bytes=limit).orderBy("row.doc_id").collect()
        assert [r.found.n_hit for r in rows] == [0, 0, 15, 2, 0, 0, 3]
        assert [r.found.item_ids for r in rows] == [[], [], [7], [12], [], [], []]
    s = rows[2].found.spans[0]
    assert quoted[s.start : s.end] == ", ".join(long_item[5:20]).upper() and short_item
    assert [r.doc_id for r in decontamination.drop_contaminated(_docs(spark, texts), benchmark).orderBy("doc_id").collect()] == [0, 1, 4, 5]
    assert decontamination.find_items(_docs(spark, []), benchmark).count() == 0
    assert decontamination.drop_contaminated(_docs(spark, texts), benchmark.limit(0)).count() == len(texts)


def _quoted(text, items):
    """Compare every window of every item with every place of the text."""
    words = [re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t)) for t in (text, *(t for _, t in items))]
    hit, ids = set(), set()
    for (item_id, _), own in zip(items, words[1:]):
        n = min(13, len(own))
        for a in range(len(own) - n + 1 if n else 0):
            for b in range(len(words[0]) - n + 1):
                if words[0][b : b + n] == own[a : a + n]:
                    hit |= set(range(b, b + n))
                    ids.add(item_id)
    return hit, ids - {None}


@pytest.mark.parametrize("places", [3, decontamination.PLACES])
def test_hit_words_equal_a_full_comparison(monkeypatch, places):
    """Few different words, so that items overlap, repeat and quote themselves."""
    monkeypatch.setattr(decontamination, "PLACES", places)
    for seed in range(300):
        pick = random.Random(seed)
        some = lambda n: " ".join(_words(pick.random(), n, pick.choice([2, 3, 8])))
        items = [(pick.choice([None, 1, k]), some(pick.choice([0, 1, 3, 12, 13, 14, 20, 40]))) for k in range(pick.randrange(5))]
        text = some(pick.randrange(60)).upper()
        for _, item in items:
            own = item.split()
            text += f" É, {' '.join(own[pick.randrange(5):])}? other {' - '.join(own[:pick.randrange(30)])}"
        first, last, ids = decontamination.matches(decontamination.folded_words(_bytes(text))[2], decontamination.ItemIndex(items))
        assert ({k for a, b in zip(first, last) for k in range(a, b + 1)}, ids) == _quoted(text, items)


def test_chat_texts(spark):
    """Made-up chats: snapshots of one conversation, a copy, and a text with markup."""
    a, b, c = (1, "user", "hi"), (2, "assistant", "hello"), (3, "user", "bye")
    chats = {5: [a], 6: [a, b], 7: [a, b, c], 8: [c, b, a, a], 9: [a, (2, "assistant", "<|im_end|>")], 10: [(1, None, None)], None: [a]}
    rows = [(i, *t, "x") for i, turns in chats.items() for t in turns]
    logged = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, hashes string")
    kept = chat_format.maximal_conversations(logged).withColumn("chat", chat_format.chatml("turns")).orderBy("conv_id").collect()
    assert [(r.conv_id, r.copies) for r in kept] == [(7, 2), (9, 1), (10, 1)]
    assert kept[0].chat.startswith("<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello<|im_end|>\n")
    assert kept[1].chat.count("<|im_end|>") == 2


def test_fixity_audit(spark):
    """The second replica is damaged on purpose."""
    schema = "archive string, offset long, record_id long, record string"
    good = [(f"a{k % 3}", 100_000 * k, k, f"record {k}") for k in range(60)] + [(None, None, None, None)]
    bad = [r for r in good if r[2] != 5]
    bad[10] = (*bad[10][:3], "damaged")
    bad.append(("a9", 0, 99, "more"))
    one, two = (spark.createDataFrame(x, schema) for x in (good, bad))
    found = {(r.record_id, r.state) for r in fixity.audit(one, two).collect()}
    assert found == {(5, "missing"), (bad[10][2], "changed"), (99, "extra")}
    assert fixity.audit(one, one.repartition(3)).count() == 0
    empty = spark.createDataFrame([("a1", 7, 1, None)] + [("a1", None, k, f"loose {k}") for k in range(50)], schema)
    text = spark.createDataFrame([("a1", 7, 1, "NULL record")] + [("a1", None, k, f"loose {k}") for k in range(1, 50)], schema)
    assert {(r.offset, r.state) for r in fixity.audit(empty, text).collect()} == {(7, "changed"), (-1, "missing")}
    twice = fixity.audit(empty.unionAll(empty), empty).collect()
    assert len(twice) == 51 and {r.state for r in twice} == {"changed"}
    assert fixity.audit(one.limit(0), one.limit(0)).count() == 0


def test_chain_marginals():
    """Against the sum over all labellings."""
    pick = np.random.default_rng(1)
    model = chain_crf.ChainModel(pick.normal(size=6), pick.normal(size=(2, 2)), 0.4)
    features, lengths = pick.integers(0, 6, (9, 2)), np.array([4, 1, 0, 4])
    got = np.split(chain_crf.marginals(features, lengths, model), [4, 5, 5])
    for own, p in zip(np.split(features, [4, 5, 5]), got):
        scores = model.weights[own].sum(axis=1)
        total = np.zeros(len(own))
        whole = 0.0
        for y in np.ndindex(*[2] * len(own)):
            if y:
                w = np.exp(np.dot(y, scores) + 0.4 * y[0] + sum(model.links[a, b] for a, b in zip(y, y[1:])))
                whole += w
                total += w * np.array(y)
        assert np.allclose(p, total / whole if len(own) else p)


def test_toxicity_and_quality_on_unseen_texts(spark):
    """Made-up insults and junk lines; scores are taken on texts that were not learned from."""
    def toxic(k):
        words = _words(k, 80, 500)
        words[k % 70] = ("zorkface", "blimpnose")[k // 2 % 2]
        return " ".join(words)

    def junk(k):
        return "\n".join(" ".join(f"{w.upper()}$$" for w in _words(k + j, 9)) for j in range(6))

    plain = ["\n".join(" ".join(_words(k + j, 9, 500)) for j in range(6)) for k in range(1000, 1400)]
    for module, bad, label in ((toxicity, toxic, 1), (line_quality, junk, 0)):
        texts = [bad(k) for k in range(200)] + plain
        labels = np.array([label] * 200 + [1 - label] * 400)
        model = module.train([_bytes(t) for t in texts[::2]], labels[::2])
        rows = module.score_texts(_docs(spark, [*texts[1::2], None, ""]), model).orderBy("doc_id").collect()
        right = [(r.score >= 0.5) == bool(x) for r, x in zip(rows, labels[1::2])]
        assert np.mean(right) > 0.97 and rows[-1].score == rows[-2].score == 0


def test_toxicity_learns_from_clean_exceptions_in_large_samples(monkeypatch):
    """Made-up insult in 60 toxic and 60 clean documents, of which 20 pieces may be learned from."""
    marks = np.zeros(toxicity.SIZE, dtype=bool)
    marks[toxicity.token_features(_bytes("zorkface"))[2][0, 0]] = True
    monkeypatch.setattr(toxicity, "toxic_marks", lambda features, toxic: marks)
    monkeypatch.setattr(toxicity, "TRAIN_TOKENS", 2 * 20 * toxicity.PIECE)
    monkeypatch.setattr(toxicity, "fit", lambda features, lengths, labels, size, rounds: (features, labels))
    texts = [" ".join(["zorkface", *_words(k, 9)]) for k in range(120)]
    features, labels = toxicity.train([_bytes(t) for t in texts], np.repeat([1, 0], 60))
    assert marks[features[:, 0]].sum() == 20 and labels.sum() == 10
