"""Toxicity: a linear-chain conditional random field tags toxic words.

Only whole documents are labelled, so the tokens are labelled first: a word, or
its first letters, marks toxic text if it stands in toxic documents in many
different contexts and hardly ever in clean ones. Counting contexts (different
next words) instead of documents keeps the copies of one toxic document from
turning its ordinary words into marks. The field learns from these tokens, and
the forward-backward marginals of a text give its offending spans and its score:
the probability that at least one tagged word is toxic, or the greatest marginal
if none is tagged.

Learning takes a bounded sample (``SAMPLE`` documents of each label, at most
``TRAIN_TOKENS`` tokens); every whole text is scored. NULL and empty texts score
0. Each row gives one result row, so repeated rows are scored alike. If no
document is labelled, every score is 0. Only the text is looked at. An empty table
gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.bytetext import FOLD, span_hashes, spans_of, texts
from linetally.llm.chain_crf import ChainModel, fit, marginals
from linetally.llm.training import held_out, labelled_sample
from linetally.sources.tables import read_table

#: Documents to learn from, by label.
SAMPLE = {1: 2500, 0: 5000}
TRAIN_TOKENS = 400_000
#: Training texts are cut into pieces of this many tokens.
PIECE = 40
#: Features: the word and its first 4, 5 and 6 bytes, each hashed into a range of its own.
PREFIXES = (4, 5, 6)
SLOTS = 1 << 18
SIZE = SLOTS * (1 + len(PREFIXES))
#: Bytes of text whose tokens are scored together.
GROUP_BYTES = 4 << 20


def token_features(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words and their feature numbers, a column for each kind."""
    folded = FOLD[data]
    starts, ends = spans_of(folded != 0x20)
    out = np.empty((len(starts), 1 + len(PREFIXES)), dtype=np.int32)
    out[:, 0] = span_hashes(folded, starts, ends) % np.uint64(SLOTS)
    for k, n in enumerate(PREFIXES, 1):
        cut = np.minimum(starts + n, ends)
        out[:, k] = span_hashes(folded, starts, cut) % np.uint64(SLOTS) + np.uint64(k * SLOTS)
    return starts, ends, out


def toxic_marks(features: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Which features mark toxic text: first whole words, then beginnings of words that are not marked yet."""
    marks = np.zeros(SIZE, dtype=bool)
    lengths = [len(f) for f in features]
    flat = np.concatenate([np.empty((0, 1 + len(PREFIXES)), np.int32), *features])
    label = np.repeat(toxic, lengths).astype(bool)
    if not label.any() or label.all():
        return marks
    after = np.append(flat[1:, 0], 0)
    left = np.ones(len(flat), dtype=bool)
    for kind in [0, *range(len(PREFIXES), 0, -1)]:
        own = flat[:, kind]
        pairs = np.unique(own[left & label].astype(np.int64) * SLOTS + after[left & label])
        contexts = np.bincount(pairs // SLOTS, minlength=SIZE)
        ordinary = np.bincount(own[left & ~label], minlength=SIZE)
        expected = contexts * ((~label).sum() / label.sum())
        marks |= (contexts >= 3) & (expected >= 12) & (ordinary <= 0.03 * expected)
        left &= ~marks[own]
    return marks


def spread(items: list, n: int) -> list:
    """At most ``n`` of the items, evenly spaced over the whole list."""
    return [items[k * len(items) // n] for k in range(n)] if len(items) > n else items


def train(docs: list[np.ndarray], toxic: np.ndarray) -> ChainModel:
    """Label the tokens of the sample and fit the field to pieces with marked tokens and as many without.

    A marked token in a clean document is an exception that the field has to learn,
    so the pieces are taken from all documents alike.
    """
    features = [token_features(d)[2] for d in docs]
    marks = toxic_marks(features, toxic)
    marked, plain = [], []
    for own, label in zip(features, toxic):
        tags = marks[own].any(axis=1)
        for at in range(0, len(own), PIECE):
            tag = tags[at : at + PIECE]
            (marked if tag.any() else plain).append((own[at : at + PIECE], tag & bool(label)))
    marked = spread(marked, TRAIN_TOKENS // PIECE // 2)
    if not marked:
        return ChainModel(np.full(SIZE, -10.0), np.zeros((2, 2)), 0.0)
    pieces = marked + spread(plain, len(marked))
    labels = np.concatenate([t for _, t in pieces]).astype(np.int64)
    return fit(np.concatenate([f for f, _ in pieces]), [len(t) for _, t in pieces], labels, SIZE, rounds=40)


def document_result(p: np.ndarray, starts: np.ndarray, ends: np.ndarray, data: np.ndarray) -> tuple[float, list[dict]]:
    """Score and offending character spans of one text from the marginals of its words."""
    if not len(p):
        return 0.0, []
    tagged = p >= 0.5
    if not tagged.any():
        return float(p.max()), []
    points = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    begin, end = spans_of(tagged)
    spans = [{"start": int(points[starts[a]]), "end": int(points[ends[b - 1]])} for a, b in zip(begin, end)]
    return float(1 - np.prod(1 - p[tagged])), spans


def _groups(docs: list[np.ndarray]) -> Iterator[list[int]]:
    """Documents of similar length whose texts together stay below ``GROUP_BYTES``."""
    group, size = [], 0
    for k in sorted(range(len(docs)), key=lambda k: len(docs[k])):
        if group and size + len(docs[k]) > GROUP_BYTES:
            yield group
            group, size = [], 0
        group.append(k)
        size += len(docs[k])
    if group:
        yield group


def score_texts(docs: DataFrame, model: ChainModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The score and the offending spans of every row."""
    kind = docs.schema[id_col].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(model)
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [x if x is not None else np.empty(0, np.uint8) for x in texts(batch.column(1))]
            scores, spans = [0.0] * len(found), [[] for _ in found]
            for group in _groups(found):
                words = [token_features(found[k]) for k in group]
                lengths = np.array([len(w[0]) for w in words])
                p = marginals(np.concatenate([w[2] for w in words]), lengths, shared.value)
                for k, (starts, ends, _), own in zip(group, words, np.split(p, np.cumsum(lengths)[:-1])):
                    scores[k], spans[k] = document_result(own, starts, ends, found[k])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores, pa.float64()), pa.array(spans, span)], names=["doc_id", "score", "spans"]
            )

    chosen = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return chosen.mapInArrow(score, f"doc_id {kind}, score double, spans array<struct<start:int,end:int>>")


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn from the labelled documents and score every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    sample = labelled_sample(docs, read_table(spark, tables_dir, "labels"), "toxic", SAMPLE)
    scored = score_texts(docs, train(*sample))
    return scored.select(
        "doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans",
    )
