"""Document quality: a linear-chain conditional random field labels every line good or bad.

A line is described by shares of capitals, symbols, digits and repeated words, by
its length and by whether it repeats an earlier line; the field sees these for
the line and both its neighbours. A training document's lines take its label.
The document's score is the mean of the lines' forward-backward marginals,
weighted by their length.

Learning takes a bounded sample (``SAMPLE`` documents of each label); every whole
text is scored. NULL and empty texts, and texts of white space alone, score 0.
Each row gives one result row. If no document is labelled, every score is 0.5.
Only the text is looked at. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.bytetext import NON_SPACE, line_spans, rolled, span_hashes, spans_of, texts
from linetally.llm.chain_crf import ChainModel, fit, marginals
from linetally.llm.training import held_out, labelled_sample
from linetally.sources.tables import read_table

#: Documents to learn from, by label.
SAMPLE = {1: 4000, 0: 4000}
BINS = 12
#: Least score of a document predicted to be good.
GOOD = 0.3

_CAPITAL = np.zeros(256, dtype=bool)
_CAPITAL[0x41:0x5B] = True
_DIGIT = np.zeros(256, dtype=bool)
_DIGIT[0x30:0x3A] = True
_MARK = np.zeros(256, dtype=bool)
_MARK[list(b"#*$%&|<>!?@^~_=+{}[]\\/")] = True
_COUNT = 8


def repeated_words(words: np.ndarray, window: int) -> np.ndarray:
    """Which words lie in a window of the given width that the text holds at least twice."""
    hit = np.zeros(len(words) + 1, dtype=np.int64)
    values, number, count = np.unique(rolled(words, window), return_inverse=True, return_counts=True)
    if len(values):
        at = np.flatnonzero(count[number] > 1)
        np.add.at(hit, at, 1)
        np.add.at(hit, at + window, -1)
    return np.cumsum(hit)[:-1] > 0


def line_features(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of the lines that hold a word (own and neighbours'), and the lines' lengths in bytes."""
    starts, ends = line_spans(data)
    begin, end = spans_of(NON_SPACE[data])
    first, last = np.searchsorted(begin, starts), np.searchsorted(begin, ends)
    filled = first < last
    starts, ends, first, last = starts[filled], ends[filled], first[filled], last[filled]
    n = len(starts)
    if not n:
        return np.empty((0, 3 * _COUNT), dtype=np.int32), starts
    words = span_hashes(data, begin, end)

    def per_line(mask: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(mask)))
        return total[b] - total[a]

    size, count = ends - starts, last - first
    lines = span_hashes(data, starts, ends)
    again = np.ones(n, dtype=bool)
    again[np.unique(lines, return_index=True)[1]] = False
    shares = [
        per_line(_CAPITAL[data], starts, ends) / size,
        per_line(_MARK[data], starts, ends) / size,
        per_line(_DIGIT[data], starts, ends) / size,
        per_line(repeated_words(words, 8), first, last) / count,
        per_line(repeated_words(words, 3), first, last) / count,
    ]
    columns = [np.ceil(np.sqrt(s) * (BINS - 2)) for s in shares]
    columns += [np.minimum(np.log2(count) , BINS - 2), np.minimum(size / count / 1.5, BINS - 2), again.astype(float)]
    own = np.stack(columns, axis=1).astype(np.int32)
    none = np.full((1, _COUNT), BINS - 1, dtype=np.int32)
    every = np.concatenate((np.concatenate((none, own[:-1])), own, np.concatenate((own[1:], none))), axis=1)
    return every + np.arange(3 * _COUNT, dtype=np.int32) * BINS, size


def train(docs: list[np.ndarray], good: np.ndarray) -> ChainModel:
    """Fit the field to lines that carry their document's label."""
    found = [line_features(d)[0] for d in docs]
    lengths = np.array([len(f) for f in found], dtype=np.int64)
    if not lengths.sum():
        return ChainModel(np.zeros(3 * _COUNT * BINS), np.zeros((2, 2)))
    return fit(np.concatenate(found), lengths, np.repeat(good, lengths), 3 * _COUNT * BINS, rounds=150)


def score_texts(docs: DataFrame, model: ChainModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The score of every row and the share of its text in lines labelled bad."""
    kind = docs.schema[id_col].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [line_features(x if x is not None else np.empty(0, np.uint8)) for x in texts(batch.column(1))]
            lengths = np.array([len(size) for _, size in found], dtype=np.int64)
            total, good, bad = np.zeros(len(found)), np.zeros(len(found)), np.zeros(len(found))
            if lengths.sum():
                p = marginals(np.concatenate([f for f, _ in found]), lengths, model)
                size = np.concatenate([s for _, s in found])
                owner = np.repeat(np.arange(len(found)), lengths)
                total = np.bincount(owner, size, minlength=len(found))
                good = np.bincount(owner, size * p, minlength=len(found))
                bad = np.bincount(owner, size * (p < 0.5), minlength=len(found))
            scores = [pa.array(x / np.maximum(total, 1)) for x in (good, bad)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *scores], names=["doc_id", "score", "bad_share"])

    chosen = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return chosen.mapInArrow(score, f"doc_id {kind}, score double, bad_share double")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn from the labelled documents and score every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    sample = labelled_sample(docs, read_table(spark, tables_dir, "labels"), "quality", SAMPLE)
    return score_texts(docs, train(*sample)).select(
        "doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= GOOD).cast("int").alias("predicted"), "bad_share",
    )
