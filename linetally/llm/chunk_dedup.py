"""Substring dedup: passages that occurred before, found by content-defined chunks.

A gear hash rolls over the bytes of a text. A chunk ends where the hash is
smaller than at all ``reach`` positions before and after it, moved on to the next
word. Such a place depends on the nearby text alone, so a passage is cut alike
wherever it stands and an insertion changes only the chunks that it touches.
Chunks are compared by a 128-bit digest over the whole corpus. The first copy
stays, in order of document id and position; later ones are reported, adjacent
ones as one span, if the span has at least ``min_chars`` characters. A span names
the documents that hold the first copies of its chunks.

Rows that share an id count as versions of one document, between which nothing is
reported; so do rows without an id, which come last in the order. NULL and empty
texts hold no chunk. Repeated rows are cut alike, other columns are ignored, and an
empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.bytetext import NON_SPACE, mix, span_hashes, spans_of, texts
from linetally.llm.rows import wrapped
from linetally.sinks.workspace import saved
from linetally.sources.tables import read_table

REACH = 24
MIN_CHARS = 120

#: One random number for each byte value.
GEAR = (mix(np.arange(1, 257, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)

#: ``first_doc_id`` is the source of the first chunk, ``first_doc_ids`` are those of all chunks in ascending order.
_SPANS = "array<struct<start:int,end:int,first_doc_id:long,first_doc_ids:array<long>>>"
_SPAN_LIST = pa.list_(
    pa.struct([("start", pa.int32()), ("end", pa.int32()), ("first_doc_id", pa.int64()), ("first_doc_ids", pa.list_(pa.int64()))])
)


def gear_hash(data: np.ndarray) -> np.ndarray:
    """The gear hash of the last 32 bytes at each position, built from windows of 1, 2, 4, 8 and 16 bytes."""
    h = GEAR[data]
    for k in (1, 2, 4, 8, 16):
        h[k:] = h[k:] + (h[:-k] << np.uint32(k))
    return h


def chunk_starts(data: np.ndarray, reach: int = REACH) -> np.ndarray:
    """Where the chunks of a text begin; the first one begins at 0."""
    n = len(data)
    if n <= 2 * reach:
        return np.zeros(1, dtype=np.int64)
    h = gear_hash(data)
    low, width = h, 1
    while width < reach:
        step = min(width, reach - width)
        low = np.minimum(low[:-step], low[step:])
        width += step
    middle = h[reach : n - reach]
    cuts = np.flatnonzero((middle < low[: len(middle)]) & (middle <= low[reach + 1 : reach + 1 + len(middle)])) + reach
    words, _ = spans_of(NON_SPACE[data])
    words = np.append(words, n)
    letters = np.append(np.flatnonzero((data & 0xC0) != 0x80), n)
    word = words[np.searchsorted(words, cuts)]
    letter = letters[np.searchsorted(letters, cuts)]
    cuts = np.where(word - cuts <= 2 * reach, word, letter)
    return np.unique(np.concatenate(([0], cuts[cuts < n])))


def _doc_number(id_col: str) -> Column:
    """The id of a wrapped row; rows without one come last."""
    return F.coalesce(F.col(f"row.`{id_col}`").cast("long"), F.lit(2**63 - 1)).alias("doc_id")


def _chunk_table(docs: DataFrame, id_col: str, text_col: str, reach: int) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["k1", "doc_id", "start", "end", "d1", "d2", "again"]
        for batch in batches:
            parts = []
            for row, data in enumerate(texts(batch.column(2))):
                if data is None or not len(data):
                    continue
                starts = chunk_starts(data, reach)
                ends = np.append(starts[1:], len(data))
                points = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
                one = span_hashes(data, starts, ends)
                again = np.ones(len(starts), dtype=bool)
                again[np.unique(one, return_index=True)[1]] = False
                parts.append((np.full(len(starts), row), points[starts], points[ends], one, span_hashes(data, starts, ends, 1), again))
            if parts:
                row, start, end, one, two, again = (np.concatenate(x) for x in zip(*parts))
                taken = pa.array(row)
                columns = [batch.column(0).take(taken), batch.column(1).take(taken), pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32))]
                columns += [pa.array(one.view(np.int64)), pa.array(two.view(np.int64)), pa.array(again)]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    chosen = wrapped(docs, id_col, text_col).select("k1", _doc_number(id_col), F.col(f"row.`{text_col}`").alias("text"))
    return chosen.mapInArrow(cut, "k1 long, doc_id long, start int, end int, d1 long, d2 long, again boolean")


def joined_spans(chunks: list[dict], min_chars: int) -> list[dict]:
    """Adjacent chunks as one span, without spans that are too short."""
    spans: list[dict] = []
    for c in sorted(chunks, key=lambda c: c["start"]):
        if spans and c["start"] <= spans[-1]["end"]:
            spans[-1]["end"] = max(c["end"], spans[-1]["end"])
            spans[-1]["first_doc_ids"].add(c["first_doc_id"])
        else:
            spans.append({**c, "first_doc_ids": {c["first_doc_id"]}})
    return [{**s, "first_doc_ids": sorted(s["first_doc_ids"])} for s in spans if s["end"] - s["start"] >= min_chars]


def repeated_spans(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", reach: int = REACH, min_chars: int = MIN_CHARS
) -> DataFrame:
    """For each document with a passage that occurred before: ``k1``, ``doc_id`` and the ``spans`` in characters."""
    chunks = saved(_chunk_table(docs, id_col, text_col, reach), "chunks")
    firsts = chunks.groupBy("d1", "d2").agg(F.min("doc_id").alias("first_doc_id"), F.count("*").alias("n")).where("n > 1")
    firsts = saved(firsts.drop("n"), "first-chunks")  # joined as a table of its own, so that Spark can split a very common chunk
    later = chunks.join(firsts, ["d1", "d2"]).where("again or doc_id > first_doc_id")
    per_doc = later.groupBy("k1", "doc_id").agg(F.collect_set(F.struct("start", "end", "first_doc_id")).alias("spans"))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = pa.array([joined_spans(x, min_chars) for x in batch.column(2).to_pylist()], _SPAN_LIST)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), spans], names=["k1", "doc_id", "spans"])

    return per_doc.mapInArrow(join, f"k1 long, doc_id long, spans {_SPANS}").where("size(spans) > 0")


def cut_spans(docs: DataFrame, spans: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row of ``docs`` as a struct ``row``, its ``spans`` cut from the text, beside them (NULL if it has none)."""
    keyed = wrapped(docs, id_col, text_col).select("row", "k1", _doc_number(id_col))
    joined = keyed.join(spans.select("k1", "doc_id", "spans"), ["k1", "doc_id"], "left").select("row", "spans")
    at, width = docs.columns.index(text_col), len(docs.columns)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fields = [pc.struct_field(batch.column(0), i) for i in range(width)]
            new = fields[at].to_pylist()
            for i in np.flatnonzero(batch.column(1).is_valid().to_numpy(zero_copy_only=False)):
                for s in reversed(batch.column(1)[i].as_py()):
                    new[i] = new[i][: s["start"]] + new[i][s["end"] :]
            fields[at] = pa.array(new, fields[at].type)
            yield pa.RecordBatch.from_arrays([pa.StructArray.from_arrays(fields, fields=list(batch.column(0).type)), batch.column(1)], names=["row", "spans"])

    return joined.mapInArrow(cut, joined.schema)


def without_spans(docs: DataFrame, spans: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the given spans cut from their texts."""
    return cut_spans(docs, spans, id_col, text_col).select("row.*")


def deduped_passages(docs: DataFrame) -> DataFrame:
    """Every document without the passages that occur in an earlier one or earlier in itself, and where they were."""
    cut = cut_spans(docs, repeated_spans(docs)).withColumn("spans", F.coalesce("spans", F.array()))
    chars = F.aggregate("spans", F.lit(0), lambda n, s: n + s["end"] - s["start"])
    first = F.array_sort(F.array_distinct(F.flatten(F.transform("spans", lambda s: s["first_doc_ids"]))))
    return cut.select("row.doc_id", "row.text", chars.alias("repeated_chars"), first.alias("first_doc_ids"), "spans")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents table without repeated passages."""
    return deduped_passages(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
