"""Benchmark decontamination: documents that quote test items.

Texts are normalised by lower-casing A-Z and taking runs of digits, letters and
non-ASCII characters as words. A document word is hit when it stands in 13
consecutive words that an item holds too (or in a whole item, if that is
shorter). A document is contaminated when at least a twentieth of its words are
hit. Hit words are mapped back to character offsets of the original text.

One Aho-Corasick automaton finds all items in a single pass. It reads word numbers
of two digits each, and its patterns are the blocks of 7 words that each item is cut into:
any 13 consecutive words hold one whole block, so the automaton stays as small as
the items themselves. Each block found is then compared with the item word by
word to both sides, until 13 equal words are seen or not.

The items travel to the tasks. Their number is unknown, so more than
``max_item_bytes`` of them are dealt into groups. Each group then scans the
documents on its own and its hits are saved before the next begins, so a task
never holds more than one automaton.

Every row gives one result row. NULL texts and texts without words are clean, and
no documents give no rows. Items without words match nothing. Items that share an
id count once, and items without an id mark words but are not listed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linetally.llm.bytetext import FOLD, folded_words, spans_of, texts
from linetally.sinks.workspace import saved
from linetally.sources.tables import read_table

WINDOW = 13
MAX_ITEM_BYTES = 16 << 20
#: Most places of an item text that are compared at a time.
PLACES = 1 << 19
#: Word numbers that stand for the gap between items and for a word that no item holds.
_GAP, _OTHER = 0, 1

_HITS = T.StructType([
    T.StructField("first", T.ArrayType(T.LongType())),
    T.StructField("last", T.ArrayType(T.LongType())),
    T.StructField("items", T.ArrayType(T.LongType())),
])
_SPAN = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
_FOUND = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("n_hit", T.LongType()),
    T.StructField("item_ids", T.ArrayType(T.LongType())),
    T.StructField("spans", T.ArrayType(_SPAN)),
])


class ItemIndex:
    """The words of all items, one after the other, and an automaton over their blocks."""

    def __init__(self, items: list[tuple[int | None, str]], window: int = WINDOW):
        self.window, self.block = window, (window + 1) // 2
        self.reach = window - self.block
        hashes = [folded_words(np.frombuffer(text.encode(), dtype=np.uint8))[2] for _, text in items]
        self.vocabulary = np.unique(np.concatenate([np.empty(0, np.uint64), *hashes]))
        self.digits = math.isqrt(len(self.vocabulary) + 2) + 1
        gap = np.full(self.reach, _GAP)
        parts, places, at = [gap], {}, self.reach
        for owner, own in enumerate(hashes):
            numbers = self.numbers(own)
            width = self.block if len(own) >= window else len(own)
            letters = self.letters(numbers)
            for start in range(0, len(own) - width + 1, width) if width else ():
                places.setdefault(letters[2 * start : 2 * (start + width)], []).append((at + start, owner))
            parts += [numbers, gap]
            at += len(own) + self.reach
        self.words = np.concatenate(parts)
        self.item_ids = [item_id for item_id, _ in items]
        self.needed = np.array([min(window, len(own)) for own in hashes], dtype=np.int64)
        self.widths = np.array([len(pattern) // 2 for pattern in places], dtype=np.int64)
        self.first = np.cumsum([0, *map(len, places.values())])
        self.places = np.array([x for own in places.values() for x in own], dtype=np.int64).reshape(-1, 2)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for number, pattern in enumerate(places):
            self.automaton.add_word(pattern, number)
        self.automaton.make_automaton()

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each word, from 2 on; words that no item holds are ``_OTHER``."""
        if not len(self.vocabulary):
            return np.full(len(hashes), _OTHER)
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at + 2, _OTHER)

    def letters(self, numbers: np.ndarray) -> str:
        """Two characters for each word, its high and its low digit, so that no state has many successors."""
        pairs = np.stack((numbers // self.digits, self.digits + numbers % self.digits), axis=1)
        return pairs.astype("<u4").tobytes().decode("utf-32-le")

    def equal_beside(self, text: np.ndarray, here: np.ndarray, there: np.ndarray, step: int) -> np.ndarray:
        """How many words in a row are equal from ``here`` in the text and ``there`` in the items on, at most ``reach``."""
        equal, going = np.zeros(len(here), dtype=np.int64), np.ones(len(here), dtype=bool)
        for k in range(self.reach):
            going &= text[here + k * step] == self.words[there + k * step]
            equal += going
        return equal


def matches(hashes: np.ndarray, index: ItemIndex) -> tuple[list[int], list[int], set[int]]:
    """First and last word of each run of hit words, and the ids of the items found."""
    numbers = index.numbers(hashes)
    if not len(index.places) or (numbers == _OTHER).all():
        return [], [], set()
    found = np.array(list(index.automaton.iter(index.letters(numbers))), dtype=np.int64).reshape(-1, 2)
    beside = np.full(index.reach, _OTHER)
    text = np.concatenate((beside, numbers, beside))
    counts = index.first[found[:, 1] + 1] - index.first[found[:, 1]]
    total = np.concatenate(([0], np.cumsum(counts)))
    opened, owners = np.zeros(len(numbers) + 1, dtype=np.int64), set()
    for low in range(0, total[-1], PLACES):
        place = np.arange(low, min(low + PLACES, total[-1]))
        match = np.searchsorted(total, place, side="right") - 1
        end, pattern = found[match].T
        end = end // 2
        there, owner = index.places[index.first[pattern] + place - total[match]].T
        start = end - index.widths[pattern] + 1
        before = index.equal_beside(text, start + index.reach - 1, there - 1, -1)
        after = index.equal_beside(text, end + index.reach + 1, there + index.widths[pattern], 1)
        whole = before + index.widths[pattern] + after >= index.needed[owner]
        np.add.at(opened, (start - before)[whole], 1)
        np.add.at(opened, (end + after + 1)[whole], -1)
        owners.update(np.unique(owner[whole]).tolist())
    first, after = spans_of(np.cumsum(opened)[:-1] > 0)
    return first.tolist(), (after - 1).tolist(), {index.item_ids[k] for k in owners} - {None}


def summary(data: np.ndarray, first: list[int], last: list[int], items: list[int]) -> dict:
    """Counts and character spans of the hit words."""
    starts, ends = spans_of(FOLD[data] != 0x20)
    if not first:
        return {"n_words": len(starts), "n_hit": 0, "item_ids": [], "spans": []}
    opened = np.zeros(len(starts) + 1, dtype=np.int64)
    np.add.at(opened, np.array(first), 1)
    np.add.at(opened, np.array(last) + 1, -1)
    hit = np.cumsum(opened)[:-1] > 0
    begin, end = spans_of(hit)
    points = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    spans = [{"start": int(points[starts[a]]), "end": int(points[ends[b - 1]])} for a, b in zip(begin, end)]
    return {"n_words": len(starts), "n_hit": int(hit.sum()), "item_ids": sorted(set(items)), "spans": spans}


def _scan(items: Broadcast, text_at: int, final: bool):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ItemIndex(items.value)
        kind = pa.struct([("first", pa.list_(pa.int64())), ("last", pa.list_(pa.int64())), ("items", pa.list_(pa.int64()))])
        span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        told = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("item_ids", pa.list_(pa.int64())), ("spans", pa.list_(span))])
        for batch in batches:
            out = []
            before = batch.column(1).to_pylist()
            for data, old in zip(texts(pc.struct_field(batch.column(0), text_at)), before):
                data = np.empty(0, np.uint8) if data is None else data
                first, last, ids = matches(folded_words(data)[2], index)
                if old:
                    first, last, ids = old["first"] + first, old["last"] + last, ids | set(old["items"])
                out.append(summary(data, first, last, ids) if final else {"first": first, "last": last, "items": sorted(ids)})
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, told if final else kind)], names=["row", "found"])

    return scan


def find_items(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_id_col: str = "item_id",
    item_text_col: str = "text", max_item_bytes: int = MAX_ITEM_BYTES,
) -> DataFrame:
    """Every row of ``docs`` as a struct ``row`` beside ``found``: word counts, item ids, character spans."""
    sc = docs.sparkSession.sparkContext
    items = benchmark.select(F.col(item_id_col).cast("long").alias("id"), F.col(item_text_col).alias("text")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = max(1, math.ceil(size / max_item_bytes))
    df = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.lit(None).cast(_HITS).alias("found"))
    for k in range(groups):
        final = k == groups - 1
        group = items.where(F.pmod(F.xxhash64("text"), F.lit(groups)) == k)
        own = sc.broadcast([(r.id, r.text) for r in group.collect()])
        schema = T.StructType([df.schema["row"], T.StructField("found", _FOUND if final else _HITS)])
        df = df.mapInArrow(_scan(own, docs.columns.index(text_col), final), schema)
        if not final:
            df = saved(df, "quoted-items")
    return df


CONTAMINATED = "found.n_hit > 0 and 20 * found.n_hit >= found.n_words"


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that are not contaminated, with their columns as they were."""
    return find_items(docs, benchmark, text_col).where(f"not ({CONTAMINATED})").select("row.*")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document quotes benchmark items, and which items."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_items(docs, read_table(spark, tables_dir, "benchmark"))
    ids = F.array_join(F.array_sort(F.transform("found.item_ids", lambda x: x.cast("string"))), ",")
    return found.select(
        "row.doc_id",
        "found.n_words",
        "found.n_hit",
        F.size("found.item_ids").cast("long").alias("n_items"),
        F.sha2(ids.cast("binary"), 256).alias("items_sha256"),
        F.expr(CONTAMINATED).alias("contaminated"),
        "found.spans",
    )
