"""SentencePiece encoding and decoding of documents with a public model.

No piece contains certain pairs of neighbouring characters, so texts are cut
there into units that can be encoded alone. Units are counted over all texts, and
each frequent one is encoded once:

- For a unigram model its substrings up to the longest piece are exploded and
  joined to the table of pieces. The matches are the edges of the unit's lattice;
  they are grouped by unit and folded by Viterbi, with Spark's higher-order
  functions, into the path with the greatest total score.
- For a BPE model the best path is not the right encoding: such a model joins the
  best-scored neighbours first. Its units are merged in that order instead.

Documents then look their units up in a dictionary of at most ``HOT_UNITS``
entries that travels to every task. A task encodes the rare units itself, by the
same rule, so texts are never shuffled and the ids don't depend on the dictionary.

Characters without a piece become byte pieces. The result equals that of the
SentencePiece library, and decoding gives the text back. NULL texts give NULL,
empty texts no ids. Each row gives one result row, so an empty table gives none;
other columns are ignored.
"""

from __future__ import annotations

import heapq
import os
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.sinks.workspace import saved
from linetally.sources.tables import read_table

#: Units kept in each task's dictionary.
HOT_UNITS = 800_000
#: Units with more characters skip the lattice, whose fold takes quadratic time.
LONGEST_FOLD = 48
SPACE = "▁"


@dataclass
class Pieces:
    """Pieces of a model with their scores, ids of the byte pieces, and which characters are neighbours in a piece."""

    texts: list[str]
    scores: list[float]
    usable: list[bool]
    first_byte: int
    prefix: bool
    unigram: bool
    joined: frozenset[str]
    word_start: bool

    @property
    def longest(self) -> int:
        return max(len(t) for t, u in zip(self.texts, self.usable) if u)


def load_pieces(model_file: str) -> Pieces:
    """Read a SentencePiece model that keeps texts as they are and falls back to bytes."""
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    with open(model_file, "rb") as f:
        model.ParseFromString(f.read())
    spec = model.normalizer_spec
    if spec.precompiled_charsmap or spec.remove_extra_whitespaces or not model.trainer_spec.byte_fallback:
        raise ValueError("the model must keep texts as they are and have byte pieces")
    return pieces_of(
        [p.piece for p in model.pieces], [p.score for p in model.pieces], [p.type in (1, 4) for p in model.pieces],
        spec.add_dummy_prefix, model.trainer_spec.model_type == 1,
    )


def pieces_of(texts: list[str], scores: list[float], usable: list[bool], prefix: bool, unigram: bool) -> Pieces:
    pairs = frozenset(t[k : k + 2] for t, u in zip(texts, usable) if u for k in range(len(t) - 1))
    starts = all(p[0] == SPACE for p in pairs if p[1] == SPACE)
    return Pieces(texts, scores, usable, texts.index("<0x00>"), prefix, unigram, pairs, starts)


def _parts(text: str, pieces: Pieces) -> list[str]:
    """An escaped text cut between characters that are neighbours in no piece."""
    joined = pieces.joined
    cuts = [k for k in range(1, len(text)) if text[k - 1 : k + 1] not in joined]
    return [text[a:b] for a, b in zip([0, *cuts], [*cuts, len(text)])] if cuts else [text]


def words_of(text: str, pieces: Pieces) -> list[str]:
    """Escaped words, each with the space before it. Text that single spaces don't separate cleanly is one word."""
    if not text:
        return []
    if pieces.word_start and pieces.prefix and "  " not in text and text[0] != " " and text[-1] != " ":
        return text.split(" ")
    return [SPACE + SPACE * pieces.prefix + text.replace(" ", SPACE)]


def units_of(word: str, pieces: Pieces) -> list[str]:
    """The parts of a word of ``words_of`` that no piece reaches beyond."""
    return _parts(word[1:] if word.startswith(SPACE) else SPACE + word, pieces)


class Memo(dict):
    """Values of words, made when first asked for; forgotten when there are too many."""

    def __init__(self, make, most: int = 500_000):
        super().__init__()
        self.make, self.most = make, most

    def __missing__(self, word: str):
        if len(self) >= self.most:
            self.clear()
        value = self[word] = self.make(word)
        return value


def _count_units(pieces, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words: Counter = Counter()
        for text in batch.column(0):
            words.update(words_of(text.as_py() or "", pieces.value))
        count: Counter = Counter()
        for word, n in words.items():
            for unit in units_of(word, pieces.value):
                count[unit] += n
        yield pa.RecordBatch.from_arrays([pa.array(count.keys(), pa.string()), pa.array(count.values(), pa.int64())], names=["unit", "n"])


def _edge(edges: Column, start: Column, end: Column) -> Column:
    return F.try_element_at(edges, start * 64 + end)


def _viterbi_fold(n: Column, edges: Column, longest: int, unknown: float) -> Column:
    """Borders of the path with the greatest total score; of equals the one with the shortest last piece. A character without a piece costs ``unknown``."""
    start = F.array(F.struct(F.lit(0.0).alias("score"), F.lit(0).alias("begin"), F.array(F.lit(0)).alias("borders")))

    def step(best: Column, end: Column) -> Column:
        def way(begin: Column) -> Column:
            edge = _edge(edges, begin, end)
            score = F.coalesce(edge["score"], F.when(begin == end - 1, F.lit(unknown)))
            before = F.get(best, begin)
            total = F.struct(
                (before["score"] + score).alias("score"), begin.alias("begin"), F.concat(before["borders"], F.array(end)).alias("borders")
            )
            return F.when(score.isNotNull(), total)

        ways = F.transform(F.sequence(F.greatest(F.lit(0), end - longest), end - 1), way)
        return F.concat(best, F.array(F.array_max(ways)))

    return F.element_at(F.aggregate(F.sequence(F.lit(1), n), start, step), -1)["borders"]


def _known(pieces: Pieces) -> dict[str, tuple[float, int]]:
    return {t: (s, i) for i, (t, s, u) in enumerate(zip(pieces.texts, pieces.scores, pieces.usable)) if u}


def encode_units(units: DataFrame, pieces: Pieces) -> DataFrame:
    """``units`` (``unit``, ``n``), one row each, with the ids of their pieces."""
    shared = units.sparkSession.sparkContext.broadcast(pieces)

    def one_by_one(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _known(shared.value)
        encode = best_path if shared.value.unigram else merged
        for batch in batches:
            found = pa.array([encode(u, shared.value, known) for u in batch.column(0).to_pylist()], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), found], names=["unit", "n", "ids"])

    schema = "unit string, n long, ids array<int>"
    if not pieces.unigram:
        return units.mapInArrow(one_by_one, schema)
    long = F.char_length("unit") > LONGEST_FOLD
    return lattice_paths(units.where(~long), pieces).unionByName(units.where(long).mapInArrow(one_by_one, schema))


def lattice_paths(units: DataFrame, pieces: Pieces) -> DataFrame:
    """The best path through the lattice of each unit, as piece ids."""
    spark = units.sparkSession
    rows = [(t, i, float(s)) for i, (t, s, u) in enumerate(zip(pieces.texts, pieces.scores, pieces.usable)) if u]
    table = spark.createDataFrame([("", -1, 0.0), *rows], "piece string, id int, score double")
    size = F.char_length("unit")
    starts = units.withColumn("start", F.explode(F.sequence(F.lit(0), size - 1)))
    shortest = F.when(F.col("start") == 0, 0).otherwise(1)
    spans = starts.withColumn("len", F.explode(F.sequence(shortest, F.least(F.lit(pieces.longest), size - F.col("start")))))
    edges = spans.withColumn("piece", F.expr("substring(unit, start + 1, len)")).join(F.broadcast(table), "piece")
    entry = F.struct((F.col("start") * 64 + F.col("start") + F.col("len")).alias("key"), F.struct("score", "id").alias("value"))
    lattice = edges.groupBy("unit").agg(F.first("n").alias("n"), F.map_from_entries(F.collect_list(entry)).alias("edges"))
    fold = _viterbi_fold(size, F.col("edges"), pieces.longest, min(pieces.scores) - 10)
    folded = lattice.select("unit", "n", "edges", fold.alias("borders"))

    def ids(k: Column) -> Column:
        start, end = F.get("borders", k - 1), F.get("borders", k)
        edge = _edge(F.col("edges"), start, end)
        code = F.hex(F.encode(F.substring("unit", start + 1, end - start), "utf-8"))
        one = F.transform(
            F.sequence(F.lit(1), F.length(code), F.lit(2)),
            lambda i: F.conv(F.substring(code, i, F.lit(2)), 16, 10).cast("int") + pieces.first_byte,
        )
        return F.when(edge.isNotNull(), F.array(edge["id"])).otherwise(one)

    return folded.select("unit", "n", F.flatten(F.transform(F.sequence(F.lit(1), F.size("borders") - 1), ids)).alias("ids"))


def _ids(unit: str, borders: list[int], pieces: Pieces, known: dict[str, tuple[float, int]]) -> list[int]:
    out: list[int] = []
    for a, b in zip(borders, borders[1:]):
        found = known.get(unit[a:b])
        out += [found[1]] if found else [pieces.first_byte + x for x in unit[a:b].encode()]
    return out


def best_path(unit: str, pieces: Pieces, known: dict[str, tuple[float, int]]) -> list[int]:
    """The same path as in the lattice, in linear time, for rare units and those too long for a fold."""
    best, unknown = [(0.0, 0)], min(pieces.scores) - 10
    for end in range(1, len(unit) + 1):
        ways = [(best[a][0] + known[unit[a:end]][0], a) for a in range(max(0, end - pieces.longest), end) if unit[a:end] in known]
        if unit[end - 1] not in known:
            ways.append((best[end - 1][0] + unknown, end - 1))
        best.append(max(ways))
    borders = [len(unit)]
    while borders[-1]:
        borders.append(best[borders[-1]][1])
    return _ids(unit, borders[::-1], pieces, known)


def merged(unit: str, pieces: Pieces, known: dict[str, tuple[float, int]]) -> list[int]:
    """Join the best-scored neighbours, the first of equals, until no two neighbours form a piece."""
    n = len(unit)
    if unit in known and n == 1:
        return [known[unit][1]]
    after, before, heap = list(range(1, n + 1)), list(range(-1, n - 1)), []

    def offer(a: int) -> None:
        if 0 <= a and after[a] < n and (found := known.get(unit[a : after[after[a]]])):
            heapq.heappush(heap, (-found[0], a, after[a], after[after[a]]))

    for a in range(n):
        offer(a)
    while heap:
        _, a, middle, end = heapq.heappop(heap)
        if after[a] == middle and after[middle] == end:
            after[a], after[middle] = end, -1
            if end < n:
                before[end] = a
            offer(a)
            offer(before[a])
    borders = [0]
    while borders[-1] < n:
        borders.append(after[borders[-1]])
    return _ids(unit, borders, pieces, known)


def piece_bytes(pieces: Pieces) -> np.ndarray:
    """What each id stands for in a text."""
    out = np.array([t.replace(SPACE, " ").encode() if u else b"" for t, u in zip(pieces.texts, pieces.usable)], dtype=object)
    for k in range(256):
        out[pieces.first_byte + k] = bytes([k])
    return out


def decoded(ids: np.ndarray, table: np.ndarray, prefix: bool) -> str:
    """The text that the ids stand for."""
    text = b"".join(table[ids]).decode("utf-8", "replace")
    return text[1:] if prefix and text.startswith(" ") else text


def frequent_units(counts: DataFrame, most: int) -> DataFrame:
    """The most frequent units, at most ``most``: all whose count reaches a level that so few reach."""
    level = F.floor(F.log2("n") * 8)
    sizes = {r.level: r["count"] for r in counts.groupBy(level.alias("level")).count().collect()}
    least, taken = float("inf"), 0
    for k in sorted(sizes, reverse=True):
        taken += sizes[k]
        if taken > most:
            break
        least = k
    return counts.where(level >= least)


def encode_documents(
    docs: DataFrame, pieces: Pieces, id_col: str = "doc_id", text_col: str = "text", hot_units: int = HOT_UNITS
) -> DataFrame:
    """For each row its id, the ``ids`` of its text and whether decoding them gives the text back (``restored``)."""
    sc = docs.sparkSession.sparkContext
    kind = docs.schema[id_col].dataType.simpleString()
    shared = sc.broadcast(pieces)
    counted = docs.select(text_col).mapInArrow(lambda b: _count_units(shared, b), "unit string, n long")
    counts = saved(counted.groupBy("unit").agg(F.sum("n").alias("n")), "units")
    top = encode_units(frequent_units(counts, hot_units), pieces).select("unit", "ids").toArrow()
    hot = sc.broadcast({u: np.array(i, dtype=np.int32).tobytes() for b in top.to_batches(20_000) for u, i in zip(b["unit"].to_pylist(), b["ids"].to_pylist())})
    del top

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, common = shared.value, hot.value
        known, stand_for = _known(model), piece_bytes(model)
        alone = best_path if model.unigram else merged

        def ids_of_word(word: str) -> bytes:
            units = units_of(word, model)
            return b"".join([common.get(u) or np.array(alone(u, model, known), dtype=np.int32).tobytes() for u in units])

        ids_of = Memo(ids_of_word)
        for batch in batches:
            ids, restored = [], []
            for value in batch.column(1):
                text = value.as_py()
                if text is None:
                    ids.append(None)
                    restored.append(None)
                    continue
                found = np.frombuffer(b"".join([ids_of[w] for w in words_of(text, model)]), dtype=np.int32)
                ids.append(found)
                restored.append(decoded(found, stand_for, model.prefix) == text)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.list_(pa.int32())), pa.array(restored, pa.bool_())], names=["doc_id", "ids", "restored"])

    return docs.select(id_col, text_col).mapInArrow(encode, f"doc_id {kind}, ids array<int>, restored boolean")


def encoded_documents(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Every document as piece ids of the model (by default the BPE model in ``TOKENIZER_DIR``)."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return encode_documents(docs, load_pieces(model_file)).select("doc_id", F.size("ids").alias("n_tokens"), "ids", "restored")
