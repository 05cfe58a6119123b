"""Phrase collocation mining: word sequences that occur far more often than their parts suggest.

Each task counts phrases in a HAT-trie: the first word of a phrase leads to a hash
container of the words after it, and a container that grows too large bursts into
one container for each next word. A full trie spills whole subtrees as sorted runs,
which Spark merges by phrase. (Runs are dealt by the whole phrase, because a few
first words begin a large share of all phrases.)

Every trie reports most frequent phrases, so there is one trie for each core and not
for each part of the input: more input then adds no further reports of a phrase. Each
place in a text enters only the longest phrase that begins there. The shorter ones
get their counts from it once the runs are merged.

Almost all long phrases are rare, so two scans count hashes first: of words and word
pairs, then of triples of frequent pairs. The last scan leaves out phrases with a word,
pair or triple below the least frequency: none of them can reach it. The frequent
hashes reach the tasks as a bitmap of fixed size, in which a clash only admits a
phrase that the exact counts drop again.

Words are compared after lower-casing A-Z; phrases do not cross the marks
``. , ; : ! ?`` or line ends. Languages are kept apart, with NULL as ``und``. NULL
and empty texts hold no words, repeated rows count each time, and other columns are
ignored. An empty table gives no rows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.llm.bytetext import BASES, mix, span_hashes
from linetally.sinks.workspace import saved
from linetally.sources.tables import read_table

MAX_WORDS = 5

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20
#: Bytes that end a piece, and those that only separate words.
MARKS = np.zeros(256, dtype=bool)
MARKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
GAPS = MARKS.copy()
GAPS[[0x20, 0x09]] = True

#: The bitmap of frequent hashes has 2**27 bits (16 MB) in 64-bit cells.
CELL_BITS = 21

#: Texts taken apart at once, besides a longer one; the work arrays take about 30 times as much.
TEXT_BYTES = 1 << 22

RUN = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("n", pa.int64())])


class HatTrie:
    """Counts of phrases given as rows of word ids, padded with 0 at the end.

    ``children`` maps a word to a container (a Counter of the remaining ids as
    bytes) or, once that has burst, to a deeper level of the trie.
    """

    def __init__(self, burst: int = 1 << 14):
        self.children: dict[int, Counter | HatTrie] = {}
        self.burst = burst
        self.size = 0

    def add(self, phrases: np.ndarray, counts: list[int] | None = None) -> int:
        """Count each row of ``phrases`` once, or ``counts`` times; return the number of new entries."""
        if not len(phrases):
            return 0
        order = np.argsort(phrases[:, 0], kind="stable")
        phrases = phrases[order]
        if counts is not None:
            counts = [counts[i] for i in order]
        width, before = 4 * (phrases.shape[1] - 1), self.size
        rest = np.ascontiguousarray(phrases[:, 1:])
        starts = np.flatnonzero(np.diff(phrases[:, 0], prepend=-1))
        for word, a, b in zip(phrases[starts, 0].tolist(), starts.tolist(), [*starts[1:].tolist(), len(phrases)]):
            child = self.children.get(word)
            if child is None:
                child = self.children[word] = Counter()
            if isinstance(child, HatTrie):
                self.size += child.add(rest[a:b], counts and counts[a:b])
                continue
            had, data = len(child), rest[a:b].tobytes()
            keys = [data[i : i + width] for i in range(0, len(data), width)]
            if counts is None:
                child.update(keys)
            else:
                for key, n in zip(keys, counts[a:b]):
                    child[key] += n
            self.size += len(child) - had
            if len(child) > self.burst and width > 4:
                deeper = self.children[word] = HatTrie(self.burst)
                deeper.add(np.frombuffer(b"".join(child), dtype=np.int32).reshape(len(child), -1), list(child.values()))
        return self.size - before

    def entries(self, word: int) -> tuple[np.ndarray, np.ndarray]:
        """The phrases of one subtree, without their first word, and their counts."""
        child = self.children[word]
        if isinstance(child, Counter):
            return np.frombuffer(b"".join(child), dtype=np.int32).reshape(len(child), -1), np.fromiter(child.values(), np.int64)
        parts = [(np.insert(rows, 0, w, axis=1), n) for w in child.children for rows, n in [child.entries(w)]]
        return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])

    def take(self, entries: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Remove whole subtrees, the largest first, until at most ``entries`` are left."""
        large = {w: c.size if isinstance(c, HatTrie) else len(c) for w, c in self.children.items()}
        for word in sorted(large, key=large.get, reverse=True):
            if self.size <= entries:
                return
            rows, counts = self.entries(word)
            yield np.insert(rows, 0, word, axis=1), counts
            del self.children[word]
            self.size -= large[word]


def words_of(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """All words of a column of texts: their places in a dictionary, the dictionary, and the piece of each word."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, buffer = binary.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[binary.offset : binary.offset + len(binary) + 1]
    raw = np.frombuffer(buffer, dtype=np.uint8)[at[0] : at[-1]] if buffer is not None and at[-1] > at[0] else np.empty(0, np.uint8)
    data = LOWER[raw]
    inside = ~GAPS[data]
    first = np.zeros(len(data) + 1, dtype=bool)
    first[at - at[0]] = True
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | first[1:-1]
    ends[:-1] &= ~inside[1:] | first[1:-1]
    starts = np.flatnonzero(begins)
    bounds = np.zeros(len(starts) + 1, dtype=np.int64)
    np.cumsum(np.flatnonzero(ends) + 1 - starts, out=bounds[1:])
    breaks = np.flatnonzero(MARKS[data] | first[:-1])
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(data[inside])])
    coded = words.dictionary_encode()
    return coded.indices.to_numpy(), coded.dictionary, np.searchsorted(breaks, starts, side="right")


def by_lang(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.Array]]:
    """The texts of each language in a batch of (lang, text), about ``TEXT_BYTES`` at a time."""
    filled = np.cumsum(pc.binary_length(batch.column(1)).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64) // TEXT_BYTES
    edges = [0, *(np.flatnonzero(np.diff(filled)) + 1).tolist(), batch.num_rows]
    for a, b in zip(edges, edges[1:]):
        langs, texts = (column.slice(a, b - a) for column in batch.columns)
        for lang in pc.unique(langs).to_pylist():
            yield lang, texts.filter(pc.equal(langs, lang))


def word_hashes(lang: str, words: pa.Array) -> np.ndarray:
    """A hash of each word within its language."""
    _, offsets, buffer = words.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[: len(words) + 1]
    data = np.frombuffer(buffer, dtype=np.uint8) if len(words) else np.empty(0, np.uint8)
    name = np.frombuffer(lang.encode() or b" ", dtype=np.uint8)
    return mix(span_hashes(data, at[:-1], at[1:]) ^ span_hashes(name, np.array([0]), np.array([len(name)]), 1))


def pair_hashes(hashes: np.ndarray) -> np.ndarray:
    return mix(hashes[:-1] * np.uint64(BASES[0]) + hashes[1:])


def _count_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word and pair of neighbours in a piece occurs, by hash."""
    for batch in batches:
        for lang, texts in by_lang(batch):
            ids, words, piece = words_of(texts)
            single = word_hashes(lang, words)
            pairs = pair_hashes(single[ids])[piece[1:] == piece[:-1]]
            pairs, n = np.unique(pairs, return_counts=True)
            hashes = np.concatenate((single, pairs)).view(np.int64)
            counts = np.concatenate((np.bincount(ids, minlength=len(words)), n))
            yield pa.record_batch([pa.array(hashes), pa.array(counts)], names=["hash", "n"])


class Linked:
    """The words of some texts of a language, with the frequent pairs and the triples made of them."""

    def __init__(self, lang: str, texts: pa.Array, cells: np.ndarray):
        self.places, self.words, piece = words_of(texts)
        hashes = word_hashes(lang, self.words)
        self.known = in_bitmap(cells, hashes)
        pairs = pair_hashes(hashes[self.places])
        self.pair = (piece[1:] == piece[:-1]) & self.known[self.places[1:]] & self.known[self.places[:-1]]
        self.pair[self.pair] = in_bitmap(cells, pairs[self.pair])
        #: Where a triple of two frequent pairs begins, and its hash.
        self.triple_at = np.flatnonzero(self.pair[1:] & self.pair[:-1])
        self.triple = mix(pairs[self.triple_at] * np.uint64(BASES[1]) + pairs[self.triple_at + 1])


def frequent_bitmap(texts: DataFrame, least: int) -> np.ndarray:
    """The bitmap of the words, word pairs and triples that occur at least ``least`` times."""
    cells = _frequent_cells(texts.mapInArrow(_count_hashes, "hash long, n long"), least)
    known = texts.sparkSession.sparkContext.broadcast(cells)

    def triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, part in by_lang(batch):
                hashes, n = np.unique(Linked(lang, part, known.value).triple, return_counts=True)
                yield pa.record_batch([pa.array(hashes.view(np.int64)), pa.array(n)], names=["hash", "n"])

    return cells | _frequent_cells(texts.mapInArrow(triples, "hash long, n long"), least)


def _frequent_cells(counted: DataFrame, least: int) -> np.ndarray:
    # Dealt by hash first: another partial sum in each task would find little to add up.
    counts = counted.repartition("hash").groupBy("hash").agg(F.sum("n").alias("n"))
    cell = F.shiftrightunsigned("hash", 64 - CELL_BITS).alias("cell")
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(hash, {58 - CELL_BITS}) & 63 as int))")
    rows = counts.where(F.col("n") >= least).groupBy(cell).agg(F.bit_or(bit).alias("bits")).toArrow()
    cells = np.zeros(1 << CELL_BITS, dtype=np.int64)
    cells[rows.column("cell").to_numpy()] = rows.column("bits").to_numpy()
    return cells.view(np.uint64)


def in_bitmap(cells: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bits = (hashes >> np.uint64(58 - CELL_BITS)) & np.uint64(63)
    return (cells[hashes >> np.uint64(64 - CELL_BITS)] >> bits) & np.uint64(1) == 1


class Counts:
    """The phrases of one language in a task: a trie, its vocabulary and the number of words."""

    def __init__(self, lang: str, cells: np.ndarray):
        self.lang, self.cells, self.trie = lang, cells, HatTrie()
        self.ids: dict[bytes, int] = {}
        self.total = 0

    def add(self, texts: pa.Array) -> None:
        found = Linked(self.lang, texts, self.cells)
        self.total += len(found.places)
        number = np.zeros(len(found.words), dtype=np.int32)
        number[found.known] = [self.ids.setdefault(w, len(self.ids) + 1) for w in found.words.filter(pa.array(found.known)).to_pylist()]
        ids = np.concatenate((number[found.places], np.zeros(MAX_WORDS, dtype=np.int32)))
        pair, triple = np.zeros((2, len(ids)), dtype=bool)
        pair[np.flatnonzero(found.pair)] = True
        triple[found.triple_at[in_bitmap(self.cells, found.triple)]] = True
        seen, counts = np.unique(ids[(ids > 0) & ~pair], return_counts=True)
        alone = np.zeros((len(seen), MAX_WORDS), dtype=np.int32)
        alone[:, 0] = seen
        self.trie.add(alone, counts.tolist())
        at = np.flatnonzero(pair)
        phrases = np.zeros((len(at), MAX_WORDS), dtype=np.int32)
        phrases[:, 0] = ids[at]
        longer = np.arange(len(at))
        for k in range(1, MAX_WORDS):
            phrases[longer, k] = ids[at[longer] + k]
            longer = longer[triple[at[longer] + k - 1]]
        self.trie.add(phrases)

    def runs(self, entries: int) -> Iterator[pa.RecordBatch]:
        """Spill subtrees until ``entries`` are left; each run is sorted by phrase. An empty trie forgets its vocabulary."""
        rows, counts, held = [], [], 0
        names = pa.array([b"", *self.ids], pa.large_binary())
        for ids, n in self.trie.take(entries):
            rows.append(ids)
            counts.append(n)
            held += len(n)
            if held >= 1 << 16:
                yield self._run(names, rows, counts)
                rows, counts, held = [], [], 0
        if held:
            yield self._run(names, rows, counts)
        if not self.trie.size:
            self.ids = {}

    def _run(self, names: pa.Array, rows: list[np.ndarray], counts: list[np.ndarray]) -> pa.RecordBatch:
        ids = np.concatenate(rows)
        words = [names.take(pa.array(column, mask=column == 0)) for column in ids.T]
        phrase = pc.binary_join_element_wise(*words, pa.scalar(b" ", pa.large_binary()), null_handling="skip")
        phrase = phrase.cast(pa.large_string()).cast(pa.string())
        run = pa.record_batch([pa.array([self.lang] * len(ids), pa.string()), phrase, pa.array(np.concatenate(counts))], schema=RUN)
        return run.sort_by("phrase")


def phrase_runs(texts: DataFrame, least: int, entries: int) -> DataFrame:
    """The sorted runs of all tries, at most one trie for each core: ``lang``, ``phrase``, ``n``.

    Each place counts once, for the longest phrase there that may be frequent. A NULL
    phrase has the number of all words.
    """
    spark = texts.sparkSession.sparkContext
    cells = spark.broadcast(frequent_bitmap(texts, least))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        langs: dict[str, Counts] = {}
        for batch in batches:
            for lang, part in by_lang(batch):
                held = langs.setdefault(lang, Counts(lang, cells.value))
                held.add(part)
                words = sum(len(x.ids) for x in langs.values())
                if max(words, sum(x.trie.size for x in langs.values())) > entries:
                    for x in langs.values():
                        yield from x.runs(0 if words > entries else x.trie.size // 4)
        for lang, held in langs.items():
            yield from held.runs(0)
            yield pa.record_batch([[lang], pa.array([None], pa.string()), [held.total]], schema=RUN)

    # The bitmap's scans have run, so a cluster that grows with its work has its cores by now.
    return texts.coalesce(spark.defaultParallelism).mapInArrow(count, "lang string, phrase string, n long")


def phrase_counts(texts: DataFrame, least: int, entries: int = 1 << 20) -> DataFrame:
    """Every phrase of up to five words with at least ``least`` occurrences: ``lang``, ``phrase``, ``n``.

    One more row for each language, with a NULL phrase, has the number of all its
    words. ``entries`` bounds the phrases, and the words in them, that a task holds in
    memory; a million take about 100 MB.
    """
    runs = phrase_runs(texts, least, entries).repartition("lang", "phrase")
    longest = runs.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    words = F.split("phrase", " ")
    begun = F.transform(F.sequence(F.lit(1), F.size(words)), lambda k: F.array_join(F.slice(words, F.lit(1), k), " "))
    phrases = longest.select("lang", F.explode_outer(F.when(F.col("phrase").isNotNull(), begun)).alias("phrase"), "n")
    merged = phrases.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return merged.where(F.col("phrase").isNull() | (F.col("n") >= least))


def scored(counts: DataFrame) -> DataFrame:
    """Each phrase of two or more words with its weakest cut: ``lang``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    A cut after k words compares the phrase's count with those of both parts. All
    parts of a frequent phrase are frequent, so the counts hold each of them.
    """
    known = counts.where("phrase is not null")
    words = F.split("phrase", " ")
    cuts = known.select(
        "lang", "phrase", F.col("n").alias("a"), words.alias("words"),
        F.explode(F.when(F.size(words) > 1, F.sequence(F.lit(1), F.size(words) - 1))).alias("k"),
    ).select(
        "lang", "phrase", "a", "k",
        F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("head"),
        F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " ").alias("tail"),
    )
    heads = known.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l"))
    tails = known.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r"))
    totals = counts.where("phrase is null").select("lang", F.col("n"))
    score = F.expr("cast(1000 as decimal(4,0)) * cast(a as decimal(19,0)) * cast(n as decimal(19,0)) div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))")
    parts = cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]).join(totals, "lang")
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r", "n")).alias("cut")
    return parts.groupBy("lang", "phrase", "a").agg(weakest).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.n", "cut.score")


def without_fragments(phrases: DataFrame) -> DataFrame:
    """Drop phrases that stand only inside one longer phrase.

    Every phrase between the two then has the same count, so a look at phrases
    with one more word finds them all.
    """
    words = F.split("phrase", " ")
    inner = F.array(F.slice(words, F.lit(1), F.size(words) - 1), F.slice(words, F.lit(2), F.size(words) - 1))
    longer = phrases.where(F.size(words) > 2).select("lang", "a", F.explode(inner).alias("inner"))
    whole = longer.select("lang", F.array_join("inner", " ").alias("phrase"), "a").distinct()
    return phrases.join(whole, ["lang", "phrase", "a"], "left_anti")


def collocations(docs: DataFrame, least: int = 100, top: int = 2000, lang: str = "lang", text: str = "text") -> DataFrame:
    """The ``top`` collocations of each language, best first."""
    texts = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    counts = saved(phrase_counts(texts, least), "phrase-counts")
    found = without_fragments(scored(counts))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language in the documents table."""
    return collocations(read_table(spark, tables_dir, "documents"))
