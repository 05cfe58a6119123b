"""Quality rules: compression bands beside word, symbol and repetition limits.

Repetitive text compresses too well and random text (encoded files, key dumps)
hardly at all. Each document is compressed with Zstandard as a whole and in
fixed chunks. The whole must lie in the band for its length, because short texts
always compress less, and at most a stated share of its chunks may lie outside
the band for chunks, so one page of junk in a long text counts too. The last chunk
reaches back from the end of the text, so that every byte is judged.

The ratio alone cannot tell encoded text from prose: hexadecimal digits compress
like English, and short Chinese texts like base64. So the pairs of neighbouring
bytes are compared with those of the same bytes in shuffled order. In prose of any
language a letter tells much about the next one; in encoded random bytes, nothing.

Every row gives one result row, and an empty table none. NULL and empty texts have no words and fail the
base rules. Repeated rows are judged alike. Columns of the input other than the
two named ones are ignored, so their names cannot clash.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.bytetext import NON_SPACE, line_spans, mix, rolled, span_hashes, spans_of, texts
from linetally.sources.tables import read_table

SYMBOLS = np.zeros(256, dtype=bool)
SYMBOLS[list(b"#*$%&|<>")] = True

#: 1: small letters, 2: capital letters, 3: digits, 0: the rest and all non-ASCII bytes.
KINDS = np.zeros(256, dtype=np.uint8)
KINDS[0x61:0x7B] = 1
KINDS[0x41:0x5B] = 2
KINDS[0x30:0x3A] = 3

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
VERDICT = "base_failed boolean, kept boolean, ratio double, bad_chunks double"


@dataclass(frozen=True)
class Bands:
    """Limits of the rules.

    ``by_length``: (bytes below which it holds, least ratio, greatest ratio).
    ``max_disorder``: greatest disorder of a chunk, or of a text shorter than one;
    below ``least_for_disorder`` bytes there are too few pairs to tell.
    ``max_mixed_words``: greatest share of words that switch twice or more between digits
    and letters or from a small to a capital letter; it holds at any length.
    """

    by_length: tuple[tuple[float, float, float], ...] = (
        (256, 0.35, 1.60),
        (1024, 0.33, 0.95),
        (4096, 0.28, 0.85),
        (16384, 0.24, 0.72),
        (float("inf"), 0.18, 0.68),
    )
    chunk_bytes: int = 4096
    chunk_band: tuple[float, float] = (0.25, 0.72)
    max_bad_chunks: float = 0.5
    max_disorder: float = 0.975
    least_for_disorder: int = 400
    max_mixed_words: float = 0.3
    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    level: int = 3


def measures(data: np.ndarray, window: int = 8) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines, and words in a window that occurs twice or more."""
    in_word = NON_SPACE[data]
    starts, ends = spans_of(in_word)
    chars = int(np.count_nonzero(in_word & ((data & 0xC0) != 0x80)))
    symbols = int(np.count_nonzero(SYMBOLS[data]))
    if not len(starts):
        return 0, 0, symbols, 0, 0
    line_start, line_end = line_spans(data)
    filled = np.searchsorted(starts, line_start) < np.searchsorted(starts, line_end)
    lines = span_hashes(data, line_start[filled], line_end[filled])
    repeated = 0
    windows = rolled(span_hashes(data, starts, ends), window)
    if len(windows) > 1:
        order = np.argsort(windows, kind="stable")
        same = windows[order][1:] == windows[order][:-1]
        twice = np.zeros(len(windows) + 1, dtype=bool)
        twice[order[1:][same]] = True
        twice[order[:-1][same]] = True
        if same.any():
            opened = np.zeros(len(starts) + 1, dtype=np.int64)
            at = np.flatnonzero(twice)
            np.add.at(opened, at, 1)
            np.add.at(opened, at + window, -1)
            repeated = int(np.count_nonzero(np.cumsum(opened)))
    return len(starts), chars, symbols, len(lines) - len(np.unique(lines)), repeated


def disorder(data: np.ndarray) -> float:
    """Entropy of the byte pairs relative to the shuffled bytes, without white space: about 1 if the order is random."""
    solid = data[NON_SPACE[data]].astype(np.uint16)
    entropy = []
    for x in (solid, solid[np.argsort(mix(np.arange(len(solid), dtype=np.uint64)))]):
        counts = np.unique(x[:-1] << 8 | x[1:], return_counts=True)[1]
        entropy.append(np.log2(max(len(x) - 1, 1)) - np.dot(counts, np.log2(counts)) / max(len(x) - 1, 1))
    return float(entropy[0] / entropy[1]) if entropy[1] > 0 else 0.0


def mixed_words(data: np.ndarray) -> float:
    """Share of words that switch twice or more between digits and letters or from a small to a capital letter."""
    a, b = KINDS[data[:-1]], KINDS[data[1:]]
    switch = np.flatnonzero((a > 0) & (b > 0) & (a != b) & ~((a == 2) & (b == 1)))
    starts, _ = spans_of(NON_SPACE[data])
    per_word = np.bincount(np.searchsorted(starts, switch, side="right"))
    return float(np.count_nonzero(per_word > 1) / max(len(starts), 1))


def is_encoded(data: np.ndarray, bands: Bands) -> bool:
    """Whether a chunk or short text looks like encoded bytes: by its kinds of characters, or by their random order."""
    return mixed_words(data) > bands.max_mixed_words or (len(data) >= bands.least_for_disorder and disorder(data) > bands.max_disorder)


def compression(data: np.ndarray, bands: Bands, press: zstandard.ZstdCompressor) -> tuple[float, float, bool]:
    """Ratio of the whole text, share of chunks that are encoded or outside their band, and whether both pass."""
    if not len(data):
        return 0.0, 0.0, False
    raw = memoryview(np.ascontiguousarray(data))
    ratio = len(press.compress(raw)) / len(data)
    least, most = next((a, b) for below, a, b in bands.by_length if len(data) < below)
    size = bands.chunk_bytes
    low, high = bands.chunk_band
    starts = [*range(0, len(data) - size, size), len(data) - size] if len(data) >= size else []
    odd = 0
    for at in starts:
        part = len(press.compress(raw[at : at + size])) / size
        odd += not low <= part <= high or is_encoded(data[at : at + size], bands)
    share = odd / len(starts) if starts else 0.0
    fine = least <= ratio <= most and share <= bands.max_bad_chunks
    return ratio, share, fine and (bool(starts) or not is_encoded(data, bands))


def judged(data: np.ndarray | None, bands: Bands, press: zstandard.ZstdCompressor) -> tuple:
    """All result columns of one text."""
    data = np.empty(0, np.uint8) if data is None else data
    found = measures(data, bands.repeat_window)
    n_words, repeated = found[0], found[4]
    failed = n_words < bands.min_words or 100 * repeated > bands.max_repeat_percent * n_words
    ratio, share, fine = compression(data, bands, press)
    return *found, failed, fine and not failed, ratio, share


def judge_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", bands: Bands = Bands()) -> DataFrame:
    """One row for each row of ``docs``: its id, the measures, the compression figures and the verdict."""
    kind = docs.schema[id_col].dataType.simpleString()
    names = [x.split()[0] for x in f"{MEASURES}, {VERDICT}".split(", ")]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdCompressor(level=bands.level)
        for batch in batches:
            if batch.num_rows:
                rows = [judged(x, bands, press) for x in texts(batch.column(1))]
                columns = [pa.array(x) for x in zip(*rows)]
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", *names])

    chosen = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return chosen.mapInArrow(judge, f"doc_id {kind}, {MEASURES}, {VERDICT}")


def keep_passing(docs: DataFrame, text_col: str = "text", bands: Bands = Bands()) -> DataFrame:
    """The rows of ``docs`` that pass all rules, with their columns as they were."""
    at = docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdCompressor(level=bands.level)
        for batch in batches:
            yield batch.filter(pa.array([judged(x, bands, press)[6] for x in texts(batch.column(at))], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    return judge_documents(read_table(spark, tables_dir, "documents"))
