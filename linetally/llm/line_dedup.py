"""Line dedup: passages of whole lines that occurred before are deleted.

The corpus is read as sequences of line ids, one sequence per document, without
blank lines. Prefix doubling ranks every suffix by its first 1, 2, 4, ... lines:
the rank of a suffix at depth 2d comes from the ranks, at depth d, of itself and
of the suffix d lines on. Sorted by rank, suffixes with a common prefix are
neighbours; they form one interval of the suffix array. A run of any length is
named by the ranks of the two power-of-two blocks that cover it, so the interval
of all its copies is found by one grouping, whatever its length.

A passage counts as repeated when it holds at least ``min_chars`` characters.
Every line of such a passage lies in a shortest run with that many characters
that starts or ends near it, so it is enough to look up those shortest runs: the
number of doubling steps depends on ``min_chars`` and not on how long the longest
repeated passage is. Suffixes whose first line is unique are dropped at once, as
nothing can share a prefix with them.

The first copy in order of document id and line stays. Later copies go, also
within one document and where copies overlap (of four equal lines one is left).
Blank lines inside a deleted passage go with it. Repeated rows count as one
document and are cleaned alike. NULL and empty texts stay as they are. An empty
table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linetally.llm.bytetext import NON_SPACE, line_spans, span_hashes, spans_of, texts
from linetally.llm.rows import wrapped
from linetally.sinks.workspace import saved
from linetally.sources.tables import read_table

MIN_CHARS = 50

_LINES = "k1 long, k2 long, doc_id {}, pos int, line1 long, line2 long, lens array<int>"
_POSITION = ["k1", "k2", "pos"]


def filled_lines(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and numbers of the lines that hold a word."""
    words, _ = spans_of(NON_SPACE[data])
    starts, ends = line_spans(data)
    number = np.flatnonzero(np.searchsorted(words, starts) < np.searchsorted(words, ends))
    return starts[number], ends[number], number


def shortest_runs(chars: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """(start, length) of the shortest runs of lines with ``least`` characters, from each line on and up to each line."""
    total = np.concatenate(([0], np.cumsum(chars)))
    n = len(chars)
    stop = np.searchsorted(total, total[:-1] + least)
    begin = np.flatnonzero(stop <= n)
    last = np.flatnonzero(total[1:] >= least)
    first = np.searchsorted(total, total[last + 1] - least, side="right") - 1
    runs = np.unique(
        np.concatenate((np.stack((begin, stop[begin] - begin), 1), np.stack((first, last + 1 - first), 1))), axis=0
    )
    return runs[:, 0], runs[:, 1]


def _line_table(docs: DataFrame, id_col: str, text_col: str, min_chars: int) -> DataFrame:
    """One row per filled line: document, position, line id, and lengths of the shortest runs that start there."""
    kind = docs.schema[id_col].dataType.simpleString()

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for row, data in enumerate(texts(batch.column(3))):
                if data is None or not len(data):
                    continue
                starts, ends, _ = filled_lines(data)
                points = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
                at, length = shortest_runs(points[ends] - points[starts], min_chars)
                parts.append((
                    np.full(len(starts), row), np.arange(len(starts)), span_hashes(data, starts, ends),
                    span_hashes(data, starts, ends, 1), np.bincount(at, minlength=len(starts)), length,
                ))
            if parts:
                row, pos, one, two, per_line, length = (np.concatenate(x) for x in zip(*parts))
                taken = pa.array(row)
                offsets = np.concatenate(([0], np.cumsum(per_line))).astype(np.int32)
                lens = pa.ListArray.from_arrays(pa.array(offsets), pa.array(length.astype(np.int32)))
                columns = [batch.column(i).take(taken) for i in range(3)]
                columns += [pa.array(pos.astype(np.int32)), pa.array(one.view(np.int64)), pa.array(two.view(np.int64)), lens]
                yield pa.RecordBatch.from_arrays(columns, names=["k1", "k2", "doc_id", "pos", "line1", "line2", "lens"])

    chosen = wrapped(docs, id_col, text_col).select(
        "k1", "k2", F.col(f"row.`{id_col}`").alias("doc_id"), F.col(f"row.`{text_col}`").alias("text")
    )
    return chosen.mapInArrow(split, _LINES.format(kind))


def _ranked(df: DataFrame, by: list[str]) -> DataFrame:
    """``df`` without suffixes that are alone with their values of ``by``, and with ``rank`` in the order of ``by``.

    Rows of a sorted table get ids that grow with the order, so ranks need no counting pass.
    """
    shared = df.groupBy(*by).count().where("count > 1").orderBy(*by)
    ranks = shared.select(*by, F.monotonically_increasing_id().alias("rank"))
    return df.join(ranks, by).drop(*by)


def suffix_ranks(first: DataFrame, steps: int) -> list[DataFrame]:
    """Ranks of the suffixes that share their first 1, 2, 4, ... ``2**steps`` lines with another one.

    ``first`` has the ranks at depth one.
    """
    levels = [first]
    for k in range(steps):
        here = levels[-1].select(*_POSITION, F.col("rank").alias("head"))
        ahead = levels[-1].select("k1", "k2", (F.col("pos") - 2**k).alias("pos"), F.col("rank").alias("tail"))
        levels.append(saved(_ranked(here.join(ahead, _POSITION), ["head", "tail"]), "line-ranks"))
    return levels


def repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = MIN_CHARS) -> DataFrame:
    """Runs of lines that are a later copy: ``k1``, ``k2``, ``doc_id``, ``start`` (filled lines before it), ``len``."""
    lines = _line_table(docs, id_col, text_col, min_chars)
    # Repeated rows share all keys; one of each stands for them until the cuts are joined back.
    first = saved(_ranked(lines, ["line1", "line2"]).dropDuplicates(_POSITION), "line-ranks")
    longest = first.agg(F.max(F.array_max("lens"))).first()[0] or 1
    levels = suffix_ranks(first, int(longest).bit_length() - 1)
    wanted = first.select("k1", "k2", "doc_id", "pos", "rank", F.explode("lens").alias("len"))
    runs = wanted.where("len = 1").withColumn("tail", F.col("rank"))
    for k, level in enumerate(levels[1:], 1):
        block = 2**k
        ranks = level.select(*_POSITION, "rank")
        tails = ranks.select("k1", "k2", F.col("pos").alias("at"), F.col("rank").alias("tail"))
        some = wanted.where(F.col("len").between(block, 2 * block - 1)).drop("rank").join(ranks, _POSITION)
        runs = runs.unionByName(
            some.withColumn("at", F.col("pos") + F.col("len") - block).join(tails, ["k1", "k2", "at"]).drop("at")
        )
    runs = saved(runs, "line-runs")
    place = F.struct("doc_id", "k1", "k2", "pos")
    firsts = runs.groupBy("len", "rank", "tail").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    firsts = saved(firsts, "first-runs")  # joined as a table of its own, so that Spark can split a very common run
    later = runs.join(firsts, ["len", "rank", "tail"]).where(~place.eqNullSafe(F.col("first")))
    return later.select("k1", "k2", "doc_id", F.col("pos").alias("start"), "len")


def without_lines(data: np.ndarray, runs: np.ndarray) -> tuple[bytes, int, int]:
    """The text without the given runs (start, length) of filled lines; how many lines and passages went."""
    _, _, number = filled_lines(data)
    starts, ends = line_spans(data)
    gone = np.zeros(len(starts) + 1, dtype=np.int64)
    np.add.at(gone, number[runs[:, 0]], 1)
    np.add.at(gone, number[runs[:, 0] + runs[:, 1] - 1] + 1, -1)
    gone = np.cumsum(gone)[:-1] > 0
    stay = np.flatnonzero(~gone)
    text = b"\n".join(data[starts[i] : ends[i]].tobytes() for i in stay)
    return text, int(gone.sum()), len(spans_of(gone)[0])


def dedupe_lines_of(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = MIN_CHARS) -> DataFrame:
    """Every row as a struct ``row`` with its text cleaned, and how much went: ``lines_cut``, ``passages_cut``."""
    runs = repeated_runs(docs, id_col, text_col, min_chars)
    cuts = runs.groupBy("k1", "k2").agg(F.collect_set(F.struct("start", "len")).alias("cuts"))
    joined = wrapped(docs, id_col, text_col).join(cuts, ["k1", "k2"], "left").select("row", "cuts")
    schema = T.StructType(
        [joined.schema["row"], T.StructField("lines_cut", T.LongType()), T.StructField("passages_cut", T.LongType())]
    )
    at = docs.columns.index(text_col)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, cuts = batch.column(0), batch.column(1)
            fields = [pc.struct_field(rows, i) for i in range(rows.type.num_fields)]
            new, lines, passages = fields[at].to_pylist(), [0] * len(rows), [0] * len(rows)
            for i in np.flatnonzero(cuts.is_valid().to_numpy(zero_copy_only=False)):
                runs = np.array([(x["start"], x["len"]) for x in cuts[i].as_py()])
                data = np.frombuffer(new[i].encode(), dtype=np.uint8)
                text, lines[i], passages[i] = without_lines(data, runs)
                new[i] = text.decode()
            fields[at] = pa.array(new, fields[at].type)
            whole = pa.StructArray.from_arrays(fields, fields=list(rows.type))
            yield pa.RecordBatch.from_arrays([whole, pa.array(lines, pa.int64()), pa.array(passages, pa.int64())], names=schema.names)

    return joined.mapInArrow(cut, schema)


def deduped_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with repeated passages of lines deleted, and how many lines and passages went."""
    done = dedupe_lines_of(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return done.select("row.doc_id", "row.text", "lines_cut", "passages_cut")
