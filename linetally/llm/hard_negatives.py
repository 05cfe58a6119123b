"""Hard-negative mining with an inverted multi-index: near vectors of another label, for contrastive training.

Each anchor gets its nearest vectors of the same label as positives and, for each of
these, the best-scoring vectors of other labels within a window below the positive's
score. Scores are exact integer inner products of the scaled vectors.

Two codebooks, one for each half of the dimensions, divide all vectors into cells, one for
each pair of codes. A half's inner product with any vector of a code is at most that with
the code's centre plus the anchor's length times the code's radius, so the sum over both
halves bounds every score in a cell. A heap visits the cells of an anchor in falling
order of this bound. A first, short visit finds how good the last wanted score must be;
the second one goes on until no further cell can reach it. The results are exact:
the codebooks, which are fitted on a bounded sample, only decide how many cells that takes.

The vectors are stored in cell order, in blocks of many cells. An anchor is sent once to
each block that holds a cell it visits, so what is sent grows with the number of blocks.

Rows without a label or with a NULL, missing or non-finite component take no part.
Shorter vectors count as padded with zeros. Exact repeats of a row count once. Rows that
share an id but differ are separate candidates; of such anchors the least row counts.
Vectors too long for exact scores (a squared length of 2**53 after scaling) are an
error. Other columns are ignored, and an empty table gives no rows.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linetally.sinks.workspace import saved

#: Bytes of the vectors in a block of the index, anchors that ask together, and rows that a first visit looks at.
BLOCK_BYTES = 1 << 22
ASK_TOGETHER = 1024
FIRST_ROWS = 2048

#: Rows compared with the anchors at once, and results that a task holds before it drops all but the best.
COMPARE_ROWS = 1024
HELD_RESULTS = 1 << 20

CELL_ROWS = 200
MAX_CODES = 256


@dataclass(frozen=True)
class MultiIndex:
    """Centres and radii of both halves' codes, the number of rows in each cell, and the cells in each block."""

    centres: tuple[np.ndarray, np.ndarray]
    radii: tuple[np.ndarray, np.ndarray]
    sizes: np.ndarray
    blocks: dict[int, np.ndarray] = field(default_factory=dict)

    def visit(self, anchor: np.ndarray, low: float, high: float, rows: float = math.inf) -> Iterator[int]:
        """Cells that may hold scores from ``low`` to ``high``, the greatest bound first, until they hold ``rows`` rows.

        Without such a limit the order does not matter, and all cells are looked at together.
        """
        cut, codes, best, least = len(self.centres[0][0]), len(self.sizes), [], []
        for half, centres, radii in zip((anchor[:cut], anchor[cut:]), self.centres, self.radii):
            score, reach = centres @ half, np.linalg.norm(half) * radii * (1 + 1e-9) + 1e-3
            if rows == math.inf:
                best.append(score + reach)
                least.append(score - reach)
                continue
            order = np.argsort(-(score + reach), kind="stable")
            best.append([order.tolist(), (score + reach)[order].tolist()])
            least.append((score - reach)[order].tolist())
        if rows == math.inf:
            yield from np.flatnonzero((self.sizes > 0) & (np.add.outer(*best) >= low) & (np.add.outer(*least) <= high)).tolist()
            return
        (codes1, top1), (codes2, top2) = best
        heap, seen = [(-top1[0] - top2[0], 0, 0)], 0
        while heap and seen < rows:
            bound, i, j = heapq.heappop(heap)
            if -bound < low:
                return
            if j + 1 < codes:
                heapq.heappush(heap, (-top1[i] - top2[j + 1], i, j + 1))
            if j == 0 and i + 1 < codes:
                heapq.heappush(heap, (-top1[i + 1] - top2[0], i + 1, 0))
            size = self.sizes[codes1[i], codes2[j]]
            if size and least[0][i] + least[1][j] <= high:
                seen += size
                yield codes1[i] * codes + codes2[j]


def usable(embeddings: DataFrame, scale: int) -> DataFrame:
    """``vec_id``, ``label`` and the scaled whole-number ``vector`` of the rows that take part."""
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    vector = F.transform("embedding", lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("double"))
    return embeddings.where(F.col("label").isNotNull() & whole).select("vec_id", F.col("label").cast("int").alias("label"), vector.alias("vector"))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """A column of number lists as rows of equal width."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def as_list(values: np.ndarray | pa.Array) -> pa.ListArray:
    """One list of numbers, as a column with one row."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values))


def fit_codes(points: np.ndarray, codes: int, rounds: int = 8) -> np.ndarray:
    """Centres of ``codes`` groups of points (Lloyd's algorithm from evenly spread points)."""
    centres = points[np.linspace(0, len(points) - 1, codes).astype(int)].copy()
    for _ in range(rounds):
        near = nearest(points, centres)[0]
        sums = np.zeros_like(centres)
        np.add.at(sums, near, points)
        count = np.bincount(near, minlength=codes)
        centres[count > 0] = sums[count > 0] / count[count > 0, None]
    return centres


def nearest(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centre of each point, and its distance."""
    near = ((centres**2).sum(1) - 2 * points @ centres.T).argmin(1)
    return near, np.linalg.norm(points - centres[near], axis=1)


def build_index(rows: DataFrame, sample: int) -> tuple[DataFrame, MultiIndex, int]:
    """The rows in blocks of one cell each, the codebooks, and the number of dimensions."""
    count, width = rows.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    codes = min(MAX_CODES, max(1, math.isqrt(count // CELL_ROWS)))
    chosen = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("vector").toArrow().column(0).combine_chunks()
    points = matrix(chosen, width) if count else np.zeros((1, width))
    cut = width // 2
    centres = (fit_codes(points[:, :cut], codes), fit_codes(points[:, cut:], codes))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = matrix(batch.column(2), width)
            if len(data) and (data**2).sum(1).max() >= 2**53:
                raise ValueError("a vector is too long for exact scores")
            (i, r1), (j, r2) = nearest(data[:, :cut], centres[0]), nearest(data[:, cut:], centres[1])
            vectors = pa.array([v.tobytes() for v in data.astype(np.int32)], pa.binary())
            yield pa.record_batch([i * codes + j, batch.column(0), batch.column(1), vectors, r1, r2], names=["cell", "vec_id", "label", "vector", "r1", "r2"])

    def block(number: int, parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        part = pa.Table.from_batches(parts).combine_chunks().to_batches()[0]
        cells, r1, r2 = (part.column(k).to_numpy() for k in (0, 4, 5))
        starts = np.flatnonzero(np.diff(cells, prepend=-1))
        lists = [cells[starts], np.diff(starts, append=len(cells)), np.maximum.reduceat(r1, starts), np.maximum.reduceat(r2, starts), part.column(1), part.column(2)]
        names = ["block", "cells", "sizes", "r1", "r2", "ids", "labels", "vectors"]
        return pa.record_batch([[number], *map(as_list, lists), [b"".join(part.column(3).to_pylist())]], names=names)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, most = TaskContext.get().partitionId() << 32, [], max(1, BLOCK_BYTES // (4 * max(1, width)))
        for batch in batches:
            while batch.num_rows:
                room = most - sum(b.num_rows for b in held)
                held.append(batch.slice(0, room))
                batch = batch.slice(room)
                if held[-1].num_rows == room:
                    yield block(number, held)
                    number, held = number + 1, []
        if held:
            yield block(number, held)

    placed = rows.mapInArrow(assign, "cell long, vec_id long, label int, vector binary, r1 double, r2 double")
    in_order = placed.repartitionByRange("cell", "vec_id").dropDuplicates(["cell", "vec_id", "label", "vector"]).sortWithinPartitions("cell", "vec_id")
    shape = "block long, cells array<long>, sizes array<long>, r1 array<double>, r2 array<double>, ids array<long>, labels array<int>, vectors binary"
    blocks = saved(in_order.mapInArrow(pack, shape), "vector-blocks")
    index = MultiIndex(centres, (np.zeros(codes), np.zeros(codes)), np.zeros((codes, codes), dtype=np.int64))
    for number, *lists in blocks.select("block", "cells", "sizes", "r1", "r2").collect():
        cells, sizes, r1, r2 = map(np.array, lists)
        i, j = np.divmod(cells, codes)
        index.blocks[number] = cells
        index.sizes[i, j] += sizes
        np.maximum.at(index.radii[0], i, r1)
        np.maximum.at(index.radii[1], j, r2)
    return blocks, index, width


def _numbers(batch: pa.RecordBatch, name: str, row: int) -> np.ndarray:
    return batch.column(name)[row].values.to_numpy()


def _best(found: list[np.ndarray], best: int) -> list[np.ndarray]:
    """Of results as (group, id, score), the ``best`` of each group: the greatest scores, ties by the least id."""
    group, ids, scores = found
    order = np.lexsort((ids, -scores, group))
    group = group[order]
    keep = np.arange(len(group)) - np.searchsorted(group, group) < best
    return [group[keep], ids[order][keep], scores[order][keep]]


def _visit(asked: DataFrame, blocks: DataFrame, index: MultiIndex, width: int, best: int, same_label: bool, rows: float) -> DataFrame:
    """For each anchor and window the ``best`` rows of the visited cells: ``anchor_id``, ``place``, ``vec_id``, ``score``, ``rank``."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, ASK_TOGETHER):
                batch = whole.slice(at, ASK_TOGETHER)
                vectors = matrix(batch.column("vector"), width)
                low, high = (np.array(batch.column(c).to_pylist()) for c in ("low", "high"))
                wanted = np.zeros((len(vectors), index.sizes.size), dtype=bool)
                for k, vector in enumerate(vectors):
                    wanted[k, list(index.visit(vector, low[k].min(), high[k].max(), rows))] = True
                ids, labels = (batch.column(c).to_numpy() for c in ("anchor_id", "label"))
                for number, cells in index.blocks.items():
                    visits = wanted[:, cells]
                    who = np.flatnonzero(visits.any(axis=1))
                    if len(who):
                        yield pa.record_batch(
                            [[number], as_list(ids[who]), as_list(labels[who]), [vectors[who].astype(np.int32).tobytes()], as_list(low[who].ravel()), as_list(high[who].ravel()), [np.packbits(visits[who]).tobytes()]],
                            names=["block", "anchors", "own", "asking", "low", "high", "visits"],
                        )

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                anchors, own, ids, labels, sizes = (_numbers(batch, c, row) for c in ("anchors", "own", "ids", "labels", "sizes"))
                one, two = (np.frombuffer(batch.column(c)[row].as_buffer(), np.int32).reshape(len(x), width) for c, x in (("asking", anchors), ("vectors", ids)))
                one = one.astype(float)
                low, high = (_numbers(batch, c, row).reshape(len(anchors), -1) for c in ("low", "high"))
                places = low.shape[1]
                visits = np.unpackbits(np.frombuffer(batch.column("visits")[row].as_buffer(), np.uint8), count=len(anchors) * len(sizes)).reshape(len(anchors), -1)
                found, held = [[np.empty(0, np.int64)] * 3], 0
                for cell, end in enumerate(np.cumsum(sizes).tolist()):
                    asking = np.flatnonzero(visits[:, cell])
                    for a in range(end - int(sizes[cell]), end, COMPARE_ROWS) if len(asking) else ():
                        part = slice(a, min(a + COMPARE_ROWS, end))
                        scores = one[asking] @ two[part].astype(float).T
                        near = (scores >= low[asking].min(axis=1)[:, None]) & (scores <= high[asking].max(axis=1)[:, None])
                        near &= (own[asking][:, None] == labels[part]) == same_label
                        who, which = np.nonzero(near)
                        value, who, which = scores[who, which], asking[who], ids[part][which]
                        fit = (value[:, None] >= low[who]) & (value[:, None] <= high[who]) & (anchors[who] != which)[:, None]
                        pair, place = np.nonzero(fit)
                        found.append([who[pair] * places + place, which[pair], value[pair].astype(np.int64)])
                        held += len(pair)
                        if held > HELD_RESULTS:
                            found = [_best([np.concatenate(c) for c in zip(*found)], best)]
                            held = 0
                group, which, value = _best([np.concatenate(c) for c in zip(*found)], best)
                yield pa.record_batch([anchors[group // places], (group % places).astype(np.int32), which, value], names=["anchor_id", "place", "vec_id", "score"])

    requests = asked.mapInArrow(ask, "block long, anchors array<long>, own array<int>, asking binary, low array<double>, high array<double>, visits binary")
    # The requests are far larger than the table of anchors they are made from, by which Spark would judge whether to broadcast them.
    pairs = requests.hint("merge").join(blocks.select("block", "sizes", "ids", "labels", "vectors"), "block")
    found = pairs.mapInArrow(score, "anchor_id long, place int, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


def search(asked: DataFrame, blocks: DataFrame, index: MultiIndex, width: int, best: int, same_label: bool) -> DataFrame:
    """The ``best`` rows in each window of each anchor, exactly.

    ``asked`` has ``anchor_id``, ``label``, ``vector`` and the windows as arrays ``low`` and ``high``.
    """
    first = _visit(asked, blocks, index, width, best, same_label, FIRST_ROWS)
    reached = first.where(F.col("rank") == best).groupBy("anchor_id").agg(F.map_from_entries(F.collect_list(F.struct("place", F.col("score").cast("double")))).alias("reached"))
    raised = F.transform("low", lambda x, i: F.greatest(x, F.try_element_at("reached", i)))
    sharper = asked.join(reached, "anchor_id", "left").withColumn("low", F.when(F.col("reached").isNull(), F.col("low")).otherwise(raised)).drop("reached")
    return _visit(saved(sharper, "asked-windows"), blocks, index, width, best, same_label, math.inf)


def hard_negatives(
    embeddings: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90), scale: int = 256, sample: int = 20_000
) -> DataFrame:
    """For each anchor and each of its positives the hardest negatives, with their ranks and scores.

    ``is_anchor`` is a condition on ``vec_id``. A negative scores between the two percentages
    ``window`` of the positive's score. ``sample`` bounds the rows that the codebooks are fitted on.
    """
    rows = usable(embeddings, scale)
    blocks, index, width = build_index(rows, sample)
    least = F.min(F.struct("label", "vector"))
    anchors = rows.where(is_anchor).groupBy(F.col("vec_id").alias("anchor_id")).agg(least.alias("row")).select("anchor_id", "row.*")
    open_window = {"low": F.array(F.lit(-math.inf)), "high": F.array(F.lit(math.inf))}
    near = search(anchors.withColumns(open_window), blocks, index, width, positives, True)
    chosen = F.array_sort(F.collect_list(F.struct("rank", "vec_id", "score")))
    asked = anchors.join(near.groupBy("anchor_id").agg(chosen.alias("positives")), "anchor_id")

    def share(percent: int, up: bool) -> Column:
        whole = "-floor(-cast({0} * x.score as decimal(38,0)) / 100)" if up else "floor(cast({0} * x.score as decimal(38,0)) / 100)"
        return F.expr(f"transform(positives, x -> cast({whole.format(percent)} as double))")

    asked = saved(asked.withColumns({"low": share(window[0], True), "high": share(window[1], False)}), "anchors")
    found = search(asked.drop("positives"), blocks, index, width, negatives, False)
    positive = F.get("positives", F.col("place"))
    return found.join(asked.select("anchor_id", "positives"), "anchor_id").select(
        "anchor_id", positive["vec_id"].alias("positive_id"), F.col("rank").cast("int").alias("rank"),
        F.col("vec_id").alias("negative_id"), positive["score"].alias("positive_score"), F.col("score").alias("negative_score"),
    )
