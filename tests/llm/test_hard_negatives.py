"""Hard negatives against a full comparison of all vectors, with ties, repeats and unusable rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from linetally.llm import hard_negatives as hard

SCHEMA = "vec_id long, label int, embedding array<float>, cell string, rank string"


def _table(spark, rows):
    return spark.createDataFrame([(i, label, vector, "x", "y") for i, label, vector in rows], SCHEMA)


def _brute(rows, anchor, positives, negatives):
    usable = {}
    for i, label, vector in rows:
        if label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            usable[i] = (label, np.floor(256 * np.array(vector, dtype=np.float32).astype(float)))
    width = max((len(v) for _, v in usable.values()), default=0)
    ids = sorted(usable)
    labels = [usable[i][0] for i in ids]
    points = np.array([np.pad(usable[i][1], (0, width - len(usable[i][1]))) for i in ids]).reshape(len(ids), width)
    found = set()
    for k, i in enumerate(ids):
        if not anchor(i):
            continue
        scores = (points @ points[k]).astype(int).tolist()
        order = sorted((j for j in range(len(ids)) if j != k), key=lambda j: (-scores[j], ids[j]))
        for p in [j for j in order if labels[j] == labels[k]][:positives]:
            fit = [j for j in order if labels[j] != labels[k] and 30 * scores[p] <= 100 * scores[j] <= 90 * scores[p]]
            found |= {(i, ids[p], r, ids[j], scores[p], scores[j]) for r, j in enumerate(fit[:negatives], 1)}
    return found


def _vectors(seed, count, width, groups):
    """Vectors around a few centres, so that labels and neighbourhoods mostly agree."""
    pick = np.random.default_rng(seed)
    centres = pick.normal(size=(groups, width))
    rows = []
    for i in range(count):
        group = int(pick.integers(groups))
        rows.append((i, (group + int(pick.random() < 0.2)) % groups, (centres[group] + 0.5 * pick.normal(size=width)).astype(np.float32).tolist()))
    return rows


@pytest.mark.parametrize(("width", "first_rows"), [(12, 2048), (12, 40), (1, 40)])
def test_equals_full_comparison(spark, monkeypatch, width, first_rows):
    monkeypatch.setattr(hard, "FIRST_ROWS", first_rows)
    monkeypatch.setattr(hard, "CELL_ROWS", 20)
    rows = _vectors(3, 700, width, 6)
    same = rows[5][2]
    rows += [(700 + k, k % 6, same) for k in range(150)]
    rows += [(900, None, same), (901, 1, None), (902, 1, [*same[1:], None]), (903, 1, [*same[1:], math.nan]), (904, 2, [*same[1:], math.inf]), (905, 3, []), (906, 4, same[: width // 2])]
    table = _table(spark, [*rows, *rows[:60]])
    got = hard.hard_negatives(table, F.col("vec_id") % 25 == 0, positives=3, negatives=4).collect()
    expected = _brute(rows, lambda i: i % 25 == 0, 3, 4)
    assert len(got) == len(expected) and set(map(tuple, got)) == expected


def test_visit_leaves_out_far_cells():
    """Cells that no score can come from are not visited, and no cell with a wanted score is missed."""
    pick = np.random.default_rng(1)
    points = np.concatenate([pick.normal(scale=5, size=(50, 8)) + 400 * pick.normal(size=8) for _ in range(12)])
    centres = [hard.fit_codes(points[:, a : a + 4], 6) for a in (0, 4)]
    (i, r1), (j, r2) = (hard.nearest(points[:, a : a + 4], c) for a, c in zip((0, 4), centres))
    radii = [np.array([r[codes == k].max(initial=0) for k in range(6)]) for codes, r in ((i, r1), (j, r2))]
    sizes = np.zeros((6, 6), dtype=int)
    np.add.at(sizes, (i, j), 1)
    index = hard.MultiIndex(tuple(centres), tuple(radii), sizes)
    scores = points @ points[0]
    low = np.sort(scores)[-30]
    visited = list(index.visit(points[0], low, math.inf))
    assert set((i * 6 + j)[scores >= low].tolist()) <= set(visited)
    assert len(visited) < np.count_nonzero(sizes)


def test_anchors_meet_blocks_of_many_cells(spark, monkeypatch):
    """Anchors are not copied for each cell, and the copies that blocks need are never broadcast."""
    monkeypatch.setattr(hard, "CELL_ROWS", 5)
    rows = hard.usable(_table(spark, _vectors(4, 600, 8, 5)), 256)
    blocks, index, width = hard.build_index(rows, 100)
    assert blocks.count() * 2 < np.count_nonzero(index.sizes)
    window = {"low": F.array(F.lit(-math.inf)), "high": F.array(F.lit(math.inf))}
    asked = rows.where("vec_id % 100 = 0").withColumnRenamed("vec_id", "anchor_id").withColumns(window)
    found = hard._visit(asked, blocks, index, width, 3, True, math.inf)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert found.count() == 6 * 3


def test_results_held_by_a_task_are_cut_to_the_best(spark, monkeypatch):
    rows = _vectors(9, 400, 6, 4)
    table = _table(spark, rows)
    monkeypatch.setattr(hard, "HELD_RESULTS", 20)
    monkeypatch.setattr(hard, "COMPARE_ROWS", 16)
    got = hard.hard_negatives(table, F.col("vec_id") % 25 == 0, positives=3, negatives=4).collect()
    assert set(map(tuple, got)) == _brute(rows, lambda i: i % 25 == 0, 3, 4)


def test_no_rows(spark):
    assert hard.hard_negatives(_table(spark, []), F.col("vec_id") % 2 == 0).count() == 0
    assert hard.hard_negatives(_table(spark, [(1, None, [1.0])]), F.col("vec_id") % 2 == 1).count() == 0


def test_vectors_beyond_exact_scores_are_refused(spark):
    with pytest.raises(Exception, match="too long for exact scores"):
        hard.hard_negatives(_table(spark, [(0, 1, [1e9]), (1, 1, [1.0])]), F.col("vec_id") == 0).collect()
