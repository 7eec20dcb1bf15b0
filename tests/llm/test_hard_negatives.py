"""Mined negatives against scores of all pairs."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

import tillsight.llm.hard_negatives as module
from tillsight.llm.hard_negatives import CoverTree, hard_negatives


def table(spark, rows):
    return spark.createDataFrame([(*row, 1, "x") for row in rows], "vec_id long, embedding array<float>, label int, rank int, windows string").repartition(3)


def expected(rows, every, positives=5, negatives=5):
    whole = {i: (label, [math.floor(256 * float(np.float32(x))) for x in vector]) for i, vector, label in rows}
    out = set()
    for anchor in (i for i in whole if i % every == 0):
        label, query = whole[anchor]
        ranked = sorted((-sum(a * b for a, b in zip(query, vector)), i, other) for i, (other, vector) in whole.items() if i != anchor)
        for positive, i, _ in [row for row in ranked if row[2] == label][:positives]:
            below = [row for row in ranked if row[2] != label and 80 * -positive <= 100 * -row[0] <= 100 * -positive][:negatives]
            out |= {(anchor, i, rank, j, -positive, -score) for rank, (score, j, _) in enumerate(below, 1)}
    return out


def made(kind):
    draw = np.random.default_rng(5)
    if kind == "groups":
        centres = draw.standard_normal((8, 6))
        vectors = centres[draw.integers(0, 8, 600)] + 0.2 * draw.standard_normal((600, 6))
    elif kind == "ties":
        vectors = draw.integers(-1, 3, (600, 3)).astype(float)
    else:
        vectors = draw.standard_normal((600, 12)) * draw.exponential(1, (600, 1))
    return [(i, vector.tolist(), int(label)) for i, (vector, label) in enumerate(zip(vectors, draw.integers(0, 4, 600)))]


@pytest.mark.parametrize("kind", ["groups", "ties", "lengths"])
def test_negatives_equal_scores_of_all_pairs(spark, monkeypatch, kind):
    monkeypatch.setattr(module, "BLOCK", 250)
    monkeypatch.setattr(module, "ANCHORS", 30)
    monkeypatch.setattr(module, "LEAF", 8)
    monkeypatch.setattr(module, "AT_ONCE", 5)
    rows = made(kind)
    found = hard_negatives(table(spark, rows), F.col("vec_id") % 10 == 0).collect()
    assert len(found) > 300 and {tuple(r) for r in found} == expected(rows, 10) and len(found) == len(set(found))


def test_tree_covers_its_points_and_leaves_out_far_nodes():
    points = np.floor(256 * np.array([vector for _, vector, _ in made("groups")]))
    tree = CoverTree(points)
    assert sorted(tree.order) == list(range(600)) and tree.below[0] > 1
    for number, (start, end, radius) in enumerate(tree.nodes):
        angles = np.arccos(np.clip(tree.unit[tree.order[start:end]] @ tree.centres[number], -1, 1))
        assert angles.max() <= radius + module.ROUNDING
        for child in range(tree.first_child[number], tree.first_child[number] + tree.below[number]):
            assert tree.nodes[child][2] <= radius / module.SHRINK
    query = points[0]
    scores = points @ query
    low = np.sort(scores)[-20]
    computed = np.concatenate([rows for _, rows in tree.descend(query, low, np.inf)])
    assert set(np.flatnonzero(scores >= low)) <= set(computed) and len(computed) < 300


def test_rows_that_take_no_part(spark):
    nan = float("nan")
    odd = [(1, None, 1), (2, [], 1), (3, [1.0, None], 1), (4, [nan, 1.0], 1), (5, [1.0, 1.0], None), (None, [1.0, 1.0], 2), (6, [1.0, 1.0, 1.0], 2), (7, [3e38, 0.0], 2)]
    rows = [*odd, (10, [1.0, 0.0], 1), (11, [1.0, 0.0], 1), (12, [0.9, 0.0], 2), (12, [0.9, 0.0], 2), (13, [0.5, 0.0], 2), (20, [0.0, 0.0], 3)]
    found = hard_negatives(table(spark, rows), F.col("vec_id") % 10 == 0).collect()
    assert [tuple(r) for r in found] == [(10, 11, 1, 12, 65536, 58880)]
    assert hard_negatives(table(spark, rows[:8]), F.lit(True)).count() == 0
