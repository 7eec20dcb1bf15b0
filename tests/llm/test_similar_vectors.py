"""Linked vectors against all cosines computed in numpy."""

import numpy as np
import pytest

import tillsight.llm.similar_vectors as module
from tillsight.llm.similar_vectors import similar_vectors


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")


def made():
    draw = np.random.default_rng(1)
    rows = []
    for spread in (0.0, 0.02, 0.03, 0.04, 0.05):
        centre = draw.standard_normal(48) / 7
        rows += [centre + spread * draw.standard_normal(48) for _ in range(40)]
    rows += list(draw.standard_normal((300, 48)))
    return np.array(rows, dtype=np.float32)


def expected(vectors):
    unit = vectors.astype(np.float64)
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    linked = unit @ unit.T >= 0.95
    group = np.arange(len(unit))
    while True:
        new = np.where(linked, group[None, :], len(unit)).min(axis=1)
        if (new == group).all():
            return {(i, int(linked[i].sum()) - 1, int(group[i]), bool(group[i] == i)) for i in range(len(unit))}
        group = new


@pytest.mark.parametrize("block", [2_000, 15])
def test_links_equal_all_cosines(spark, monkeypatch, block):
    monkeypatch.setattr(module, "CLUSTER_BLOCK", block)
    monkeypatch.setattr(module, "MEETING_BLOCK", 10 * block)
    vectors = made()
    found = similar_vectors(table(spark, [(i, v.tolist(), i % 7) for i, v in enumerate(vectors)])).collect()
    assert {tuple(r) for r in found} == expected(vectors)


def test_vectors_without_direction_and_odd_rows(spark):
    nan, big = float("nan"), [3e38] * 4
    rows = [(1, None, 0), (2, [], 0), (3, [0.0] * 4, 0), (4, [1.0, None, 1.0, 1.0], 0), (5, [1.0, nan, 1.0, 1.0], 0), (6, [float("inf")] * 4, 0),
            (7, big, 0), (8, [1.0] * 4, 0), (8, [1.0] * 4, 0), (9, [1.0] * 5, 0), (None, [1.0] * 4, 0)]
    found = similar_vectors(table(spark, rows)).collect()
    assert sorted((r.vec_id or 0, r.n_links, r.component_id, r.kept) for r in found) == [
        (0, 0, None, True), *((i, 0, i, True) for i in range(1, 7)), (7, 1, 7, True), (8, 1, 7, False), (8, 1, 7, False), (9, 0, 9, True),
    ]
    assert similar_vectors(table(spark, [])).count() == 0
