"""Hard negatives by inner product: for an anchor and a positive, the highest rows of other labels just below the positive.

A maximum inner product search becomes one for near neighbours by giving every candidate one more component, so that
all have the same norm.  Each block of candidates then forms a cover tree: every node's points lie within its radius
around one of them, the next level's centres stand further apart than that level's reach, and each level reaches less
far.  Centre and radius bound the inner products below a node.  A search takes the nodes in the order of their highest
possible score, leaves out those that lie outside its windows, and computes the leaves exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.groups import per_sorted_group, written
from tillsight.llm.vectors import whole_components
from tillsight.workspace import ship_package

#: Most candidates of one tree and most anchors searched for in one task; smaller tables have as many trees as there are cores.
BLOCK, LEAST_BLOCK, ANCHORS = 100_000, 5_000, 20_000
#: Points up to which a node is a leaf, how much less each level reaches, and nodes visited at a time.
LEAF, SHRINK, AT_ONCE = 128, 1.3, 500
#: Allowance for rounding in angles and in their cosines.
ROUNDING = 1e-6


def _spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All numbers of the spans that begin at ``starts``."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


class CoverTree:
    """``points``: rows of whole numbers."""

    def __init__(self, points: np.ndarray):
        self.points = points
        lengths = np.sqrt((points.astype(float) ** 2).sum(axis=1))
        self.norm = max(lengths.max(), 1.0)
        # With the added component all points lie on one sphere, where distances are angles.
        added = np.sqrt(np.maximum(self.norm**2 - lengths**2, 0))
        self.unit = np.column_stack([points, added]) / self.norm
        self.order = np.arange(len(points))
        self.nodes: list[tuple[int, int, float]] = [(0, len(points), self._angles(self.order, 0).max())]
        children = self._grow()
        self.starts, self.ends, self.radii = (np.array(column) for column in zip(*self.nodes, strict=True))
        self.first_child, self.below = np.zeros((2, len(self.nodes)), dtype=np.int64)
        for node, (first, count) in children.items():
            self.first_child[node], self.below[node] = first, count
        self.centres = self.unit[self.order[self.starts]]

    def _angles(self, rows: np.ndarray, centre: int) -> np.ndarray:
        return np.arccos(np.clip(self.unit[rows] @ self.unit[centre], -1, 1))

    def _grow(self) -> dict[int, tuple[int, int]]:
        """Split nodes until they are leaves and return where each node's children begin and how many they are.

        A node's centre is its first point and stays the centre of its first child.
        """
        children, number = {}, 0
        while number < len(self.nodes):
            start, end, radius = self.nodes[number]
            if end - start > LEAF and radius > ROUNDING:
                left, first, at = self.order[start:end].copy(), len(self.nodes), start
                while len(left):
                    angles = self._angles(left, left[0])
                    angles[0] = 0
                    near = angles <= radius / SHRINK
                    own = left[near]
                    self.order[at : at + len(own)] = own
                    self.nodes.append((at, at + len(own), angles[near].max()))
                    at, left = at + len(own), left[~near]
                children[number] = first, len(self.nodes) - first
            number += 1
        return children

    def bounds(self, nodes: np.ndarray, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest inner product that points below each of ``nodes`` can have with ``query``."""
        length = float(np.sqrt(query @ query))
        angle = np.arccos(np.clip(self.centres[nodes, :-1] @ query / max(length, 1.0), -1, 1))
        radius, reach = self.radii[nodes] + ROUNDING, length * self.norm
        return (np.cos(np.minimum(angle + radius, np.pi)) - ROUNDING) * reach, (np.cos(np.maximum(angle - radius, 0)) + ROUNDING) * reach

    def descend(self, query: np.ndarray, low: float, high: float) -> Iterator[tuple[float, np.ndarray]]:
        """Rows that may score from ``low`` to ``high``, in groups, each with the greatest score that is possible after it."""
        frontier, most = np.array([0]), np.array([np.inf])
        while len(frontier):
            # The best nodes go first, some hundred at a time.
            taken = np.zeros(len(frontier), dtype=bool)
            taken[np.argpartition(-most, AT_ONCE)[:AT_ONCE] if len(most) > AT_ONCE else slice(None)] = True
            chosen, frontier, most = frontier[taken], frontier[~taken], most[~taken]
            leaves = chosen[self.below[chosen] == 0]
            inner = chosen[self.below[chosen] > 0]
            if len(inner):
                children = _spans(self.first_child[inner], self.below[inner])
                least, greatest = self.bounds(children, query)
                near = (greatest >= low) & (least <= high)
                frontier, most = np.concatenate([frontier, children[near]]), np.concatenate([most, greatest[near]])
            if len(leaves):
                yield most.max(initial=-np.inf), self.order[_spans(self.starts[leaves], self.ends[leaves] - self.starts[leaves])]

    def best(self, query: np.ndarray, windows: list[tuple[float, float]], count: int, ids: np.ndarray, allowed: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """(ids, scores) of the ``count`` highest ``allowed`` points within each window, of equal ones those with smaller ids."""
        lows, highs = (np.array(side, dtype=float) for side in zip(*windows, strict=True))
        rows, scores = np.empty(0, dtype=np.int64), np.empty(0)
        for possible, group in self.descend(query, lows.min(), highs.max()):
            group = group[allowed[group]]
            exact = self.points[group] @ query
            inside = (exact >= lows.min()) & (exact <= highs.max())
            rows, scores = np.concatenate([rows, group[inside]]), np.concatenate([scores, exact[inside]])
            ranked = np.lexsort([ids[rows], -scores])
            rows, scores = rows[ranked], scores[ranked]
            last = np.searchsorted(-scores, -highs) + count - 1
            if last.max() < len(scores) and scores[last].min() > possible:
                break
        starts, ends = np.searchsorted(-scores, -highs), np.searchsorted(-scores, -lows, side="right")
        return [(ids[rows[start:end]], scores[start:end]) for start, end in zip(starts, np.minimum(ends, starts + count), strict=True)]


def _each(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def _found(rows: DataFrame, anchors: DataFrame, same_label: bool, count: int) -> DataFrame:
    """(anchor_id, place, found_id, score, rank): the ``count`` highest rows in each of the anchors' ``windows``.

    Every block of candidates meets every group of anchors in a task of its own.
    """
    size, cores = rows.count(), rows.sparkSession.sparkContext.defaultParallelism
    blocks = max(-(-size // BLOCK), min(cores, -(-size // LEAST_BLOCK)), 1)
    groups = max(-(-anchors.count() // ANCHORS), 1)
    candidates = rows.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).withColumn("group", _each(groups))
    asked = anchors.withColumn("group", F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int")).withColumn("block", _each(blocks))
    both = candidates.unionByName(asked, allowMissingColumns=True).withColumn("meeting", F.xxhash64(F.size("whole"), "block", "group"))

    def work(frame: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, group in frame.groupby("meeting", sort=False):
            is_anchor = group["windows"].notna()
            asking, known = group[is_anchor], group[~is_anchor]
            if asking.empty or known.empty:
                continue
            ids, labels = known["vec_id"].to_numpy(), known["label"].to_numpy()
            tree = CoverTree(np.stack(known["whole"].to_numpy()).astype(float))
            for anchor, label, query, windows in zip(asking["vec_id"], asking["label"], asking["whole"], asking["windows"], strict=True):
                allowed = (labels == label) & (ids != anchor) if same_label else labels != label
                for place, (hits, scores) in enumerate(tree.best(query.astype(float), [(w["low"], w["high"]) for w in windows], count, ids, allowed)):
                    out.append(np.column_stack([np.full((len(hits), 2), (anchor, place)), hits, scores.astype(np.int64)]))
        return pd.DataFrame(np.concatenate([np.empty((0, 4), dtype=np.int64), *out]), columns=["anchor_id", "place", "found_id", "score"])

    found = per_sorted_group(both.drop("block", "group"), "meeting", work, "anchor_id long, place int, found_id long, score long")
    # A window has at most ``count`` rows from every block.
    best = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80, scale: int = 256) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score, negative_score for the rows of ``vectors`` that are anchors.

    Components are multiplied by ``scale`` and rounded down, and a score is the inner product with the anchor.  An
    anchor's positives are the ``positives`` highest other rows with its label.  Each gets the ``negatives`` highest
    rows with another label that score no more than the positive and at least ``least_percent`` percent of it, ranked
    from 1; of equal scores the smaller vec_id comes first.  A positive below zero has no negatives, and one without
    negatives no row.

    Rows without vec_id or label, and vectors that are null, empty, hold a null or non-finite component or are longer
    than 2**26 after scaling take no part.  Vectors of different length have no score.  Of rows that repeat a vec_id the
    one with the smallest label and vector counts.  Other columns are ignored.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), whole_components(F.col("embedding"), scale).alias("whole"), is_anchor.alias("asked"))
    rows = rows.where("vec_id is not null and label is not null and size(whole) > 0")
    rows = written(rows.groupBy("vec_id").agg(F.min(F.struct("label", "whole", "asked")).alias("row")).select("vec_id", "row.*"), "labelled-vectors")
    anchors, rows = rows.where("asked").drop("asked"), rows.drop("asked")

    everything = F.array(F.struct(F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")))
    near = written(_found(rows, anchors.withColumn("windows", everything), True, positives), "positives")
    # Whole numbers: the least score is rounded up.
    least = F.ceil(F.col("score") * least_percent / 100)
    window = F.struct(least.cast("double").alias("low"), F.col("score").cast("double").alias("high"), F.col("found_id").alias("positive_id"))
    windows = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.array_sort(F.collect_list(F.struct((F.col("rank") - 1).alias("place"), window.alias("w")))).alias("ranked"))
    asked = anchors.join(windows.select("vec_id", F.transform("ranked", lambda r: F.struct(r["w"]["low"].alias("low"), r["w"]["high"].alias("high"))).alias("windows")), "vec_id")
    found = _found(rows, asked, False, negatives).withColumnsRenamed({"found_id": "negative_id", "score": "negative_score"})
    named = near.select("anchor_id", (F.col("rank") - 1).alias("place"), F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(named, ["anchor_id", "place"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
