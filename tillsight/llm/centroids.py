"""Clusters of embeddings around centroids, with Orchard's search for the nearest one.

Every centroid keeps a list of all centroids, sorted by their distance from it.  A vector walks along the list of
the nearest centroid found so far and changes to another list as soon as it meets a nearer centroid; by the
triangle inequality it can stop once the next one is more than twice as far from the current centroid as the
vector is.  All numbers are whole, so the result does not depend on how the vectors are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.groups import written
from tillsight.llm.vectors import whole_components
from tillsight.workspace import ship_package


class Orchard:
    """Nearest of ``centroids``, the rows of a matrix of whole numbers; of equally near ones the first."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        apart = np.array([((centroids - row) ** 2).sum(axis=1) for row in centroids])
        self.neighbours = apart.argsort(axis=1, kind="stable")
        self.apart = np.take_along_axis(apart, self.neighbours, axis=1)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of each vector's nearest centroid."""
        count = len(self.centroids)
        best = np.zeros(len(vectors), dtype=np.int64)
        distance = ((vectors - self.centroids[0]) ** 2).sum(axis=1)
        visited = np.zeros((len(vectors), count), dtype=bool)
        visited[:, 0] = True
        place = np.zeros(len(vectors), dtype=np.int64)
        walking = np.arange(len(vectors))
        while len(walking):
            lists, at = best[walking], place[walking]
            # Squared distances: twice as far is four times as much.
            on = self.apart[lists, at] <= 4 * distance[walking]
            walking, met = walking[on], self.neighbours[lists[on], at[on]]
            place[walking] += 1
            new = ~visited[walking, met]
            rows, met = walking[new], met[new]
            visited[rows, met] = True
            reached = ((vectors[rows] - self.centroids[met]) ** 2).sum(axis=1)
            nearer = (reached < distance[rows]) | ((reached == distance[rows]) & (met < best[rows]))
            rows = rows[nearer]
            best[rows], distance[rows], place[rows] = met[nearer], reached[nearer], 0
            walking = walking[place[walking] < count]
        return best, distance


def _cluster_sums(vectors: DataFrame, orchard: Orchard) -> DataFrame:
    """(cluster, count, sums) of the vectors nearest to each centroid, one row per task and cluster."""
    shape = orchard.centroids.shape

    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, sums = np.zeros(shape[0], dtype=np.int64), np.zeros(shape, dtype=np.int64)
        for frame in filter(len, frames):
            rows = np.stack(frame["whole"].to_numpy())
            best, _ = orchard.nearest(rows)
            counts += np.bincount(best, minlength=shape[0])
            for cluster in np.unique(best):
                sums[cluster] += rows[best == cluster].sum(axis=0)
        if len(found := np.flatnonzero(counts)):
            yield pd.DataFrame({"cluster": found, "count": counts[found], "sums": list(sums[found])})

    return vectors.select("whole").mapInPandas(run, "cluster int, count long, sums array<long>")


def _assigned(vectors: DataFrame, orchard: Orchard) -> DataFrame:
    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in filter(len, frames):
            best, distance = orchard.nearest(np.stack(frame["whole"].to_numpy()))
            yield pd.DataFrame({"vec_id": frame["vec_id"], "cluster": best, "distance": distance})

    return vectors.mapInPandas(run, "vec_id long, cluster int, distance long")


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, dimensions: int = 64, scale: int = 64, seed: int = 1) -> DataFrame:
    """One row per vector: vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256.

    Components are multiplied by ``scale`` and rounded down.  The first centroids are the vectors whose SHA-256 of
    ``<seed>:<vec_id>`` is smallest; in each of ``rounds`` rounds every centroid moves to the mean of its vectors,
    rounded down, and one without vectors stays.  distance is the squared distance to the final centroid,
    cluster_inertia and inertia are its sums over the cluster and over all vectors, and centroid_sha256 is the digest
    of the centroid's components as decimal numbers joined by commas.

    Vectors that are null, have another number of components, hold a null or non-finite one, or are longer than 2**26
    after scaling have no row.  Repeated rows count each.  Fewer vectors than clusters start fewer centroids, and
    an empty table gives an empty result.  Rows without an id come last in the choice of centroids.  Other columns
    are ignored.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), whole_components(F.col("embedding"), scale).alias("whole"))
    rows = written(rows.where(F.size("whole") == dimensions), "whole-vectors")
    drawn = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("vec_id").cast("string")), 256)
    first = rows.select("whole", drawn.alias("drawn"), "vec_id").orderBy(F.col("vec_id").isNull(), "drawn", "whole").limit(clusters).collect()
    if not first:
        return rows.selectExpr("vec_id", "0 AS cluster", "0L AS distance", "0L AS cluster_inertia", "0L AS inertia", "'' AS centroid_sha256")
    centroids = np.array([row.whole for row in first], dtype=np.int64)

    for _ in range(rounds):
        sums = [F.sum(F.col("sums")[i].cast("decimal(20,0)")) for i in range(dimensions)]
        # One row per cluster comes back.
        for cluster, count, *total in _cluster_sums(rows, Orchard(centroids)).groupBy("cluster").agg(F.sum("count"), *sums).collect():
            centroids[cluster] = [int(part) // count for part in total]

    assigned = written(_assigned(rows, Orchard(centroids)), "vector-clusters")
    names = [(number, ",".join(map(str, row))) for number, row in enumerate(centroids.tolist())]
    named = vectors.sparkSession.createDataFrame(names, "cluster int, components string")
    totals = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    inertia = assigned.agg(F.sum("distance")).scalar().alias("inertia")
    totals = totals.join(named, "cluster").select("cluster", "cluster_inertia", inertia, F.sha2("components", 256).alias("centroid_sha256"))
    # As many rows as there are centroids.
    return assigned.join(F.broadcast(totals), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
