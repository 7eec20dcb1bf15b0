"""Near-duplicate embeddings through binary codes of randomly rotated vectors.

A code holds the signs of a vector after random rotations.  Vectors that share a band of signs meet, and the
share of equal signs decides who stays together in a loose cluster.  Inside a cluster one rotation's code with
its stored correction factor gives an unbiased estimate of each inner product; only pairs whose confidence
bound reaches the threshold are computed exactly, in double precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.groups import components, dealt_in_blocks, per_sorted_group, sharing_keys, spanning_links, written
from tillsight.workspace import ship_package

#: Chance that a pair just at the threshold shares no band, and standard errors allowed to each estimate.
MISSED, ERRORS = 1e-5, 5.0
#: Vectors of one block of a band's meeting and of a cluster.
MEETING_BLOCK, CLUSTER_BLOCK = 20_000, 2_000


@lru_cache(maxsize=8)
def rotations(dimensions: int, count: int) -> np.ndarray:
    """``count`` random rotations side by side, the same on every worker."""
    draw = np.random.default_rng(dimensions)
    return np.hstack([np.linalg.qr(draw.standard_normal((dimensions, dimensions)))[0] for _ in range(count)])


def rows_by_length(vectors: Iterable) -> list[np.ndarray]:
    """Row numbers of the vectors that have a direction, together for each length."""
    found: dict[int, list[int]] = {}
    for row, vector in enumerate(vectors):
        values = np.asarray([] if vector is None else vector, dtype=np.float64)
        if np.isfinite(values).all() and values.any():
            found.setdefault(len(values), []).append(row)
    return [np.array(rows) for rows in found.values()]


def normalised(vectors: list) -> np.ndarray:
    rows = np.array([np.asarray(v, dtype=np.float64) for v in vectors])
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _codes(vectors: DataFrame, bits: int, bands: int) -> DataFrame:
    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for rows in rows_by_length(frame["embedding"]):
                part = frame.iloc[rows]
                unit = normalised(part["embedding"].tolist())
                signs = unit @ rotations(unit.shape[1], math.ceil(bits * bands / unit.shape[1])) > 0
                keys = signs[:, : bits * bands].reshape(len(part), bands, bits) @ (1 << np.arange(bits, dtype=np.int64))
                yield pd.DataFrame({"vec_id": part["vec_id"].to_numpy(), "dimensions": unit.shape[1], "keys": list(keys), "code": [row.tobytes() for row in np.packbits(signs, axis=1)]})

    return vectors.mapInPandas(run, "vec_id long, dimensions int, keys array<long>, code binary")


def _loose_links(cosine: float):
    def work(frame: pd.DataFrame) -> pd.DataFrame:
        ids = frame["vec_id"].to_numpy()
        cuts = np.flatnonzero(np.diff(frame["meeting"].to_numpy())) + 1
        found = []
        for start, end in zip([0, *cuts], [*cuts, len(frame)], strict=True):
            if end - start < 2:
                continue
            codes = np.frombuffer(b"".join(frame["code"].iloc[start:end]), dtype=np.uint8).reshape(end - start, -1)
            share = math.acos(cosine) / math.pi
            length = codes.shape[1] * 8
            most = length * share + ERRORS * math.sqrt(length * share * (1 - share))

            def alike(i, others, codes=codes, most=most):
                return np.bitwise_count(codes[others] ^ codes[i]).sum(axis=1, dtype=np.int64) <= most

            found.extend((ids[start + i], ids[start + j]) for i, j in spanning_links(end - start, alike))
        return pd.DataFrame(found, columns=["a", "b"], dtype=np.int64)

    return work


def linked_rows(left: np.ndarray, right: np.ndarray, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows of two sets of unit vectors with that cosine or more, a slice of ``left`` at a time.

    With b the signs of the rotated row x over sqrt(n), <b, q> / <b, x> estimates <x, q> without bias for a random
    rotation, with a standard error of sqrt((1 - <b, x>^2) / (n - 1)) / <b, x>.
    """
    size = right.shape[1]
    rotation = rotations(size, 1)
    rotated = right @ rotation
    signs = np.where(rotated > 0, 1.0, -1.0).astype(np.float32) / np.float32(math.sqrt(size))
    factor = (rotated * signs).sum(axis=1)
    error = ERRORS * np.sqrt(np.maximum(1 - factor**2, 0) / max(size - 1, 1)) / factor + 1e-5
    for start in range(0, len(left), 256):
        query = (left[start : start + 256] @ rotation).astype(np.float32)
        near_left, near_right = np.nonzero(query @ signs.T / factor.astype(np.float32) + error >= cosine)
        exact = np.einsum("ij,ij->i", left[start + near_left], right[near_right]) >= cosine
        yield start + near_left[exact], near_right[exact]


def _exact_links(cosine: float):
    def work(frame: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, group in frame.groupby("meeting", sort=False):
            ids, block = group["vec_id"].to_numpy(), group["block"].to_numpy()
            unit = normalised(group["embedding"].tolist())
            own = block == block[0]
            left, right = (np.flatnonzero(own), np.flatnonzero(~own)) if not own.all() else (np.arange(len(ids)),) * 2
            linked = np.zeros((len(ids), len(ids)), dtype=bool)
            for i, j in linked_rows(unit[left], unit[right], cosine):
                linked[left[i], right[j]] = linked[right[j], left[i]] = True
            np.fill_diagonal(linked, False)
            joined = spanning_links(len(ids), lambda i, others, linked=linked: linked[i, others])
            found.append(pd.DataFrame({"a": ids, "b": ids, "links": linked.sum(axis=1)}))
            found.append(pd.DataFrame([(ids[i], ids[j], 0) for i, j in joined], columns=["a", "b", "links"], dtype=np.int64))
        return pd.concat(found, ignore_index=True)

    return work


def similar_vectors(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id, kept.

    Two vectors are linked if their cosine is ``cosine`` or more.  n_links counts the others linked directly;
    component_id is the smallest vec_id reachable over links, itself included, and kept marks that vector.
    Vectors that are null, empty, zero or hold null or non-finite components, and vectors of different length,
    are not linked.  vec_id should be unique: rows repeated under one id are one vector, kept as repeated rows.
    A row without an id links with nothing.  Other columns are ignored.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    usable = rows.where("vec_id is not null").dropDuplicates(["vec_id"])
    # Longer bands for more vectors keep meetings small; more of them then keep the chance of a miss.
    bits = max(8, round(math.log2(max(vectors.count(), 2))) - 4)
    same = (1 - math.acos(cosine) / math.pi) ** bits
    bands = math.ceil(math.log(MISSED) / math.log(1 - same))
    codes = written(_codes(usable, bits, bands), "vector-codes")
    keyed = codes.select("vec_id", "code", "dimensions", F.posexplode("keys").alias("band", "key")).select("vec_id", "code", F.xxhash64("dimensions", "band", "key").alias("key"))
    meetings = dealt_in_blocks(sharing_keys(keyed), "key", F.ceil(F.col("members") / MEETING_BLOCK), "vec_id")
    loose = components(per_sorted_group(meetings.select("meeting", "vec_id", "code"), "meeting", _loose_links(cosine), "a long, b long"))

    members = usable.join(loose.select(F.col("node").alias("vec_id"), F.col("component").alias("cluster")), "vec_id")
    sizes = loose.groupBy(F.col("component").alias("cluster")).agg(F.count("*").alias("members"))
    dealt = dealt_in_blocks(members.join(sizes, "cluster"), "cluster", F.ceil(F.col("members") / CLUSTER_BLOCK), "vec_id")
    exact = per_sorted_group(dealt.select("meeting", "block", "vec_id", "embedding"), "meeting", _exact_links(cosine), "a long, b long, links long")
    exact = written(exact, "vector-links")
    joined = components(exact.where("a <> b").select("a", "b"))
    links = exact.groupBy(F.col("a").alias("vec_id")).agg(F.sum("links").alias("n_links"))
    out = rows.select("vec_id").join(links, "vec_id", "left").join(joined.withColumnRenamed("node", "vec_id"), "vec_id", "left")
    component = F.coalesce("component", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))
