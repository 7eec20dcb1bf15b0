"""Near-duplicate documents by SuperMinHash, banding, exact verification and grouping.

Documents with the same shingle set are folded into one representative first.  Representatives that share
a band of their signature meet; within such a meeting the signatures estimate which are alike, which gives
loose clusters.  Only members of a cluster have their full sets compared, and only as far as needed to
connect them.  Large clusters are dealt out in pairs of blocks, so no task grows with a cluster.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.groups import components, dealt_in_blocks, per_sorted_group, sharing_keys, spanning_links, written
from tillsight.llm.shingles import scramble, shingle_sets, super_minhash
from tillsight.workspace import ship_package

#: Prime number of signature slots (one byte of each value is kept), cut into bands of ROWS slots.  A pair at similarity 0.8 misses all 30
#: bands with a chance of 7 in a million; slot 150 serves the estimate only.
SLOTS, ROWS = 151, 5
#: A pair goes on to exact verification unless its estimate is this far (five standard errors) below the threshold.
SLACK = 0.165
#: Shingles of one block of a cluster, and representatives of one block of a band's meeting.
BLOCK_SHINGLES, BLOCK_MEMBERS = 1_000_000, 20_000


def _sketches(docs: DataFrame, words: int) -> DataFrame:
    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for start in range(0, len(frame), 500):
                part = frame.iloc[start : start + 500]
                hashes, offsets = shingle_sets(part["text"], words)
                sizes = np.diff(offsets)
                signature = super_minhash(hashes, offsets, SLOTS)
                total = np.concatenate([[0], np.cumsum(scramble(hashes), dtype=np.uint64)])
                other = np.concatenate([[0], np.cumsum(scramble(~hashes), dtype=np.uint64)])
                yield pd.DataFrame({
                    "doc_id": part["doc_id"].to_numpy(),
                    "n_shingles": sizes,
                    "same_1": (total[offsets[1:]] - total[offsets[:-1]]).view(np.int64),
                    "same_2": (other[offsets[1:]] - other[offsets[:-1]]).view(np.int64),
                    "signature": [row.tobytes() for row in signature.astype(np.uint8)],
                })

    schema = "doc_id long, n_shingles long, same_1 long, same_2 long, signature binary"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(run, schema)


def _loose_links(threshold: float):
    def work(frame: pd.DataFrame) -> pd.DataFrame:
        ids, sizes = frame["doc_id"].to_numpy(), frame["n_shingles"].to_numpy()
        signatures = np.frombuffer(b"".join(frame["signature"]), dtype=np.uint8).reshape(len(frame), SLOTS)
        least = int(np.ceil((threshold - SLACK) * SLOTS))
        cuts = np.flatnonzero(np.diff(frame["meeting"].to_numpy())) + 1
        found = []
        for start, end in zip([0, *cuts], [*cuts, len(frame)], strict=True):
            own, size = signatures[start:end], sizes[start:end]

            def alike(i, others, own=own, size=size):
                close = np.minimum(size[others], size[i]) >= threshold * np.maximum(size[others], size[i]) - 1e-9
                return close & ((own[others] == own[i]).sum(axis=1) >= least)

            found.extend((ids[start + i], ids[start + j]) for i, j in spanning_links(end - start, alike))
        return pd.DataFrame(found, columns=["a", "b"], dtype=np.int64)

    return work


def _exact_links(words: int, percent: int):
    def work(frame: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, group in frame.groupby("meeting", sort=False):
            ids = group["doc_id"].to_numpy()
            sets = [np.frombuffer(x, dtype=np.uint64) for x in group["shingles"]]
            size = np.array([len(x) for x in sets])
            known, flat = np.unique(np.concatenate(sets), return_inverse=True)
            ends = np.cumsum(size)
            rows = np.split(flat, ends[:-1])
            mark = np.zeros(len(known), dtype=np.int64)

            def alike(i, others, rows=rows, size=size, mark=mark):
                hit = np.zeros(len(others), dtype=bool)
                close = np.flatnonzero(100 * np.minimum(size[others], size[i]) >= percent * np.maximum(size[others], size[i]))
                if len(close):
                    mark[rows[i]] = 1
                    chosen = others[close]
                    starts = np.cumsum(size[chosen]) - size[chosen]
                    common = np.add.reduceat(mark[np.concatenate([rows[j] for j in chosen])], starts)
                    mark[rows[i]] = 0
                    hit[close] = 100 * common >= percent * (size[i] + size[chosen] - common)
                return hit

            found.extend((ids[i], ids[j]) for i, j in spanning_links(len(ids), alike))
        return pd.DataFrame(found, columns=["a", "b"], dtype=np.int64)

    return work


def _full_sets(docs: DataFrame, words: int) -> DataFrame:
    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            hashes, offsets = shingle_sets(frame["text"], words)
            sets = [hashes[a:b].tobytes() for a, b in zip(offsets, offsets[1:])]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "cluster": frame["cluster"], "n_shingles": np.diff(offsets), "shingles": sets})

    return docs.mapInPandas(run, "doc_id long, cluster long, n_shingles long, shingles binary")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    Two documents are linked if their sets of distinct ``words``-word shingles have 100 * |intersection| >=
    ``percent`` * |union|.  component_id is the smallest doc_id reachable over links, itself included; kept
    marks that document.  Null and blank texts have no shingles and are linked with nothing; a text shorter
    than ``words`` words is compared as one shingle.  Rows repeated under one doc_id stay repeated rows of
    one component; a null doc_id is a document of its own (component null, kept).  Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    sketches = written(_sketches(docs, words), "near-duplicate-sketches")
    same = ["n_shingles", "same_1", "same_2"]
    linked = sketches.where("n_shingles > 0 and doc_id is not null")
    first = linked.groupBy(*same).agg(F.min_by(F.struct("doc_id", "signature"), "doc_id").alias("first"))
    first = written(first.select("first.*", *same), "near-duplicate-representatives")

    bands = first.select("doc_id", "signature", F.explode(F.sequence(F.lit(0), F.lit(SLOTS // ROWS - 1))).alias("band"))
    bands = bands.select("doc_id", F.xxhash64("band", F.substring("signature", F.col("band") * ROWS + 1, F.lit(ROWS))).alias("key"))
    meetings = dealt_in_blocks(sharing_keys(bands), "key", F.ceil(F.col("members") / BLOCK_MEMBERS), "doc_id")
    meetings = meetings.join(first.select("doc_id", "n_shingles", "signature"), "doc_id").select("meeting", "doc_id", "n_shingles", "signature")
    loose = components(per_sorted_group(meetings, "meeting", _loose_links(percent / 100), "a long, b long"))

    members = loose.select(F.col("node").alias("doc_id"), F.col("component").alias("cluster"))
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(members, "doc_id")
    sets = written(_full_sets(texts, words), "near-duplicate-sets")
    weight = sets.groupBy("cluster").agg(F.sum("n_shingles").alias("shingles_in_all"))
    dealt = dealt_in_blocks(sets.join(weight, "cluster"), "cluster", F.ceil(F.col("shingles_in_all") / BLOCK_SHINGLES), "doc_id")
    exact = per_sorted_group(dealt.select("meeting", "doc_id", "shingles"), "meeting", _exact_links(words, percent), "a long, b long")
    joined = components(exact)

    groups = first.select(F.col("doc_id").alias("node"), *same).join(joined, "node", "left")
    groups = groups.select(*same, F.coalesce("component", "node").alias("component_id"))
    out = sketches.select("doc_id", *same).join(groups, same, "left")
    component = F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("component_id")).otherwise(F.col("doc_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def without_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest doc_id; columns unchanged.

    Rows that share a doc_id are one document, of which the first row by text and other columns stays.  Rows without
    an id stay.
    """
    dropped = near_duplicates(docs, words, percent).where(~F.col("kept")).select("doc_id").distinct()
    sortable = [name for name, kind in docs.dtypes if name not in ("doc_id", "text") and "map<" not in kind and kind != "variant"]
    first = F.row_number().over(Window.partitionBy("doc_id").orderBy("text", *sortable))
    known = docs.where("doc_id is not null").join(dropped, "doc_id", "left_anti").select("*", first.alias("row of " + "".join(docs.columns)))
    return known.where(known[known.columns[-1]] == 1).select(docs.columns).unionByName(docs.where("doc_id is null"))
