"""Whole groups of sorted rows, connected components and written steps, shared by the operators of this folder."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.workspace import run_folder


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back: later steps start from the files."""
    spark = df.sparkSession
    folder = run_folder(spark, name)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def per_sorted_group(df: DataFrame, key: str, work: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Apply ``work`` to whole groups of equal ``key``, many small groups per call.

    Each task reads its sorted rows as a stream and holds back only the last, maybe unfinished, group of a
    batch, so memory is bounded by a batch and the largest group.  ``work`` gets frames with one or more whole
    groups, in key order.
    """

    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for frame in frames:
            if frame.empty:
                continue
            keys = frame[key].to_numpy()
            if held and held[0][key].iloc[0] != keys[-1] or not held and keys[0] != keys[-1]:
                cut = int(np.searchsorted(keys, keys[-1]))
                yield work(pd.concat([*held, frame.iloc[:cut]], ignore_index=True))
                held = []
                frame = frame.iloc[cut:]
            held.append(frame)
        if held:
            yield work(pd.concat(held, ignore_index=True))

    return df.repartition(F.col(key)).sortWithinPartitions(key).mapInPandas(run, schema)


def sharing_keys(keyed: DataFrame) -> DataFrame:
    """Rows of ``keyed`` whose ``key`` other rows have too, with the number of rows that have it as ``members``.

    Both sides are sorted and merged.  ``keyed`` has many exploded rows per document, which Spark's size estimate
    doesn't count; it would take them for a small table and broadcast them all through the driver.
    """
    met = keyed.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    return keyed.hint("merge").join(met, "key")


def dealt_in_blocks(df: DataFrame, group: str, blocks: Column, member: str) -> DataFrame:
    """Deal each group's rows into ``blocks`` blocks and let every two blocks, and each with itself, meet.

    Adds ``block`` and ``meeting``.  Any two members of a group meet somewhere, members of different blocks
    exactly once, and no meeting is larger than two blocks.
    """
    dealt = df.withColumn("_blocks", F.greatest(blocks, F.lit(1)).cast("long")).withColumn("block", F.pmod(F.xxhash64(member), F.col("_blocks")))
    with_each = F.transform(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1), lambda other: F.xxhash64(group, F.least("block", other), F.greatest("block", other)))
    return dealt.withColumn("meeting", F.explode(with_each)).drop("_blocks")


def spanning_links(count: int, alike: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that join everything connected among ``count`` items, without listing all pairs.

    ``alike(i, others)`` tells which of the other items are linked with item i.  Each item is compared only
    with items that nothing has reached yet, so a group of near copies costs about one comparison an item.
    """
    links = []
    left = np.arange(count)
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            item = queue.pop()
            hit = alike(item, left)
            reached, left = left[hit], left[~hit]
            links.extend((int(item), int(other)) for other in reached)
            queue.extend(reached)
    return links


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): the smallest node reachable.

    Each round points all neighbours of a node at its smallest neighbour, first upwards, then downwards,
    which turns every component into a star after a few rounds.  Both steps are a minimum per node and a
    join, so a node with very many links is summed before the shuffle and its rows are spread by the join.
    Rounds are checkpointed; nothing passes through the driver but two numbers a round.
    """
    spark = links.sparkSession
    set_checkpoint_folder(spark)
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        up = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = up.groupBy("a").agg(F.min("b").alias("least"))
        down = up.join(least, "a").select(F.explode(F.array(F.struct("a", "least"), F.struct(F.col("b").alias("a"), "least"))).alias("e"))
        edges = down.select(F.col("e.a").alias("a"), F.col("e.least").alias("b")).where("a <> b").distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def set_checkpoint_folder(spark: SparkSession) -> None:
    """Keep the session's shared checkpoint folder; a session without one gets the work folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(run_folder(spark, "checkpoints"))
