"""Documents that hold passages of a benchmark, also edited ones.

A passage that aligns well with an item shares many of its word pairs, whatever was changed, left out or put in.  So it
is enough to look for some pairs of each item, and those that are rarest in the documents are taken.  Around a hit the
passage is cut out; passages that hold enough of their item's words to reach the least score are joined to their items
and scored by Smith-Waterman alignment of the words.
"""

from __future__ import annotations

import math

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.groups import written
from tillsight.llm.shingles import scramble
from tillsight.workspace import ship_package

#: Benchmark items searched for in one pass over the documents; a larger benchmark takes several passes.
ITEMS_IN_PASS = 20_000
#: Pairs of a hit and an item that are looked at together.
HITS_AT_ONCE = 500_000
#: Items of fewer words say nothing: half of them are found everywhere.
LEAST_WORDS = 3
_NO_LETTER = bytes(byte if chr(byte).isalnum() or byte > 127 else 32 for byte in range(256))


def word_hashes(texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all lower-case words without ASCII punctuation, and the offsets of each text."""
    rows = [(text or "").lower().encode("utf-8", "replace").translate(_NO_LETTER).split() for text in texts]
    offsets = np.concatenate([[0], np.cumsum([len(row) for row in rows], dtype=np.int64)])
    flat = np.empty(offsets[-1], dtype=object)
    flat[:] = [word for row in rows for word in row]
    return (pd.util.hash_array(flat, categorize=False) if len(flat) else np.empty(0, dtype=np.uint64)), offsets


def word_pairs(words: np.ndarray) -> np.ndarray:
    """Hash of every word together with the next one."""
    return scramble(scramble(words[:-1]) ^ words[1:])


def pairs_needed(length: int, least_score: float) -> int:
    """Of an item's pairs, how many have to be looked for so that no passage with ``least_score`` is missed.

    With m equal words and e changed, missing or added ones, m - e is at least ``least_score * length``.  Each of the e
    breaks one run of equal words, so at least m - e - 1 of the item's length - 1 pairs are left whole.
    """
    whole = math.ceil(least_score * length - 1e-9) - 1
    return min(length - whole, length - 1)


def _pair_counts(docs: DataFrame, pairs: np.ndarray) -> dict[int, int]:
    """How often each of the sorted ``pairs`` stands in the documents."""

    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(len(pairs), dtype=np.int64)
        for frame in frames:
            for first in range(0, len(frame), 500):
                found = word_pairs(word_hashes(frame["text"].iloc[first : first + 500])[0])
                at = np.minimum(np.searchsorted(pairs, found), len(pairs) - 1)
                counts += np.bincount(at[pairs[at] == found], minlength=len(pairs))
        held = np.flatnonzero(counts)
        yield pd.DataFrame({"pair": held, "count": counts[held]})

    counted = docs.select(F.col("text").cast("string")).mapInPandas(run, "pair long, count long")
    # No more rows than the benchmark has pairs.
    return {row.pair: row["count"] for row in counted.groupBy("pair").agg(F.sum("count").alias("count")).toLocalIterator()}


def seed_index(docs: DataFrame, items: pd.DataFrame, least_score: float) -> pd.DataFrame:
    """The rarest pairs of every item, as many as are needed, with their place in it; sorted by pair."""
    words, offsets = word_hashes(items["text"])
    pairs = {item: word_pairs(words[start:end]) for item, start, end in zip(items["item_id"], offsets, offsets[1:], strict=False) if end - start >= LEAST_WORDS}
    known = np.unique(np.concatenate([np.empty(0, dtype=np.uint64), *pairs.values()]))
    if not len(known):
        return pd.DataFrame(columns=["pair", "item_id", "place", "length"])
    counts = np.zeros(len(known), dtype=np.int64)
    for at, count in _pair_counts(docs, known).items():
        counts[at] = count
    rows = []
    for item, own in pairs.items():
        rarest = np.argsort(counts[np.searchsorted(known, own)], kind="stable")[: pairs_needed(len(own) + 1, least_score)]
        rows.append(pd.DataFrame({"pair": own[rarest], "item_id": item, "place": rarest, "length": len(own) + 1}))
    return pd.concat(rows).sort_values("pair", ignore_index=True)


def _passages(docs: DataFrame, items: pd.DataFrame, index: pd.DataFrame, least_score: float) -> DataFrame:
    seeds, item, place, length = (index[c].to_numpy() for c in ("pair", "item_id", "place", "length"))
    flat, ends = word_hashes(items["text"])
    item_words = {key: flat[start:end] for key, start, end in zip(items["item_id"], ends, ends[1:], strict=False)}

    def can_reach(key: int, passage: np.ndarray) -> bool:
        # An alignment scores at most one for every word of the item that the passage holds.
        wanted = item_words[key]
        return np.isin(wanted, passage).sum() / len(wanted) >= least_score

    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for first in range(0, len(frame), 500):
                part = frame.iloc[first : first + 500]
                words, offsets = word_hashes(part["text"])
                found = word_pairs(words)
                low = np.searchsorted(seeds, found)
                at = np.flatnonzero(seeds[np.minimum(low, len(seeds) - 1)] == found)
                row = np.searchsorted(offsets, at, side="right") - 1
                at, row = at[inside := at + 2 <= offsets[row + 1]], row[inside]
                low = low[at]
                many = np.searchsorted(seeds, found[at], side="right") - low
                # A pair that many items hold gives as many hits: some at a time.
                cuts = np.flatnonzero(np.diff(np.cumsum(many) // HITS_AT_ONCE)) + 1
                for hits in np.split(np.arange(len(at)), cuts):
                    if len(hits):
                        yield from passages_at(part, words, offsets, at[hits], row[hits], low[hits], many[hits])

    def passages_at(part, words, offsets, at, row, low, many) -> Iterator[pd.DataFrame]:
        seed = np.repeat(low, many) + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        at, row = np.repeat(at, many), np.repeat(row, many)
        # So many words can be put in or left out.
        slack = length[seed] - np.ceil(least_score * length[seed] - 1e-9).astype(np.int64) + 1
        hits = pd.DataFrame({"row": row, "item_id": item[seed]})
        hits["start"] = np.maximum(at - place[seed] - slack, offsets[row])
        hits["end"] = np.minimum(at - place[seed] + length[seed] + slack, offsets[row + 1])
        hits = hits.sort_values(["row", "item_id", "start"], ignore_index=True)
        reach = hits.groupby(["row", "item_id"])["end"].cummax()
        new = (hits["start"] > reach.shift(fill_value=-1)) | hits["row"].ne(hits["row"].shift()) | hits["item_id"].ne(hits["item_id"].shift())
        joined = hits.groupby(new.cumsum()).agg(row=("row", "first"), item_id=("item_id", "first"), start=("start", "min"), end=("end", "max"))
        joined = joined[[can_reach(key, words[a:b]) for key, a, b in zip(joined["item_id"], joined["start"], joined["end"], strict=True)]]
        start_word = joined["start"].to_numpy() - offsets[joined["row"]]
        passages = [words[a:b].tobytes() for a, b in zip(joined["start"], joined["end"], strict=True)]
        yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy()[joined["row"]], "item_id": joined["item_id"].to_numpy(), "start_word": start_word, "passage": passages})

    return docs.select("doc_id", F.col("text").cast("string")).mapInPandas(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id long, start_word long, passage binary")


def alignment(item: np.ndarray, passages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Best Smith-Waterman score of ``item`` in each passage, and the place after its last word there.

    A pair of equal words counts 1; a changed, missing or added word counts -1.
    """
    width = max(map(len, passages))
    words = np.zeros((len(passages), width), dtype=np.uint64)
    valid = np.zeros(words.shape, dtype=bool)
    for row, passage in enumerate(passages):
        words[row, : len(passage)], valid[row, : len(passage)] = passage, True
    steps = np.arange(width + 1)
    above = np.zeros((len(passages), width + 1), dtype=np.int64)
    best, end = np.zeros(len(passages), dtype=np.int64), np.zeros(len(passages), dtype=np.int64)
    for word in item:
        score = np.zeros_like(above)
        score[:, 1:] = np.maximum(above[:, :-1] + np.where(valid & (words == word), 1, -1), above[:, 1:] - 1)
        above = np.maximum(np.maximum.accumulate(np.maximum(score, 0) + steps, axis=1) - steps, 0)
        top = above.argmax(axis=1)
        value = above[np.arange(len(passages)), top]
        end = np.where(value > best, top, end)
        best = np.maximum(best, value)
    return best, end


def _scored(passages: DataFrame) -> DataFrame:
    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for item_text, group in frame.groupby("item_text", sort=False):
                item = word_hashes([item_text])[0]
                for first in range(0, len(group), 200):
                    part = group.iloc[first : first + 200]
                    best, end = alignment(item, [np.frombuffer(p, dtype=np.uint64) for p in part["passage"]])
                    yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy(), "item_id": part["item_id"].to_numpy(), "score": best / len(item), "end_word": part["start_word"].to_numpy() + end})

    return passages.mapInPandas(run, f"doc_id {passages.schema['doc_id'].dataType.simpleString()}, item_id long, score double, end_word long")


def find_contamination(docs: DataFrame, benchmark: DataFrame, least_score: float = 0.5) -> DataFrame:
    """One row per document and benchmark item found in it: doc_id, item_id, score, end_word.

    score is the best alignment score over the item's number of words: 1 for a whole copy, less for every changed
    word; rows start at ``least_score``, however many documents hold the passage and whatever was edited.  end_word is
    the place after the best match, in words.  Documents without a match have no row.  Null and blank texts match
    nothing, and items of fewer than three words, or without an id, are not searched for.  Repeated documents give one
    row.  Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("item_id is not null and text is not null").dropDuplicates(["item_id"])
    items = written(items, "benchmark-items")
    passes = -(-items.count() // ITEMS_IN_PASS)
    found = None
    for part in range(passes):
        searched = items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == part).toPandas()
        index = seed_index(docs, searched, least_score)
        if len(index):
            passages = _passages(docs, searched, index, least_score)
            found = passages if found is None else found.unionByName(passages)
    if found is None:
        return docs.limit(0).select("doc_id", F.lit(0).cast("long").alias("item_id"), F.lit(0.0).alias("score"), F.lit(0).cast("long").alias("end_word"))
    found = written(found, "benchmark-passages")
    scored = _scored(found.join(items.withColumnRenamed("text", "item_text"), "item_id"))
    best = scored.where(F.col("score") >= least_score).groupBy("doc_id", "item_id").agg(F.max(F.struct("score", "end_word")).alias("best"))
    return best.select("doc_id", "item_id", "best.score", "best.end_word")


def without_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents in which a benchmark item is found; columns unchanged.

    Documents are taken out by id, so rows without an id stay.
    """
    return docs.join(find_contamination(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
