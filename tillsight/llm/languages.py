"""Language of texts by prediction by partial matching: the language whose byte contexts code a text shortest.

For every language a tree of contexts of up to ``ORDER`` bytes holds how often each byte followed.  A byte is coded
in the longest context known; one not seen there costs an escape to the next shorter context, where bytes that the
longer context could have coded are left out.  The counts are frozen after learning, so a code length is a sum over
the text's n-grams, and each different n-gram of a batch is priced once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.groups import written
from tillsight.workspace import ship_package

#: Bytes of the longest context.  A context and its next byte make one number of ORDER + 1 bytes.
ORDER = 4
#: Bytes priced or counted at a time; longer texts come in several pieces.
PIECE = 1 << 21
#: Nodes of all trees together: the size of the model that every task gets.
NODES = 1_000_000
UNKNOWN = "und"


def _last(grams: np.ndarray, count: int) -> np.ndarray:
    """The last ``count`` bytes of n-grams."""
    return grams & ((1 << 8 * count) - 1)


def byte_grams(texts: Iterable[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(texts, sizes, n-grams): every byte of the lower-case texts with the ORDER bytes before it, in pieces.

    A piece has ``sizes[i]`` n-grams of the text with number ``texts[i]``.  Zero bytes stand before each text.
    """
    held: list[bytes] = []
    rows: list[int] = []
    size = 0

    def piece() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        data = np.frombuffer(b"".join(held), dtype=np.uint8)
        sizes = np.array([len(part) for part in held])
        grams = np.zeros(len(data) - ORDER, dtype=np.int64)
        for shift in range(ORDER + 1):
            grams = grams << 8 | data[shift : shift + len(grams)]
        inside = np.ones(len(data), dtype=bool)
        inside[(np.cumsum(sizes)[:, None] - np.arange(1, ORDER + 1)).ravel()] = False
        return np.array(rows), sizes - ORDER, grams[inside[: len(grams)]]

    for row, text in enumerate(texts):
        data = bytes(ORDER) + text.lower().encode("utf-8", "replace")
        for start in range(0, len(data) - ORDER, PIECE):
            held.append(data[start : start + PIECE + ORDER])
            rows.append(row)
            size += len(held[-1])
            if size > PIECE:
                yield piece()
                held, rows, size = [], [], 0
    if held:
        yield piece()


def _places(names: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Places of ``keys`` in the sorted ``names``; a missing one is at the end, where the values below have a zero."""
    at = np.searchsorted(names, keys)
    return np.where(np.append(names, -1)[at] == keys, at, len(names))


class ContextTree:
    """Frozen counts of one language: ``counts`` of n-grams of 1 to ORDER + 1 bytes, as (bytes, gram, count)."""

    def __init__(self, sizes: np.ndarray, grams: np.ndarray, counts: np.ndarray):
        self.levels = []
        for order in range(ORDER + 1):
            own = sizes == order + 1
            ranked = np.argsort(grams[own])
            nodes, count = grams[own][ranked], np.append(counts[own][ranked], 0)
            contexts, first = np.unique(nodes >> 8, return_index=True)
            # How often the shorter context was followed by a byte that this one knows.
            known = self.levels[-1][1][_places(self.levels[-1][0], _last(nodes, order))] if order else np.zeros(len(nodes), dtype=np.int64)
            total, kinds, masked = (np.add.reduceat(np.append(values, 0), np.append(first, len(nodes))) for values in (count[:-1], np.ones_like(known), known))
            self.levels.append((nodes, count, contexts, total, kinds, masked))

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """Exact code length of each n-gram's last byte after the bytes before it."""
        length = np.zeros(len(grams))
        left = np.arange(len(grams))
        masked, hidden = np.zeros((2, len(grams)), dtype=np.int64)
        for order in range(ORDER, -1, -1):
            nodes, count, contexts, total, kinds, longer = self.levels[order]
            gram = _last(grams[left], order + 1)
            at = _places(contexts, gram >> 8)
            seen = count[_places(nodes, gram)]
            fresh = kinds[at] - hidden
            whole = total[at] - masked + fresh
            # A context whose bytes were all ruled out before, or that is unknown, costs nothing to leave.
            length[left] -= np.log2(np.where(whole > 0, np.where(seen > 0, seen, fresh) / np.maximum(whole, 1), 1.0))
            missed = seen == 0
            at, left = at[missed], left[missed]
            masked, hidden = longer[at], kinds[at]
        length[left] += np.log2(256 - hidden)
        return length


def count_grams(texts: DataFrame) -> DataFrame:
    """(lang, gram, count) of all n-grams of ORDER + 1 bytes in ``texts`` (lang, text)."""

    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            codes, names = pd.factorize(frame["lang"])
            for rows, sizes, grams in byte_grams(frame["text"]):
                keys, kinds = pd.factorize(np.repeat(codes[rows], sizes) << 8 * (ORDER + 1) | grams)
                yield pd.DataFrame({"lang": names.to_numpy()[kinds >> 8 * (ORDER + 1)], "gram": _last(kinds, ORDER + 1), "count": np.bincount(keys)})

    counted = texts.select("lang", "text").mapInPandas(run, "lang string, gram long, count long")
    return counted.groupBy("lang", "gram").agg(F.sum("count").alias("count"))


def learn_languages(texts: DataFrame, nodes: int = NODES) -> dict[str, ContextTree]:
    """A context tree for every value of ``lang``, counted over all of ``texts``; rows without lang or text don't count.

    The trees together keep at most ``nodes`` n-grams, each language its most frequent ones.
    """
    ship_package(texts.sparkSession)
    longest = written(count_grams(texts.where("lang is not null and text is not null").select("lang", F.col("text").cast("string").alias("text"))), "language-grams")
    suffixes = F.explode(F.array(*[F.struct(F.lit(size).alias("size"), F.col("gram").bitwiseAND((1 << 8 * size) - 1).alias("gram")) for size in range(1, ORDER + 2)]))
    grams = longest.select("lang", "count", suffixes.alias("s")).groupBy("lang", "s.size", "s.gram").agg(F.sum("count").alias("count"))
    grams = written(grams.withColumn("rank", F.floor(8 * F.log2("count"))), "language-nodes")
    # Frequent n-grams first: a longer one is never more frequent than its parts, so the trees stay whole.
    ranks = grams.groupBy("lang", "rank").agg(F.count("*").alias("nodes"))
    share = nodes // max(ranks.select("lang").distinct().count(), 1)
    kept = ranks.withColumn("nodes", F.sum("nodes").over(Window.partitionBy("lang").orderBy(F.desc("rank")))).where(F.col("nodes") <= share)
    rows = grams.join(F.broadcast(kept.groupBy("lang").agg(F.min("rank").alias("least"))), "lang").where("rank >= least")
    found = rows.select("lang", "size", "gram", "count").toArrow()
    trees = {}
    for lang in sorted(found["lang"].unique().to_pylist()):
        own = found.filter(pc.equal(found["lang"], lang))
        trees[lang] = ContextTree(*(own[c].to_numpy() for c in ("size", "gram", "count")))
    return trees


def held_out(doc_id: Column) -> Column:
    """Documents never learned from: a quarter, by the checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def code_lengths(trees: dict[str, ContextTree], texts: Iterable[str], count: int) -> np.ndarray:
    """Bits of each of ``count`` texts in every language."""
    lengths = np.zeros((count, len(trees)))
    for rows, sizes, grams in byte_grams(texts):
        # In order, so that neighbours lie close together in the trees.
        keys, kinds = pd.factorize(grams, sort=True)
        starts = np.cumsum(sizes) - sizes
        for column, tree in enumerate(trees.values()):
            np.add.at(lengths[:, column], rows, np.add.reduceat(tree.bits(kinds)[keys], starts))
    return lengths


def predict_languages(docs: DataFrame, trees: dict[str, ContextTree]) -> DataFrame:
    """One row per document: doc_id, held_out, lang_pred, score.

    lang_pred is the language that codes the lower-case text shortest, of equal ones the first by name, and score its
    probability if all languages are as likely beforehand.  A text that is null or has no letter gets ``und`` and 0,
    as does every text if no language was learned.  Repeated rows stay, and other columns are ignored.
    """
    ship_package(docs.sparkSession)
    names = np.array([*trees, UNKNOWN], dtype=object)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        best, score = np.full(len(texts), len(trees)), np.zeros(len(texts))
        some = np.flatnonzero(texts.notna())
        if len(some) and trees:
            lengths = code_lengths(trees, texts.iloc[some], len(some))
            best[some] = lengths.argmin(axis=1)
            score[some] = 1 / np.exp2(np.maximum(lengths.min(axis=1)[:, None] - lengths, -1000)).sum(axis=1)
        return pd.DataFrame({"lang_pred": names[best], "score": score})

    text = F.col("text").cast("string")
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), predict(F.when(text.rlike(r"\p{L}"), text)).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")
