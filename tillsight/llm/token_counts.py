"""Exact token counts of whole texts under a byte-level BPE vocabulary, merged as ragged arrays.

Texts are cut into pre-tokens.  The distinct new pre-tokens of a batch lie end to end in one numpy array;
in each round every pre-token applies its lowest-ranked pair at all places at once, until none has a pair
left.  The symbols that survive are its tokens.  Very long pre-tokens, which need thousands of rounds, keep a list of
places per rank, so that a round touches only the places it merges.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.tokenizers import byte_letters, local_path, share
from tillsight.workspace import ship_package

#: How byte-level vocabularies of this family cut a text into pre-tokens.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Pieces of text whose count a worker remembers, and the longest one worth remembering.
REMEMBERED, LONGEST = 1_000_000, 64
NO_RANK = np.iinfo(np.int64).max
#: Bytes from which a pre-token is merged on its own.
LONG_WORD = 4096


def every_second(follows: np.ndarray) -> np.ndarray:
    """Which of some places to merge, in order, where ``follows`` marks those that overlap the one before.

    In a run such as "aaaa" neighbouring pairs overlap: every second one counts, from the left.
    """
    place = np.arange(len(follows))
    return (place - np.maximum.accumulate(np.where(follows, 0, place))) % 2 == 0


class PairMerger:
    """Counts the symbols that byte-level BPE leaves of each pre-token."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        letters = byte_letters()
        self.symbol = np.array([vocabulary[letter] for letter in letters], dtype=np.int64)
        pairs = np.array([(vocabulary[a] << 32) | vocabulary[b] for a, b in merges], dtype=np.int64)
        order = np.argsort(pairs)
        self.pairs, self.ranks = pairs[order], order.astype(np.int64)
        self.made = np.array([vocabulary[a + b] for a, b in merges], dtype=np.int64)

    def ranked(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = (left << 32) | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.ranks[at], NO_RANK)

    def count_long(self, word: bytes) -> int:
        """Tokens of one long pre-token: the places of each rank wait together, and the lowest rank is merged first."""
        size = len(word)
        symbols = np.r_[self.symbol[np.frombuffer(word, dtype=np.uint8)], 0]
        after, before = np.arange(1, size + 2), np.arange(-1, size)
        rank = np.full(size + 1, NO_RANK)
        waiting: dict[int, list[np.ndarray]] = {}
        ranks: list[int] = []

        def look(places: np.ndarray) -> None:
            """Rank the pairs that begin at ``places`` anew."""
            places = places[after[places] < size]
            rank[places] = self.ranked(symbols[places], symbols[after[places]])
            places = places[rank[places] != NO_RANK]
            places = places[np.argsort(rank[places], kind="stable")]
            found, starts = np.unique(rank[places], return_index=True)
            for value, group in zip(found.tolist(), np.split(places, starts[1:]), strict=False):
                if value not in waiting:
                    heapq.heappush(ranks, value)
                waiting.setdefault(value, []).append(group)

        look(np.arange(size))
        left = size
        while ranks:
            lowest = heapq.heappop(ranks)
            places = np.unique(np.concatenate(waiting.pop(lowest)))
            places = places[rank[places] == lowest]
            if not len(places):
                continue
            merged = places[every_second(np.r_[False, after[places[:-1]] == places[1:]])]
            gone = after[merged]
            symbols[merged] = self.made[lowest]
            rank[gone] = rank[merged] = NO_RANK
            after[merged] = after[gone]
            before[after[merged]] = merged
            left -= len(merged)
            earlier = before[merged]
            earlier = earlier[earlier >= 0]
            rank[earlier] = NO_RANK
            look(np.unique(np.r_[earlier, merged]))
        return left

    def counts(self, words: list[bytes]) -> np.ndarray:
        """Tokens of each non-empty pre-token, given as bytes."""
        if any(len(word) >= LONG_WORD for word in words):
            is_long = np.array([len(word) >= LONG_WORD for word in words])
            result = np.zeros(len(words), dtype=np.int64)
            result[is_long] = [self.count_long(word) for word in words if len(word) >= LONG_WORD]
            result[~is_long] = self.counts([word for word in words if len(word) < LONG_WORD])
            return result
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        symbols = self.symbol[np.frombuffer(b"".join(words), dtype=np.uint8)]
        word = np.repeat(np.arange(len(words)), lengths)
        result = lengths.copy()
        rank = np.full(len(symbols), NO_RANK)
        inner = np.flatnonzero(word[1:] == word[:-1])
        rank[inner] = self.ranked(symbols[inner], symbols[inner + 1])
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            lowest = np.minimum.reduceat(rank, starts)
            sizes = np.diff(np.r_[starts, len(symbols)])
            going = lowest != NO_RANK
            result[word[starts[~going]]] = sizes[~going]
            keep = np.repeat(going, sizes)
            symbols, word, rank = symbols[keep], word[keep], rank[keep]
            if not len(symbols):
                break
            chosen = rank == np.repeat(lowest[going], sizes[going])
            merged = np.flatnonzero(chosen & every_second(chosen & np.r_[False, chosen[:-1]]))
            symbols[merged] = self.made[rank[merged]]
            stays = np.ones(len(symbols), dtype=bool)
            stays[merged + 1] = False
            changed = np.zeros(len(symbols), dtype=bool)
            changed[merged] = True
            symbols, word, rank, changed = symbols[stays], word[stays], rank[stays], changed[stays]
            anew = np.flatnonzero(changed | np.r_[changed[1:], False])
            after = np.minimum(anew + 1, len(symbols) - 1)
            inside = (anew < after) & (word[anew] == word[after])
            rank[anew] = np.where(inside, self.ranked(symbols[anew], symbols[after]), NO_RANK)
        return result


class TextCounter:
    """Counts tokens of whole texts, remembering the counts of frequent pieces."""

    def __init__(self, path: str):
        import regex

        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        merges = [tuple(pair.split(" ")) if isinstance(pair, str) else tuple(pair) for pair in content["model"]["merges"]]
        self.merger = PairMerger(content["model"]["vocab"], merges)
        self.pre_tokens = regex.compile(PRE_TOKEN)
        special = sorted((token["content"] for token in content["added_tokens"]), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special))) if special else None
        self.marks = special
        self.wide_gap = re.compile(r" \s")
        self.known: dict[str, int] = {}

    def pieces(self, text: str) -> list[str]:
        """Cut ``text`` at its spaces, which no pre-token spans unless white space follows a space.

        A piece stands for itself with the space before it; one that starts with a space stands for the rest.
        """
        if self.wide_gap.search(text):
            return [" " + text]
        first, *others = text.split(" ")
        return [" " + first, *others] if first else others

    def counts(self, texts: Iterable[str | None]) -> list[int]:
        rows, marks = [], []
        for text in texts:
            parts = [text or ""]
            if self.special and any(mark in parts[0] for mark in self.marks):
                parts = self.special.split(parts[0])
            marks.append(len(parts) - 1)
            rows.append(self.pieces(parts[0]) if len(parts) == 1 and parts[0] else [piece for part in parts if part for piece in self.pieces(part)])
        known = self.known
        new = list(set().union(*rows).difference(known))
        cut = [self.pre_tokens.findall(piece[1:] if piece[:1] == " " else " " + piece) for piece in new]
        words = list(set().union(*cut))
        sizes = dict(zip(words, self.merger.counts([word.encode("utf-8", "replace") for word in words]).tolist(), strict=True))
        known.update(zip(new, [sum(map(sizes.__getitem__, row)) for row in cut], strict=True))
        result = [mark + sum(map(known.__getitem__, row)) for row, mark in zip(rows, marks, strict=True)]
        if len(known) > REMEMBERED:
            known.clear()
        for piece in new:
            if len(piece) > LONGEST:
                known.pop(piece, None)
        return result


@lru_cache(maxsize=2)
def counter(name: str) -> TextCounter:
    return TextCounter(local_path(name))


def token_counts(docs: DataFrame, tokenizer_file: str, limit: int = 512) -> DataFrame:
    """One row per document: doc_id, n_bytes (UTF-8), n_tokens, over_limit (n_tokens > ``limit``).

    ``tokenizer_file`` is a byte-level BPE in the tokenizers library's JSON form; counts are those the library
    gives for the whole text without added special tokens.  A special string inside a text counts as one
    token.  Null and empty texts have no bytes and no tokens.  Ids, nulls and repeated rows pass through;
    other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    name = share(spark, tokenizer_file)

    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counting = counter(name)
        for frame in frames:
            for start in range(0, len(frame), 1000):
                part = frame.iloc[start : start + 1000]
                yield pd.DataFrame({"doc_id": part["doc_id"], "n_bytes": part["n_bytes"], "n_tokens": counting.counts(part["text"])})

    texts = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), F.col("text").cast("string"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    counted = texts.mapInPandas(run, f"doc_id {kind}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
