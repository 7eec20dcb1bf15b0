"""Word shingles of whole texts as 64-bit hashes, and SuperMinHash signatures of shingle sets.

Words are the runs of characters other than ASCII white space, with A-Z lower-cased.  A document's set
holds its distinct shingles of ``size`` consecutive words; a text with fewer words has its whole word
sequence as the only shingle, and a text without words (or a null text) has the empty set.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd

_MIX_1 = np.uint64(0x9E3779B97F4A7C15)
_MIX_2 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_3 = np.uint64(0x94D049BB133111EB)


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over the whole range (one-to-one)."""
    x = x + _MIX_1
    x = (x ^ (x >> np.uint64(30))) * _MIX_2
    x = (x ^ (x >> np.uint64(27))) * _MIX_3
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: Iterable[str | None], size: int) -> tuple[np.ndarray, np.ndarray]:
    """The shingle sets of a batch of texts: (all hashes, sorted and distinct per text; offsets)."""
    words = [(text or "").encode("utf-8", "surrogatepass").lower().split() for text in texts]
    counts = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    flat = np.empty(int(counts.sum()), dtype=object)
    flat[:] = [word for row in words for word in row]
    hashed = scramble(pd.util.hash_array(flat, categorize=False)) if len(flat) else np.empty(0, dtype=np.uint64)
    ends = np.cumsum(counts)
    sets = []
    for start, end in zip(ends - counts, ends, strict=True):
        row = hashed[start:end]
        width = min(size, len(row))
        if not width:
            sets.append(row)
            continue
        last = len(row) - width + 1
        joined = np.full(last, width, dtype=np.uint64)
        for shift in range(width):
            joined = scramble(joined ^ row[shift : shift + last])
        sets.append(np.unique(joined))
    offsets = np.concatenate([[0], np.cumsum([len(s) for s in sets], dtype=np.int64)])
    return (np.concatenate(sets) if sets else np.empty(0, dtype=np.uint64)), offsets


def super_minhash(hashes: np.ndarray, offsets: np.ndarray, slots: int) -> np.ndarray:
    """SuperMinHash signatures, one row of ``slots`` 64-bit values per set; ``slots`` must be prime.

    Every element visits all slots once, in an order of its own, and offers slot by slot the value
    rank + fraction; a slot keeps the smallest offer of the set.  As the ranks of one element are a
    permutation, slots are negatively correlated and the similarity estimate varies less than with
    independent hashes.  An element's order is the line (start + rank * step) modulo the prime, which
    visits any two slots at any two ranks equally often, as a full shuffle does.  A set whose slots are
    all taken after rank r is complete, since later offers are larger: long texts stop after a few ranks.
    An empty set has all slots at the largest value.
    """
    rows = len(offsets) - 1
    best = np.full(rows * slots, np.iinfo(np.uint64).max, dtype=np.uint64)
    row = np.repeat(np.arange(rows), np.diff(offsets))
    element = hashes
    lines = scramble(element)
    slot = (lines % np.uint64(slots)).astype(np.int64)
    step = ((lines >> np.uint64(32)) % np.uint64(slots - 1)).astype(np.int64) + 1
    for rank in range(slots):
        if not len(element):
            break
        draw = np.array([rank], dtype=np.uint64)
        offer = (draw << np.uint64(52)) | (scramble(element + draw * _MIX_3) >> np.uint64(12))
        np.minimum.at(best, row * slots + slot, offer)
        full = (best.reshape(rows, slots) >> np.uint64(52)).max(axis=1) <= rank
        going = ~full[row]
        element, row, step, slot = element[going], row[going], step[going], slot[going]
        slot = (slot + step) % slots
    return best.reshape(rows, slots)
