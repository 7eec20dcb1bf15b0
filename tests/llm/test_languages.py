"""Code lengths against a plain byte-by-byte coder, and languages of texts not learned from."""

import math
import os
from collections import Counter, defaultdict

import numpy as np
import pytest

import tillsight.llm.languages as module
from tillsight.llm.languages import ORDER, ContextTree, code_lengths, held_out, learn_languages, predict_languages

TEXTS = ["the theatre then the other thing", "abababac", "", "é à ü", "The\nthird\x00 one"]


def tree_of(texts):
    counts = Counter()
    for text in texts:
        data = bytes(ORDER) + text.lower().encode()
        for end in range(ORDER + 1, len(data) + 1):
            for size in range(1, ORDER + 2):
                counts[size, int.from_bytes(data[end - size : end], "big")] += 1
    sizes, grams = np.array(list(counts)).T
    return ContextTree(sizes, grams, np.array(list(counts.values())))


def plain_bits(learned, text):
    """One byte after the other, with sets of the bytes ruled out."""
    after = defaultdict(Counter)
    for known in learned:
        data = bytes(ORDER) + known.lower().encode()
        for at in range(ORDER, len(data)):
            for order in range(ORDER + 1):
                after[data[at - order : at]][data[at]] += 1
    data, bits = bytes(ORDER) + text.lower().encode(), 0.0
    for at in range(ORDER, len(data)):
        out = set()
        for order in range(ORDER, -1, -1):
            left = {byte: n for byte, n in after[data[at - order : at]].items() if byte not in out}
            if not left:
                continue
            whole = sum(left.values()) + len(left)
            if data[at] in left:
                bits -= math.log2(left[data[at]] / whole)
                break
            bits -= math.log2(len(left) / whole)
            out |= set(left)
        else:
            bits += math.log2(256 - len(out))
    return bits


@pytest.mark.parametrize("piece", [1 << 21, 7])
def test_code_lengths_equal_a_plain_coder(monkeypatch, piece):
    monkeypatch.setattr(module, "PIECE", piece)
    texts = [*TEXTS, "then another theatre", "zzz", "x" * 50]
    found = code_lengths({"a": tree_of(TEXTS), "b": tree_of(["zz"])}, texts, len(texts))
    assert np.allclose(found, [[plain_bits(TEXTS, text), plain_bits(["zz"], text)] for text in texts])


def test_chances_of_all_next_bytes_add_up_to_one():
    tree = tree_of(TEXTS)
    for context in (b"\0\0\0\0", b" the", b"abab", b"qqqq", b"xyze"):
        grams = np.array([int.from_bytes(context + bytes([byte]), "big") for byte in range(256)])
        assert np.isclose(np.exp2(-tree.bits(grams)).sum(), 1)


def test_learned_trees_hold_the_counts_of_all_texts(spark):
    table = spark.createDataFrame([("a", t) for t in TEXTS] + [("b", "zz"), (None, "no"), ("c", None)], "lang string, text string").repartition(3)
    trees = learn_languages(table)
    assert list(trees) == ["a", "b"]
    for found, made in zip(trees["a"].levels, tree_of(TEXTS).levels, strict=True):
        assert all((x == y).all() for x, y in zip(found, made, strict=True))
    few = learn_languages(table, nodes=60)
    assert 0 < sum(len(level[0]) for tree in few.values() for level in tree.levels) <= 60
    grams = np.array([int.from_bytes(b" the" + bytes([byte]), "big") for byte in range(256)])
    assert np.isclose(np.exp2(-few["a"].bits(grams)).sum(), 1)


def test_languages_of_documents_not_learned_from(spark):
    from pyspark.sql import functions as F

    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    trees = learn_languages(docs.where(~held_out(F.col("doc_id"))))
    rows = predict_languages(docs, trees).join(docs.select("doc_id", "lang"), "doc_id").where("held_out and lang_pred <> 'und'").collect()
    assert len(rows) > 100 and np.mean([r.lang_pred == r.lang for r in rows]) > 0.98


def test_odd_texts(spark, documents):
    trees = {"de": tree_of(["der die das"]), "en": tree_of(["the of and"])}
    rows = predict_languages(documents([(1, None), (2, ""), (3, "12 !"), (4, "the THE"), (4, "the THE"), (None, "das"), (6, "das " * 300_000), (7, "\U0001f600")]), trees).collect()
    assert [(r.doc_id, r.lang_pred) for r in rows] == [(1, "und"), (2, "und"), (3, "und"), (4, "en"), (4, "en"), (None, "de"), (6, "de"), (7, "und")]
    assert all(0 <= r.score <= 1 for r in rows)
    assert predict_languages(documents([]), trees).count() == 0
    nothing = learn_languages(documents([]))
    assert nothing == {} and [r.lang_pred for r in predict_languages(documents([(1, "the")]), nothing).collect()] == ["und"]
