"""Planted benchmark passages, whole and edited, against a plain alignment in Python."""

import random

import numpy as np

import tillsight.llm.contamination as module
from tillsight.llm.contamination import alignment, find_contamination


def plain_alignment(a, b):
    table, best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)], 0
    for i, x in enumerate(a, 1):
        for j, y in enumerate(b, 1):
            table[i][j] = max(0, table[i - 1][j - 1] + (1 if x == y else -1), table[i - 1][j] - 1, table[i][j - 1] - 1)
            best = max(best, table[i][j])
    return best


def test_alignment_equals_the_textbook_form():
    draw = random.Random(4)
    for _ in range(60):
        item = [draw.randrange(6) for _ in range(draw.randrange(1, 12))]
        passages = [[draw.randrange(6) for _ in range(draw.randrange(1, 20))] for _ in range(5)]
        best, _ = alignment(np.array(item, dtype=np.uint64), [np.array(p, dtype=np.uint64) for p in passages])
        assert best.tolist() == [plain_alignment(item, p) for p in passages]


def test_planted_passages_are_found_and_clean_documents_left(spark, documents, monkeypatch):
    draw = random.Random(9)
    vocabulary = [f"w{k}" for k in range(3000)]
    prose = lambda n: [draw.choice(vocabulary) for _ in range(n)]
    items = {i: prose(draw.randrange(12, 60)) for i in range(20)}
    texts, leaks = {}, set()
    for doc in range(200):
        words = prose(draw.randrange(20, 300))
        if doc % 4 == 0:
            item = draw.randrange(20)
            copy = list(items[item])
            for _ in range(len(copy) // 8):
                copy[draw.randrange(len(copy))] = "edited"
            words[10:10] = [w.upper() + "," for w in copy]
            leaks.add((doc, item))
        texts[doc] = " ".join(words)
    texts |= {200: None, 201: "", 202: " ".join(items[3][:5])}
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()] + [(90, None), (91, "one two"), (None, "x y z")], "item_id long, text string")
    rows = [*texts.items(), (0, texts[0])]
    assert {(r.doc_id, r.item_id) for r in find_contamination(documents(rows), benchmark).collect()} == leaks
    monkeypatch.setattr(module, "ITEMS_IN_PASS", 8)
    assert {(r.doc_id, r.item_id) for r in find_contamination(documents(rows), benchmark).collect()} == leaks
    assert find_contamination(documents([]), benchmark).count() == 0
    assert find_contamination(documents(rows), benchmark.limit(0)).count() == 0


def test_edited_passage_is_found_however_many_documents_hold_it(spark, documents):
    item = [f"w{k}" for k in range(40)]
    edited = ["edited" if k % 6 == 2 else word for k, word in enumerate(item)]
    rows = [(0, " ".join(item))] + [(doc, f"prose{doc} " + " ".join(edited)) for doc in range(1, 31)]
    found = {r.doc_id: r.score for r in find_contamination(documents(rows), spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")).collect()}
    assert found == {0: 1.0} | dict.fromkeys(range(1, 31), 0.65)


def test_search_finds_all_that_aligning_everything_finds(spark, documents):
    draw = random.Random(11)
    # Few words, so that many passages lie close to the least score.
    prose = lambda n: [f"w{draw.randrange(25)}" for _ in range(n)]
    items = {i: prose(draw.randrange(3, 16)) for i in range(40)}
    texts = {}
    for doc in range(150):
        copy = list(items[draw.randrange(40)])
        for _ in range(draw.randrange(0, 6)):
            at = draw.randrange(len(copy) + 1)
            copy[at : at + draw.randrange(2)] = prose(draw.randrange(2))
        texts[doc] = prose(draw.randrange(0, 12)) + copy + prose(draw.randrange(0, 12))
    expected = {
        (doc, item): score for doc, words in texts.items() for item, wanted in items.items() if (score := plain_alignment(wanted, words) / len(wanted)) >= 0.5
    }
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()], "item_id long, text string")
    found = find_contamination(documents([(doc, " ".join(words)) for doc, words in texts.items()]), benchmark).collect()
    assert len(expected) > 200 and {(r.doc_id, r.item_id): r.score for r in found} == expected


def test_words_put_in_between_do_not_hide_a_copy(spark, documents):
    item = [f"w{k}" for k in range(40)]
    copy = " ".join(word + " inserted" * (k % 2 and k < 39) for k, word in enumerate(item))
    found = find_contamination(documents([(1, copy)]), spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")).collect()
    assert [(r.doc_id, r.score) for r in found] == [(1, 0.525)]


def test_a_common_opening_is_not_looked_for(spark, documents):
    opening = [f"o{k}" for k in range(10)]
    items = [(i, " ".join(opening + [f"i{i}w{k}" for k in range(12)])) for i in range(300)]
    docs = documents([(doc, " ".join(opening)) for doc in range(50)] + [(99, items[5][1])])
    index = module.seed_index(docs, spark.createDataFrame(items, "item_id long, text string").toPandas(), 0.5)
    # Twelve of 21 pairs are needed, and each item has as many of its own.
    assert index.groupby("item_id").size().eq(12).all() and index["pair"].duplicated().sum() == 0
    assert [(r.doc_id, r.item_id) for r in find_contamination(docs, spark.createDataFrame(items, "item_id long, text string")).collect()] == [(99, 5)]
