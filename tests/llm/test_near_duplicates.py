"""Near-duplicate groups against all pairs compared in plain Python."""

import random
import re

from tillsight.llm.near_duplicates import near_duplicates


def expected(rows, words, percent):
    sets = {}
    for i, text in rows:
        row = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        size = min(words, len(row))
        sets[i] = {tuple(row[k : k + size]) for k in range(len(row) - size + 1)} if row else set()
    group = {i: i for i in sets}
    while True:
        before = dict(group)
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
        if group == before:
            return {(i, len(sets[i]), group[i], group[i] == i) for i in sets}


def corpus():
    draw = random.Random(5)
    vocabulary = [f"Word{k}" for k in range(400)]
    rows = []
    for _ in range(12):
        text = [draw.choice(vocabulary) for _ in range(draw.choice([3, 12, 60, 300]))]
        for _ in range(6):
            copy = list(text)
            for _ in range(draw.randrange(0, 1 + len(text) // 25)):
                copy[draw.randrange(len(copy))] = draw.choice(vocabulary)
            rows.append((len(rows), draw.choice([" ", "\n", "\t "]).join(copy)))
    odd = [None, "", " \n ", "one", "ONE", "one two", "Été x y z w", "été x y z w"]
    return rows + [(len(rows) + k, text) for k, text in enumerate(odd)]


def result(df, **options):
    return {tuple(r) for r in near_duplicates(df, **options).select("doc_id", "n_shingles", "component_id", "kept").collect()}


def test_groups_equal_all_pairs_compared(documents):
    rows = corpus()
    assert result(documents(rows), words=4) == expected(rows, 4, 80)


def test_large_clusters_are_dealt_in_blocks(documents, monkeypatch):
    import tillsight.llm.near_duplicates as module

    monkeypatch.setattr(module, "BLOCK_SHINGLES", 500)
    monkeypatch.setattr(module, "BLOCK_MEMBERS", 3)
    rows = corpus()
    assert result(documents(rows), words=5) == expected(rows, 5, 80)


def test_empty_table_null_ids_and_repeated_rows(documents):
    assert result(documents([])) == set()
    found = near_duplicates(documents([(3, "a b c d e f"), (3, "a b c d e f"), (None, "a b c d e f"), (1, "a b c d e f")])).collect()
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in found) == [(0, None, True), (1, 1, True), (3, 1, False), (3, 1, False)]
