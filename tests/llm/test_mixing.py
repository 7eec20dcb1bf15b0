"""Mixture weights against a direct search, and drawn tokens against the budget."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import tillsight.llm.mixing as module
from tillsight.llm.mixing import mix_sources, pieces, source_weights


@pytest.mark.parametrize(("entropy", "repeats"), [(0.9, 100), (1.0, 2.0), (1.0, 1000), (0.1, 5)])
def test_exponent_is_the_flattest_allowed(spark, entropy, repeats):
    tokens = [1000, 300, 50, 5]
    rows = source_weights(spark.createDataFrame([(f"s{i}", t, 1) for i, t in enumerate(tokens)], "source string, tokens long, documents long"), entropy, repeats, None).collect()

    def weights(exponent):
        raw = [(t / sum(tokens)) ** exponent for t in tokens]
        return [r / sum(raw) for r in raw]

    def allowed(exponent):
        w = weights(exponent)
        return -sum(x * math.log(x) for x in w) <= entropy * math.log(4) + 1e-12 and max(x * sum(tokens) / t for x, t in zip(w, tokens, strict=True)) <= repeats

    best = next((k / 10_000 for k in range(10_001) if allowed(k / 10_000)), 1.0)
    assert rows[0].exponent == pytest.approx(best, abs=2e-4)
    assert [r.weight for r in sorted(rows)] == pytest.approx(weights(rows[0].exponent))


@pytest.mark.parametrize("block", [5_000, 7])
def test_drawn_tokens_fill_the_budget(spark, monkeypatch, block):
    monkeypatch.setattr(module, "BLOCK_DOCUMENTS", block)
    draw = random.Random(2)
    rows = [(i, "w " * draw.randrange(1, 40), draw.choice(["big"] * 8 + ["mid", None, "mid"] + ["small"])) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    size, total = {i: text.count("w") for i, text, _ in rows}, Counter()
    for i, _, source in rows:
        total[source] += size[i]
    shares = source_weights(spark.createDataFrame([(s, t, 1) for s, t in total.items()], "source string, tokens long, documents long"), 0.98, 4.0, None)
    passes = {r.source: r.passes for r in shares.collect()}
    used, tokens = defaultdict(set), Counter()
    for r in mix_sources(docs, entropy=0.98).collect():
        assert r["pass"] not in used[r.doc_id]
        used[r.doc_id].add(r["pass"])
        tokens[r.source] += size[r.doc_id]
    for source, t in total.items():
        assert 0 <= passes[source] * t - tokens[source] < 40
    for i, _, source in rows:
        assert len(used[i]) in (math.floor(passes[source]), math.floor(passes[source]) + 1)


def test_odd_rows(spark):
    schema = "doc_id long, text string, source string, pass string, tokens long"
    rows = [(1, None, "empty", "x", 0), (2, "a b", "s", None, 1), (2, "a b", "s", None, 1), (None, "c", None, None, 1)]
    found = mix_sources(spark.createDataFrame(rows, schema), repeats=1.0)
    assert found.columns == ["doc_id", "text", "source", "tokens", "pass"]
    assert sorted((r.doc_id or 0, r["pass"]) for r in found.collect()) == [(0, 1), (1, 1), (2, 1), (2, 1)]
    assert mix_sources(spark.createDataFrame([], schema)).count() == 0


def test_pieces_need_no_spaces(spark):
    texts = {"the small cat": 3, "internationalisation": 3, "我们今天去公园": 7, "これはペンです": 7, "a=b;c(12345)": 9, "été naïve": 2, " \n": 0, None: 0}
    rows = spark.createDataFrame([(text,) for text in texts], "text string").select("text", pieces(F.col("text")).alias("n")).collect()
    assert {r.text: r.n for r in rows} == texts


@pytest.mark.parametrize("own", ["pass", "Pass", "tokens", "block", "key"])
def test_columns_of_any_name_are_kept(spark, own):
    docs = spark.createDataFrame([(i, "a b c", "x", f"own {i}") for i in range(5)], f"doc_id long, text string, source string, `{own}` string")
    drawn = mix_sources(docs, number=None)
    assert drawn.columns == docs.columns and {r[own] for r in drawn.collect()} == {f"own {i}" for i in range(5)}
    assert {r["pass"] for r in mix_sources(docs).collect()} == {1}
