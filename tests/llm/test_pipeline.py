"""The stages of the corpus pipeline on a small table: each takes what the one before it kept."""

import shutil

from helpers import data_dir

import corpus_pipeline


def test_stages_follow_each_other(spark, tmp_path, documents):
    source = data_dir("sf0.001")
    for name in ("labels", "benchmark"):
        shutil.copy(f"{source}/{name}.parquet", tmp_path)
    docs = spark.read.parquet(f"{source}/documents.parquet")
    leak = spark.read.parquet(f"{source}/benchmark.parquet").where("length(text) > 100").first().text
    prose = docs.where("lang = 'en'").orderBy("doc_id").first().text
    # Made up for this test: a copy with a few other words, a benchmark item within prose, and two texts under one id.
    added = documents([(900_001, prose + " and some more"), (900_002, prose + " " + leak), (900_003, "one text"), (900_003, "another text")])
    docs = docs.unionByName(added.select(docs.columns))
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, str(tmp_path))
        assert found.columns == docs.columns
        found.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        kept[name] = [row.doc_id for row in docs.select("doc_id").collect()]
    before = kept["quality"]
    assert set(before) >= set(kept["near_duplicates"]) >= set(kept["decontamination"]) >= set(kept["mixture"])
    assert len(set(kept["near_duplicates"])) == len(kept["near_duplicates"]) < len(before)
    assert 900_001 not in kept["near_duplicates"] or 900_002 not in kept["near_duplicates"]
    assert 900_002 not in kept["decontamination"]
    tokens = corpus_pipeline.write_tokens(spark, docs, str(tmp_path))
    assert sorted(row.doc_id for row in tokens.collect()) == sorted(kept["mixture"])
