"""Shared steps on groups of rows."""

from pyspark.sql import functions as F

from tillsight.llm.groups import sharing_keys


def test_exploded_rows_are_not_sent_through_the_driver(spark):
    documents = spark.range(40).select(F.col("id").alias("doc_id"), F.explode(F.sequence(F.lit(0), F.lit(29))).alias("band"))
    keyed = documents.select("doc_id", F.when(F.col("doc_id") < 10, F.col("band")).otherwise(100 * F.col("doc_id") + F.col("band")).alias("key"))
    met = sharing_keys(keyed)
    assert "Broadcast" not in met._jdf.queryExecution().executedPlan().toString()
    assert {tuple(row) for row in met.select("key", "doc_id", "members").collect()} == {(band, i, 10) for band in range(30) for i in range(10)}
