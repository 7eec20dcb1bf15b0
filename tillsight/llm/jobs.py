"""One ready-made job per corpus operator: ``job(spark, folder)`` reads its whole table and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.centroids import cluster_vectors
from tillsight.llm.contamination import find_contamination
from tillsight.llm.languages import held_out, learn_languages, predict_languages
from tillsight.llm.licenses import scan_licenses
from tillsight.llm.mixing import mix_sources
from tillsight.llm.near_duplicates import near_duplicates
from tillsight.llm.quality import fit_quality, score_quality
from tillsight.llm.secrets import find_secrets
from tillsight.llm.similar_vectors import similar_vectors
from tillsight.llm.token_counts import token_counts
from tillsight.llm.token_files import read_token_files, token_digests, write_token_files
from tillsight.llm.tokenizers import default_path
from tillsight.llm.warc import archived_pages, read_archives, write_archives
from tillsight.workspace import run_folder


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and byte-level BPE tokens of every document, with those over 512 tokens marked."""
    return token_counts(spark.read.parquet(f"{folder}/documents.parquet"), default_path("byte_bpe_50k.json"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles overlap by 80 percent or more."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), words=4, percent=80)


def export_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Position, length and checksum of every document in token files written from the whole table."""
    files = run_folder(spark, "token-files")
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), files, default_path("word_bpe_49k.json"), end_id=1)
    return token_digests(read_token_files(spark, files))


def find_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Known licences that a document, or one of its paragraphs or lines, consists of."""
    return scan_licenses(spark.read.parquet(f"{folder}/documents.parquet"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to WARC files, equal payloads once, and read back from them."""
    return archived_pages(read_archives(write_archives(spark.read.parquet(f"{folder}/pages.parquet"))))


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, access keys, hexadecimal keys and prefixed tokens in every document."""
    return find_secrets(spark.read.parquet(f"{folder}/documents.parquet"))


def draw_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a source mixture near full entropy, once for every pass that takes them."""
    return mix_sources(spark.read.parquet(f"{folder}/documents.parquet"), entropy=0.95, repeats=4.0).select("doc_id", "source", "pass")


def rate_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, by a model learned from the labelled ones."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return score_quality(docs, fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet")))


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold whole or edited benchmark items, with the alignment score."""
    return find_contamination(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))


def group_similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more."""
    return similar_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), cosine=0.95)


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, by context trees learned from three quarters of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return predict_languages(docs, learn_languages(docs.where(~held_out(F.col("doc_id")))))


def cluster_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen clusters of all embeddings, with their inertia."""
    return cluster_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
