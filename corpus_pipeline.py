"""From raw documents to token files: score, thin out, clean, mix and encode a training corpus.

Each stage takes the documents that the stage before it kept and returns a DataFrame; all but the last return
the columns of the documents table.
"""

from pyspark.sql import DataFrame, SparkSession

from tillsight.llm.contamination import without_contamination
from tillsight.llm.mixing import mix_sources
from tillsight.llm.near_duplicates import without_near_duplicates
from tillsight.llm.quality import good_documents
from tillsight.llm.token_files import read_token_files, token_digests, write_token_files
from tillsight.llm.tokenizers import default_path
from tillsight.workspace import run_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the quality model rejects."""
    return good_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose five-word shingles overlap by 80 percent or more."""
    return without_near_duplicates(docs, words=5, percent=80)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold benchmark items."""
    return without_contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw each source by its weight in the mixture; a document comes once for every pass that takes it."""
    return mix_sources(docs, number=None)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files; returns position, length and checksum of every document in them."""
    folder = run_folder(spark, "corpus-tokens")
    write_token_files(docs, folder, default_path("word_bpe_49k.json"))
    return token_digests(read_token_files(spark, folder))


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("mixture", mix_to_weights),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each written to the work folder and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        folder = run_folder(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
