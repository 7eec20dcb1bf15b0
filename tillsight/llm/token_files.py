"""Token ids of whole texts as Parquet list columns, sorted by document id.

Ids are dictionary-encoded; row groups and pages are kept small and carry page indexes, so a reader can fetch
the tokens of a range of documents, or only the lengths and positions, without touching the rest.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillsight.llm.tokenizers import local_path, share, spelled
from tillsight.workspace import ship_package

#: A word of letters that the vocabulary's normaliser only lower-cases, with an optional full stop or comma.
PLAIN_WORD = re.compile("([A-Za-zß-öø-ÿÀ-ÖØ-Þ]+)([.,]?)")
#: White space to Python that is none to the vocabulary's normaliser; texts with it are encoded as a whole.
NOT_A_GAP = re.compile("[\x1c-\x1f]")
#: Words whose ids a worker remembers, and the longest one worth remembering.
REMEMBERED, LONGEST = 1_000_000, 40


class WordIds(dict):
    """Ids of each white-space separated word, as bytes of 32-bit integers, encoded at first use.

    For vocabularies that drop white space and never merge across it, a text's ids are those of its words in a
    row.  Plain words skip the normaliser and go straight to the library's merge model.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model

    def whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, word: str) -> bytes:
        plain = PLAIN_WORD.fullmatch(word)
        if not plain:
            ids = self.whole(word)
        elif plain[2] or plain[1] != plain[1].lower():
            ids = self[plain[1].lower()] + (self[plain[2]] if plain[2] else b"")
        else:
            ids = array("I", [token.id for token in self.model.tokenize(word if word.isascii() else spelled(word))]).tobytes()
        if len(word) <= LONGEST:
            self[word] = ids
        return ids

    def encoded(self, text: str) -> bytes:
        if NOT_A_GAP.search(text):
            return self.whole(text)
        if len(self) > REMEMBERED:
            self.clear()
        return b"".join(map(self.__getitem__, text.split()))


@lru_cache(maxsize=2)
def word_ids(name: str) -> WordIds:
    return WordIds(local_path(name))


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 1) -> None:
    """Write doc_id, tokens and positions of every document to ``folder``, in ascending doc_id order.

    Each document's ids end with ``end_id``; a null or blank text has only that one.  Null ids come first,
    documents that share an id follow each other in the order of their texts.  The texts, not the longer id
    lists, are sorted; each task then encodes its range of documents as a stream.
    """
    spark = docs.sparkSession
    ship_package(spark)
    name = share(spark, tokenizer_file)
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, shard int, start_in_shard long, n_tokens int, tokens array<int>"

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end, before = word_ids(name), np.array([end_id], dtype="<u4").tobytes(), 0
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                rows = [words.encoded(text or "") + end for text in part.column("text").to_pylist()]
                sizes = np.fromiter(map(len, rows), dtype=np.int64, count=len(rows)) // 4
                ends = np.cumsum(sizes)
                ids = pa.array(np.frombuffer(b"".join(rows), dtype="<i4"))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"), part.column("shard"), pa.array(before + ends - sizes), pa.array(sizes.astype(np.int32)),
                        pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int32)), ids),
                    ],
                    names=["doc_id", "shard", "start_in_shard", "n_tokens", "tokens"],
                )
                before += int(ends[-1])

    texts = docs.select("doc_id", F.col("text").cast("string")).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    encoded = texts.select("doc_id", F.spark_partition_id().alias("shard"), "text").mapInArrow(run, schema)
    writer = encoded.write.option("parquet.enable.dictionary", "true").option("parquet.block.size", 32 << 20)
    writer.option("parquet.page.size", 256 << 10).option("parquet.page.row.count.limit", 1000).option("compression", "zstd").parquet(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and tokens; columns not used are not read."""
    files = spark.read.parquet(folder)
    shards = files.groupBy("shard").agg(F.sum("n_tokens").alias("tokens_in_shard"))
    before = F.sum("tokens_in_shard").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    offsets = shards.select("shard", F.coalesce(before, F.lit(0)).alias("offset"))
    start = F.col("offset") + F.col("start_in_shard")
    return files.join(F.broadcast(offsets), "shard").select("doc_id", start.alias("start"), F.col("n_tokens").cast("long").alias("n_tokens"), "tokens")


def token_digests(files: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32, the CRC-32 of the ids as little-endian 32-bit integers."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("tokens")
            ids = np.asarray(lists.values).astype("<u4", copy=False)
            ends = np.asarray(lists.offsets)
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends, ends[1:], strict=False)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "start", "n_tokens")), pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    ship_package(files.sparkSession)
    kind = files.schema["doc_id"].dataType.simpleString()
    return files.select("doc_id", "start", "n_tokens", "tokens").mapInArrow(run, f"doc_id {kind}, start long, n_tokens long, ids_crc32 long")
