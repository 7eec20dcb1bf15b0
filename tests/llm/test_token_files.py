"""Token files read back, against the tokenizers library."""

import os
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tillsight.llm.token_files import WordIds, read_token_files, token_digests, write_token_files

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = [
    "The END, of it. don't we'll", None, "", " \n ", "É été Ünder STRASSE ẞß ΣΑΣ Σ", "a\x1cb c\x85d e f", "x<|endoftext|>y <|STARTOFTEXT|> <|startoftext|>",
    "é Å ﬁ 漢字かな 12345 3.14 ..., ,.", "long" * 3000, "word " * 3000, "İstanbul K ſ",
]


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(PATH)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def words():
    return WordIds(PATH)


def test_files_hold_the_library_ids_in_order(spark, documents, library, tmp_path):
    rows = [(10 * k % 97, text) for k, text in enumerate(TEXTS)] + [(10, "The END, of it. don't we'll")]
    folder = f"{tmp_path}/tokens"
    write_token_files(documents(rows), folder, PATH)
    found = sorted(token_digests(read_token_files(spark, folder)).collect(), key=lambda r: r.start)
    start, ordered = 0, sorted(rows, key=lambda r: (r[0], (r[1] or "").encode()))
    for row, (doc_id, text) in zip(found, ordered, strict=True):
        ids = np.array([*library(text), 1], dtype="<u4")
        assert tuple(row) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes())), repr(text)[:50]
        start += len(ids)
    file = next(f for f in os.listdir(folder) if f.endswith(".parquet"))
    column = pq.ParquetFile(f"{folder}/{file}").metadata.row_group(0).column(4)
    assert column.has_offset_index and any("DICTIONARY" in name for name in column.encodings)


def test_metadata_is_read_without_tokens(spark, documents, tmp_path):
    write_token_files(documents([(1, "a b"), (2, "c")]), f"{tmp_path}/tokens", PATH)
    plan = read_token_files(spark, f"{tmp_path}/tokens").select("doc_id", "start")._jdf.queryExecution().toString()
    assert "tokens:array" not in plan.split("== Physical Plan ==")[1]


def test_empty_table(spark, documents, tmp_path):
    write_token_files(documents([]), f"{tmp_path}/tokens", PATH)
    assert token_digests(read_token_files(spark, f"{tmp_path}/tokens")).count() == 0


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.sampled_from(" \n\t'SstLlAÉé.,!1漢<|>́ßÿŒΣ"), max_size=30))
def test_any_mixture_of_characters(words, library, text):
    assert np.frombuffer(words.encoded(text), dtype="<u4").tolist() == library(text)
