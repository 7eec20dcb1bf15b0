"""Token counts against the tokenizers library itself."""

import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tillsight.llm.token_counts import TextCounter, token_counts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = [
    None, "", " ", "  ", "a\n  b", "a \n\n b", "a\n \nb", " lead", "trail ", "don't we'll I'M 'sx", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa",
    "x<|endoftext|>y <|endoftext|>", "café naïve ДОМ 漢字かな 👩‍👩‍👧", "tab\there\r\nline", "1234567 3.14 ###$$$%%%", " nbsp em", "\x1c\x1f x",
    "the quick brown fox " * 500, "ab" * 5000, "\n" * 50 + "end",
]


@pytest.fixture(scope="module")
def counter():
    return TextCounter(PATH)


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(PATH)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)


def test_counts_equal_the_library(documents, library):
    found = {r.doc_id: r for r in token_counts(documents(list(enumerate(TEXTS))), PATH).collect()}
    for i, text in enumerate(TEXTS):
        size = library(text)
        assert (found[i].n_bytes, found[i].n_tokens, found[i].over_limit) == (len((text or "").encode()), size, size > 512), repr(text)[:60]
    assert token_counts(documents([]), PATH).count() == 0


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(" \n\t'saAbt.,!1é漢  <|"), max_size=40), max_size=5))
def test_any_mixture_of_white_space(counter, library, texts):
    assert counter.counts(texts) == [library(text) for text in texts]


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet=st.sampled_from("abethé漢="), min_size=1, max_size=60), st.integers(1, 40))
def test_long_words_are_counted_alike(counter, piece, times):
    word = (piece * times).encode()
    assert counter.merger.count_long(word) == counter.merger.counts([word])[0]


def test_one_unbroken_text(counter, library):
    draw = random.Random(3)
    texts = ["".join(draw.choice("etaoinshrdlu") for _ in range(200_000)), "a" * 9_999, "é" * 7_001, "漢字" * 5_000]
    assert counter.counts(texts) == [library(text) for text in texts]
