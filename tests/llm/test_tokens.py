import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from voltgrid.llm import tokens

PATH = os.path.join(os.environ["TOKENIZER_DIR"], tokens.VOCABULARY)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


COUNTER = tokens.TokenCounter(tokens.load_merges(PATH))
LIBRARY = Tokenizer.from_file(PATH)


def test_documents_match_the_library(spark, small_dir, library):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    shared = tokens.broadcast_vocabulary(spark)
    for row in docs.select("text", tokens.token_count(docs.text, shared).alias("n")).collect():
        assert row.n == len(library.encode(row.text or "", add_special_tokens=False).ids)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.characters(exclude_categories=["Cs", "Cn", "Co"])), max_size=4))
def test_any_text_matches_the_library(texts):
    assert COUNTER.count(texts) == [len(LIBRARY.encode(t, add_special_tokens=False).ids) for t in texts]


def test_fast_split_equals_the_full_pattern():
    common = [chr(c) for c in range(0x2030) if tokens._COMMON.fullmatch(chr(c))]
    rng = random.Random(0)
    for _ in range(300):
        text = "".join(rng.choices(common, k=60) + rng.choices(" '\n_s1é.", k=60))
        assert tokens.pre_tokens(text) == tokens.PATTERN.findall(text)
    assert all(tokens._COMMON_PATTERN.findall(f"a{c}1 {c}{c}") == tokens.PATTERN.findall(f"a{c}1 {c}{c}") for c in common)


def test_odd_texts(library):
    rng = random.Random(1)
    texts = ["", " ", "\n\n  \n", "a" * 20_000, "ab" * 9_999, "".join(rng.choices("abcdefghij", k=20_000)), "<|endoftext|>", "x <|endoftext|><|endoftext|> y",
             "<|endoftext", "I'll they've 12345 ½²", "\x1c\x1d \x85 ", "日本語のテキスト 🙂🙂", "!!!!!!!!! ????"]
    assert COUNTER.count(texts) == [len(library.encode(t, add_special_tokens=False).ids) for t in texts]
