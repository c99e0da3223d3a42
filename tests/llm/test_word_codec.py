import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from voltgrid.llm import word_codec

PATH = os.path.join(os.environ["TOKENIZER_DIR"], word_codec.VOCABULARY)
LIBRARY = Tokenizer.from_file(PATH)
VOCABULARY = word_codec.load_vocabulary(PATH)
ENCODER = word_codec.Encoder(VOCABULARY)
SPELLED, PLAIN = word_codec.Decoder(VOCABULARY, spelled=True), word_codec.Decoder(VOCABULARY)


def ids_of(text):
    return np.frombuffer(b"".join(ENCODER.encode(text)), "<u4").tolist()


def check(text):
    ids = LIBRARY.encode(text, add_special_tokens=False).ids
    assert ids_of(text) == ids
    assert SPELLED.feed(np.array(ids, "<u4").tobytes(), final=True) == LIBRARY.decode(ids, skip_special_tokens=False)


@settings(max_examples=300, deadline=None)
@given(st.text(st.characters(exclude_categories=["Cs", "Cn", "Co"])))
def test_any_text_matches_the_library(text):
    check(text)


@pytest.mark.parametrize("text", ["", " \n\t", "ΣΑΣ İstanbul é ﬁ", "I'LL they've '' 's 12½²", "<|endoftext|>x<|startoftext|><|EndOfText|> <|endoftext",
                                  "\x1c\x1d \x85 a b", "日本語のテキスト 🙂🙂", "!!!!?? __init__", "a\x00b"])
def test_odd_texts(text):
    check(text)


def test_long_words_are_read_through_a_window(monkeypatch):
    rng = random.Random(3)
    words = [t.removesuffix("</w>") for t in VOCABULARY.tokens[512:40_000] if t.removesuffix("</w>").isascii() and t.removesuffix("</w>").isalpha()]
    for text in ["a" * 9_000, "ab" * 5_000, "é" * 5_000, "".join(rng.choices("aeinrst", k=20_000)), *("".join(rng.choices(words, k=2_000)) for _ in range(10))]:
        whole = LIBRARY.encode(text, add_special_tokens=False).ids
        for step in (40, 2048):
            runs = list(word_codec.word_tokens(text, VOCABULARY, step))
            assert len(runs) > 2 and sum(runs, []) == whole
    monkeypatch.setattr(word_codec, "SLICE_CHARS", 100)
    check(" ".join(rng.choices(words, k=500)) + "\n\n" + "x" * 300 + " end")


def test_merges_out_of_order_are_refused():
    assert word_codec.sufficient_lookahead([("a", "b"), ("c", "ab"), ("d", "c")]) == 3
    with pytest.raises(ValueError):
        word_codec.sufficient_lookahead([("ab", "c"), ("a", "b")])


def test_text_comes_back_character_by_character():
    text = "naïve 日本語 🙂 words"
    ids = ids_of(text)
    runs = [PLAIN.feed(np.array([i], "<u4").tobytes()) for i in ids] + [PLAIN.feed(b"", final=True)]
    assert "".join(runs) == text + " " and all("�" not in r for r in runs)


def test_documents_match_the_library(spark, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    shared = word_codec.broadcast_vocabulary(spark)
    rows = docs.select("text", word_codec.encoded(docs.text, shared).alias("ids")).withColumn("back", word_codec.decoded("ids", shared, spelled=True)).collect()
    expected = LIBRARY.encode_batch([r.text or "" for r in rows], add_special_tokens=False)
    for row, e in zip(rows, expected):
        assert np.frombuffer(row.ids, "<u4").tolist() == e.ids and row.back == LIBRARY.decode(e.ids, skip_special_tokens=False)


def test_query_columns(spark, tmp_path):
    import hashlib
    texts = [None, "", "Two  words", "Two  words", "x" * 10_000]
    spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: tuple(r)[1:] for r in word_codec.encoded_documents(spark, str(tmp_path)).collect()}
    for i, text in enumerate(texts):
        ids = LIBRARY.encode(text or "", add_special_tokens=False).ids
        digests = [hashlib.sha256(b).hexdigest() for b in (np.array(ids, "<u4").tobytes(), LIBRARY.decode(ids, skip_special_tokens=False).encode())]
        assert got[i] == (len(ids), *digests)
    (tmp_path / "none").mkdir()
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "none" / "documents.parquet"))
    assert word_codec.encoded_documents(spark, str(tmp_path / "none")).count() == 0
