import hashlib
import os
from collections import Counter, defaultdict

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from voltgrid.llm import common
from voltgrid.llm import token_alignment as ta

FOLDER = os.environ["TOKENIZER_DIR"]
with open(os.path.join(FOLDER, ta.VOCABULARY_A), encoding="utf-8") as a_file, open(os.path.join(FOLDER, ta.VOCABULARY_B), "rb") as b_file:
    VOCABULARIES = ta.Vocabularies(a_file.read(), b_file.read())
A = Tokenizer.from_file(os.path.join(FOLDER, ta.VOCABULARY_A))
A.encode_special_tokens = True
B = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, ta.VOCABULARY_B))
ALIGNER = ta.Aligner(VOCABULARIES)


def tokens(text):
    """Both token lists of a whole text, empty where its bytes do not come back."""
    a, b = A.encode(" " + text, add_special_tokens=False).ids, B.encode(text)
    raw = (" " + text).encode()
    same = all(b"".join(names[i] for i in ids) == raw for ids, names in ((a, VOCABULARIES.a_bytes), (b, VOCABULARIES.b_bytes)))
    return (a, b) if text and same else ([], [])


def plain_rows(texts):
    """Groups and links by comparing all byte ranges."""
    links, groups = [], []
    for text in texts:
        spans = []
        for ids, names in zip(tokens(text or ""), (VOCABULARIES.a_bytes, VOCABULARIES.b_bytes)):
            end, own = 0, []
            for i in ids:
                own.append((i, end, end := end + len(names[i])))
            spans.append(own)
        ends = sorted({e for _, _, e in spans[0]} & {e for _, _, e in spans[1]})
        groups.append([[[i for i, s, e in own if start <= s and e <= end] for own in spans] for start, end in zip([0, *ends], ends)])
        links.append([(i, j) for g_start, g_end in zip([0, *ends], ends) for i, s, e in spans[0] if g_start <= s and e <= g_end
                      for j, t, f in spans[1] if g_start <= t and f <= g_end and s < f and t < e])
    count, best = Counter(p for own in links for p in own), defaultdict(int)
    for (_, b), n in count.items():
        best[b] = max(best[b], n)
    for own, group in zip(links, groups):
        written = ";".join("|".join(",".join(map(str, side)) for side in g) for g in group)
        yield (sum(len(g[0]) for g in group), sum(len(g[1]) for g in group), len(group), len(own), sum(count[p] == best[p[1]] for p in own),
               sum(count[p] for p in own), hashlib.sha256(written.encode()).hexdigest() if group else "")


@settings(max_examples=300, deadline=None)
@given(st.text(st.characters(exclude_categories=["Cs", "Cn", "Co"]) | st.sampled_from(" \r\n\t\xa0;)▁é"), min_size=1))
def test_chunks_encode_like_the_whole_text(text):
    chunks = VOCABULARIES.chunks(" " + text)
    assert "".join(chunks) == " " + text
    links, broken = ALIGNER.align(chunks)
    a, b = tokens(text)
    assert broken.any() != bool(a)
    if a:
        apart = [VOCABULARIES.encode(c) for c in chunks]
        assert (sum((x for x, _ in apart), []), sum((y for _, y in apart), [])) == (a, b)
        assert links.sizes[:, :2].sum(axis=0).tolist() == [len(a), len(b)]


TEXTS = [None, "", " ", "  two  spaces ", "a\r\nb);\r\n\r\n x", "<s> <|endoftext|> </s>", "a▁b", "é é naïve ﬁ", "日本語 🙂🙂", "\x00\x01", "aaaaaaaaa" * 30, " " * 30_000 + "x",
         "internationalization of tokenizers", "internationalization of tokenizers", "The the THE tHe."]


@pytest.mark.parametrize("frequent", [0, 12, 10_000])
def test_rows_equal_plain_comparison(spark, frequent, monkeypatch):
    monkeypatch.setattr(ta, "KNOWN_CHUNKS", 5)
    monkeypatch.setattr(common, "BATCH_CHARS", 30)
    docs = spark.createDataFrame([(i % 12, t, "clash", 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, groups string, a int").repartition(3)
    shared = ta.broadcast_vocabularies(spark)
    counts = ta.count_pairs(docs, shared, frequent=frequent)
    assert len(counts.codes) <= frequent
    found = ta.with_rare_pairs(ta.align_texts(docs, shared, counts), counts).collect()
    got = sorted((r.doc_id, r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, hashlib.sha256(r.groups.encode()).hexdigest() if r.n_a else "") for r in found)
    assert got == sorted((i % 12, *row) for i, row in enumerate(plain_rows(TEXTS)))


def test_documents(spark, tiny_dir, tmp_path):
    texts = {r.doc_id: r.text for r in spark.read.parquet(os.path.join(tiny_dir, "documents.parquet")).select("doc_id", "text").collect() if len(r.text or "") < 3_000}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    columns = "n_a n_b n_groups n_links n_best count_sum groups_sha256".split()
    got = {r.doc_id: tuple(r[c] for c in columns) for r in ta.aligned_documents(spark, str(tmp_path)).collect()}
    assert got == dict(zip(texts, plain_rows(texts.values())))
    (tmp_path / "none").mkdir()
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "none" / "documents.parquet"))
    assert ta.aligned_documents(spark, str(tmp_path / "none")).count() == 0
