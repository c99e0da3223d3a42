import hashlib
import random

from pyspark.sql import functions as F

from voltgrid.llm import merkle


def test_edited_documents(spark, tmp_path):
    rng = random.Random(9)
    texts = [None, "", "a", "é🙂", "same text\nfor two", "same text\nfor two"] + ["\n".join("".join(rng.choices("abc dé", k=rng.randrange(150))) for _ in range(rng.randrange(1, 40))) for _ in range(60)]
    ids = rng.sample(range(-50, 10_000), len(texts))
    spark.createDataFrame([(i, t, 3) for i, t in zip(ids, texts)], "doc_id long, text string, n int").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in merkle.edited_fingerprints(spark, str(tmp_path)).collect()}
    order = sorted(zip(ids, (t or "" for t in texts)), reverse=True)
    assert len(got) == len(order)
    by_text = {}
    for k, (i, text) in enumerate(order):
        half, following = len(text) // 2, order[(k + 1) % len(order)][1]
        edited = text[:len(text) - half] + following[:half]
        row = got[i]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert by_text.setdefault(text, row.fingerprint) == row.fingerprint
        assert by_text.setdefault(edited, row.edited_fingerprint) == row.edited_fingerprint
        assert (row.near_edited == 1) == (text == edited) and 0 <= row.near_next <= 1
    assert len(set(by_text.values())) == len(by_text)
    long = [got[i] for i, text in order if len(text) > 400]
    assert sum(r.near_edited > r.near_next + 0.2 for r in long) > 0.9 * len(long)


def test_differing_sections_locate_edits(spark):
    lines = [f"line number {i}" for i in range(200)]
    edits = [(["new", *lines], [0], []), (lines[:-1], [], [199]), ([*lines[:37], "changed", *lines[38:], "added"], [37, 200], [37]), (lines, [], [])]
    text = lambda rows: "".join(f"{row}\n" for row in rows)
    rows = [(k, text(lines), text(edited)) for k, (edited, _, _) in enumerate(edits)] + [(4, "", "x"), (5, None, None)]
    table = spark.createDataFrame(rows, "k int, a string, b string").select("k", merkle.leaves(F.col("a")).alias("a"), merkle.leaves(F.col("b")).alias("b"))
    changed = F.size(F.array_except(merkle.sections(F.col("b"))["hash"], merkle.sections(F.col("a"))["hash"]))
    found = table.select("k", merkle.new_leaves(F.col("a"), F.col("b")).alias("new"), merkle.new_leaves(F.col("b"), F.col("a")).alias("lost"), changed.alias("changed")).orderBy("k").collect()
    assert [(r.new, r.lost) for r in found] == [(new, lost) for _, new, lost in edits] + [([0], []), ([], [])]
    assert [r.changed for r in found][:2] == [1, 1]


def test_only_equal_texts_are_fully_alike(spark):
    pairs = [("a\nb\n", "b\na\n"), ("x\nx\nx\n", "x\n"), ("a\nb\n", "a\nb\n"), ("", ""), ("", "a"), ("\n" * 5000, "\n" * 4999)]
    table = spark.createDataFrame(pairs, "a string, b string").select(merkle.leaves(F.col("a")).alias("a"), merkle.leaves(F.col("b")).alias("b"))
    got = table.select(merkle.likeness(F.col("a"), F.col("b")).alias("like"), (merkle.fingerprint(F.col("a")) == merkle.fingerprint(F.col("b"))).alias("same")).collect()
    assert [r.same for r in got] == [a == b for a, b in pairs] == [r.like == 1 for r in got]
