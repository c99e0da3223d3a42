import random
from collections import defaultdict

import pytest

from voltgrid.llm import line_dedup


def plain_kept(rows, min_chars=20, min_documents=3):
    """By row number: the kept text, found by looking every line up in all documents."""
    key = lambda line: "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\x0c\r"))
    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            if doc is not None:
                holders[key(line)].add(doc)
    gone = lambda doc, line: (doc is not None and len(key(line)) >= min_chars and len(holders[key(line)]) >= min_documents
                              and doc != max(holders[key(line)]))
    return ["\n".join(line for line in (text or "").split("\n") if not gone(doc, line)) for doc, text in rows]


@pytest.mark.parametrize("partitions", [1, 7])
@pytest.mark.parametrize("batch", [3, 10_000])
def test_equals_plain_lookup(spark, partitions, batch):
    rng = random.Random(partitions)
    pool = [f"a line that many documents share, number {i}" for i in range(12)] + ["short", "", "éééééééééééééééééééé", "ééééééééééééééééééé"]
    rows = [(None, pool[0]), (5000, None), (5001, ""), (5002, "x" * 200_000)]
    for doc in range(220):
        lines = [pool[0]] * (doc % 3) + rng.choices(pool, k=rng.randrange(6)) + [f"a line only document {doc} holds"]
        rng.shuffle(lines)
        rows.append((doc, "\n".join(line.upper() + " \t" if rng.random() < 0.2 and line.isascii() else line for line in lines)))
    rows += rows[10:14] + [(7, "another text\n" + pool[1])]
    docs = spark.createDataFrame([(d, t, "clash") for d, t in rows], "doc_id long, text string, n_lines string")
    old = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.execution.arrow.maxRecordsPerBatch", "spark.sql.adaptive.coalescePartitions.enabled")}
    for k, v in zip(old, (partitions, batch, "false")):
        spark.conf.set(k, v)
    try:
        got = line_dedup.apply_bitmaps(docs, line_dedup.keep_bitmaps(docs)).select("doc_id", "text", "kept.*").collect()
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    want = [(d, t, kept, (t or "").count("\n") + 1) for (d, t), kept in zip(rows, plain_kept(rows))]
    order = lambda r: (r[0] is None, r[0] or 0, r[1] or "")
    assert sorted([(r[0], r[1], r[2], r[3]) for r in got], key=order) == sorted(want, key=order)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert line_dedup.apply_bitmaps(docs, line_dedup.keep_bitmaps(docs)).count() == 0
