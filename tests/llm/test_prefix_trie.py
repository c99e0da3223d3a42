import hashlib
import random

import pytest

from voltgrid.llm import prefix_trie

COLUMNS = "depth conv_id parent_conv_id n_convs n_children n_leaves saved_tokens ends_sha256".split()


def plain_trie(convs):
    """Every node by itself, from {conv_id: [(role, text), ...]}."""
    nodes = {}
    for conv, turns in convs.items():
        for d in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:d]), []).append(conv)
    rows = set()
    for prefix, members in nodes.items():
        d = len(prefix)
        below = [p for p in nodes if p[:d] == prefix]
        ends = ",".join(str(c) for c in sorted(members) if len(convs[c]) == d)
        rows.add((d, min(members), min(nodes[prefix[:-1]]) if d else None, len(members), sum(len(p) == d + 1 for p in below),
                  sum(not any(q[:-1] == p for q in nodes if q) for p in below),
                  sum((len(nodes[p]) - 1) * len(p[-1][1]) for p in below if p), hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def trie_rows(found):
    got = [tuple(r[c] for c in COLUMNS) for r in found.collect()]
    assert len(got) == len(set(got))
    return set(got)


@pytest.fixture(scope="module")
def convs():
    """Invented turns: common beginnings, copies, one long conversation and another that leaves it late."""
    rng = random.Random(5)
    out = {}
    for conv in rng.sample(range(-20, 30_000), 70):
        out[conv] = [(rng.choice(["user", "assistant", ""]), rng.choice(["", "hi", "é🙂", "yes please"])) for _ in range(rng.randrange(1, 14))]
    long = [("user", f"turn {i % 7}") for i in range(70)]
    return out | {40_000: long, 40_001: long, 50_001: long[:61] + [("user", "no")], 60_000: long[:8], 60_001: long[:4]}


def test_trie_equals_plain_search(spark, convs, monkeypatch):
    monkeypatch.setattr(prefix_trie, "SPAN_TURNS", 16)
    monkeypatch.setattr(prefix_trie, "ID_CHUNK_BITS", 2)
    rows = [(c, i * 3 if i else None, role or None, text or None, "x", 1) for c, turns in convs.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame([*rows, (None, 1, "user", "of no conversation", "x", 1)],
                                  "conv_id long, turn long, role string, text string, depth string, n_convs int")
    assert trie_rows(prefix_trie.conversation_trie(table)) == plain_trie(convs)


def test_conversations_without_turns_end_at_the_root(spark):
    turns = prefix_trie.numbered_turns(spark.createDataFrame([(7, 1, "user", "a"), (7, 1, "user", "a")], "conv_id int, turn int, role string, text string"))
    ids = spark.createDataFrame([(7,), (3,), (3,), (None,)], "conv_id int")
    assert trie_rows(prefix_trie.prefix_nodes(turns, ids)) == plain_trie({7: [("user", "a")] * 2, 3: []})


def test_one_conversation_over_many_tasks_keeps_its_order(spark):
    rows = [(c, t, "user", str(t)) for c, n in ((1, 3), (2, 4000), (3, 5)) for t in range(n)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)
    expected = {(c, t + 1, len(text)) for c, t, _, text in rows}
    assert {(r.conv_id, r.position, r.n_chars) for r in prefix_trie.numbered_turns(table).collect()} == expected


def test_empty_table(spark):
    assert prefix_trie.conversation_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
