import random

import numpy as np
import pytest
import xxhash

from voltgrid.llm import simhash


def plain_fingerprint(text, width=4):
    """One shingle and one bit at a time."""
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").replace("\x0b", " ").replace("\x0c", " ")
    words = [w for w in words.replace("\t", " ").replace("\n", " ").replace("\r", " ").split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(codes, max_bits):
    """Smallest reachable key by comparing all pairs."""
    group = {k: k for k in codes}
    changed = True
    while changed:
        changed = False
        for a in codes:
            for b in codes:
                if group[b] < group[a] and (codes[a] ^ codes[b]).bit_count() <= max_bits:
                    group[a], changed = group[b], True
    return group


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    words = ["alpha", "beta", "Gamma", "delta", "épsilon", "zeta", "eta", "theta", "iota", "kappa"]
    base = [rng.choice(words) + str(rng.randrange(50)) for _ in range(300)]
    out = [None, "", " \t\n", "one", "One two", "one two three four", "a\x0bb\x0cc d e", "x" * 50_000]
    for _ in range(60):
        copy = list(base)
        for _ in range(rng.randrange(4)):
            copy[rng.randrange(300)] = "changed"
        out.append(" ".join(copy))
    out += [" ".join(rng.choice(words) for _ in range(rng.randrange(1, 40))) for _ in range(80)]
    return out + out[-3:]


def test_groups_match_all_pairs(spark, texts):
    rows = [(i, t, "clash", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string, code int")
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    codes = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {i: r.fingerprint for i, r in got.items()} == {i: f"{c:016x}" for i, c in codes.items()}
    assert {i: r.component_id for i, r in got.items()} == plain_groups(codes, 4)


def test_large_groups_are_cut_into_chunks(spark):
    rng = random.Random(3)
    centre = rng.getrandbits(64)
    codes = {centre}
    while len(codes) < 300:
        codes.add(centre ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(1, 7))))
    codes |= {rng.getrandbits(64) for _ in range(50)}
    named = dict(enumerate(sorted(codes)))
    rows = spark.createDataFrame([(c - (1 << 64) if c >> 63 else c, i) for i, c in named.items()], "code long, node long")
    for size in (7, 50, 4096):
        links = {(r.a, r.b) for r in simhash.code_links(rows, 4, group_rows=size).collect()}
        assert all((named[a] ^ named[b]).bit_count() <= 64 for a, b in links)
        group = {k: k for k in named}
        changed = True
        while changed:
            changed = False
            for a, b in links:
                if group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
        assert group == plain_groups(named, 4)


def test_spanning_links_stay_below_the_group_size():
    codes = np.arange(256, dtype=np.uint64)
    assert len(simhash.spanning_links(codes, 4)) == 255


def test_empty_table_and_null_ids(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(empty).count() == 0
    odd = spark.createDataFrame([(None, "a b"), (4, "a b"), (None, "something else entirely here now")], "doc_id long, text string")
    got = sorted((r.doc_id is None, r.component_id or -1) for r in simhash.near_duplicates(odd).collect())
    assert got == [(False, 4), (True, -1), (True, 4)]
