import random
from collections import defaultdict
from itertools import combinations

import pytest

from voltgrid.llm import packing


def padding(cells, bounds):
    return sum(n * (min(b for b in bounds if b >= length) - length) for length, n in cells)


@pytest.mark.parametrize("seed", range(25))
def test_bounds_have_the_least_padding(seed):
    rng = random.Random(seed)
    cells = [(length, rng.randrange(1, 50)) for length in rng.sample(range(0, 400), rng.randrange(1, 10))]
    for buckets in (1, 2, 3, 5, 12):
        found = packing.bucket_bounds(cells, buckets)
        top = max(c[0] for c in cells)
        others = [c[0] for c in cells if c[0] != top]
        best = min(padding(cells, [*some, top]) for k in range(min(buckets, len(cells))) for some in combinations(others, k))
        assert len(found) <= buckets and padding(cells, found) == best


def test_every_row_lands_in_one_place(spark):
    rng = random.Random(8)
    rows = [(i, int(rng.lognormvariate(5, 1.5)), 7) for i in range(3000)] + [(None, 5, 7), (None, 5, 7), (3, None, 7), (4, -2, 7), (5, 3_000_000, 7)]
    table = spark.createDataFrame(rows, "doc_id long, n_tokens long, batch_id int")
    got = packing.pack(table, chunk_rows=100).collect()
    assert sorted((r.doc_id or -1, r.n_tokens) for r in got) == sorted((i or -1, max(0, n or 0)) for i, n, _ in rows)
    batches = defaultdict(list)
    for r in got:
        batches[r.batch_id].append(r)
        assert r.padded_length >= r.n_tokens
    for members in batches.values():
        assert sorted(r.position for r in members) == list(range(len(members)))
        assert len({r.padded_length for r in members}) == 1
        assert len(members) == 1 or len(members) * members[0].padded_length <= packing.BATCH_TOKENS


def test_empty_table(spark):
    assert packing.pack(spark.createDataFrame([], "doc_id long, n_tokens long")).count() == 0
