import random
import re
from itertools import combinations

import numpy as np

from voltgrid.llm import decontaminate
from voltgrid.llm.common import WordHasher, text_pieces


def words_of(text):
    return re.findall(r"[0-9a-z\u0080-\U0010ffff]+", (text or "").lower())


def plain_overlap(passage, text):
    """Best share of equal words when the passage is laid over every place of the text."""
    a, b = words_of(passage), words_of(text)
    return max((sum(x == y for x, y in zip(a, b[k:])) / len(a) for k in range(len(b))), default=0.0)


def corpus():
    """Invented passages and texts that hold them whole, with exchanged words, in part or not at all."""
    rng = random.Random(11)
    vocabulary = [f"{a}{b}" for a in ("ka", "lo", "mi", "nu", "é") for b in ("ra", "so", "ti", "ve", "zu")]
    line = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    items = [(i, " ".join(line(i + 5 if i < 20 else 60))) for i in range(25)]
    texts = [None, "", "Kara. " * 2_000]
    for _, passage in items * 3:
        words = passage.split()
        for k in rng.sample(range(len(words)), rng.choice([0, len(words) // 5, len(words) // 5, len(words) // 3])):
            words[k] = "changed"
        cut = rng.choice([len(words), len(words), len(words) // 2])
        texts.append(" ".join(line(rng.randrange(50))) + "\n" + ", ".join(words[:cut]).upper() + "! " + " ".join(line(rng.randrange(50))))
    return items, texts + [" ".join(line(200)) for _ in range(20)] + texts[-2:]


def test_finds_what_plain_alignment_finds(spark):
    items, texts = corpus()
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame([*items, (90, None), (None, items[0][1]), (91, "too short"), (92, "")], "item_id long, text string")
    for block_words in (decontaminate.BLOCK_WORDS, 40):
        rows = decontaminate.with_leaks(docs, benchmark, block_words=block_words).collect()
        assert len(rows) == len(texts)
        got = {(r.doc_id, leak.item_id): leak.overlap for r in rows for leak in r.leaks}
        for i, text in enumerate(texts):
            for item, passage in items:
                share = plain_overlap(passage, text)
                if share >= decontaminate.MIN_OVERLAP:
                    assert got[i, item] >= share
                elif share < 0.5:
                    assert (i, item) not in got


def test_a_mask_misses_every_choice_of_exchanged_words():
    for n in range(decontaminate.MIN_WORDS, 21):
        seeds = decontaminate.build_index([(0, " ".join(f"w{i}" for i in range(n)))]).seeds
        places = [sum(1 << (at + i) for i in seed) for seed in seeds for at in range(n - seed[-1])]
        for exchanged in combinations(range(n), n // 5):
            gone = sum(1 << i for i in exchanged)
            assert any(not place & gone for place in places), (n, exchanged)


def test_place_of_a_passage(spark):
    passage = " ".join(f"word{i}" for i in range(24))
    docs = spark.createDataFrame([(1, "zero zero " + passage.replace("word12", "WORD12, extra") + " end")], "doc_id long, text string")
    leak = decontaminate.with_leaks(docs, spark.createDataFrame([(3, passage)], "item_id long, text string")).first().leaks[0]
    assert (leak.item_id, leak.overlap, leak.first_word, leak.last_word) == (3, 1.0, 2, 26)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.with_leaks(docs, benchmark).count() == 0
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert decontaminate.with_leaks(some, benchmark).first().leaks == []


def test_word_hashes_do_not_depend_on_place():
    import pyarrow as pa
    texts = ["b a", "", None, "A  b\tccc", "é a"]
    hasher = WordHasher()
    seen = {}
    for limit in (1, 4, 1000):
        got = []
        for _, data, offsets in text_pieces(pa.array(texts), limit):
            hashes, starts, ends, first = hasher.words(data, offsets)
            got += [hashes[a:b].tolist() for a, b in zip(first, first[1:])]
            for h, a, b in zip(hashes.tolist(), starts, ends):
                assert seen.setdefault(bytes(data[a:b]).lower(), h) == h
        assert [len(g) for g in got] == [2, 0, 0, 3, 2]
    assert len(set(seen.values())) == len(seen) == 4
    assert np.all([isinstance(h, int) for h in seen.values()])
