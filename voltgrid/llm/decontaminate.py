"""Finds benchmark passages in training text with spaced seeds.

A seed is a fixed mask over a window of words that skips some positions, so a
passage still matches where words at skipped positions were exchanged. The seed
hashes of the benchmark and of every training window are joined by value; each
hit lays the benchmark item over the document, and the words around the hit
decide whether it really is the passage.

The benchmark is read in blocks of bounded size, and each block meets all
documents, so neither side is ever shuffled or limited.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltgrid.llm.common import WordHasher, mix, read_table, text_pieces

# Masks by the length of the item; the last serve all longer items. For every choice
# of a fifth of an item's words, some mask lies on it without touching any of them.
MASKS = {
    5: ("1111", "10111", "11011", "11101"),
    6: ("1111", "110011"),
    7: ("11111", "1100111", "1110011"),
    8: ("11111", "11100111"),
    9: ("111111", "111000111"),
    10: ("111111", "1111011", "11001111", "110101011", "1100100111"),
}
MIN_WORDS = 5
MIN_OVERLAP = 0.8
BLOCK_WORDS = 2_000_000
MAX_SHIFT = 8

LEAKS = "array<struct<item_id: bigint, overlap: double, first_word: bigint, last_word: bigint>>"


@dataclass(frozen=True)
class SeedIndex:
    """Seed hashes of one block of benchmark items, sorted, with the word of the block each starts at."""

    item_ids: np.ndarray
    first_word: np.ndarray
    words: np.ndarray
    seeds: tuple[tuple[int, ...], ...]
    hashes: tuple[np.ndarray, ...]
    at: tuple[np.ndarray, ...]
    filters: tuple[np.ndarray, ...]


def seed_hashes(words: np.ndarray, seed: tuple[int, ...]) -> np.ndarray:
    """Hash of the words under the mask, for every window start."""
    n = max(0, len(words) - seed[-1])
    total = np.zeros(n, np.uint64)
    for k, offset in enumerate(seed):
        total += words[offset:offset + n] * np.uint64(2 * k + 3)
        total ^= total >> np.uint64(29)
    return mix(total)


def _bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return (hashes & np.uint64(buckets - 1)).astype(np.int64)


def build_index(items: list[tuple[int, str]]) -> SeedIndex:
    """Index of the items under the masks of their lengths; masks that no item needs are left out."""
    hasher = WordHasher(bare=True)
    pieces = [hasher.words(d, o)[0] for _, text in items for _, d, o in text_pieces(pa.array([text], pa.string()))]
    sizes = np.array([len(p) for p in pieces], np.int64)
    words, first = np.concatenate(pieces), np.concatenate(([0], np.cumsum(sizes)))
    item = np.repeat(np.arange(len(items)), sizes)
    lengths = np.minimum(sizes, max(MASKS))
    masks = sorted({m for n in set(lengths.tolist()) for m in MASKS[n]})
    seeds = [(tuple(i for i, c in enumerate(m) if c == "1"), np.isin(lengths, [n for n, own in MASKS.items() if m in own])) for m in masks]
    hashes, at, filters = [], [], []
    for seed, used in seeds:
        found = seed_hashes(words, seed)
        starts = np.flatnonzero((item[:len(found)] == item[seed[-1]:]) & used[item[:len(found)]])
        starts = starts[np.argsort(found[starts], kind="stable")]
        hashes.append(found[starts])
        at.append(starts)
        filters.append(np.zeros(1 << (16 * len(starts) + 1).bit_length(), bool))
        filters[-1][_bucket(hashes[-1], len(filters[-1]))] = True
    return SeedIndex(np.array([i for i, _ in items]), first, words, tuple(s for s, _ in seeds), tuple(hashes), tuple(at), tuple(filters))


def _hits(index: SeedIndex, words: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Distinct (row, item, shift) where a seed agrees; shift is the document word under the item's first word."""
    found = []
    for seed, hashes, at, known in zip(index.seeds, index.hashes, index.at, index.filters):
        own = seed_hashes(words, seed)
        start = np.flatnonzero(known[_bucket(own, len(known))])
        start = start[row[start] == row[start + seed[-1]]]
        low, high = (np.searchsorted(hashes, own[start], side=s) for s in ("left", "right"))
        count = high - low
        start = np.repeat(start, count)
        place = at[np.repeat(low - np.cumsum(count) + count, count) + np.arange(len(start))]
        item = np.searchsorted(index.first_word, place, side="right") - 1
        found.append(np.column_stack([row[start], item, start - (place - index.first_word[item])]))
    return np.unique(np.concatenate(found), axis=0)


def _overlaps(index: SeedIndex, words: np.ndarray, first: np.ndarray, hits: np.ndarray, min_overlap: float) -> list[tuple[int, int, float, int, int]]:
    """(row, item, overlap, first and last word) of the hits that hold up.

    Shifts up to ``MAX_SHIFT`` words apart belong together: words were added or
    left out between them, and each shift accounts for its part of the item.
    """
    out = []
    new = np.ones(len(hits), bool)
    new[1:] = np.any(hits[1:, :2] != hits[:-1, :2], axis=1) | (np.diff(hits[:, 2]) > MAX_SHIFT)
    bounds = np.append(np.flatnonzero(new), len(hits))
    best: dict[tuple[int, int], tuple[float, int, int]] = {}
    for a, b in zip(bounds[:-1], bounds[1:]):
        row, item = int(hits[a, 0]), int(hits[a, 1])
        passage = index.words[index.first_word[item]:index.first_word[item + 1]]
        same, left, right = np.zeros(len(passage), bool), None, 0
        for shift in hits[a:b, 2]:
            low, high = max(shift, first[row]), min(shift + len(passage), first[row + 1])
            equal = words[low:high] == passage[low - shift:high - shift]
            same[low - shift:high - shift] |= equal
            places = np.flatnonzero(equal)
            left = min(left if left is not None else low + places[0], low + places[0])
            right = max(right, low + places[-1])
        share = float(same.mean())
        if share >= min_overlap and share > best.get((row, item), (0.0,))[0]:
            best[row, item] = (share, int(left - first[row]), int(right - first[row]))
    out = [(row, item, *found) for (row, item), found in best.items()]
    return sorted(out)


def leaks(text: Column, index, min_overlap: float = MIN_OVERLAP) -> Column:
    """Column of benchmark items found in ``text``; ``index`` is a broadcast :class:`SeedIndex`."""
    @F.arrow_udf(LEAKS)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = WordHasher(bare=True)
        for texts in batches:
            found = []
            for base, data, offsets in text_pieces(texts):
                words, _, _, first = hasher.words(data, offsets)
                row = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
                hits = _hits(index.value, words, row)
                found += [(base + r, *rest) for r, *rest in _overlaps(index.value, words, first, hits, min_overlap)]
            per_row = np.bincount([f[0] for f in found], minlength=len(texts)) if found else np.zeros(len(texts), np.int64)
            ids = index.value.item_ids
            values = pa.StructArray.from_arrays(
                [pa.array([int(ids[f[1]]) for f in found], pa.int64()), pa.array([f[2] for f in found], pa.float64()),
                 pa.array([f[3] for f in found], pa.int64()), pa.array([f[4] for f in found], pa.int64())],
                ["item_id", "overlap", "first_word", "last_word"])
            yield pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(per_row))), pa.int32()), values)
    return find(text)


def _blocks(benchmark: DataFrame, block_words: int) -> Iterator[list[tuple[int, str]]]:
    """Benchmark items in blocks of at most ``block_words`` words; a longer item is a block by itself."""
    sized = benchmark.select("item_id", F.lower("text").alias("text"), F.size(F.regexp_extract_all("text", F.lit(r"[0-9A-Za-z\x{80}-\x{10ffff}]+"), F.lit(0))).alias("n"))
    block, held = [], 0
    for item in sized.filter(F.col("n") >= MIN_WORDS).filter("item_id is not null").toLocalIterator():
        if block and held + item.n > block_words:
            yield block
            block, held = [], 0
        block.append((item.item_id, item.text))
        held += item.n
    if block:
        yield block


def with_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", name: str = "leaks",
               min_overlap: float = MIN_OVERLAP, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``docs`` with an array column ``name`` of the benchmark items each text holds.

    An item counts as found where at least ``min_overlap`` of its words stand in
    order in the text. Every item of which at most a fifth of the words were
    exchanged is found; where words were added or left out, the parts beside them
    are put together if each is long enough to be found by itself. Entries give
    item_id, overlap and the first and last matching word of the text, counted
    from 0. Words are runs of letters and digits without case.

    Items of fewer than five words cannot be told from ordinary language and are
    not searched; null items and null ids are left out. Null and empty texts hold
    nothing. All rows and columns of ``docs`` stay, repeated ones too; a column
    that already has the name ``name`` is replaced.
    """
    found = F.array().cast(LEAKS)
    for block in _blocks(benchmark, block_words):
        found = F.concat(found, leaks(F.lower(text_col), docs.sparkSession.sparkContext.broadcast(build_index(block)), min_overlap))
    return docs.withColumn(name, found)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with its overlap and place."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = with_leaks(docs, read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", F.inline("leaks"))
