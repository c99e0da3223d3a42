"""SimHash near-duplicates: fingerprints, links within a few bits, groups.

Fingerprints that differ in at most k bits agree on at least two of k + 2 bit
blocks. These masked patterns are the top nodes of a hierarchical index: one
Spark group per pattern. Within a group the fingerprints are sorted by Gray
rank, so that neighbours share most bits; runs of them form lower nodes that
hold the bits all members agree on. Two nodes whose agreed bits already differ
in more than k places are skipped with everything below them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltgrid.llm.common import read_table, stored
from voltgrid.llm.components import components

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
GROUP_ROWS = 4096
LEAF = 32
SHORT_RUN = 32

_BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1
_SLOT = np.arange(8) * 256


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a UTF-8 text: bit i is set if it is set in over half of the shingle hashes."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = list(accumulate((len(w) + 1 for w in words), initial=0))
    digest = xxhash.xxh64_intdigest
    if len(words) <= shingle_words:
        hashes = [digest(joined, SEED)]
    else:
        hashes = [digest(joined[a:b - 1], SEED) for a, b in zip(starts, starts[shingle_words:])]
    values = np.array(hashes, np.uint64)
    counts = np.bincount((values.view(np.uint8).reshape(-1, 8) + _SLOT).ravel(), minlength=2048).reshape(8, 256) @ _BITS
    return int(np.packbits((counts * 2 > len(values)).ravel(), bitorder="little").view(np.uint64)[0])


def fingerprints(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Column form of :func:`fingerprint`, as a signed long; a null text counts as empty."""
    @F.arrow_udf(T.LongType())
    def of(texts: pa.Array) -> pa.Array:
        raw = texts.cast(pa.binary())
        codes = np.fromiter((fingerprint(t.as_py() or b"", shingle_words) for t in raw), np.uint64, len(raw))
        return pa.array(codes.view(np.int64))
    return of(text)


def gray_rank(code: Column) -> Column:
    """Position of a 64-bit code in the reflected Gray sequence."""
    for step in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, step))
    return code


def block_masks(max_bits: int) -> list[int]:
    """Masks of every two of max_bits + 2 bit blocks, as signed longs."""
    cuts = [round(64 * i / (max_bits + 2)) for i in range(max_bits + 3)]
    blocks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(cuts, cuts[1:])]
    return [m - (1 << 64) if (m := x | y) >> 63 else m for x, y in combinations(blocks, 2)]


def spanning_links(codes: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect all codes within ``max_bits`` of each other, at most one less than codes.

    ``codes`` are in Gray order. Nodes are runs of neighbours with the bits they agree on.
    """
    cuts = np.arange(0, len(codes), LEAF)
    low, high = np.bitwise_and.reduceat(codes, cuts), np.bitwise_or.reduceat(codes, cuts)
    agreed = ~(low ^ high)
    label, out = np.arange(len(codes)), []
    for leaf, start in enumerate(cuts):
        apart = np.bitwise_count((low[leaf] ^ low[leaf:]) & agreed[leaf] & agreed[leaf:])
        kept = leaf + np.flatnonzero(apart <= max_bits)
        others = (kept[:, None] * LEAF + np.arange(LEAF)).ravel()
        others = others[others < len(codes)]
        for i in range(start, min(start + LEAF, len(codes))):
            near = others[np.bitwise_count(codes[others] ^ codes[i]) <= max_bits]
            groups = np.unique(label[near])
            if len(groups) > 1:
                out += [(int(g), int(groups[0])) for g in groups[1:]]
                label[np.isin(label, groups)] = groups[0]
    return out


def _links_in_runs(keys: np.ndarray, codes: np.ndarray, nodes: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links inside every run of equal keys."""
    change = np.flatnonzero(np.any(keys[1:] != keys[:-1], axis=1)) + 1
    starts = np.concatenate(([0], change))
    sizes = np.diff(np.concatenate((starts, [len(codes)])))
    run = np.repeat(np.arange(len(starts)), sizes)
    short = (sizes <= SHORT_RUN)[run]
    left, right = [], []
    for step in range(1, min(SHORT_RUN, int(sizes.max()))):
        at = np.flatnonzero((run[step:] == run[:-step]) & short[step:])
        if len(at) == 0:
            break
        at = at[np.bitwise_count(codes[at] ^ codes[at + step]) <= max_bits]
        left.append(nodes[at])
        right.append(nodes[at + step])
    for k in np.flatnonzero(sizes > SHORT_RUN):
        own = slice(starts[k], starts[k] + sizes[k])
        if found := spanning_links(codes[own], max_bits):
            pairs = np.array(found)
            left.append(nodes[own][pairs[:, 0]])
            right.append(nodes[own][pairs[:, 1]])
    return (np.concatenate(left), np.concatenate(right)) if left else (nodes[:0], nodes[:0])


def code_links(codes: DataFrame, max_bits: int = MAX_BITS, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Links between distinct fingerprints that differ in at most ``max_bits`` bits.

    ``codes`` has a distinct long ``code`` and a long ``node`` naming it. Returns
    (a, b) node pairs that connect everything within reach; of a large group only
    a spanning set, so links never grow with the square of a group. A pattern
    shared by more than ``group_rows`` codes is cut into chunks, and every pair of
    chunks becomes a group of its own, so no task holds more than two chunks.
    """
    masks = block_masks(max_bits)
    rows = codes.select("code", "node", F.posexplode(F.array(*[F.col("code").bitwiseAND(F.lit(m)) for m in masks]))
                        .alias("mask", "pattern"))
    large = (rows.groupBy("mask", "pattern").count().filter(F.col("count") > group_rows)
             .select("mask", "pattern", F.ceil(F.col("count") / group_rows).alias("chunks")))
    own = F.pmod(F.xxhash64("code"), F.coalesce("chunks", F.lit(1)))
    paired = (rows.join(large, ["mask", "pattern"], "left").withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("chunks", F.lit(1)) - 1)))
              .select("mask", "pattern", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "code", "node"))
    keys = ["mask", "pattern", "i", "j"]
    ordered = paired.repartition(*keys).sortWithinPartitions(*keys, gray_rank(F.col("code")))

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(table: np.ndarray) -> pa.RecordBatch:
            a, b = _links_in_runs(table[:, :4], table[:, 4].copy().view(np.uint64), table[:, 5], max_bits)
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
        held = np.zeros((0, 6), np.int64)
        for batch in batches:
            if batch.num_rows == 0:
                continue
            held = np.concatenate((held, np.column_stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns])))
            ends = np.flatnonzero(np.any(held[1:, :4] != held[:-1, :4], axis=1)) + 1
            if len(ends):
                yield found(held[:ends[-1]])
                held = held[ends[-1]:]
        if len(held):
            yield found(held)

    return ordered.mapInArrow(links, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Groups documents whose fingerprints link within ``max_bits``, directly or over others.

    Returns one row per input row: the id, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id of the group. Null and empty texts have the
    fingerprint zero and link like any other; repeated rows share a group; a row
    with a null id gets its group's smallest id, or null if the group has none.
    Other columns are ignored. Exact copies meet in one fingerprint first, so a
    hot group of copies costs one row in the search.
    """
    prints = stored(docs.select(F.col(id_col).alias("doc"), fingerprints(F.col(text_col), shingle_words).alias("code")), "prints")
    codes = stored(prints.groupBy("code").agg(F.min("doc").alias("node")), "codes")
    groups = components(code_links(codes.filter("node is not null"), max_bits))
    named = codes.join(groups, "node", "left").select("code", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "code").select(
        F.col("doc").alias(id_col), F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document: four-word shingles, at most four differing bits."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
