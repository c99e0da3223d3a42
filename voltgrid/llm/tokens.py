"""Token counts of a byte-level BPE vocabulary.

Texts are cut into pre-tokens, and all new pre-tokens of a batch are encoded
together: their symbols lie in one ragged numpy array, and in every round each
pre-token merges its own lowest-rank pair, all of them at once. What is left when
no pair has a rank is the number of tokens.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltgrid.llm.common import read_table

VOCABULARY = "byte_bpe_50k.json"
LIMIT = 512
KNOWN_WORDS = 500_000
BATCH_CHARS = 2_000_000

# Split pattern of byte-level vocabularies: contractions, words, numbers, marks, white space.
PATTERN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                        r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
# The same split by the faster standard library, right for texts of common characters only.
_COMMON = re.compile(r"[\t-\r -~\u00c0-\u02af\u0400-\u0481\u2010-\u2027]*+")
_COMMON_PATTERN = re.compile(r" ?[^\W\d_]++|'(?:[stmd]|re|ve|ll)| ?\d++| ?(?:[^\s\w]|_)++|\s+(?!\S)|\s+")
_NONE = np.iinfo(np.int32).max


@dataclass(frozen=True, eq=False)
class MergeTable:
    """Ranks and results of all merges in a hash table with linear probing, the symbols of single bytes, special tokens."""

    keys: np.ndarray
    ranks: np.ndarray
    results: np.ndarray
    bytes: np.ndarray
    special: tuple[str, ...]

    def rank(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of each pair, or the largest int, and the table slot that holds it."""
        key = left.astype(np.int64) << 32 | right
        slot = _slot(key, len(self.keys))
        rank = np.full(len(key), _NONE, np.int32)
        open_ = np.arange(len(key))
        while len(open_):
            held = self.keys[slot[open_]]
            equal = held == key[open_]
            rank[open_[equal]] = self.ranks[slot[open_[equal]]]
            open_ = open_[~equal & (held >= 0)]
            slot[open_] = (slot[open_] + 1) % len(self.keys)
        return rank, slot


def _slot(key: np.ndarray, size: int) -> np.ndarray:
    return ((key.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)).astype(np.int64) % size


def _byte_letters() -> list[str]:
    """The character by which such vocabularies write each byte: itself if printable, else the next from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


def load_merges(path: str) -> MergeTable:
    """Reads the merges and special tokens of a tokenizer file."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    vocabulary, merges = content["model"]["vocab"], content["model"]["merges"]
    pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in merges]
    size = 1 << (4 * len(pairs)).bit_length()
    keys, ranks, results = np.full(size, -1, np.int64), np.zeros(size, np.int32), np.zeros(size, np.int32)
    codes = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in pairs], np.int64)
    for rank, (code, slot, (a, b)) in enumerate(zip(codes.tolist(), _slot(codes, size).tolist(), pairs)):
        while keys[slot] >= 0 and keys[slot] != code:
            slot = (slot + 1) % size
        if keys[slot] < 0:
            keys[slot], ranks[slot], results[slot] = code, rank, vocabulary[a + b]
    letters = np.array([vocabulary[c] for c in _byte_letters()], np.int64)
    return MergeTable(keys, ranks, results, letters, tuple(t["content"] for t in content["added_tokens"]))


def count_symbols(words: list[str], table: MergeTable) -> np.ndarray:
    """Tokens of each pre-token."""
    raw = [w.encode() for w in words]
    size = np.array([len(r) for r in raw], np.int64)
    symbols = table.bytes[np.frombuffer(b"".join(raw), np.uint8)]
    out, alive = np.ones(len(words), np.int64), np.arange(len(words))
    while len(alive):
        starts = np.cumsum(size) - size
        rank, slot = table.rank(symbols, np.append(symbols[1:], 0))
        rank[starts + size - 1] = _NONE
        lowest = np.minimum.reduceat(rank, starts)
        done = lowest == _NONE
        out[alive[done]] = size[done]
        at = np.flatnonzero((rank == np.repeat(lowest, size)) & (rank < _NONE))
        first = np.flatnonzero(np.diff(at, prepend=-2) != 1)
        at = at[(np.arange(len(at)) - np.repeat(first, np.diff(np.append(first, len(at))))) % 2 == 0]
        symbols[at] = table.results[slot[at]]
        keep = np.repeat(~done, size)
        keep[at + 1] = False
        size = np.add.reduceat(keep.astype(np.int64), starts)[~done]
        symbols, alive = symbols[keep], alive[~done]
    return out


def pre_tokens(text: str) -> list[str]:
    return (_COMMON_PATTERN if _COMMON.fullmatch(text) else PATTERN).findall(text)


class TokenCounter:
    """Counts tokens of texts; remembers the counts of recent pre-tokens."""

    def __init__(self, table: MergeTable) -> None:
        self._table, self._known = table, {}
        self._special = regex.compile("|".join(map(regex.escape, table.special))) if table.special else None

    def count(self, texts: list[str]) -> list[int]:
        cut, extra = [], []
        for text in texts:
            parts = self._special.split(text) if self._special else [text]
            cut.append(pre_tokens(text) if len(parts) == 1 else [word for part in parts for word in pre_tokens(part)])
            extra.append(len(parts) - 1)
        if len(self._known) > KNOWN_WORDS:
            self._known = {}
        if new := list(set().union(*cut).difference(self._known)):
            self._known.update(zip(new, count_symbols(new, self._table).tolist()))
        known = self._known.__getitem__
        return [sum(map(known, words)) + n for words, n in zip(cut, extra)]


@lru_cache(maxsize=1)
def _counter(table: MergeTable) -> TokenCounter:
    """One counter per worker process, so that its known pre-tokens serve all tasks."""
    return TokenCounter(table)


def token_count(text: Column, table) -> Column:
    """Number of tokens of the whole text; ``table`` is a broadcast :class:`MergeTable`.

    No begin or end token is added. A special token written out in the text counts
    as one token. Null and empty texts have none.
    """
    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _counter(table.value)
        for texts in batches:
            found, held, chars = [], [], 0
            for text in texts:
                held.append(text.as_py() or "")
                chars += len(held[-1])
                if chars > BATCH_CHARS:
                    found += counter.count(held)
                    held, chars = [], 0
            yield pa.array(found + counter.count(held), pa.int64())
    return count(text)


def broadcast_vocabulary(spark: SparkSession, tokenizer_dir: str | None = None):
    """The merge table of the vocabulary file, from ``tokenizer_dir`` or the folder that TOKENIZER_DIR names."""
    return spark.sparkContext.broadcast(load_merges(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTF-8 bytes and tokens of every document, and whether it is longer than a context of 512 tokens."""
    docs = read_table(spark, data_dir, "documents")
    counted = docs.select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
                          token_count(F.col("text"), broadcast_vocabulary(spark)).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > LIMIT)
