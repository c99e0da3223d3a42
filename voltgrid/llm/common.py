"""Helpers shared by the corpus operators: stored tables, text batches, word hashes."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltgrid.session import checkpoint_root, new_work_dir

PIECE_BYTES = 4_000_000
BATCH_CHARS = 1_000_000

# An odd multiplier has an inverse modulo 2^64, which makes word hashes position-free.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` to the shared checkpoint folder and reads it back.

    Later steps then start from files that every executor can read, so a lost
    executor never forces the steps before to run again.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def pinned(df: DataFrame) -> DataFrame:
    """``df`` checkpointed in the shared folder, with its partitions and their row order fixed."""
    context, root = df.sparkSession.sparkContext, checkpoint_root(df.sparkSession)
    if not context._jsc.sc().getCheckpointDir().isDefined():
        context.setCheckpointDir(os.path.join(root, "rdd"))
    return df.checkpoint()


def in_split(doc_id: Column, parts: int, part: int) -> Column:
    """True where crc32 of the id's decimal text leaves the remainder ``part``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % parts == part


def hash_share(key: Column, share: float | Column) -> Column:
    """True for about ``share`` of all keys, the same ones in every run."""
    return F.pmod(F.xxhash64(key, F.lit("share")), F.lit(1 << 30)) < F.lit(float(1 << 30)) * share


def text_pieces(texts: pa.Array, limit: int = PIECE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cuts an Arrow text column into runs of whole rows of about ``limit`` bytes.

    Yields the first row, the UTF-8 bytes and the row offsets within them (one
    more than rows). Nulls read as empty texts. One longer row forms its own run.
    """
    if len(texts) == 0:
        return
    filled = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(filled.buffers()[1], np.int64)[filled.offset:filled.offset + len(filled) + 1]
    body = filled.buffers()[2]
    data = np.frombuffer(body, np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(filled):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        yield row, data[offsets[row]:offsets[last]], offsets[row:last + 1] - offsets[row]
        row = last


def text_batches(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Slices of rows with about a million characters, and their texts; nulls read as empty texts."""
    for batch in batches:
        start, texts, chars = 0, [], 0
        for i, text in enumerate(batch.column(column)):
            texts.append(text.as_py() or "")
            chars += len(texts[-1])
            if chars > BATCH_CHARS:
                yield batch.slice(start, i + 1 - start), texts
                start, texts, chars = i + 1, [], 0
        if texts:
            yield batch.slice(start), texts


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out) if n else out


class WordHasher:
    """Hashes every white-space separated word of a byte run at once.

    A word's hash is the polynomial of its bytes modulo 2^64, mixed at the end;
    A-Z count as a-z. With ``bare`` words every ASCII character that is no letter
    or digit separates words. The powers are kept between calls.
    """

    def __init__(self, bare: bool = False) -> None:
        self._up = self._down = np.zeros(0, np.uint64)
        fold = np.arange(256, dtype=np.uint64)
        fold[65:91] += 32
        self._fold = fold + 1
        self._space = np.zeros(256, bool)
        self._space[[9, 10, 11, 12, 13, 32]] = True
        if bare:
            self._space[:128] = [not chr(c).isalnum() for c in range(128)]

    def words(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(hashes, starts, ends, first word of each row plus the total); rows never share a word."""
        n = len(data)
        if len(self._up) < n + 1:
            self._up, self._down = _powers(_BASE, n + 1), _powers(_INVERSE, n + 1)
        solid = ~self._space[data]
        fresh = solid.copy()
        if n:
            fresh[1:] &= ~solid[:-1]
        edges = offsets[:-1][offsets[:-1] < offsets[1:]]
        fresh[edges] = solid[edges]
        starts = np.flatnonzero(fresh)
        last = solid.copy()
        if n:
            last[:-1] &= ~solid[1:] | fresh[1:]
        ends = np.flatnonzero(last) + 1
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(self._fold[data] * self._up[:n], out=total[1:])
        hashes = (total[ends] - total[starts]) * self._down[starts]
        return mix(hashes), starts, ends, np.searchsorted(starts, offsets)


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit word."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))
