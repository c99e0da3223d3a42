"""Removal of lines that recur across documents, decided on hashes instead of text.

Every document sends one row per distinct long line: its hash, the document and
the line numbers. The rows are range-partitioned by hash and document and sorted
largest document first, so a task streams over them and meets the occurrence to
keep before all others. A line found in a third of all documents is spread over
many partitions; a summary of each partition's first and last hash tells the
tasks what lies before and after them. What returns to a document is a
compressed bitmap of its kept lines.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltgrid.llm.common import pinned, read_table

MIN_CHARS = 20
MIN_DOCUMENTS = 3
_BLANK = b" \t\n\x0b\x0c\r"


def line_hashes(text: bytes, min_chars: int) -> tuple[int, dict[bytes, list[int]]]:
    """Number of lines and, by 128-bit hash, the numbers of each distinct long line."""
    lines = text.split(b"\n")
    found: dict[bytes, list[int]] = {}
    for number, line in enumerate(lines):
        key = line.strip(_BLANK).lower()
        if len(key) >= min_chars and (len(key) >= 4 * min_chars or len(key.decode()) >= min_chars):
            found.setdefault(xxhash.xxh3_128_digest(key), []).append(number)
    return len(lines), found


def _hashed(min_chars: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, totals, numbers, keys = [], [], [], []
            for row, text in enumerate(batch.column(1).cast(pa.binary())):
                total, found = line_hashes(text.as_py() or b"", min_chars)
                rows += [row] * len(found)
                totals += [total] * len(found)
                keys += found.keys()
                numbers += [np.array(n, np.uint32).tobytes() for n in found.values()]
            halves = np.frombuffer(b"".join(keys), np.int64).reshape(-1, 2)
            at = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(halves[:, 0]), pa.array(halves[:, 1]), batch.column(0).take(at), batch.column(2).take(at),
                 pa.array(totals, pa.int32()), pa.array(numbers, pa.binary())],
                ["high", "low", "doc", "text_hash", "n_lines", "numbers"])
    return run


@dataclass(frozen=True)
class Edge:
    """First and last hash of a partition, with the number of documents that hold them there."""

    part: int
    first: tuple[int, int]
    first_docs: int
    last: tuple[int, int]
    last_docs: int


class _Reader:
    """Numbers the documents of each hash while batches of sorted rows pass by."""

    def __init__(self, before: int = 0) -> None:
        self.previous, self.docs = None, before

    def read(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """For every row: its hash's number in this batch, 0 for the one still open, and the documents of that hash so far."""
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in ("high", "low", "doc_hash")]
        high, low, doc = (np.concatenate(([c[0] if self.previous is None else p], c)) for c, p in zip(columns, self.previous or (0, 0, 0)))
        opens = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
        fresh = opens | (doc[1:] != doc[:-1])
        fresh[0] |= self.previous is None
        line, count = np.cumsum(opens), np.cumsum(fresh)
        starts = np.flatnonzero(np.diff(line, prepend=0))
        earlier = np.concatenate(([-self.docs], count[starts] - 1))
        held = count - earlier[line]
        self.previous, self.docs = tuple(c[-1] for c in columns), int(held[-1])
        return line, held


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for a partition with rows: its first and last hash and their documents."""
    reader, first, first_docs, closed = _Reader(), None, 0, False
    for batch in batches:
        if batch.num_rows == 0:
            continue
        line, held = reader.read(batch)
        first = first or [batch.column(0)[0].as_py(), batch.column(1)[0].as_py()]
        if not closed and line[0] == 0:
            first_docs = int(held[line == 0][-1])
        closed |= bool(line[-1])
    if first:
        yield pa.RecordBatch.from_pylist([{"part": TaskContext.get().partitionId(), "first": first, "first_docs": first_docs,
                                           "last": [int(v) for v in reader.previous[:2]], "last_docs": reader.docs}])


def neighbours(edges: list[Edge]) -> dict[int, tuple[int, int]]:
    """By partition: documents that hold its first hash in partitions before, and its last hash in those after."""
    edges = sorted(edges, key=lambda e: e.part)
    before, after, key, docs = {}, {}, None, 0
    for e in edges:
        before[e.part] = docs if e.first == key else 0
        docs = e.last_docs + (before[e.part] if e.first == e.last else 0)
        key = e.last
    key, docs = None, 0
    for e in reversed(edges):
        after[e.part] = docs if e.last == key else 0
        docs = e.first_docs + (after[e.part] if e.first == e.last else 0)
        key = e.first
    return {e.part: (before[e.part], after[e.part]) for e in edges}


def _dropped(around: dict[int, tuple[int, int]], min_documents: int):
    """Streams sorted rows and passes on those whose lines go: all but the first document's.

    Rows of a hash wait only until ``min_documents`` documents are known to hold it.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, after = around.get(TaskContext.get().partitionId(), (0, 0))
        reader, waiting = _Reader(before), []
        for batch in batches:
            if batch.num_rows == 0:
                continue
            line, held = reader.read(batch)
            rows = batch.select(["doc", "text_hash", "n_lines", "numbers"])
            ends = np.flatnonzero(np.diff(line, append=line[-1] + 1))
            total = np.zeros(line[-1] + 1, np.int64)
            total[line[ends]] = held[ends]
            if total[0] >= min_documents:
                yield from waiting
            if total[0] >= min_documents or line[-1] > 0:
                waiting = []
            later = held > 1
            yield rows.filter(pa.array(later & (total[line] >= min_documents)))
            if total[-1] < min_documents:
                waiting.append(rows.filter(pa.array(later & (line == line[-1]))))
        if reader.docs + after >= min_documents:
            yield from waiting
    return run


@F.arrow_udf(T.BinaryType())
def _bitmap(n_lines: pa.Array, numbers: pa.Array) -> pa.Array:
    out = []
    for total, lists in zip(n_lines.to_pylist(), numbers.to_pylist()):
        keep = np.ones(total, bool)
        keep[np.frombuffer(b"".join(lists), np.uint32)] = False
        out.append(zlib.compress(np.packbits(keep).tobytes()))
    return pa.array(out, pa.binary())


@F.arrow_udf(T.StructType([T.StructField("text", T.StringType()), T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType())]))
def _applied(text: pa.Array, bitmap: pa.Array) -> pa.Array:
    texts, totals, dropped = [], [], []
    for value, packed in zip(pc.fill_null(text, "").cast(pa.binary()), bitmap):
        lines = value.as_py().split(b"\n")
        kept = lines
        if packed.is_valid:
            keep = np.unpackbits(np.frombuffer(zlib.decompress(packed.as_py()), np.uint8), count=len(lines))
            kept = [line for line, k in zip(lines, keep.tolist()) if k]
        texts.append(b"\n".join(kept))
        totals.append(len(lines))
        dropped.append(len(lines) - len(kept))
    return pa.StructArray.from_arrays([pa.array(texts, pa.binary()).cast(pa.string()), pa.array(totals, pa.int64()), pa.array(dropped, pa.int64())],
                                      ["text", "n_lines", "n_dropped"])


def keep_bitmaps(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Bitmaps of the lines that each document keeps.

    A line counts without white space at its ends and without case (A-Z). If it
    has ``min_chars`` code points and ``min_documents`` documents hold it, only the
    document with the largest id keeps it. Returns (id, text_hash, n_lines,
    keep_bitmap); a document without a row keeps every line. ``keep_bitmap`` is
    zlib-compressed, one bit per line, first line in the highest bit.

    Rows without an id keep their lines and count for nothing. Repeated rows count
    as one document; rows that share an id but differ in text get a bitmap each,
    told apart by ``text_hash``. Null and empty texts are one empty line.
    """
    source = docs.filter(F.col(id_col).isNotNull()).select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_hash"))
    kind = source.schema["doc"].dataType.simpleString()
    lines = source.mapInArrow(_hashed(min_chars), f"high long, low long, doc {kind}, text_hash long, n_lines int, numbers binary")
    order = [F.col("high"), F.col("low"), F.col("doc").desc()]
    ranged = pinned(lines.withColumn("doc_hash", F.xxhash64("doc")).repartitionByRange(*order).sortWithinPartitions(*order))
    edges = ranged.select("high", "low", "doc_hash").mapInArrow(_edges, "part long, first array<long>, first_docs long, last array<long>, last_docs long")
    around = neighbours([Edge(e.part, tuple(e.first), e.first_docs, tuple(e.last), e.last_docs) for e in edges.collect()])
    gone = ranged.mapInArrow(_dropped(around, min_documents), f"doc {kind}, text_hash long, n_lines int, numbers binary")
    return (gone.groupBy("doc", "text_hash").agg(F.first("n_lines").alias("n_lines"), F.collect_list("numbers").alias("numbers"))
            .select(F.col("doc").alias(id_col), "text_hash", "n_lines", _bitmap("n_lines", "numbers").alias("keep_bitmap")))


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame, id_col: str = "doc_id", text_col: str = "text", name: str = "kept") -> DataFrame:
    """All rows and columns of ``docs`` with a struct column ``name``: text, n_lines and n_dropped.

    Every row stays, also one that loses all its lines. A column that already has
    the name ``name`` is replaced.
    """
    found = bitmaps.select(F.col(id_col).alias("__id"), F.col("text_hash").alias("__hash"), "keep_bitmap")
    joined = docs.join(found, (F.col(id_col) == F.col("__id")) & (F.xxhash64(text_col) == F.col("__hash")), "left")
    return joined.select(*[docs[c] for c in docs.columns if c != name], _applied(docs[text_col], found["keep_bitmap"]).alias(name))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document keeps once lines found in three or more documents stay in one of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    kept = apply_bitmaps(docs, keep_bitmaps(docs))
    return kept.select("doc_id", "kept.n_lines", "kept.n_dropped", F.sha2("kept.text", 256).alias("kept_sha256"))
