"""Training batches from optimal length buckets.

All sequences of a bucket are padded to its longest member. A histogram of all
lengths goes to Spark's driver, where dynamic programming picks the bucket
boundaries with the least padding. Inside a bucket, batches fill up to a token
budget.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window

from voltgrid.llm.common import read_table, stored
from voltgrid.llm.tokens import broadcast_vocabulary, token_count

BUCKETS = 16
BATCH_TOKENS = 65_536
CHUNK_ROWS = 20_000
_EXACT = 4096


def length_cell(length: Column) -> Column:
    """The length itself up to 4,096, then rounded up to 1 in 2,048 at least.

    This bounds the histogram at some ten thousand cells for texts of any length.
    """
    step = F.greatest(F.lit(1.0), F.pow(F.lit(2.0), F.floor(F.log2(F.greatest(length, F.lit(1)))) - 11))
    return F.when(length <= _EXACT, length).otherwise((F.ceil(length / step) * step).cast("long"))


def bucket_bounds(cells: Sequence[tuple[int, int]], buckets: int) -> list[int]:
    """Upper ends of at most ``buckets`` buckets with the least padding.

    ``cells`` are distinct lengths with their counts. Padding is linear in the
    length a bucket ends at, so each further bucket is a walk along the lower hull
    of lines, and the whole search takes lengths times buckets steps.
    """
    cells = sorted(cells)
    if not cells:
        return []
    length = [int(c[0]) for c in cells]
    before = [0, *np.cumsum([int(c[1]) for c in cells], dtype=object).tolist()]
    n = len(cells)
    cost = [0] + [None] * n
    choices = []
    for _ in range(min(buckets, n)):
        fresh, choice, hull, at = [0] + [None] * n, [0] * (n + 1), [], 0
        for j in range(1, n + 1):
            if cost[j - 1] is not None:
                line = (-before[j - 1], cost[j - 1], j - 1)
                while len(hull) >= 2 and (line[1] - hull[-2][1]) * (hull[-2][0] - hull[-1][0]) <= (hull[-1][1] - hull[-2][1]) * (hull[-2][0] - line[0]):
                    hull.pop()
                hull.append(line)
                at = min(at, len(hull) - 1)
            if not hull:
                continue
            x = length[j - 1]
            while at + 1 < len(hull) and hull[at + 1][0] * x + hull[at + 1][1] <= hull[at][0] * x + hull[at][1]:
                at += 1
            fresh[j] = x * before[j] + hull[at][0] * x + hull[at][1]
            choice[j] = hull[at][2]
        cost = fresh
        cost[0] = None
        choices.append(choice)
    bounds, j = [], n
    for choice in reversed(choices):
        bounds.append(length[j - 1])
        j = choice[j]
    return sorted(bounds)


def pack(sequences: DataFrame, id_col: str = "doc_id", length_col: str = "n_tokens", buckets: int = BUCKETS,
         batch_tokens: int = BATCH_TOKENS, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Assigns every sequence to a batch of one length bucket.

    Returns one row per input row: the id, the length, ``padded_length`` (the upper
    end of its bucket), ``batch_id`` and ``position`` in the batch. A batch holds as
    many sequences as fit ``batch_tokens`` at the padded length, and a longer
    sequence is a batch by itself; nothing is cut or left out. Null and negative
    lengths count as 0. Rows with equal or null ids are separate sequences.

    Large buckets are filled in chunks of about ``chunk_rows`` rows by a hash of the
    id, so no task holds a whole bucket; each chunk may end in a part-filled batch.
    """
    rows = sequences.select(F.col(id_col).alias("id"), F.greatest(F.coalesce(F.col(length_col), F.lit(0)), F.lit(0)).cast("long").alias("length"))
    sized = stored(rows, "lengths")
    counts = {r.cell: r["count"] for r in sized.groupBy(length_cell(F.col("length")).alias("cell")).count().collect()}
    bounds = bucket_bounds(list(counts.items()), buckets)
    held = np.diff([sum(n for c, n in counts.items() if c <= b) for b in bounds], prepend=0).tolist()
    cell, padded, chunks = length_cell(F.col("length")), F.lit(0), F.lit(1)
    for bound, count in reversed(list(zip(bounds, held))):
        padded = F.when(cell <= bound, F.lit(bound)).otherwise(padded)
        chunks = F.when(cell <= bound, F.lit(-(-count // chunk_rows))).otherwise(chunks)
    placed = sized.withColumn("padded", padded.cast("long")).withColumn("chunk", F.pmod(F.xxhash64("id", F.monotonically_increasing_id()), chunks.cast("long")))
    number = F.row_number().over(Window.partitionBy("padded", "chunk").orderBy(F.xxhash64("id"), "id")) - 1
    fits = F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / F.greatest("padded", F.lit(1)))).cast("long")
    return (placed.withColumn("number", number.cast("long"))
            .select(F.col("id").alias(id_col), F.col("length").alias("n_tokens"), F.col("padded").alias("padded_length"),
                    F.concat_ws("-", "padded", "chunk", F.floor(F.col("number") / fits)).alias("batch_id"),
                    (F.col("number") % fits).cast(T.IntegerType()).alias("position")))


def packed(docs: DataFrame) -> DataFrame:
    """Batches over the token counts of whole texts."""
    tokens = token_count(F.col("text"), broadcast_vocabulary(docs.sparkSession))
    return pack(docs.select("doc_id", tokens.alias("n_tokens")))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length bucket, batch and position of every document."""
    return packed(read_table(spark, data_dir, "documents"))
