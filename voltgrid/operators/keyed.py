"""Generic keyed operators: latest row per key and a bucketed as-of join.

Both avoid putting all rows of one key into one task. ``latest_per_key`` is an
aggregate (``max`` of a struct) with map-side partial aggregation.
``asof_latest`` splits time into buckets: matches inside a bucket come from an
equi-join on (key, bucket); matches from earlier buckets come from a window
over per-bucket maxima, whose size per key is bounded by the number of
buckets, not by the number of rows.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltgrid.session import cut_lineage


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple (nulls lowest)."""
    keys = list(keys)
    order = list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    best = df.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in order + rest]), F.struct(*[F.col(c) for c in order])).alias("_b"))
    return best.select(*keys, *[F.col(f"_b.{c}").alias(c) for c in order + rest]).select(*df.columns)


def asof_latest(left: DataFrame, right: DataFrame, keys: Sequence[str], left_ts: str, right_ts: str,
                order: Sequence[str], payload: Sequence[str], bucket_seconds: int,
                out: str = "match") -> DataFrame:
    """For each left row, the right row of the same key with the greatest ``order``
    tuple among those with ``right_ts <= left_ts``; returned as struct ``out``
    (null when none). ``order`` must start with ``right_ts``. Left rows are kept
    whole, duplicates included.
    """
    keys = list(keys)
    bucket_us = bucket_seconds * 1_000_000
    # A content hash (128 bits) identifies a left row, so recomputing any
    # stage after a lost executor yields the same identities.
    lid = "_lid"
    cols = [F.col(c) for c in left.columns]
    lb = left.withColumn(lid, F.struct(F.xxhash64(*cols).alias("a"), F.xxhash64(F.lit(17), *cols).alias("b"))) \
        .withColumn("_bucket", F.floor(F.unix_micros(left_ts) / F.lit(bucket_us)))
    fields = list(dict.fromkeys(list(order) + list(payload)))
    r = right.select(*keys, *[F.col(c) for c in fields]) \
        .withColumn("_bucket", F.floor(F.unix_micros(right_ts) / F.lit(bucket_us)))
    rec = F.struct(*[F.col(c) for c in fields])

    # Matches in the same bucket, at or before the left time.
    probe = lb.select(lid, *keys, "_bucket", F.col(left_ts).alias("_lts"))
    same = (probe.join(r.withColumn("_rec", rec), keys + ["_bucket"])
            .filter(F.col(right_ts) <= F.col("_lts"))
            .groupBy(lid).agg(F.max("_rec").alias("_same")))

    # The latest right row of any earlier bucket.
    per_bucket = r.groupBy(*keys, "_bucket").agg(F.max(rec).alias("_rec")).withColumn("_side", F.lit(1))
    asks = lb.select(*keys, "_bucket").distinct() \
        .withColumn("_rec", F.lit(None).cast(per_bucket.schema["_rec"].dataType)).withColumn("_side", F.lit(0))
    w = (Window.partitionBy(*keys).orderBy("_bucket", "_side")
         .rowsBetween(Window.unboundedPreceding, -1))
    earlier = (per_bucket.unionByName(asks)
               .withColumn("_prev", F.max("_rec").over(w))
               .filter(F.col("_side") == 0).select(*keys, "_bucket", "_prev"))

    joined = lb.join(same, lid, "left").join(earlier, keys + ["_bucket"], "left")
    return joined.withColumn(out, F.coalesce(F.col("_same"), F.col("_prev"))) \
        .drop(lid, "_bucket", "_same", "_prev")


def rank_within(df: DataFrame, group: str, order: Sequence[str], out: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Row number 1..n within each ``group`` by ``order``, without one task per group.

    Rows are range-partitioned on (group, order), so a group larger than a task
    spans several partitions. Each partition numbers its rows locally; a small
    table of per-partition counts (at most partitions + groups rows, broadcast)
    gives every partition the offset of the rows before it in its group.
    ``order`` must make rows unique within a group.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = list(order)
    # Counting and numbering must see the same partitions, so they are fixed first.
    ranged = cut_lineage(df.repartitionByRange(n, group, *order).withColumn("_pid", F.spark_partition_id()))
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_pid", group).orderBy(*order)))
    counts = local.groupBy("_pid", group).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", group, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (local.join(F.broadcast(offsets), ["_pid", group])
            .withColumn(out, (F.col("_off") + F.col("_local")).cast("int"))
            .drop("_pid", "_local", "_off"))
