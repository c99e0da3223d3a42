"""Idempotent micro-batch sinks and a runner for file-sourced streams.

Each micro-batch overwrites its own ``batch=<id>`` folder, so a batch that is
retried after a failure writes the same rows again instead of appending
copies. Readers take, per key, the row of the latest batch: with an update-mode
aggregation that is the current value of every key.
"""

from __future__ import annotations

import os
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def batch_writer(sink_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(sink_dir, f"batch={batch_id}"))
    return write


def run_available(stream: DataFrame, sink_dir: str, checkpoint_dir: str, output_mode: str = "update") -> None:
    """Process everything the source holds now, then stop (restartable from the checkpoint)."""
    q = (stream.writeStream.outputMode(output_mode)
         .foreachBatch(batch_writer(sink_dir))
         .option("checkpointLocation", checkpoint_dir)
         .trigger(availableNow=True)
         .start())
    q.awaitTermination()


def read_latest(spark: SparkSession, sink_dir: str, keys: Sequence[str], schema=None) -> DataFrame:
    """Current value per key: the row from the highest batch id that holds the key."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(sink_dir)
    cols = [c for c in df.columns if c != "batch"]
    best = df.groupBy(*keys).agg(F.max_by(F.struct(*[F.col(c) for c in cols]), F.col("batch")).alias("_r"))
    return best.select(*[F.col(f"_r.{c}").alias(c) for c in cols])


def read_all(spark: SparkSession, sink_dir: str) -> DataFrame:
    df = spark.read.parquet(sink_dir)
    return df.drop("batch")
