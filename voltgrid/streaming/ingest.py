"""Bus ingestion as a stream: typed tables, quarantine and per-batch counts.

The raw capture is read as a file stream (a Kafka source plugs in the same
way). Redelivered records share (topic, partition, offset) and are dropped
within a watermark on broker time. Each micro-batch then parses every topic
with its declared schema and writes, under ``batch=<id>`` folders:

* ``telemetry``, ``prices``, ``commands``, ``status`` - parsed rows;
* ``quarantine`` - bad records with topic, partition, offset and raw value;
* ``counts`` - good and bad records per topic in the batch.

A batch retried after a failure overwrites its own folders, and the checkpoint
holds the committed source offsets, so a restart never writes a record twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltgrid.config import DEFAULT, FleetConfig
from voltgrid.session import cut_lineage, file_system
from voltgrid.sources import bus
from voltgrid.streaming.queries import file_stream

TOPICS = (bus.TELEMETRY_TOPIC, bus.PRICE_TOPIC, bus.COMMAND_TOPIC)


def ingest_batch(batch: DataFrame, stations: DataFrame, cfg: FleetConfig = DEFAULT) -> dict[str, DataFrame]:
    """Parse one batch of raw records into the ingestion tables."""
    records = batch.select("topic", "kpartition", "koffset", "kts", "kkey", "value")
    parsed = {t: bus.parse_topic(records.filter(F.col("topic") == t), t) for t in TOPICS}
    good = {t: p.filter(~F.col("is_bad")).drop("is_bad") for t, p in parsed.items()}
    quarantine = None
    counts = None
    for t, p in parsed.items():
        bad = p.filter(F.col("is_bad")).select("topic", "kpartition", "koffset", "kts", "kkey", "value")
        quarantine = bad if quarantine is None else quarantine.unionByName(bad)
        c = p.groupBy("topic").agg(F.count_if(~F.col("is_bad")).alias("good"), F.count_if(F.col("is_bad")).alias("bad"))
        counts = c if counts is None else counts.unionByName(c)
    return {
        "telemetry": bus.telemetry_rows(records),
        "prices": bus.price_rows(records, stations, cfg).withColumn("day", F.floor(F.col("tick") / cfg.slots_per_day)),
        "commands": bus.command_rows(records),
        "status": good[bus.COMMAND_TOPIC].filter(F.col("rec.type") == bus.STATUS_TYPE)
        .select("kpartition", "koffset", "kts", "kkey", F.to_json("rec").alias("value")),
        "quarantine": quarantine,
        "counts": counts,
    }


COORDINATES = ["topic", "kpartition", "koffset"]


def new_records(spark: SparkSession, batch: DataFrame, batch_id: int, out_root: str) -> DataFrame:
    """The records of a batch that no earlier batch delivered, each once, however late they arrive.

    The coordinates of all records are kept as a table beside the ingested ones; a
    retried batch writes its own part again.
    """
    seen = os.path.join(out_root, "seen")
    records = batch.dropDuplicates(COORDINATES)
    files, where = file_system(spark, seen)
    if files.exists(where):
        earlier = spark.read.schema("topic string, kpartition int, koffset long, batch long").parquet(seen).filter(F.col("batch") < batch_id)
        records = records.join(earlier, COORDINATES, "left_anti")
    records = cut_lineage(records)
    records.select(*COORDINATES).write.mode("overwrite").parquet(os.path.join(seen, f"batch={batch_id}"))
    return records


def ingest_bus(spark: SparkSession, data_dir: str, out_root: str,
               max_files: int | None = None, cfg: FleetConfig = DEFAULT) -> None:
    """Run the ingestion stream over the bus capture files present now."""
    stations = spark.read.parquet(os.path.join(data_dir, "stations.parquet"))
    raw = file_stream(spark, data_dir, "bus_messages", max_files)

    def write(batch: DataFrame, batch_id: int) -> None:
        for name, df in ingest_batch(new_records(spark, batch, batch_id, out_root), stations, cfg).items():
            writer = df.write.mode("overwrite")
            if name == "prices":
                writer = writer.partitionBy("day")
            writer.parquet(os.path.join(out_root, name, f"batch={batch_id}"))

    q = (raw.writeStream.foreachBatch(write)
         .option("checkpointLocation", os.path.join(out_root, "_checkpoint"))
         .trigger(availableNow=True).start())
    q.awaitTermination()


def read_ingested(spark: SparkSession, out_root: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(out_root, name)).drop("batch")
