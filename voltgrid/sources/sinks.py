"""Writing commands, status and price messages as bus records.

A bus record is a (key, value) pair of strings: the value is the JSON object of
one row, the key routes it (car id for commands, zone id for price and status
messages). The same frame can be written as JSON lines to a folder or, where a
Kafka connector is on the classpath, to a topic with ``format("kafka")``.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltgrid.sources.tables import table_path

COMMAND_FIELDS = ("car_id", "car_group", "action", "station_id", "station_x", "station_y", "interval_idx",
                  "day_of_week", "reason", "power_kw", "charging_price", "reserved", "reserved_slots", "new_soc", "ts")
# Fields that only decisions to start or stop charging carry.
DECISION_FIELDS = COMMAND_FIELDS[6:-1]


def bus_records(df: DataFrame, key: str, fields: Sequence[str] | None = None,
                renames: dict | None = None) -> DataFrame:
    """(key, value) string pairs, one per row; ``renames`` maps columns to wire names."""
    renames = renames or {}
    cols = [c for c in (fields or df.columns) if c in df.columns]
    value = F.to_json(F.struct(*[F.col(c).alias(renames.get(c, c)) for c in cols]))
    return df.select(F.col(key).cast("string").alias("key"), value.alias("value"))


def command_records(commands: DataFrame) -> DataFrame:
    """Commands keyed by car; the fleet group goes as ``group`` and the time as epoch seconds in ``timestamp``."""
    decision = F.col("action").isin("START_CHARGING", "STOP_CHARGING")
    sent = {c: F.when(decision, F.col(c)) for c in DECISION_FIELDS if c in commands.columns}
    if "ts" in commands.columns:
        sent["ts"] = F.unix_micros("ts") / F.lit(1_000_000.0)
    return bus_records(commands.withColumns(sent), "car_id", COMMAND_FIELDS, {"car_group": "group", "ts": "timestamp"})


def write_records(records: DataFrame, path: str) -> None:
    """Write bus records as JSON lines; rerunning with the same path replaces them."""
    records.write.mode("overwrite").json(path)


def write_capture(records: DataFrame, topic: str, data_dir: str) -> None:
    """Write bus records as a new bus capture in ``data_dir``, with coordinates of their own, so that every reader of ``topic`` can take them from there."""
    place = F.monotonically_increasing_id()
    rows = records.select(F.lit(topic).alias("topic"), F.shiftright(place, 33).cast("int").alias("kpartition"), place.bitwiseAND(F.lit((1 << 33) - 1)).alias("koffset"),
                          F.current_timestamp().alias("kts"), F.col("key").alias("kkey"), "value")
    rows.write.parquet(table_path(data_dir, "bus_messages"))


def write_to_topic(records: DataFrame, servers: str, topic: str) -> None:
    """Publish bus records to a Kafka topic (needs the Kafka connector on the classpath)."""
    (records.write.format("kafka").option("kafka.bootstrap.servers", servers)
     .option("topic", topic).save())
