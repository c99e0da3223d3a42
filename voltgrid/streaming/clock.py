"""Event time for streams whose timers must also fire when no data comes."""

from __future__ import annotations

import os
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltgrid.config import DEFAULT, FleetConfig

CLOCK_SCHEMA = "zone_id bigint, ts timestamp"
LATE = "1 hour"
_STORE, _ROCKS = "spark.sql.streaming.stateStore.providerClass", "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def clock_stream(spark: SparkSession, work_dir: str) -> DataFrame:
    """Clock records of ``work_dir`` as a stream; they have a time and no zone."""
    folder = os.path.join(work_dir, "clock")
    spark.createDataFrame([], CLOCK_SCHEMA).write.mode("ignore").parquet(folder)
    return spark.readStream.schema(CLOCK_SCHEMA).parquet(folder)


def advance_clock(spark: SparkSession, work_dir: str, until_tick: int, cfg: FleetConfig = DEFAULT, late: str = LATE) -> None:
    """Adds a clock record that closes all ticks before ``until_tick`` for a stream that waits ``late`` for late rows."""
    at = F.timestamp_seconds(F.lit(cfg.epoch_seconds + until_tick * cfg.slot_seconds)) + F.expr(f"INTERVAL {late}")
    spark.range(1).select(F.lit(None).cast("long").alias("zone_id"), at.alias("ts")).write.mode("append").parquet(os.path.join(work_dir, "clock"))


@contextmanager
def keyed_state(spark: SparkSession):
    """State with timers and maps needs the RocksDB store; the session's own choice comes back afterwards."""
    before = spark.conf.get(_STORE)
    spark.conf.set(_STORE, _ROCKS)
    try:
        yield
    finally:
        spark.conf.set(_STORE, before)
