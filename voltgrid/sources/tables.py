"""Reading the persisted tables of a fleet data folder.

A data folder holds one Parquet dataset per table (``<dir>/<name>.parquet``).
Callers select the columns they need, so Catalyst prunes the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "stations", "vehicle_state", "telemetry", "commands", "plans", "reservations",
    "transitions", "q_table", "day_prices", "bus_messages",
)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


class FleetTables:
    """Lazy accessors for the tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
