"""Streaming jobs over a fleet data folder.

Each job runs its stream over the files present now (``availableNow``) with a
fresh checkpoint under the session's shared checkpoint folder, then returns the
current result as a DataFrame. Running the stream again on the same checkpoint
resumes from the committed offsets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltgrid.config import DEFAULT, FleetConfig
from voltgrid.session import new_work_dir
from voltgrid.streaming import queries
from voltgrid.streaming.billing_stream import live_billing_stream
from voltgrid.streaming.dispatch_stream import dispatch_stream
from voltgrid.streaming.pricing_stream import pricing_stream


def zone_tick_activity_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return queries.zone_tick_activity(spark, data_dir, new_work_dir(spark, "zone-activity"))


def latest_station_prices_stream_job(spark: SparkSession, data_dir: str, cfg: FleetConfig = DEFAULT) -> DataFrame:
    return queries.latest_station_prices_stream(spark, data_dir, new_work_dir(spark, "live-prices"), cfg)


def fleet_metrics_stream_job(spark: SparkSession, data_dir: str, cfg: FleetConfig = DEFAULT) -> DataFrame:
    return queries.fleet_metrics(spark, data_dir, new_work_dir(spark, "fleet-metrics"), cfg)


def dispatch_stream_job(spark: SparkSession, data_dir: str, cfg: FleetConfig = DEFAULT) -> DataFrame:
    return dispatch_stream(spark, data_dir, new_work_dir(spark, "dispatch"), cfg)


def pricing_stream_job(spark: SparkSession, data_dir: str, cfg: FleetConfig = DEFAULT) -> DataFrame:
    return pricing_stream(spark, data_dir, new_work_dir(spark, "pricing"), cfg)


def live_billing_stream_job(spark: SparkSession, data_dir: str, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Each car's daily charging cost at live prices beside what it was charged."""
    return live_billing_stream(spark, data_dir, new_work_dir(spark, "billing"), cfg)
