"""Ingestion and pricing jobs over a fleet data folder.

The bus capture (``bus_messages``) is parsed once per job with declared
schemas; the price feed, the command topic and telemetry each become typed
rows that the pricing and reporting operators read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltgrid.config import DEFAULT, FleetConfig
from voltgrid.operators import pricing
from voltgrid.sources import bus
from voltgrid.sources.tables import read_table


def _t(spark, data_dir, name):
    return read_table(spark, data_dir, name)


def price_rows(spark: SparkSession, data_dir: str, cfg: FleetConfig = DEFAULT) -> DataFrame:
    return bus.price_rows(_t(spark, data_dir, "bus_messages"), _t(spark, data_dir, "stations"), cfg)


def ingest_price_messages_job(spark: SparkSession, data_dir: str, cfg: FleetConfig = DEFAULT) -> DataFrame:
    return price_rows(spark, data_dir, cfg).drop("kts", "price_ts")


def ingest_telemetry_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return bus.telemetry_rows(_t(spark, data_dir, "bus_messages"))


def ingest_command_topic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return bus.command_rows(_t(spark, data_dir, "bus_messages"))


def topic_health_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return bus.topic_health(_t(spark, data_dir, "bus_messages"))


def latest_station_prices_job(spark: SparkSession, data_dir: str, cfg: FleetConfig = DEFAULT) -> DataFrame:
    return pricing.latest_station_prices(price_rows(spark, data_dir, cfg))


def active_chargers_job(spark: SparkSession, data_dir: str, cfg: FleetConfig = DEFAULT) -> DataFrame:
    return pricing.active_chargers(_t(spark, data_dir, "commands"), _t(spark, data_dir, "stations"), cfg=cfg)


def pricing_series_job(spark: SparkSession, data_dir: str, cfg: FleetConfig = DEFAULT) -> DataFrame:
    stations = _t(spark, data_dir, "stations")
    occ = pricing.active_chargers(_t(spark, data_dir, "commands"), stations, cfg=cfg)
    return pricing.pricing_series(occ, stations, cfg)


def dynamic_station_price_job(spark: SparkSession, data_dir: str, cfg: FleetConfig = DEFAULT) -> DataFrame:
    return pricing.dynamic_station_price(price_rows(spark, data_dir, cfg), cfg)


def hourly_peak_profile_job(spark: SparkSession, data_dir: str, cfg: FleetConfig = DEFAULT) -> DataFrame:
    return pricing.hourly_peak_profile(price_rows(spark, data_dir, cfg))


def network_hourly_profile_job(spark: SparkSession, data_dir: str, cfg: FleetConfig = DEFAULT) -> DataFrame:
    profile = pricing.hourly_peak_profile(price_rows(spark, data_dir, cfg))
    return pricing.network_hourly_profile(profile, _t(spark, data_dir, "stations"))


def learned_hourly_prices_job(spark: SparkSession, data_dir: str, cfg: FleetConfig = DEFAULT) -> DataFrame:
    profile = pricing.hourly_peak_profile(price_rows(spark, data_dir, cfg))
    return pricing.learned_hourly_prices(profile, _t(spark, data_dir, "stations"), cfg)


def network_price_job(spark: SparkSession, data_dir: str, cfg: FleetConfig = DEFAULT) -> DataFrame:
    return pricing.network_price(bus.price_messages(_t(spark, data_dir, "bus_messages"), cfg))


def network_price_history_job(spark: SparkSession, data_dir: str, cfg: FleetConfig = DEFAULT) -> DataFrame:
    return pricing.network_price_history(network_price_job(spark, data_dir, cfg), cfg=cfg)


def hourly_profile_as_of_tick_job(spark: SparkSession, data_dir: str, cfg: FleetConfig = DEFAULT) -> DataFrame:
    return pricing.hourly_profile_as_of_tick(pricing_series_job(spark, data_dir, cfg), cfg)


def recent_price_history_job(spark: SparkSession, data_dir: str, cfg: FleetConfig = DEFAULT) -> DataFrame:
    return pricing.recent_price_history(price_rows(spark, data_dir, cfg))


def station_price_volatility_job(spark: SparkSession, data_dir: str, cfg: FleetConfig = DEFAULT) -> DataFrame:
    return pricing.station_price_volatility(price_rows(spark, data_dir, cfg), cfg)


def live_price_lookup_job(spark: SparkSession, data_dir: str, cfg: FleetConfig = DEFAULT) -> DataFrame:
    starts = (_t(spark, data_dir, "commands")
              .filter((F.col("action") == "START_CHARGING") & F.col("station_id").isNotNull()).distinct())
    return pricing.live_price_lookup(starts, price_rows(spark, data_dir, cfg),
                                     _t(spark, data_dir, "stations"), cfg)


def bus_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of any topic that fail their topic's schema, with coordinates and raw value."""
    raw = _t(spark, data_dir, "bus_messages")
    parts = [bus.quarantine(raw, topic) for topic in (bus.TELEMETRY_TOPIC, bus.PRICE_TOPIC, bus.COMMAND_TOPIC)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def projection_accuracy_job(spark: SparkSession, data_dir: str, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Per station, the error of the board's projected prices against the live prices that followed."""
    from voltgrid.operators.reports import unpack_status_curves
    status = bus.status_records(_t(spark, data_dir, "bus_messages"), cfg)
    return pricing.projection_accuracy(unpack_status_curves(status), status, price_rows(spark, data_dir, cfg))
