"""Per-vehicle rule jobs over a fleet data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltgrid.config import DEFAULT, FleetConfig
from voltgrid.operators import board, pricing, rules
from voltgrid.sources import bus
from voltgrid.sources.tables import read_table

CURRENT_SLOT = 40


def _t(spark, data_dir, name):
    return read_table(spark, data_dir, name)


def priority_class_job(spark: SparkSession, data_dir: str, slot: int = CURRENT_SLOT,
                       cfg: FleetConfig = DEFAULT) -> DataFrame:
    return rules.priority_class(_t(spark, data_dir, "vehicle_state"), _t(spark, data_dir, "plans"), slot, cfg)


def bid_decision_job(spark: SparkSession, data_dir: str, cfg: FleetConfig = DEFAULT) -> DataFrame:
    stations = _t(spark, data_dir, "stations")
    latest = pricing.latest_station_prices(bus.price_rows(_t(spark, data_dir, "bus_messages"), stations, cfg))
    return rules.bid_decision(_t(spark, data_dir, "vehicle_state"), _t(spark, data_dir, "plans"), latest, stations, cfg)


def arrival_check_job(spark: SparkSession, data_dir: str, cfg: FleetConfig = DEFAULT) -> DataFrame:
    return rules.arrival_check(_t(spark, data_dir, "vehicle_state"), _t(spark, data_dir, "plans"),
                               _t(spark, data_dir, "stations"), cfg)


def replan_due_job(spark: SparkSession, data_dir: str, slot: int = CURRENT_SLOT,
                   cfg: FleetConfig = DEFAULT) -> DataFrame:
    return rules.replan_due(_t(spark, data_dir, "vehicle_state"), _t(spark, data_dir, "plans"), slot, cfg)


def release_reservations_job(spark: SparkSession, data_dir: str, slot: int = CURRENT_SLOT,
                             cfg: FleetConfig = DEFAULT) -> DataFrame:
    plans = _t(spark, data_dir, "plans")
    due = rules.replan_due(_t(spark, data_dir, "vehicle_state"), plans, slot, cfg)
    return board.release(_t(spark, data_dir, "reservations").select(*board.BOARD_COLUMNS), plans, due)


def apply_charge_job(spark: SparkSession, data_dir: str, tick: int = CURRENT_SLOT,
                     cfg: FleetConfig = DEFAULT) -> DataFrame:
    return rules.apply_charge(_t(spark, data_dir, "vehicle_state"), _t(spark, data_dir, "commands").distinct(),
                              tick, cfg)


def target_commands_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.target_commands(_t(spark, data_dir, "plans"), _t(spark, data_dir, "vehicle_state"),
                                 _t(spark, data_dir, "stations"))
