"""Board and routing jobs over a fleet data folder.

Each job takes a Spark session and the folder holding the fleet tables and
returns a DataFrame; nothing is collected. ``slot`` is the current slot of
the dispatcher's clock.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltgrid.config import DEFAULT, FleetConfig
from voltgrid.operators import board, routing
from voltgrid.sources.tables import read_table

CURRENT_SLOT = 40


def _t(spark, data_dir, name):
    return read_table(spark, data_dir, name)


def _grid(spark, data_dir, cfg):
    return board.slot_price_grid(_t(spark, data_dir, "stations"), _t(spark, data_dir, "reservations"), cfg)


def board_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return board.board_counts(_t(spark, data_dir, "reservations"))


def network_slot_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return board.network_slot_counts(_t(spark, data_dir, "reservations"))


def slot_price_grid_job(spark: SparkSession, data_dir: str, cfg: FleetConfig = DEFAULT) -> DataFrame:
    return _grid(spark, data_dir, cfg).select(
        "station_id", "zone_id", "slot", "reservation_count", "projected_price", "is_full")


def network_price_curve_job(spark: SparkSession, data_dir: str, cfg: FleetConfig = DEFAULT) -> DataFrame:
    return board.network_price_curve(_grid(spark, data_dir, cfg))


def travel_edges_job(spark: SparkSession, data_dir: str, cfg: FleetConfig = DEFAULT) -> DataFrame:
    e = routing.travel_edges(_t(spark, data_dir, "vehicle_state"), _t(spark, data_dir, "stations"), cfg)
    return e.select("car_id", "station_id", "zone_id", "distance_km", "travel_cost_eur")


def charge_need_job(spark: SparkSession, data_dir: str, cfg: FleetConfig = DEFAULT) -> DataFrame:
    return routing.charge_need(_t(spark, data_dir, "vehicle_state"), cfg)


def best_station_job(spark: SparkSession, data_dir: str, slot: int = CURRENT_SLOT,
                     cfg: FleetConfig = DEFAULT) -> DataFrame:
    return routing.best_station(_t(spark, data_dir, "vehicle_state"), _t(spark, data_dir, "stations"),
                                _grid(spark, data_dir, cfg), slot, cfg)


def cheapest_slots_job(spark: SparkSession, data_dir: str, slot: int = CURRENT_SLOT,
                       cfg: FleetConfig = DEFAULT) -> DataFrame:
    return routing.cheapest_slots(_t(spark, data_dir, "vehicle_state"), _t(spark, data_dir, "plans"),
                                  _t(spark, data_dir, "stations"), _grid(spark, data_dir, cfg), slot, cfg)


def earliest_slots_job(spark: SparkSession, data_dir: str, slot: int = CURRENT_SLOT,
                       cfg: FleetConfig = DEFAULT) -> DataFrame:
    return routing.earliest_slots(_t(spark, data_dir, "vehicle_state"), _t(spark, data_dir, "stations"),
                                  _grid(spark, data_dir, cfg), slot, cfg)


def nearest_available_station_job(spark: SparkSession, data_dir: str, slot: int = CURRENT_SLOT,
                                  cfg: FleetConfig = DEFAULT) -> DataFrame:
    return routing.nearest_available(_t(spark, data_dir, "vehicle_state"), _t(spark, data_dir, "stations"),
                                     _grid(spark, data_dir, cfg), slot, cfg)


def nearest_three_stations_job(spark: SparkSession, data_dir: str, cfg: FleetConfig = DEFAULT) -> DataFrame:
    return routing.nearest_stations(_t(spark, data_dir, "vehicle_state"), _t(spark, data_dir, "stations"), 3, cfg)


def routing_matrix_job(spark: SparkSession, data_dir: str, slot: int = CURRENT_SLOT,
                       cfg: FleetConfig = DEFAULT) -> DataFrame:
    return routing.routing_matrix(_t(spark, data_dir, "vehicle_state"), _t(spark, data_dir, "plans"),
                                  _t(spark, data_dir, "stations"), _grid(spark, data_dir, cfg), slot, cfg)


def urgency_rank_job(spark: SparkSession, data_dir: str, tick: int = CURRENT_SLOT,
                     cfg: FleetConfig = DEFAULT) -> DataFrame:
    return routing.urgency_rank(_t(spark, data_dir, "vehicle_state"), tick, cfg)


def most_urgent_planned_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return routing.most_urgent_planned(_t(spark, data_dir, "vehicle_state"), _t(spark, data_dir, "plans"))


def reserved_at_slot_job(spark: SparkSession, data_dir: str, slot: int = CURRENT_SLOT) -> DataFrame:
    return board.reserved_at(_t(spark, data_dir, "plans"), _t(spark, data_dir, "vehicle_state"), slot)


def book_reservations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return board.book(_t(spark, data_dir, "reservations"), _t(spark, data_dir, "plans"))


def expire_reservations_job(spark: SparkSession, data_dir: str, slot: int = CURRENT_SLOT) -> DataFrame:
    return board.expire(_t(spark, data_dir, "reservations").select(*board.BOARD_COLUMNS), slot)


def plan_board_consistency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return board.plan_board_consistency(_t(spark, data_dir, "plans"), _t(spark, data_dir, "reservations"),
                                        _t(spark, data_dir, "stations"))


def fleet_graph_export_job(spark: SparkSession, data_dir: str, slot: int = CURRENT_SLOT,
                           cfg: FleetConfig = DEFAULT) -> DataFrame:
    from voltgrid.operators.graph import fleet_graph
    return fleet_graph(_t(spark, data_dir, "vehicle_state"), _t(spark, data_dir, "stations"),
                       _t(spark, data_dir, "reservations"), _t(spark, data_dir, "plans"), slot, cfg)
