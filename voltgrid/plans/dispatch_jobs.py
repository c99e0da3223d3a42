"""Dispatch and day-ahead jobs over a fleet data folder.

A dispatch tick reads the persisted vehicle, plan and board tables plus the
latest live prices, and decides starts, stops and new bookings for one slot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltgrid.config import DEFAULT, FleetConfig
from voltgrid.functions.columns import tick_of
from voltgrid.operators import allocation, board, day_ahead, policy, pricing, routing
from voltgrid.session import cut_lineage
from voltgrid.sources import bus
from voltgrid.sources.tables import read_table

CURRENT_SLOT = 40
DAY = "2026-03-02"


def _t(spark, data_dir, name):
    return read_table(spark, data_dir, name)


def latest_prices(spark, data_dir, cfg=DEFAULT):
    rows = bus.price_rows(_t(spark, data_dir, "bus_messages"), _t(spark, data_dir, "stations"), cfg)
    return pricing.latest_station_prices(rows)


def admission(spark: SparkSession, data_dir: str, slot: int = CURRENT_SLOT, cfg: FleetConfig = DEFAULT) -> DataFrame:
    vehicles, plans, stations = _t(spark, data_dir, "vehicle_state"), _t(spark, data_dir, "plans"), _t(spark, data_dir, "stations")
    grid = board.slot_price_grid(stations, _t(spark, data_dir, "reservations"), cfg)
    cands = allocation.admission_candidates(vehicles, plans, stations, grid, latest_prices(spark, data_dir, cfg),
                                            slot, slot, cfg)
    return allocation.charger_admission(cands, stations, cfg)


def charger_admission_job(spark: SparkSession, data_dir: str, slot: int = CURRENT_SLOT,
                          cfg: FleetConfig = DEFAULT) -> DataFrame:
    rank = routing.urgency_rank(_t(spark, data_dir, "vehicle_state"), slot, cfg).select("car_id", "urgency_rank")
    return admission(spark, data_dir, slot, cfg).join(rank, "car_id").select(
        "car_id", "zone_id", "priority_class", "urgency_rank", F.col("charge").alias("admitted"), "station_id", "reason")


def charge_commands_job(spark: SparkSession, data_dir: str, slot: int = CURRENT_SLOT,
                        cfg: FleetConfig = DEFAULT) -> DataFrame:
    adm = admission(spark, data_dir, slot, cfg)
    return allocation.charge_commands(adm, _t(spark, data_dir, "plans"), _t(spark, data_dir, "stations"),
                                      latest_prices(spark, data_dir, cfg), slot, 0, cfg)


def lane_assignment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return allocation.lane_assignment(_t(spark, data_dir, "plans"), _t(spark, data_dir, "stations"))


def _demand(spark, data_dir, cfg):
    return day_ahead.day_ahead_demand(_t(spark, data_dir, "vehicle_state"), _t(spark, data_dir, "day_prices"), DAY, cfg)


def _chargers(spark, data_dir):
    return day_ahead.zone_chargers(_t(spark, data_dir, "stations"))


def day_ahead_demand_job(spark: SparkSession, data_dir: str, cfg: FleetConfig = DEFAULT) -> DataFrame:
    return _demand(spark, data_dir, cfg).select("car_id", "zone_id", "target_soc", "need_kwh", "hour", "price")


def day_ahead_schedule_job(spark: SparkSession, data_dir: str, cfg: FleetConfig = DEFAULT) -> DataFrame:
    return day_ahead.day_ahead_schedule(_demand(spark, data_dir, cfg), _chargers(spark, data_dir), cfg=cfg)


def schedule_audit_job(spark: SparkSession, data_dir: str, cfg: FleetConfig = DEFAULT) -> DataFrame:
    demand = _demand(spark, data_dir, cfg)
    return day_ahead.audit_schedule(day_ahead.day_ahead_schedule(demand, _chargers(spark, data_dir), cfg=cfg), demand, _chargers(spark, data_dir), cfg=cfg)


def emergency_fallback_job(spark: SparkSession, data_dir: str, cfg: FleetConfig = DEFAULT) -> DataFrame:
    return day_ahead.emergency_fallback(_demand(spark, data_dir, cfg), cfg=cfg).drop("zone_id")


def tick_state(spark: SparkSession, data_dir: str, cfg: FleetConfig = DEFAULT):
    from voltgrid.operators.dispatch import TickState
    return TickState(
        vehicles=_t(spark, data_dir, "vehicle_state"), plans=_t(spark, data_dir, "plans"),
        reservations=_t(spark, data_dir, "reservations"), stations=_t(spark, data_dir, "stations"),
        latest_prices=latest_prices(spark, data_dir, cfg), q_table=_t(spark, data_dir, "q_table"),
        agents=policy.agent_state(_t(spark, data_dir, "transitions"), cfg=cfg))


def reservation_planning_job(spark: SparkSession, data_dir: str, slot: int = CURRENT_SLOT,
                             cfg: FleetConfig = DEFAULT) -> DataFrame:
    from voltgrid.operators import planning
    st = tick_state(spark, data_dir, cfg)
    cars, stations = planning.planning_inputs(st.vehicles, st.plans, st.reservations.select(*board.BOARD_COLUMNS),
                                              st.stations, st.latest_prices, st.q_table, st.agents, slot, slot, cfg)
    return planning.reservation_planning(cars, stations, slot, cfg)


def dispatch_tick_job(spark: SparkSession, data_dir: str, tick: int = CURRENT_SLOT,
                      cfg: FleetConfig = DEFAULT) -> DataFrame:
    from voltgrid.operators.dispatch import run_tick
    return run_tick(tick_state(spark, data_dir, cfg), tick, cfg).commands


def price_message_build_job(spark: SparkSession, data_dir: str, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Price messages for every tick of the days that the command log covers."""
    from voltgrid.operators.status import price_messages
    stations, commands = _t(spark, data_dir, "stations"), _t(spark, data_dir, "commands")
    last = commands.agg(F.max(tick_of("ts", cfg))).first()[0]
    days = 1 if last is None else max(last, 0) // cfg.slots_per_day + 1
    occ = pricing.active_chargers(commands, stations, days * cfg.slots_per_day, cfg)
    # The profiles read the whole series again: price it once.
    series = cut_lineage(pricing.pricing_series(occ, stations, cfg))
    return price_messages(series, pricing.hourly_profile_as_of_tick(series, cfg), stations, _t(spark, data_dir, "reservations"), cfg)


def status_message_build_job(spark: SparkSession, data_dir: str, cfg: FleetConfig = DEFAULT) -> DataFrame:
    from voltgrid.operators import reports
    from voltgrid.operators.status import agent_stats_in_force, station_curves, status_records, zone_group_metrics
    stations, res = _t(spark, data_dir, "stations"), _t(spark, data_dir, "reservations")
    d = reports.decisions(_t(spark, data_dir, "commands")).withColumn("tick", tick_of("ts", cfg))
    metrics = zone_group_metrics(d, cfg)
    learned = policy.agent_stats_by_tick(_t(spark, data_dir, "transitions"), _t(spark, data_dir, "vehicle_state"), cfg)
    return status_records(station_curves(stations, res, cfg), metrics, agent_stats_in_force(metrics, learned), cfg)


def day_ahead_feasibility_job(spark: SparkSession, data_dir: str, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Per car: intervals needed, whether the need can be met without overfilling, and what was scheduled."""
    demand = _demand(spark, data_dir, cfg)
    return day_ahead.schedule_status(demand, day_ahead.day_ahead_schedule(demand, _chargers(spark, data_dir), cfg=cfg), cfg)


def midday_replan_job(spark: SparkSession, data_dir: str, hour: int = 12, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Charging hours for the rest of the day, from each car's charge and sessions so far."""
    commands, now = _t(spark, data_dir, "commands"), f"{DAY} {hour:02d}:00:00"
    vehicles = day_ahead.charge_so_far(_t(spark, data_dir, "vehicle_state"), commands, now, cfg)
    demand = day_ahead.day_ahead_demand(vehicles, _t(spark, data_dir, "day_prices"), DAY, cfg)
    return day_ahead.schedule_rest_of_day(demand, day_ahead.sessions_begun(commands, DAY, now), hour, cfg=cfg)
