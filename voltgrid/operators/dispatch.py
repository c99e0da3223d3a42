"""One dispatch tick: expire, replan, admit, charge, and emit commands and status.

The tick is a composition of the board, planning, allocation and rule
operators over the persisted state tables. Its outputs are the next versions
of those tables plus the commands and the status record for the tick.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltgrid.config import DEFAULT, FleetConfig
from voltgrid.operators import allocation, board, planning, rules
from voltgrid.operators.status import status_message, zone_agent_stats
from voltgrid.session import cut_lineage


@dataclass
class TickState:
    vehicles: DataFrame
    plans: DataFrame
    reservations: DataFrame
    stations: DataFrame
    latest_prices: DataFrame
    q_table: DataFrame
    agents: DataFrame


@dataclass
class TickResult:
    commands: DataFrame
    vehicles: DataFrame
    plans: DataFrame
    reservations: DataFrame
    outcomes: DataFrame
    status: DataFrame
    q_table: DataFrame
    agents: DataFrame


def run_tick(state: TickState, tick: int, cfg: FleetConfig = DEFAULT) -> TickResult:
    slot = tick % cfg.slots_per_day
    day_of_week = (tick // cfg.slots_per_day) % 7
    # Live prices feed planning, bidding and billing: compute them once per tick.
    prices = cut_lineage(state.latest_prices)
    state = TickState(state.vehicles, state.plans, state.reservations, state.stations, prices,
                      state.q_table, state.agents)
    # 1. Clock: drop the slot just passed; clear board and plans at midnight.
    res = board.expire(state.reservations.select(*board.BOARD_COLUMNS), slot)
    plans = board.expire_plans(state.plans, slot)
    # 2. Ordered rebooking of due cars.
    cars, st = planning.planning_inputs(state.vehicles, plans, res, state.stations, state.latest_prices,
                                        state.q_table, state.agents, slot, tick, cfg)
    outcomes = cut_lineage(planning.reservation_planning(cars, st, slot, cfg))
    plans, res = planning.apply_plan_outcomes(plans, res, outcomes)
    targets = rules.target_commands(outcomes.filter(F.col("outcome") == "booked").select("car_id", "station_id"),
                                    state.vehicles, state.stations)
    # 3. Charger admission against the updated board.
    grid = board.slot_price_grid(state.stations, res, cfg)
    cands = allocation.admission_candidates(state.vehicles, plans, state.stations, grid, state.latest_prices,
                                            slot, tick, cfg)
    adm = cut_lineage(allocation.charger_admission(cands, state.stations, cfg))
    charge = allocation.charge_commands(adm, plans, state.stations, state.latest_prices, slot, day_of_week, cfg)
    # 4. Batteries and plugs after the tick.
    vehicles = apply_decisions(state.vehicles, adm, cfg)
    commands = (targets.withColumn("interval_idx", F.lit(None).cast("int"))
                .unionByName(charge, allowMissingColumns=True)
                .withColumn("tick", F.lit(tick).cast("long"))
                .withColumn("ts", F.timestamp_seconds(F.lit(cfg.epoch_seconds + tick * cfg.slot_seconds))))
    agents = planning.advanced_agents(state.agents, outcomes, cfg)
    status = status_message(state.stations, res, charge, zone_agent_stats(agents, state.vehicles, cfg), tick, cfg)
    return TickResult(commands, vehicles, plans, res, outcomes, status, planning.learned_q_table(state.q_table, outcomes), agents)


def apply_decisions(vehicles: DataFrame, admission: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Vehicle table after the tick's starts and stops (energy, plug, managed, recovery flag)."""
    a = admission.select("car_id", F.col("charge").alias("_charge"), F.col("reason").alias("_reason"),
                         F.col("priority_class").alias("_cls"))
    j = vehicles.join(a, "car_id", "left")
    kwh0 = F.coalesce(F.col("current_battery_kwh"), F.lit(cfg.battery_kwh))
    new_kwh = F.greatest(F.least(F.lit(cfg.battery_kwh), kwh0 + F.lit(cfg.energy_per_slot_kwh)), kwh0)
    charging = F.coalesce(F.col("_charge"), F.lit(False))
    unplug = ~charging & F.coalesce(F.col("plugged_in"), F.lit(False)) & F.col("_charge").isNotNull()
    flag = (F.when(charging & (F.col("_reason") == "emergency"), F.lit(True))
            .when(charging | (unplug & ~F.col("_reason").isin("full", "price too high")), F.lit(False))
            .otherwise(F.col("emergency_charging")))
    cols = []
    for c in vehicles.columns:
        if c == "current_battery_kwh":
            cols.append(F.when(charging, new_kwh).otherwise(F.col(c)).alias(c))
        elif c == "current_soc":
            cols.append(F.when(charging, new_kwh / F.lit(cfg.battery_kwh)).otherwise(F.col(c)).alias(c))
        elif c in ("plugged_in", "managed"):
            cols.append(F.when(charging, F.lit(True)).when(unplug, F.lit(False)).otherwise(F.col(c)).alias(c))
        elif c == "emergency_charging":
            cols.append(flag.alias(c))
        elif c == "was_charging":
            cols.append(F.when(F.col("_charge").isNotNull(), charging).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return j.select(*cols)
