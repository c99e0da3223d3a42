"""Per-vehicle dispatch rules: admission class, bidding, arrival, replanning.

These are row-local column expressions joined to the car's plan or station;
each car is independent, so they partition by ``car_id`` or need no shuffle
beyond the joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltgrid.config import DEFAULT, FleetConfig
from voltgrid.functions.columns import (
    acceptable_price, dbl, distance_km, position, soc_or_full, tick_of, wants_charge,
)


def admission_class(soc, recovering, reserved_slots, slot: int, cfg: FleetConfig = DEFAULT) -> Column:
    """1 emergency (or recovering from one), 2 holding a reservation for ``slot``, 3 any other car."""
    emergency = (F.col(soc) < cfg.emergency_soc) | (F.coalesce(F.col(recovering), F.lit(False)) & (F.col(soc) < cfg.plan_soc))
    holds = F.coalesce(F.array_contains(reserved_slots, slot), F.lit(False))
    return F.when(emergency, F.lit(1)).when(holds, F.lit(2)).otherwise(F.lit(3))


def priority_class(vehicles: DataFrame, plans: DataFrame, slot: int, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """1 emergency, 2 reserved for ``slot``, 3 opportunistic."""
    v = (vehicles.select("car_id", soc_or_full("current_soc").alias("soc"), "emergency_charging")
         .join(plans.select("car_id", "reserved_slots"), "car_id", "left"))
    return v.select("car_id", "soc", admission_class("soc", "emergency_charging", "reserved_slots", slot, cfg).alias("priority_class"))


def bid_station(vehicles: DataFrame, plans: DataFrame, stations: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """The station a car bids against: its plan's, else its zone's first station."""
    first = (stations.filter(F.col("station_ord") == cfg.default_station_ord)
             .select("zone_id", F.col("station_id").alias("_first")))
    return (vehicles.join(plans.select("car_id", F.col("station_id").alias("_planned")), "car_id", "left")
            .join(first, "zone_id", "left")
            .withColumn("station_id", F.coalesce(F.col("_planned"), F.col("_first")))
            .drop("_planned", "_first"))


def with_live_price(df: DataFrame, latest_prices: DataFrame, stations: DataFrame,
                    cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Adds ``price``: the station's latest live price (0 or null counts as
    missing), else its base price, else the default price."""
    lp = latest_prices.select("station_id", F.col("current_price").alias("_live"))
    base = stations.select("station_id", F.col("base_price").alias("_base"))
    live = F.when(F.col("_live") != 0, F.col("_live"))
    return (df.join(lp, "station_id", "left").join(base, "station_id", "left")
            .withColumn("price", F.coalesce(live, F.col("_base"), dbl(cfg.default_price)))
            .withColumn("price_source", F.when(live.isNotNull(), F.lit("live"))
                        .when(F.col("_base").isNotNull(), F.lit("base")).otherwise(F.lit("default")))
            .drop("_live", "_base"))


def quoted_stations(latest_prices: DataFrame, stations: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Position of every station and its price in force, chosen as in ``with_live_price``."""
    live = latest_prices.select("station_id", F.col("current_price").alias("_live"))
    price = F.coalesce(F.when(F.col("_live") != 0, F.col("_live")), F.col("base_price"), dbl(cfg.default_price))
    return (stations.select("station_id", "x", "y", "base_price").join(live, "station_id", "left")
            .select("station_id", "x", "y", price.alias("price")))


def bid_decision(vehicles: DataFrame, plans: DataFrame, latest_prices: DataFrame, stations: DataFrame,
                 cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Whether each car is willing to charge at its bid station's live price."""
    b = with_live_price(bid_station(vehicles, plans, stations, cfg), latest_prices, stations, cfg)
    soc = soc_or_full("current_soc")
    return b.select(
        "car_id", "station_id", "price",
        acceptable_price(soc, "was_charging", cfg).alias("acceptable_price"),
        wants_charge(soc, "price", "was_charging", cfg).alias("wants_charge"))


def arrival_check(vehicles: DataFrame, plans: DataFrame, stations: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Distance to the planned station and whether the car is within the arrival radius."""
    st = stations.select("station_id", F.col("x").alias("st_x"), F.col("y").alias("st_y"))
    j = (vehicles.select("car_id", position("x").alias("cx"), position("y").alias("cy"))
         .join(plans.select("car_id", "station_id"), "car_id").join(st, "station_id"))
    d = distance_km("cx", "cy", "st_x", "st_y")
    return j.select("car_id", "station_id", d.alias("distance_km"),
                    (d <= dbl(cfg.arrival_radius_km)).alias("arrived"))


def replan_reason(slot: int, cfg: FleetConfig = DEFAULT) -> Column:
    """The first reason to replan a car joined to its plan, null if its plan still holds."""
    return (F.when(F.col("planned_at_idx").isNull(), F.lit("no_plan"))
            .when(F.size("reserved_slots") == 0, F.lit("no_slots"))
            .when(F.col("planned_soc") - F.col("current_soc") >= dbl(cfg.replan_soc_drop), F.lit("soc_drop"))
            .when(F.lit(slot) - F.col("planned_at_idx") >= cfg.replan_age_slots, F.lit("stale"))
            .when(F.forall("reserved_slots", lambda s: s < slot), F.lit("past")))


def replan_due(vehicles: DataFrame, plans: DataFrame, slot: int, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Whether each car's plan must be redone at ``slot``, with the first reason that holds."""
    p = plans.select("car_id", "reserved_slots", "planned_soc", "planned_at_idx")
    v = vehicles.filter(F.col("current_soc").isNotNull()).select("car_id", "current_soc").join(p, "car_id", "left")
    reason = replan_reason(slot, cfg)
    return v.select("car_id", reason.isNotNull().alias("due"), reason.alias("reason"))


def apply_charge(vehicles: DataFrame, commands: DataFrame, tick: int, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Vehicle table after one tick's starts and stops.

    A start adds one slot of energy (capped at the battery), plugs the car in
    and marks it managed; a stop unplugs a plugged-in car. With several
    commands for a car in the tick, the latest counts.
    """
    c = (commands.filter(F.col("action").isin("START_CHARGING", "STOP_CHARGING"))
         .filter(tick_of("ts", cfg) == tick)
         .groupBy("car_id").agg(F.max(F.struct("ts", "action")).alias("_c"))
         .select("car_id", F.col("_c.action").alias("_action")))
    v = vehicles.join(c, "car_id", "left")
    kwh0 = F.coalesce(F.col("current_battery_kwh"), dbl(cfg.battery_kwh))
    charged = F.greatest(kwh0, F.least(dbl(cfg.battery_kwh), kwh0 + dbl(cfg.energy_per_slot_kwh)))
    start = F.col("_action") == "START_CHARGING"
    stop_unplug = (F.col("_action") == "STOP_CHARGING") & F.coalesce(F.col("plugged_in"), F.lit(False))
    kwh = F.when(start, charged).otherwise(F.col("current_battery_kwh"))
    soc = F.when(start, charged / dbl(cfg.battery_kwh)).otherwise(F.col("current_soc"))
    plugged = F.when(start, F.lit(True)).when(stop_unplug, F.lit(False)).otherwise(F.col("plugged_in"))
    managed = F.when(start, F.lit(True)).when(stop_unplug, F.lit(False)).otherwise(F.col("managed"))
    return v.select("car_id", kwh.alias("current_battery_kwh"), soc.alias("current_soc"),
                    plugged.alias("plugged_in"), managed.alias("managed"))


def target_commands(plans: DataFrame, vehicles: DataFrame, stations: DataFrame) -> DataFrame:
    """One SET_TARGET command with station coordinates per plan of a known car."""
    st = stations.select("station_id", F.col("x").alias("station_x"), F.col("y").alias("station_y"))
    v = vehicles.select("car_id", F.coalesce(F.col("car_group"), F.lit("heuristic")).alias("car_group"))
    return (plans.select("car_id", "station_id").join(v, "car_id").join(st, "station_id")
            .select("car_id", "car_group", F.lit("SET_TARGET").alias("action"), "station_id",
                    "station_x", "station_y"))


def was_charging_flag(commands: DataFrame) -> DataFrame:
    """For each start or stop, whether the car's previous decision was a start."""
    c = commands.filter(F.col("action").isin("START_CHARGING", "STOP_CHARGING")).distinct()
    w = Window.partitionBy("car_id").orderBy("ts", "action", "station_id", "reason")
    prev = F.lag("action").over(w)
    return c.select("car_id", "ts", "action", F.coalesce(prev == "START_CHARGING", F.lit(False)).alias("was_charging"))
