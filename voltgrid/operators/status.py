"""Nested status and price messages, one JSON record per zone and tick.

Messages are assembled with ``map_from_entries(collect_list(...))`` per zone
and tick, then serialised with ``to_json``; each group holds one zone's
stations, so no group grows with the fleet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltgrid.config import DEFAULT, FleetConfig
from voltgrid.functions.columns import round_to, charge_cost_eur, dbl, is_emergency_reason
from voltgrid.operators import board
from voltgrid.operators.policy import reward_summary

STATUS_TYPE = "RESERVATION_STATUS"
PRICE_TYPE = "DYNAMIC_PRICE"


def station_curves(stations: DataFrame, reservations: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Per zone: station map of booking counts and 96 projected prices, plus zone totals."""
    grid = board.slot_price_grid(stations, reservations, cfg)
    per_station = (grid.groupBy("zone_id", "station_id", "capacity", "base_price")
                   .agg(F.array_sort(F.collect_list(F.struct("slot", "reservation_count", "projected_price"))).alias("_g")))
    per_station = per_station.select(
        "zone_id", "station_id",
        F.struct(
            F.map_from_entries(F.transform(F.filter("_g", lambda e: e["reservation_count"] > 0),
                                           lambda e: F.struct(e["slot"].cast("string"), e["reservation_count"].cast("int")))
                               ).alias("reservation_counts"),
            F.transform("_g", lambda e: round_to(e["projected_price"], 4)).alias("projected_prices"),
            F.col("capacity"), F.col("base_price")).alias("entry"))
    stations_map = per_station.groupBy("zone_id").agg(
        F.map_from_entries(F.collect_list(F.struct("station_id", "entry"))).alias("stations"))
    stations_map = stations_map.withColumn("reservation_counts_per_station", F.transform_values("stations", lambda _, e: e["reservation_counts"]))
    curve = board.network_price_curve(grid)
    counts = board.network_slot_counts(reservations)
    zone = (curve.join(counts, ["zone_id", "slot"], "left")
            .groupBy("zone_id")
            .agg(F.array_sort(F.collect_list(F.struct("slot", "avg_projected_price", "reservation_count"))).alias("_z")))
    zone = zone.select(
        "zone_id",
        F.map_from_entries(F.transform(F.filter("_z", lambda e: e["reservation_count"].isNotNull()),
                                       lambda e: F.struct(e["slot"].cast("string"), e["reservation_count"].cast("int")))
                           ).alias("reservation_counts"),
        F.transform("_z", lambda e: e["avg_projected_price"]).alias("projected_prices"))
    return stations_map.join(zone, "zone_id")


def zone_group_metrics(decisions: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Per zone and tick: the group metrics map of the status record."""
    d = decisions.select(
        "zone_id", "tick",
        F.when(F.col("car_group") == "ai", F.lit("ai")).otherwise(F.lit("heuristic")).alias("g"),
        "action", "reason", "charging_price", "new_soc")
    charged = (F.col("action") == "START_CHARGING") & F.coalesce(F.col("charging_price") != 0, F.lit(False))
    g = d.groupBy("zone_id", "tick", "g").agg(
        F.count_if(charged).cast("int").alias("charge_count"),
        F.count_if(is_emergency_reason("reason")).cast("int").alias("emergency_count"),
        F.coalesce(round_to(F.avg(F.when(charged, charge_cost_eur("charging_price", cfg))), 5), dbl(0.0)).alias("avg_cost_eur"),
        F.coalesce(round_to(F.avg(F.coalesce(F.col("new_soc"), dbl(0.0))), 4), dbl(0.0)).alias("avg_soc"),
        F.count(F.lit(1)).cast("int").alias("car_count"))
    return g.groupBy("zone_id", "tick").agg(F.map_from_entries(F.collect_list(F.struct(
        "g", F.struct("charge_count", "emergency_count", "avg_cost_eur", "avg_soc", "car_count")))).alias("group_metrics"))


def zone_agent_stats(agents: DataFrame, vehicles: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Per zone: mean epsilon, total updates, agent count, per-car stats and the best recent rewards.

    ``reward_history`` holds the 50 highest among the five latest rewards of every agent, ascending.
    """
    a = agents.select("car_id", "epsilon", "steps", "rewards", *reward_summary()).join(vehicles.select("car_id", "zone_id"), "car_id")
    per_car = F.struct(F.col("epsilon"), F.col("steps"), F.col("last_reward"), F.col("avg_reward"))
    return a.groupBy("zone_id").agg(F.struct(
        F.coalesce(round_to(F.avg("epsilon"), 3), dbl(cfg.epsilon_start)).alias("epsilon"),
        F.sum("steps").cast("long").alias("steps"),
        F.array_sort(F.slice(F.sort_array(F.flatten(F.collect_list(F.slice("rewards", 1, 5))), asc=False), 1, 50)).alias("reward_history"),
        F.count(F.lit(1)).cast("int").alias("agent_count"),
        F.map_from_entries(F.collect_list(F.struct("car_id", per_car))).alias("per_car")).alias("q_agent_stats"))


def agent_stats_in_force(ticks: DataFrame, stats: DataFrame) -> DataFrame:
    """Agent statistics of each (zone_id, tick): those of the latest tick so far in which a car of the zone learned."""
    known = stats.select("zone_id", "tick", F.struct("epsilon", "steps", "reward_history", "agent_count").alias("known"))
    so_far = Window.partitionBy("zone_id").orderBy("tick")
    both = ticks.select("zone_id", "tick", F.lit(True).alias("asked")).join(known, ["zone_id", "tick"], "full_outer")
    return (both.withColumn("q_agent_stats", F.last("known", ignorenulls=True).over(so_far)).filter("asked")
            .select("zone_id", "tick", "q_agent_stats"))


def status_records(curves: DataFrame, metrics: DataFrame, agents: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Join the parts into one RESERVATION_STATUS JSON record per zone and tick; ``agents`` is per zone, or per zone and tick."""
    keys = [c for c in ("zone_id", "tick") if c in agents.columns]
    j = metrics.join(curves, "zone_id", "left").join(agents, keys, "left")
    ts = dbl(cfg.epoch_seconds) + F.col("tick").cast("double") * dbl(cfg.slot_seconds)
    rec = F.struct(F.lit(STATUS_TYPE).alias("type"), F.lit("__reservation_status__").alias("car_id"),
                   F.pmod(F.col("tick"), F.lit(cfg.slots_per_day)).cast("int").alias("interval_idx"),
                   ts.alias("timestamp"), "stations", "reservation_counts_per_station", "reservation_counts", "projected_prices",
                   "group_metrics", "q_agent_stats")
    return j.select("zone_id", "tick", F.to_json(rec).alias("value"))


def status_message(stations: DataFrame, reservations: DataFrame, commands: DataFrame, agents: DataFrame,
                   tick: int, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """The status record of one dispatch tick from its commands and the agent statistics of each zone."""
    d = commands.filter(F.col("action").isin("START_CHARGING", "STOP_CHARGING")).withColumn("tick", F.lit(tick).cast("long"))
    return status_records(station_curves(stations, reservations, cfg), zone_group_metrics(d, cfg), agents, cfg)


def price_messages(prices: DataFrame, profile: DataFrame, stations: DataFrame, reservations: DataFrame,
                   cfg: FleetConfig = DEFAULT) -> DataFrame:
    """One DYNAMIC_PRICE JSON record per zone and tick from the station price series.

    ``profile`` has the peak and total observations per station, zone, tick and
    hour of day; a message carries them for each station and for its zone.
    """
    def by_hour(peaks, total):
        one = F.struct(F.col("hour").cast("string"), F.struct(F.col(peaks).alias("peak_count"), F.col(total).alias("total_count")))
        return F.map_from_entries(F.array_sort(F.collect_list(one))).alias("hourly_profile")

    own = profile.groupBy("station_id", "tick").agg(by_hour("peak_count", "total_count"))
    zone = (profile.select("zone_id", "tick", "hour", "zone_peak_count", "zone_total_count").distinct()
            .groupBy("zone_id", "tick").agg(by_hour("zone_peak_count", "zone_total_count")))
    counts = (board.board_counts(reservations)
              .groupBy("station_id").agg(F.map_from_entries(F.collect_list(F.struct(
                  F.col("slot").cast("string"), F.col("reservation_count").cast("int")))).alias("_counts")))
    p = (prices.join(stations.select("station_id", "station_ord", "capacity", "base_price"), "station_id")
         .join(own, ["station_id", "tick"], "left").join(counts, "station_id", "left"))
    entry = F.struct("current_price", "instant_price", "hist_price", "peak_freq", "compound_boost", "price_state",
                     "active_chargers", "capacity", "base_price", "hourly_profile")
    g = p.groupBy("zone_id", "tick").agg(
        F.min_by("current_price", "station_ord").alias("current_price"),
        F.sum("active_chargers").cast("int").alias("active_chargers"),
        F.sum("capacity").cast("int").alias("total_chargers"),
        F.map_from_entries(F.collect_list(F.struct("station_id", entry))).alias("stations"),
        F.map_from_entries(F.collect_list(F.struct("station_id", F.coalesce(
            F.col("_counts"), F.create_map().cast("map<string,int>"))))).alias("reservation_counts_per_station"))
    slot = F.pmod(F.col("tick"), F.lit(cfg.slots_per_day)).cast("int")
    rec = F.struct(F.lit(PRICE_TYPE).alias("type"), slot.alias("interval_idx"),
                   F.floor(slot / 4).cast("int").alias("sim_hour"),
                   (dbl(cfg.epoch_seconds) + F.col("tick").cast("double") * dbl(cfg.slot_seconds)).alias("timestamp"),
                   "hourly_profile", "current_price", "active_chargers", "total_chargers", "stations", "reservation_counts_per_station")
    return g.join(zone, ["zone_id", "tick"], "left").select("zone_id", "tick", F.to_json(rec).alias("value"))
