"""The booking board: reservations per station and slot, and the price grid.

The board is a long table ``(station_id, slot, car_id, zone_id)``. Counts and
the dense station x slot grid are aggregates over it; the grid is what routing
reads, so it is computed once per tick and shared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltgrid.config import DEFAULT, FleetConfig
from voltgrid.functions.columns import round_to, tier_price

BOARD_COLUMNS = ("station_id", "slot", "car_id", "zone_id")


def board_counts(reservations: DataFrame) -> DataFrame:
    """Reservations per (station, slot); only cells with bookings."""
    return (reservations.groupBy("station_id", "slot")
            .agg(F.count(F.lit(1)).alias("reservation_count")))


def network_slot_counts(reservations: DataFrame) -> DataFrame:
    """Reservations per (zone, slot) over all stations of the zone."""
    return (reservations.groupBy("zone_id", "slot")
            .agg(F.count(F.lit(1)).alias("reservation_count")))


def slot_price_grid(stations: DataFrame, reservations: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Dense station x slot grid with bookings, projected price and fullness.

    Stations are expanded to 96 slots with ``sequence`` (no shuffle), then
    left-joined to the board counts on (station, slot).
    """
    dense = stations.select("station_id", "zone_id", "station_ord", "capacity", "base_price",
                            F.explode(F.sequence(F.lit(0), F.lit(cfg.slots_per_day - 1))).alias("slot"))
    counts = board_counts(reservations)
    g = dense.join(counts, ["station_id", "slot"], "left")
    n = F.coalesce(F.col("reservation_count"), F.lit(0)).cast("long")
    return g.select(
        "station_id", "zone_id", "slot", n.alias("reservation_count"),
        tier_price(n, "capacity", "base_price", cfg).alias("projected_price"),
        (n >= F.col("capacity")).alias("is_full"),
        "capacity", "base_price", "station_ord")


def network_price_curve(grid: DataFrame) -> DataFrame:
    """Capacity-weighted mean projected price per (zone, slot), 4 places."""
    weighted = F.sum(round_to(F.col("projected_price"), 4) * F.col("capacity"))
    return (grid.groupBy("zone_id", "slot")
            .agg(round_to(weighted / F.greatest(F.sum("capacity"), F.lit(1)).cast("double"), 4)
                 .alias("avg_projected_price")))


def reserved_at(plans: DataFrame, vehicles: DataFrame, slot: int) -> DataFrame:
    """Known cars whose plan holds ``slot``, with the booked station."""
    holding = plans.filter(F.array_contains("reserved_slots", slot)).select("car_id", "station_id")
    return holding.join(vehicles.select("car_id"), "car_id", "left_semi")


def plan_entries(plans: DataFrame) -> DataFrame:
    """One row per plan and distinct reserved slot."""
    return (plans.select("car_id", "zone_id", "station_id",
                         F.explode(F.array_distinct("reserved_slots")).alias("slot")))


def release(reservations: DataFrame, plans: DataFrame, due: DataFrame) -> DataFrame:
    """Drop the board entries held by the plans of cars that must replan.

    Only entries matching the releasing plan (station and one of its slots)
    go; other entries of the same car stay.
    """
    releasing = plans.join(due.filter(F.col("due")).select("car_id"), "car_id", "left_semi")
    held = plan_entries(releasing).select("station_id", "slot", "car_id")
    return reservations.join(held, ["station_id", "slot", "car_id"], "left_anti")


def book(reservations: DataFrame, plans: DataFrame) -> DataFrame:
    """Idempotent insert of every plan's slots into the board (no capacity check)."""
    new_rows = plan_entries(plans).select(*BOARD_COLUMNS)
    return reservations.select(*BOARD_COLUMNS).unionByName(new_rows).dropDuplicates(
        ["station_id", "slot", "car_id"])


def expire(reservations: DataFrame, slot: int) -> DataFrame:
    """Board after the clock moves to ``slot``: the slot just passed goes; midnight clears all."""
    if slot == 0:
        return reservations.filter(F.lit(False))
    return reservations.filter(F.col("slot") != slot - 1)


def expire_plans(plans: DataFrame, slot: int) -> DataFrame:
    """Plans after the clock moves to ``slot``: emptied at midnight, else unchanged."""
    return plans.filter(F.lit(False)) if slot == 0 else plans


def plan_board_consistency(plans: DataFrame, reservations: DataFrame, stations: DataFrame) -> DataFrame:
    """Per station: board rows, stale rows, plan entries missing from the board, overbooked cells."""
    entries = plan_entries(plans).select("station_id", "slot", "car_id").withColumn("in_plan", F.lit(True))
    board = reservations.select("station_id", "slot", "car_id").withColumn("on_board", F.lit(True))
    both = board.join(entries, ["station_id", "slot", "car_id"], "full_outer")
    per_station = (both.groupBy("station_id")
                   .agg(F.count_if(F.col("on_board")).alias("board_rows"),
                        F.count_if(F.col("on_board") & F.col("in_plan").isNull()).alias("stale_rows"),
                        F.count_if(F.col("in_plan") & F.col("on_board").isNull()).alias("missing_rows")))
    cells = (board_counts(reservations)
             .join(stations.select("station_id", "capacity"), "station_id")
             .filter(F.col("reservation_count") > F.col("capacity"))
             .groupBy("station_id").agg(F.count(F.lit(1)).alias("overbooked_cells")))
    out = (stations.select("station_id")
           .join(per_station, "station_id", "left")
           .join(cells, "station_id", "left"))
    return out.select("station_id",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                        for c in ("board_rows", "stale_rows", "missing_rows", "overbooked_cells")])
