"""Charger admission, charging commands and charger lanes.

Admission at one slot is a capacity-constrained assignment: every car has a
fixed, ordered list of stations it would charge at, and cars choose in one
common order (admission class, then urgency). Cars that accept the same set of
stations can win at most as many places as their zone has chargers, so Spark
first keeps only that many of each such set, the best-ranked ones. The ordered
pass over a zone then depends on its stations, not on its number of cars.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltgrid.config import DEFAULT, FleetConfig
from voltgrid.functions.columns import dbl, distance_km, position, round_to, soc_or_full, wants_charge
from voltgrid.operators import routing, rules


def stations_by_zone(stations: DataFrame, grid: DataFrame, slot: int) -> DataFrame:
    """One row per zone: its stations in order, with position and whether ``slot`` is fully booked."""
    here = grid.filter(F.col("slot") == slot).select("station_id", "is_full")
    one = F.struct("station_ord", "station_id", "x", "y", "is_full")
    return (stations.select("station_id", "zone_id", "station_ord", "x", "y").join(here, "station_id")
            .groupBy("zone_id").agg(F.array_sort(F.collect_list(one)).alias("zone_stations")))


def admission_candidates(vehicles: DataFrame, plans: DataFrame, stations: DataFrame, grid: DataFrame,
                         latest_prices: DataFrame, slot: int, tick: int, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Per car: class, urgency, preference list and the facts that name its reason.

    Each car meets its plan, the stations of its zone (one row per zone) and the
    station it bids at; everything else is computed within the row. Returns
    car_id, zone_id, priority_class, soc, draw (soc, draw and car_id give the
    order of urgency), prefs (array of struct<station_id, kind>), plan_station,
    near_station, wants_charge, arrived_reserved, car_group, current_soc,
    current_battery_kwh.
    """
    planned = plans.select("car_id", F.col("station_id").alias("plan_station"), "reserved_slots")
    quotes = rules.quoted_stations(latest_prices, stations, cfg).withColumnsRenamed({"station_id": "bid_station", "x": "bid_x", "y": "bid_y"})
    first = F.get(F.filter("zone_stations", lambda s: s["station_ord"] == cfg.default_station_ord), 0)["station_id"]
    cars = (vehicles.select("car_id", "zone_id", "car_group", "current_battery_kwh", "current_soc", "emergency_charging",
                            "was_charging", soc_or_full("current_soc").alias("soc"), position("x").alias("car_x"),
                            position("y").alias("car_y"), routing.urgency_draw(tick, cfg).alias("draw"))
            .join(planned, "car_id", "left")
            .join(stations_by_zone(stations, grid, slot), "zone_id", "left")
            .withColumn("bid_station", F.coalesce("plan_station", first))
            .join(quotes, "bid_station", "left"))
    nearest = F.array_sort(F.transform("zone_stations", lambda s: F.struct(
        distance_km("car_x", "car_y", s["x"], s["y"]).alias("km"), s["station_ord"].alias("ord"),
        s["station_id"].alias("station_id"), s["is_full"].alias("is_full"))))
    at_bid = F.coalesce(distance_km("car_x", "car_y", "bid_x", "bid_y") <= dbl(cfg.arrival_radius_km), F.lit(False))
    cars = cars.select(
        "car_id", "zone_id", "car_group", "current_battery_kwh", "current_soc", "soc", "draw", "plan_station", "bid_station",
        rules.admission_class("soc", "emergency_charging", "reserved_slots", slot, cfg).alias("priority_class"),
        wants_charge("soc", F.coalesce("price", dbl(cfg.default_price)), "was_charging", cfg).alias("wants_charge"),
        at_bid.alias("arrived"), (at_bid & F.col("plan_station").isNotNull()).alias("arrived_reserved"), nearest.alias("nearest"))
    cars = cars.withColumn("near_station", F.get(F.filter("nearest", lambda s: ~s["is_full"]), 0)["station_id"])

    def pref(station, kind):
        return F.struct(station.alias("station_id"), F.lit(kind).alias("kind"))

    empty = F.array().cast("array<struct<station_id:string,kind:string>>")
    plan, near, bid = F.col("plan_station"), F.col("near_station"), F.col("bid_station")
    emergency = F.filter(F.array(pref(plan, "emergency"), pref(near, "emergency")), lambda p: p["station_id"].isNotNull())
    reserved = F.when(F.col("arrived_reserved"), F.array(pref(plan, "reserved"))).otherwise(empty)
    # Opportunistic fallbacks: every station of the zone, nearest first.
    anywhere = F.coalesce(F.transform("nearest", lambda s: pref(s["station_id"], "opportunistic")), empty)
    opportunistic = F.concat(F.when(F.col("arrived"), F.array(pref(bid, "arrived"))).otherwise(empty),
                             F.when(F.col("wants_charge"), anywhere).otherwise(empty))
    cls = F.col("priority_class")
    prefs = (F.when(F.col("soc") >= cfg.full_soc, empty).when(cls == 1, emergency).when(cls == 2, reserved)
             .otherwise(opportunistic))
    return cars.withColumn("prefs", prefs).drop("nearest", "bid_station", "arrived")


# Cars choose in this order.
ADMISSION_ORDER = ["priority_class", "soc", "draw", "car_id"]

ADMIT_SCHEMA = "car_id string, pref_idx int, station_id string"


def admit(free: dict, cars: Iterable[tuple]) -> Iterator[tuple]:
    """Gives every car, in order, the first station on its list with a free charger; ends when none is left.

    ``cars`` are (car, stations) pairs; yields (car, place of the station on its list, station).
    """
    left = sum(max(c, 0) for c in free.values())
    for car, stations in cars if left else ():
        for i, s in enumerate(stations):
            if free.get(s, 0) > 0:
                free[s] -= 1
                left -= 1
                yield car, i, s
                break
        if not left:
            return


def admission_pass():
    """Admission in order of class and urgency within one zone; a closure so workers need only pandas."""
    order = ADMISSION_ORDER

    def fold(key, cars: pd.DataFrame, st: pd.DataFrame) -> pd.DataFrame:
        free = {s: int(c) for s, c in zip(st["station_id"], st["capacity"])}
        cars = cars.sort_values(order)
        wishes = ((car, [p["station_id"] for p in prefs]) for car, prefs in zip(cars["car_id"], cars["prefs"]))
        return pd.DataFrame(list(admit(free, wishes)), columns=["car_id", "pref_idx", "station_id"])

    return fold


def contenders(cands: DataFrame, stations: DataFrame) -> DataFrame:
    """Cars that can still win a charger: per zone and set of stations the best-ranked, one per charger of the zone.

    Once that many better-ranked cars with the same set are served or refused,
    every charger of the set is taken. The largest zone's charger count is a
    literal bound, so Spark cuts each set down before the rows move.
    """
    chargers = stations.groupBy("zone_id").agg(F.sum("capacity").alias("chargers"))
    most = chargers.agg(F.max("chargers")).first()[0] or 0
    accepted = F.array_sort(F.array_distinct(F.transform("prefs", lambda p: p["station_id"])))
    cars = (cands.filter(F.size("prefs") > 0).select("zone_id", *ADMISSION_ORDER, "prefs")
            .withColumn("accepted", F.xxhash64(accepted)))
    order = Window.partitionBy("zone_id", "accepted").orderBy(*ADMISSION_ORDER)
    return (cars.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= most)
            .join(chargers, "zone_id").filter(F.col("place") <= F.col("chargers"))
            .select("zone_id", *ADMISSION_ORDER, "prefs"))


def admit_by_zone(cands: DataFrame, stations: DataFrame) -> DataFrame:
    """The station each admitted car wins: one ordered pass per zone over its contenders."""
    st = stations.select("zone_id", "station_id", "capacity")
    return contenders(cands, stations).groupBy("zone_id").cogroup(st.groupBy("zone_id")).applyInPandas(admission_pass(), ADMIT_SCHEMA)


def charger_admission(cands: DataFrame, stations: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Start or stop per car at this slot, with the reason and station."""
    won = admit_by_zone(cands, stations)
    j = cands.join(won.withColumnRenamed("station_id", "won_station"), "car_id", "left")
    admitted = F.col("won_station").isNotNull()
    kind = F.element_at("prefs", F.col("pref_idx") + 1)["kind"]
    cls = F.col("priority_class")
    full = F.col("soc") >= cfg.full_soc
    reason = (F.when(full, F.lit("full"))
              .when(admitted, kind)
              .when(cls == 1, F.lit("station full"))
              .when(cls == 2, F.when(F.col("arrived_reserved"), F.lit("station full")).otherwise(F.lit("in_transit")))
              .when(F.coalesce(F.col("wants_charge"), F.lit(False)), F.lit("station full"))
              .otherwise(F.lit("price too high")))
    station = (F.when(full, F.lit(None).cast("string"))
               .when(admitted, F.col("won_station"))
               .when(cls == 1, F.col("near_station"))
               .when(cls == 2, F.col("plan_station")))
    return j.select("car_id", "zone_id", "car_group", "priority_class",
                    admitted.alias("charge"), reason.alias("reason"), station.alias("station_id"),
                    "soc", "current_soc", "current_battery_kwh")


def charge_commands(admission: DataFrame, plans: DataFrame, stations: DataFrame, latest_prices: DataFrame,
                    slot: int, day_of_week: int, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """One START_CHARGING or STOP_CHARGING command per car for the tick."""
    quotes = rules.quoted_stations(latest_prices, stations, cfg).withColumnsRenamed({"x": "station_x", "y": "station_y"})
    j = admission.join(quotes, "station_id", "left").join(plans.select("car_id", "reserved_slots"), "car_id", "left")
    kwh0 = F.coalesce(F.col("current_battery_kwh"), dbl(cfg.battery_kwh))
    new_kwh = F.greatest(F.least(dbl(cfg.battery_kwh), kwh0 + dbl(cfg.energy_per_slot_kwh)), kwh0)
    soc = F.col("current_soc")
    new_soc = F.when(F.col("charge"), new_kwh / dbl(cfg.battery_kwh)).when(soc > 0.01, soc)
    return j.select(
        "car_id", "zone_id", F.coalesce(F.col("car_group"), F.lit("heuristic")).alias("car_group"),
        F.when(F.col("charge"), F.lit("START_CHARGING")).otherwise(F.lit("STOP_CHARGING")).alias("action"),
        "station_id", "station_x", "station_y", F.lit(slot).alias("interval_idx"),
        F.lit(day_of_week).alias("day_of_week"), "reason",
        F.when(F.col("charge"), dbl(cfg.charger_kw)).otherwise(dbl(0.0)).alias("power_kw"),
        F.when(F.col("charge"), round_to(F.coalesce("price", dbl(cfg.default_price)), 4)).alias("charging_price"),
        F.coalesce(F.array_contains("reserved_slots", slot), F.lit(False)).alias("reserved"),
        F.coalesce(F.col("reserved_slots"), F.array().cast("array<int>")).alias("reserved_slots"),
        new_soc.alias("new_soc"))


LANE_SCHEMA = "station_id string, car_id string, slot int, charger int"


def _lane_fold():
    """The per-station lane fold; a closure so workers need only pandas."""

    def fold(pdf: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if pdf.empty:
            return pd.DataFrame(rows, columns=["station_id", "car_id", "slot", "charger"])
        station = pdf["station_id"].iloc[0]
        capacity = int(pdf["capacity"].iloc[0])
        taken = set()
        cars = sorted(((min(s), c, sorted(set(int(x) for x in s))) for c, s in zip(pdf["car_id"], pdf["reserved_slots"])),
                      key=lambda t: (t[0], t[1]))
        for _, car, slots in cars:
            lane = next((k for k in range(capacity) if not any((k, s) in taken for s in slots)), None)
            for s in slots:
                k = lane if lane is not None else next((j for j in range(capacity) if (j, s) not in taken), None)
                if k is not None:
                    taken.add((k, s))
                rows.append((station, car, s, k))
        out = pd.DataFrame(rows, columns=["station_id", "car_id", "slot", "charger"])
        out["charger"] = out["charger"].astype("Int64")
        return out

    return fold


def lane_assignment(plans: DataFrame, stations: DataFrame) -> DataFrame:
    """Charger number per reserved slot: whole bookings on one charger where possible.

    The assignment at a station is an ordered fold over that station's plans,
    so it runs as a grouped pandas function per station (one station's plans
    fit in a task: at most capacity x 96 fit on chargers).
    """
    p = (plans.filter(F.size("reserved_slots") > 0).select("car_id", "station_id", "reserved_slots")
         .join(stations.select("station_id", "capacity"), "station_id"))
    return p.groupBy("station_id").applyInPandas(_lane_fold(), LANE_SCHEMA)


def slot_load(lanes: DataFrame) -> DataFrame:
    """Cars per station and slot from a lane assignment."""
    return lanes.groupBy("station_id", "slot").agg(F.count(F.lit(1)).alias("load"))
