"""Station and slot choice: travel edges, slot quotes and least-cost routing.

Cars only ever consider the stations of their own zone, so every car-station
pairing is an equi-join on ``zone_id``. A busy zone can hold a large share of
all cars; the join therefore salts the car side and replicates the (small)
station side per salt, so one zone spreads over several tasks.

Slot quotes never re-sort the grid per car. Each station's free future slots
are collected once, as one array sorted by (price, slot) of at most 96
entries, and each car reads a prefix of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltgrid.config import DEFAULT, FleetConfig
from voltgrid.functions.columns import (
    dbl, distance_km, emergency_slots_needed, normal_slots_needed, position, slots_needed,
    soc_or_full, target_soc, travel_cost_eur,
)
from voltgrid.operators.keyed import rank_within


# ------------------------------------------------------------ helpers

def zone_pairs(cars: DataFrame, stations: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Every car paired with every station of its zone.

    The car side is salted by a hash of ``car_id``; each station row is
    replicated once per salt, so a hot zone is split into ``cfg.zone_salts``
    join keys. Station rows are few per zone, so the replication is cheap.
    """
    n = cfg.zone_salts
    salted_cars = cars.withColumn("_salt", F.pmod(F.xxhash64("car_id"), F.lit(n)).cast("int"))
    salted_stations = stations.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
    return salted_cars.join(salted_stations, ["zone_id", "_salt"]).drop("_salt")


def car_positions(vehicles: DataFrame) -> DataFrame:
    return vehicles.select("car_id", "zone_id", position("x").alias("car_x"), position("y").alias("car_y"))


def station_side(stations: DataFrame) -> DataFrame:
    return stations.select("station_id", "zone_id", "station_ord", "base_price", "capacity",
                           F.col("x").alias("st_x"), F.col("y").alias("st_y"))


def with_travel(pairs: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    d = distance_km("car_x", "car_y", "st_x", "st_y")
    return (pairs.withColumn("distance_km", d)
            .withColumn("travel_cost_eur", travel_cost_eur("distance_km", "base_price", cfg)))


def free_slot_offers(grid: DataFrame, slot: int) -> DataFrame:
    """Per station, its non-full slots from ``slot`` on, sorted by (price, slot)."""
    free = grid.filter((F.col("slot") >= slot) & ~F.col("is_full"))
    return (free.groupBy("station_id")
            .agg(F.array_sort(F.collect_list(F.struct("projected_price", "slot"))).alias("offers")))


def free_slots_in_time_order(grid: DataFrame, slot: int) -> DataFrame:
    """Per station, its non-full slots from ``slot`` on, in slot order."""
    free = grid.filter((F.col("slot") >= slot) & ~F.col("is_full"))
    return (free.groupBy("station_id")
            .agg(F.array_sort(F.collect_list(F.struct("slot", "projected_price"))).alias("offers")))


def prefix_cost(offers, n, cfg: FleetConfig = DEFAULT):
    """Sum of ``price * 2.75 / 1000`` over the first ``n`` offers, in order."""
    e = dbl(cfg.energy_per_slot_kwh)
    return F.aggregate(F.slice(offers, 1, n), dbl(0.0),
                       lambda acc, o: acc + o["projected_price"] * e / dbl(1000.0))


def prefix_slots(offers, n):
    return F.array_sort(F.transform(F.slice(offers, 1, n), lambda o: o["slot"]))


# ------------------------------------------------------------ operators

def travel_edges(vehicles: DataFrame, stations: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Distance and round-trip travel cost from every car to every station of its zone."""
    pairs = with_travel(zone_pairs(car_positions(vehicles), station_side(stations), cfg), cfg)
    return pairs.select("car_id", "station_id", "zone_id", "distance_km", "travel_cost_eur",
                        "station_ord", "base_price", "capacity")


def charge_need(vehicles: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Target state of charge and 15-minute slots each car needs."""
    soc = soc_or_full("current_soc")
    v = vehicles.select("car_id", soc.alias("soc"))
    return v.select("car_id", "soc", target_soc("soc", cfg).alias("target_soc"),
                    (F.col("soc") < cfg.emergency_soc).alias("emergency"),
                    slots_needed("soc", cfg).alias("slots_needed"))


def best_station(vehicles: DataFrame, stations: DataFrame, grid: DataFrame, slot: int,
                 cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Least travel-plus-charging cost station and slots for each car needing a normal charge.

    A station qualifies when it has at least ``n`` free slots from ``slot`` to
    the end of the day; its charging cost is the sum over its ``n`` cheapest
    free slots. Ties go to the lower ``station_ord``.
    """
    soc = F.col("current_soc")
    cars = (vehicles.filter((soc >= cfg.emergency_soc) & (soc < cfg.plan_soc))
            .select("car_id", "zone_id", position("x").alias("car_x"), position("y").alias("car_y"),
                    normal_slots_needed(soc, cfg).alias("n")))
    offers = free_slot_offers(grid, slot)
    st = station_side(stations).join(offers, "station_id")
    pairs = with_travel(zone_pairs(cars, st, cfg), cfg).filter(F.size("offers") >= F.col("n"))
    scored = pairs.select(
        "car_id", "station_id", "station_ord", "travel_cost_eur",
        prefix_cost(F.col("offers"), F.col("n"), cfg).alias("charge_cost_eur"),
        prefix_slots(F.col("offers"), F.col("n")).alias("slots"))
    scored = scored.withColumn("total_cost_eur", F.col("travel_cost_eur") + F.col("charge_cost_eur"))
    best = scored.groupBy("car_id").agg(F.min(F.struct(
        "total_cost_eur", "station_ord", "station_id", "slots", "travel_cost_eur", "charge_cost_eur")).alias("b"))
    return best.select("car_id", "b.station_id", "b.slots", "b.travel_cost_eur", "b.charge_cost_eur",
                       "b.total_cost_eur")


def cheapest_slots(vehicles: DataFrame, plans: DataFrame, stations: DataFrame, grid: DataFrame, slot: int,
                   cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Re-quote each planned car's cheapest free future slots at its planned station."""
    need = charge_need(vehicles, cfg).filter(F.col("slots_needed") > 0).select("car_id", "slots_needed")
    p = (plans.select("car_id", "station_id").join(need, "car_id")
         .join(stations.select("station_id"), "station_id", "left_semi"))
    offers = free_slot_offers(grid, slot)
    q = p.join(offers, "station_id", "left").withColumn(
        "offers", F.coalesce(F.col("offers"), F.array().cast("array<struct<projected_price:double,slot:int>>")))
    n = F.col("slots_needed")
    return q.select("car_id", "station_id", "slots_needed",
                    prefix_slots(F.col("offers"), n).alias("slots"),
                    F.least(F.size("offers"), n).alias("n_found"),
                    prefix_cost(F.col("offers"), n, cfg).alias("charge_cost_eur"))


def nearest_available(vehicles: DataFrame, stations: DataFrame, grid: DataFrame, slot: int,
                      cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Nearest station of the car's zone whose ``slot`` is not fully booked; null if none."""
    open_now = grid.filter((F.col("slot") == slot) & ~F.col("is_full")).select("station_id")
    st = station_side(stations).join(open_now, "station_id", "left_semi")
    pairs = with_travel(zone_pairs(car_positions(vehicles), st, cfg), cfg)
    best = pairs.groupBy("car_id").agg(F.min(F.struct("distance_km", "station_ord", "station_id")).alias("b"))
    return (vehicles.select("car_id").join(best, "car_id", "left")
            .select("car_id", F.col("b.station_id").alias("station_id"), F.col("b.distance_km").alias("distance_km")))


def earliest_slots(vehicles: DataFrame, stations: DataFrame, grid: DataFrame, slot: int,
                   cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Emergency cars: the earliest free slots at the nearest station not fully booked now."""
    soc = F.col("current_soc")
    emergency = vehicles.filter(soc.isNotNull() & (soc < cfg.emergency_soc))
    near = nearest_available(emergency, stations, grid, slot, cfg).filter(F.col("station_id").isNotNull())
    need = emergency.select("car_id", emergency_slots_needed(soc, cfg).alias("slots_needed"))
    offers = free_slots_in_time_order(grid, slot)
    q = (near.join(need, "car_id").join(offers, "station_id", "left")
         .withColumn("offers", F.coalesce(
             F.col("offers"), F.array().cast("array<struct<slot:int,projected_price:double>>"))))
    n = F.col("slots_needed")
    return q.select("car_id", "station_id", "slots_needed",
                    prefix_slots(F.col("offers"), n).alias("slots"),
                    F.least(F.size("offers"), n).alias("n_found"),
                    prefix_cost(F.col("offers"), n, cfg).alias("charge_cost_eur"))


def nearest_stations(vehicles: DataFrame, stations: DataFrame, k: int = 3, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """The ``k`` nearest stations of each car's zone, full or not, ranked 1..k."""
    pairs = with_travel(zone_pairs(car_positions(vehicles), station_side(stations), cfg), cfg)
    w = Window.partitionBy("car_id").orderBy("distance_km", "station_ord")
    return (pairs.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("car_id", F.col("rank").cast("int").alias("rank"), "station_id", "distance_km"))


def routing_matrix(vehicles: DataFrame, plans: DataFrame, stations: DataFrame, grid: DataFrame, slot: int,
                   cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Travel, charging and total cost of each planned car at each station of its zone.

    ``is_cheapest`` flags the least total (ties to the lower station_ord);
    ``is_chosen`` flags the plan's station.
    """
    planned = (plans.filter(F.size("reserved_slots") > 0)
               .select("car_id", F.size("reserved_slots").alias("n"), F.col("station_id").alias("plan_station")))
    cars = car_positions(vehicles).join(planned, "car_id")
    offers = free_slot_offers(grid, slot)
    st = station_side(stations).join(offers, "station_id", "left")
    pairs = with_travel(zone_pairs(cars, st, cfg), cfg)
    e = dbl(cfg.energy_per_slot_kwh)
    fallback = F.col("n") * F.col("base_price") * e / dbl(1000.0)
    charge = F.when(F.coalesce(F.size("offers"), F.lit(0)) > 0, prefix_cost(F.col("offers"), F.col("n"), cfg)) \
        .otherwise(fallback)
    scored = (pairs.withColumn("charge_cost_eur", charge)
              .withColumn("total_cost_eur", F.col("travel_cost_eur") + F.col("charge_cost_eur")))
    w = Window.partitionBy("car_id").orderBy("total_cost_eur", "station_ord")
    return scored.select(
        "car_id", "station_id", "travel_cost_eur", "charge_cost_eur", "total_cost_eur",
        (F.row_number().over(w) == 1).alias("is_cheapest"),
        (F.col("station_id") == F.col("plan_station")).alias("is_chosen"))


def urgency_draw(tick: int, cfg: FleetConfig = DEFAULT) -> Column:
    """A repeatable pseudo-random number per car and tick that orders cars of equal charge."""
    return F.xxhash64(F.lit(cfg.rng_seed), "car_id", F.lit(tick))


def urgency_rank(vehicles: DataFrame, tick: int, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Rank each zone's cars by state of charge, lowest first.

    Ties are broken by a hash of (seed, car, tick), a repeatable pseudo-random
    order that favours neither fleet group. The rank is computed over range
    partitions, so a zone holding a large share of all cars is not sorted by a
    single task.
    """
    soc = soc_or_full("current_soc")
    v = vehicles.select("car_id", "zone_id", soc.alias("soc"),
                        urgency_draw(tick, cfg).alias("_draw"))
    ranked = rank_within(v, "zone_id", ["soc", "_draw", "car_id"], "urgency_rank")
    return ranked.select("car_id", "zone_id", "soc", "urgency_rank")


def most_urgent_planned(vehicles: DataFrame, plans: DataFrame, k: int = 25) -> DataFrame:
    """The ``k`` lowest-charge cars of each fleet group holding a non-empty plan."""
    planned = plans.filter(F.size("reserved_slots") > 0).select("car_id")
    c = F.col("car_id")
    grp = F.when(c.startswith("h_"), F.lit("heuristic")).when(c.startswith("a_"), F.lit("ai"))
    v = (vehicles.join(planned, "car_id", "left_semi")
         .select("car_id", grp.alias("fleet_group"), soc_or_full("current_soc").alias("soc"))
         .filter(F.col("fleet_group").isNotNull()))
    w = Window.partitionBy("fleet_group").orderBy("soc", "car_id")
    return (v.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("fleet_group", F.col("rank").cast("int").alias("rank"), "car_id", "soc"))
