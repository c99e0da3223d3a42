"""Day-ahead charging schedules over hourly prices.

Each car needs ``need_kwh`` to reach its target and charges in whole hourly
intervals of 11 kWh without overfilling the battery, so the number of
intervals is fixed per car (at most three) and its cheapest choice is the k
cheapest hours, the start hour included in an emergency. That per-car optimum
is a window over the car's 24 hourly rows.

Station capacity couples cars: per zone and hour only as many cars may charge
as its stations have chargers. Where the per-car optima respect it, they are the answer. Zones where
they do not are re-planned by a grouped fold that lets cars, in order of state
of charge, take the cheapest hours that still have room.
"""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltgrid.config import DEFAULT, FleetConfig
from voltgrid.functions.columns import dbl
from voltgrid.operators.reports import charging_sessions, decisions


def cleaned_day_prices(day_prices: DataFrame, day: str, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Latest published price per (zone, hour) of ``day``; null/NaN become 999, negatives 0."""
    p = day_prices.filter(F.col("delivery_day") == F.to_date(F.lit(day)))
    latest = p.groupBy("zone_id", "hour").agg(F.max_by("price", "published_at").alias("price"))
    price = F.col("price")
    clean = (F.when(price.isNull() | F.isnan(price), dbl(cfg.missing_day_price))
             .when(price < 0, dbl(0.0)).otherwise(price))
    return latest.select("zone_id", "hour", clean.alias("price"))


def day_ahead_target(soc) -> F.Column:
    s = F.col(soc) if isinstance(soc, str) else soc
    return (F.when(s < 0.15, dbl(0.4)).when(s < 0.40, dbl(0.6)).when(s < 0.60, dbl(0.8)).otherwise(dbl(1.0)))


def day_ahead_demand(vehicles: DataFrame, day_prices: DataFrame, day: str = "2026-03-02",
                     cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Per car and hour: target, energy need and the zone's cleaned price."""
    v = vehicles.filter(F.col("car_id").isNotNull() & F.col("current_soc").isNotNull()
                        & F.col("current_battery_kwh").isNotNull())
    v = v.select("car_id", "zone_id", "current_soc", "current_battery_kwh",
                 day_ahead_target("current_soc").alias("target_soc"))
    v = v.withColumn("need_kwh", F.greatest(dbl(0.0), dbl(cfg.battery_kwh) * F.col("target_soc")
                                            - F.col("current_battery_kwh")))
    hours = v.select("*", F.explode(F.sequence(F.lit(0), F.lit(cfg.day_ahead_intervals - 1))).alias("hour"))
    prices = cleaned_day_prices(day_prices, day, cfg)
    j = hours.join(prices, ["zone_id", "hour"], "left")
    return j.select("car_id", "zone_id", "target_soc", "need_kwh", "hour",
                    F.coalesce(F.col("price"), dbl(cfg.missing_day_price)).alias("price"),
                    "current_soc", "current_battery_kwh")


def _intervals_needed(cfg: FleetConfig):
    e = dbl(cfg.day_ahead_interval_kwh)
    k = F.ceil(F.col("need_kwh") / e).cast("int")
    fits = F.col("current_battery_kwh") + k.cast("double") * e <= dbl(cfg.battery_kwh) + dbl(1e-9)
    return k, fits


SCHEDULE_SCHEMA = "car_id string, zone_id bigint, interval_hour int, power_kw double, price double"


def zone_chargers(stations: DataFrame) -> DataFrame:
    """Cars that can charge at the same time in each zone."""
    return stations.groupBy("zone_id").agg(F.coalesce(F.sum("capacity"), F.lit(0)).cast("long").alias("chargers"))


def day_ahead_schedule(demand: DataFrame, chargers: DataFrame, start: int = 0, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Cheapest feasible hourly intervals per car.

    Returns one row per car and chosen hour; ``chargers`` comes from
    :func:`zone_chargers`. Cars whose need cannot be met without overfilling, or
    that find no room, get no rows (see :func:`schedule_status`), except that an
    emergency car without a plan gets the hours of :func:`emergency_fallback`.
    A car needs at most three intervals, so it never exceeds three sessions.
    """
    k, fits = _intervals_needed(cfg)
    d = (demand.filter(F.col("hour") >= start)
         .withColumn("k", k).withColumn("fits", fits)
         .withColumn("emergency", F.col("current_soc") < cfg.emergency_soc)
         .filter((F.col("k") > 0) & F.col("fits")))
    forced = F.when(F.col("emergency") & (F.col("hour") == start), F.lit(0)).otherwise(F.lit(1))
    w = Window.partitionBy("car_id").orderBy(forced, "price", "hour")
    pick = d.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= F.col("k"))
    load = pick.groupBy("zone_id", "hour").agg(F.count(F.lit(1)).alias("_load"))
    bound = (load.join(chargers, "zone_id", "left").filter(F.col("_load") > F.coalesce("chargers", F.lit(0)))
             .select("zone_id").distinct())
    free = (pick.join(bound, "zone_id", "left_anti")
            .select("car_id", "zone_id", F.col("hour").alias("interval_hour"),
                    dbl(cfg.charger_kw).alias("power_kw"), "price"))
    tight = d.join(bound, "zone_id", "left_semi")
    per_car = (tight.join(chargers, "zone_id", "left").withColumn("chargers", F.coalesce("chargers", F.lit(0)))
               .groupBy("chargers", "zone_id", "car_id", "current_soc", "k", "emergency")
               .agg(F.array_sort(F.collect_list(F.struct("hour", "price"))).alias("hours")))
    refit = per_car.groupBy("zone_id").applyInPandas(_fold_zone(start, cfg), SCHEDULE_SCHEMA)
    planned = free.unionByName(refit)
    stranded = demand.filter(F.col("need_kwh") > 0).join(planned.select("car_id"), "car_id", "left_anti")
    return planned.unionByName(emergency_fallback(stranded, start, cfg))


def _fold_zone(start: int, cfg: FleetConfig):
    kw = cfg.charger_kw

    def fold(pdf: pd.DataFrame) -> pd.DataFrame:
        used: dict[int, int] = {}
        rows = []
        capacity = pdf["chargers"].iloc[0]
        pdf = pdf.sort_values(["current_soc", "car_id"])
        for car, zone, k, emergency, hours in zip(pdf["car_id"], pdf["zone_id"], pdf["k"], pdf["emergency"],
                                                  pdf["hours"]):
            open_hours = [(h["price"], h["hour"]) for h in hours if used.get(h["hour"], 0) < capacity]
            chosen = []
            if emergency:
                if used.get(start, 0) >= capacity:
                    continue
                chosen = [start]
                open_hours = [o for o in open_hours if o[1] != start]
            chosen += [h for _, h in sorted(open_hours)[: int(k) - len(chosen)]]
            if len(chosen) < k:
                continue
            price = {h["hour"]: h["price"] for h in hours}
            for h in chosen:
                used[h] = used.get(h, 0) + 1
                rows.append((car, zone, int(h), kw, float(price[h])))
        return pd.DataFrame(rows, columns=["car_id", "zone_id", "interval_hour", "power_kw", "price"])

    return fold


def schedule_status(demand: DataFrame, schedule: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Per car: intervals needed, whether the need can be met at all, and what was scheduled."""
    k, fits = _intervals_needed(cfg)
    cars = (demand.select("car_id", "zone_id", "current_soc", "current_battery_kwh", "target_soc", "need_kwh")
            .dropDuplicates(["car_id"]).withColumn("k", k).withColumn("feasible", fits))
    got = schedule.groupBy("car_id").agg(F.count(F.lit(1)).alias("scheduled"))
    return cars.join(got, "car_id", "left").withColumn("scheduled", F.coalesce(F.col("scheduled"), F.lit(0)))


def audit_schedule(schedule: DataFrame, demand: DataFrame, chargers: DataFrame, start: int = 0,
                   sessions_used: int = 0, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """The schedule's objective and constraints as per-car checks.

    cost_eur is the objective; target_met, within_battery, emergency_start_ok,
    sessions_ok and capacity_ok are the constraints (capacity over the car's
    zone and hours).
    """
    e = cfg.day_ahead_interval_kwh
    cars = (demand.select("car_id", "zone_id", "current_soc", "current_battery_kwh", "target_soc", "need_kwh")
            .dropDuplicates(["car_id"]))
    s = schedule.select("car_id", "interval_hour", "price", "power_kw")
    w = Window.partitionBy("car_id").orderBy("interval_hour")
    s = s.withColumn("_run_start", F.coalesce(F.lag("interval_hour").over(w) != F.col("interval_hour") - 1,
                                              F.lit(True)).cast("int"))
    load = schedule.groupBy("zone_id", "interval_hour").agg(F.count(F.lit(1)).alias("_load"))
    over = (schedule.join(load, ["zone_id", "interval_hour"])
            .groupBy("car_id").agg(F.max("_load").alias("max_load")))
    per = s.groupBy("car_id").agg(
        F.count(F.lit(1)).alias("n_intervals"),
        F.sum(F.col("price") * dbl(e) / dbl(1000.0)).alias("cost_eur"),
        F.sum("_run_start").alias("sessions"),
        F.min("interval_hour").alias("first_hour"))
    j = cars.join(per, "car_id", "left").join(over, "car_id", "left").join(chargers, "zone_id", "left")
    n = F.coalesce(F.col("n_intervals"), F.lit(0))
    energy = n.cast("double") * dbl(e)
    return j.select(
        "car_id", "zone_id", n.alias("n_intervals"), F.coalesce(F.col("cost_eur"), dbl(0.0)).alias("cost_eur"),
        (F.col("current_battery_kwh") + energy >= dbl(cfg.battery_kwh) * F.col("target_soc") - dbl(1e-9)).alias("target_met"),
        (F.col("current_battery_kwh") + energy <= dbl(cfg.battery_kwh) + dbl(1e-9)).alias("within_battery"),
        (~(F.col("current_soc") < cfg.emergency_soc) | F.coalesce(F.col("first_hour") == start, F.lit(False))).alias("emergency_start_ok"),
        F.coalesce(F.col("sessions"), F.lit(0)).cast("int").alias("sessions"),
        (F.coalesce(F.col("sessions"), F.lit(0)) <= cfg.day_ahead_sessions - sessions_used).alias("sessions_ok"),
        (F.coalesce(F.col("max_load"), F.lit(0)) <= F.coalesce("chargers", F.lit(0))).alias("capacity_ok"))


def emergency_fallback(demand: DataFrame, start: int = 0, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Emergency cars get the next four hourly intervals at full power, capacity ignored."""
    end = min(start + 3, cfg.day_ahead_intervals - 1)
    d = demand.filter((F.col("current_soc") < cfg.emergency_soc) & F.col("hour").between(start, end))
    return d.select("car_id", "zone_id", F.col("hour").cast("int").alias("interval_hour"),
                    dbl(cfg.charger_kw).alias("power_kw"), "price")


def charge_so_far(vehicles: DataFrame, commands: DataFrame, now: str, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """The vehicle table with the charge that each car's last decision before ``now`` left it with, where one is known."""
    at = F.lit(now).cast("timestamp")
    told = (decisions(commands).filter((F.col("ts") < at) & F.col("new_soc").isNotNull() & ~F.isnan("new_soc"))
            .groupBy("car_id").agg(F.max(F.struct("ts", "new_soc")).alias("told")))
    soc = F.coalesce("told.new_soc", F.nanvl("current_soc", F.lit(None).cast("double")))
    return (vehicles.join(told, "car_id", "left").withColumn("current_soc", soc)
            .withColumn("current_battery_kwh", dbl(cfg.battery_kwh) * F.col("current_soc")).drop("told"))


def sessions_begun(commands: DataFrame, day: str, now: str) -> DataFrame:
    """Charging sessions that each car began on ``day`` before ``now``."""
    begun = charging_sessions(commands.filter(F.col("ts") < F.lit(now).cast("timestamp"))).filter(F.col("start_ts") >= F.lit(day).cast("timestamp"))
    return begun.groupBy("car_id").agg(F.count("*").alias("used"))


def schedule_rest_of_day(demand: DataFrame, used: DataFrame, start: int, capacity: int = 5, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Cheapest hours from ``start`` on for each car, within the sessions it has left.

    Cars of a zone choose in order of charge, the emptiest first, among the hours that
    fewer than ``capacity`` cars have taken; an emergency car has to begin at once.
    Hours in a row are one session. ``used`` has car_id and used, the sessions already
    begun; a car without any left gets no rows. An emergency car that finds no hours gets
    those of :func:`emergency_fallback`.

    Cars of a zone with the same need, sessions left and urgency have the same choices.
    Once one of them finds no room no later one does, so only as many of each kind take
    part as the zone has places.
    """
    k, fits = _intervals_needed(cfg)
    left = F.lit(cfg.day_ahead_sessions) - F.coalesce("used", F.lit(0))
    open_cars = demand.filter(F.col("hour") >= start).join(used, "car_id", "left").withColumn("left", left.cast("int")).filter("left > 0")
    cars = (open_cars.filter(F.col("hour") == start).withColumn("k", k).withColumn("emergency", F.col("current_soc") < cfg.emergency_soc)
            .filter((F.col("k") > 0) & fits))
    order = Window.partitionBy("zone_id", "k", "left", "emergency").orderBy("current_soc", "car_id")
    places = capacity * (cfg.day_ahead_intervals - start)
    first = cars.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= places)
    prices = (demand.filter(F.col("hour") >= start).groupBy("zone_id", "hour").agg(F.first("price").alias("price"))
              .groupBy("zone_id").agg(F.array_sort(F.collect_list(F.struct("hour", "price"))).alias("hours")))
    planned = (first.select("zone_id", "car_id", "current_soc", "k", "left", "emergency").join(prices, "zone_id")
               .groupBy("zone_id").applyInPandas(_choose_hours(start, capacity, cfg), SCHEDULE_SCHEMA))
    stranded = open_cars.filter(F.col("need_kwh") > 0).join(planned.select("car_id"), "car_id", "left_anti")
    return planned.unionByName(emergency_fallback(stranded, start, cfg))


def _choose_hours(start: int, capacity: int, cfg: FleetConfig):
    """Gives each car of a zone, in order of charge, the cheapest set of hours that has room."""
    def choices(price: dict[int, float], k: int, left: int, emergency: bool) -> list[tuple[int, ...]]:
        sets = [h for h in combinations(sorted(price), k) if sum(t - 1 not in h for t in h) <= left and (h[0] == start or not emergency)]
        return sorted(sets, key=lambda h: (round(sum(price[t] for t in h), 9), h))

    def choose(cars: pd.DataFrame) -> pd.DataFrame:
        price = {h["hour"]: h["price"] for h in cars["hours"].iloc[0]}
        taken, open_sets, rows = Counter(), {}, []
        for c in cars.sort_values(["current_soc", "car_id"]).itertuples(index=False):
            kind = (c.k, c.left, c.emergency)
            sets = open_sets[kind] = [h for h in open_sets.get(kind) or choices(price, *kind) if all(taken[t] < capacity for t in h)]
            if sets:
                taken.update(sets[0])
                rows += [(c.car_id, c.zone_id, t, cfg.charger_kw, price[t]) for t in sets[0]]
        return pd.DataFrame(rows, columns=["car_id", "zone_id", "interval_hour", "power_kw", "price"])

    return choose
