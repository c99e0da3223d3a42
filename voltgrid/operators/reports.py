"""Fleet reports over the command log and the status records.

Per-car state read from the log (last label, last station, sessions) is an
aggregate or a window over one car's commands, which number at most a few per
tick; fleet and station figures are grouped aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltgrid.config import DEFAULT, FleetConfig
from voltgrid.functions.columns import (
    round_to,
    charge_cost_eur, dbl, decision_label, demand_factor, hour_of_slot, is_emergency_reason, price_band,
    slot_label, slot_of, soc_band, tick_of, valid_id, weekday_of,
)

START, STOP, TARGET = "START_CHARGING", "STOP_CHARGING", "SET_TARGET"


def decisions(commands: DataFrame) -> DataFrame:
    """Distinct start and stop rows of the command log."""
    return commands.filter(F.col("action").isin(START, STOP)).distinct()


def starts(commands: DataFrame) -> DataFrame:
    return commands.filter(F.col("action") == START).distinct()


def _cost(price="charging_price", cfg: FleetConfig = DEFAULT):
    return charge_cost_eur(F.coalesce(F.col(price), dbl(0.0)), cfg)


# ------------------------------------------------------------ labels

def decision_labels(commands: DataFrame) -> DataFrame:
    return commands.distinct().select("car_id", "ts", "action", "reason",
                                      decision_label("action", "reason").alias("decision_label"))


def command_calendar_tags(commands: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    c = commands.distinct().select("car_id", "ts", "action", tick_of("ts", cfg).alias("tick"))
    c = c.withColumn("slot", slot_of("tick", cfg)).withColumn("weekday", weekday_of("tick", cfg))
    return c.select("car_id", "ts", "action", "tick", "slot", "weekday",
                    hour_of_slot("slot", cfg).alias("hour"), slot_label("slot", cfg).alias("label"),
                    demand_factor("weekday", "slot").alias("demand_factor"))


def command_log_dedup(commands: DataFrame) -> DataFrame:
    return commands.distinct()


# ------------------------------------------------------------ per-car state

def _order():
    return F.struct("ts", "action", "reason", "station_id")


def command_state(commands: DataFrame) -> DataFrame:
    """Per car: last decision label, last non-empty station, current reserved slots."""
    c = commands.filter(F.col("car_id").isNotNull()).distinct()
    o = _order()
    has_station = F.col("station_id").isNotNull() & (F.col("station_id") != "")
    decision = F.col("action").isin(START, STOP)
    agg = c.groupBy("car_id").agg(
        F.max_by(decision_label("action", "reason"), o).alias("last_label"),
        F.max_by(F.col("station_id"), F.when(has_station, o)).alias("station_id"),
        F.max_by(F.col("reserved_slots"), F.when(decision, o)).alias("_slots"))
    slots = F.when(F.size("_slots") > 0, F.col("_slots"))
    return agg.select("car_id", "last_label", "station_id", slots.alias("reserved_slots"))


def commanded_vehicle_state(commands: DataFrame) -> DataFrame:
    """The state the command log told each car to be in."""
    c = commands.filter(F.col("car_id").isNotNull()).distinct()
    o = _order()
    act = F.col("action")
    sets_target = (act == TARGET) & F.col("station_x").isNotNull() & F.col("station_y").isNotNull()
    moves = (act == START) & F.col("station_x").isNotNull() & F.col("station_y").isNotNull()
    decision = act.isin(START, STOP)
    agg = c.groupBy("car_id").agg(
        F.max_by(F.struct(act.alias("a"), F.col("station_x").alias("x"), F.col("station_y").alias("y")),
                 F.when(sets_target | (act == START), o)).alias("_t"),
        F.max_by(F.col("new_soc"), F.when(decision & F.col("new_soc").isNotNull(), o)).alias("soc"),
        F.max_by(F.struct(F.col("station_x").alias("x"), F.col("station_y").alias("y")), F.when(moves, o)).alias("_p"),
        F.max_by(act == START, F.when(decision, o)).alias("charging"),
        F.max_by(F.col("interval_idx"), F.when(F.col("interval_idx").isNotNull(), o)).alias("interval_idx"),
        F.max_by(F.col("day_of_week"), F.when(F.col("day_of_week").isNotNull(), o)).alias("day_of_week"))
    target = F.col("_t.a") == TARGET
    return agg.select(
        "car_id", "soc", F.col("_p.x").alias("x"), F.col("_p.y").alias("y"),
        F.when(target, F.col("_t.x")).alias("target_x"), F.when(target, F.col("_t.y")).alias("target_y"),
        "charging", F.col("charging").alias("parked"), "interval_idx", "day_of_week")


# ------------------------------------------------------------ fleet metrics

def group_tick_metrics(commands: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Per tick and fleet group: decisions, charges, emergencies, mean cost and SOC."""
    d = decisions(commands).select(
        tick_of("ts", cfg).alias("tick"),
        F.when(F.col("car_group") == "ai", F.lit("ai")).otherwise(F.lit("heuristic")).alias("fleet_group"),
        "action", "reason", "charging_price", "new_soc")
    charged = (F.col("action") == START) & F.col("charging_price").isNotNull() & (F.col("charging_price") != 0)
    g = d.groupBy("tick", "fleet_group").agg(
        F.count(F.lit(1)).alias("car_count"),
        F.count_if(charged).alias("charge_count"),
        F.count_if(is_emergency_reason("reason")).alias("emergency_count"),
        F.avg(F.when(charged, charge_cost_eur("charging_price", cfg))).alias("_cost"),
        F.avg(F.coalesce(F.col("new_soc"), dbl(0.0))).alias("_soc"))
    dense = d.select("tick").distinct().select(
        "tick", F.explode(F.array(F.lit("ai"), F.lit("heuristic"))).alias("fleet_group"))
    j = dense.join(g, ["tick", "fleet_group"], "left")
    return j.select("tick", "fleet_group",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                      for c in ("car_count", "charge_count", "emergency_count")],
                    F.coalesce(round_to("_cost", 5), dbl(0.0)).alias("avg_cost_eur"),
                    F.coalesce(round_to("_soc", 4), dbl(0.0)).alias("avg_soc"))


def cumulative_group_metrics(status: DataFrame, since: int | None = None) -> DataFrame:
    """Running totals and count-weighted means of the per-tick group metrics."""
    s = status if since is None else status.filter(F.col("tick") >= since)
    e = s.select(F.explode("rec.group_metrics").alias("fleet_group", "m"))

    def z(c):
        return F.coalesce(F.col(f"m.{c}"), F.lit(0))

    g = e.groupBy("fleet_group").agg(
        F.sum(z("charge_count")).cast("long").alias("charge_count"),
        F.sum(z("emergency_count")).cast("long").alias("emergency_count"),
        F.sum(z("car_count")).cast("long").alias("car_count"),
        F.sum(F.coalesce(F.col("m.avg_cost_eur"), dbl(0.0)) * z("charge_count")).alias("_cw"),
        F.sum(F.coalesce(F.col("m.avg_soc"), dbl(0.0)) * z("car_count")).alias("_sw"))
    return g.select(
        "fleet_group", "charge_count", "emergency_count", "car_count",
        F.when(F.col("charge_count") > 0, F.col("_cw") / F.col("charge_count")).otherwise(dbl(0.0)).alias("avg_cost_eur"),
        F.when(F.col("car_count") > 0, dbl(100.0) * (F.col("_sw") / F.col("car_count")))
        .otherwise(dbl(0.0)).alias("avg_soc_pct"))


def station_start_distribution(commands: DataFrame) -> DataFrame:
    """Starts per fleet group and station, with a sorted 'ID:count' summary per group."""
    s = starts(commands).filter(F.col("station_id").isNotNull() & (F.col("station_id") != ""))
    grp = F.when((F.col("car_group") == "heuristic") | F.col("car_group").isNull(), F.lit("heuristic")) \
        .otherwise(F.lit("ai"))
    counts = s.groupBy(grp.alias("fleet_group"), "station_id").agg(F.count(F.lit(1)).alias("starts"))
    entry = F.concat(F.upper(F.replace(F.col("station_id"), F.lit("station_"), F.lit(""))), F.lit(":"),
                     F.col("starts").cast("string"))
    summary = (counts.groupBy("fleet_group")
               .agg(F.array_sort(F.collect_list(F.struct("station_id", entry.alias("e")))).alias("_l"))
               .select("fleet_group", F.array_join(F.transform("_l", lambda x: x["e"]), "  ").alias("summary")))
    return counts.join(summary, "fleet_group").select("fleet_group", "station_id", "starts", "summary")


def group_comparison(cumulative: DataFrame) -> DataFrame:
    """AI against heuristic on cost, emergencies, SOC and charges."""
    metrics = ("avg_cost_eur", "emergency_count", "avg_soc_pct", "charge_count")
    long = cumulative.filter(F.col("fleet_group").isin("heuristic", "ai")).select(
        "fleet_group", F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("v"))
                                          for m in metrics])).alias("kv"))
    wide = (long.groupBy(F.col("kv.metric").alias("metric"))
            .pivot("fleet_group", ["heuristic", "ai"]).agg(F.first("kv.v")))
    base = cumulative.sparkSession.createDataFrame([(m,) for m in metrics], "metric string")
    j = base.join(wide, "metric", "left")
    h = F.coalesce(F.col("heuristic"), dbl(0.0))
    a = F.coalesce(F.col("ai"), dbl(0.0))
    return j.select("metric", h.alias("heuristic"), a.alias("ai"),
                    F.when(F.col("metric") != "charge_count", a - h).alias("ai_minus_heuristic"))


# ------------------------------------------------------------ per-car and station reports

def active_by_group(vehicles: DataFrame, state: DataFrame, stations: DataFrame) -> DataFrame:
    """Plugged-in cars per fleet group and station, roster and free chargers."""
    grp = F.when(F.col("car_id").startswith("h_car_"), F.lit("heuristic")) \
        .when(F.col("car_id").startswith("a_car_"), F.lit("ai"))
    cars = (vehicles.filter(F.coalesce(F.col("plugged_in"), F.lit(False)))
            .select("car_id", grp.alias("fleet_group")).filter(F.col("fleet_group").isNotNull())
            .join(state.select("car_id", "station_id"), "car_id"))
    per = cars.groupBy("station_id", "fleet_group").agg(
        F.count(F.lit(1)).alias("_n"), F.array_sort(F.collect_list("car_id")).alias("_roster"))
    dense = stations.select("station_id", "capacity",
                            F.explode(F.array(F.lit("heuristic"), F.lit("ai"))).alias("fleet_group"))
    j = dense.join(per, ["station_id", "fleet_group"], "left")
    active = F.coalesce(F.col("_n"), F.lit(0)).cast("long")
    total = F.sum(active).over(Window.partitionBy("station_id"))
    return j.select("station_id", "fleet_group", active.alias("active"),
                    F.coalesce(F.col("_roster"), F.array().cast("array<string>")).alias("roster"),
                    F.greatest(F.col("capacity") - total, F.lit(0)).cast("long").alias("free_chargers"))


def fleet_status(vehicles: DataFrame, state: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """One operator status line per car."""
    j = vehicles.join(state.select("car_id", "last_label", F.col("station_id").alias("_st")), "car_id", "left")
    plugged = F.coalesce(F.col("plugged_in"), F.lit(False))
    link = (F.when(plugged & F.col("_st").isNotNull(), F.lit("charger"))
            .when(F.coalesce(F.col("in_transit"), F.lit(False)) & ~plugged, F.lit("target")))
    return j.select(
        "car_id", (dbl(100.0) * F.coalesce(F.col("current_soc"), dbl(0.0))).alias("soc_pct"),
        F.coalesce(F.col("current_battery_kwh"), dbl(0.0)).alias("battery_kwh"),
        plugged.alias("plugged_in"), "priority",
        (F.coalesce(F.col("current_soc"), dbl(0.0)) < cfg.emergency_soc).alias("critical"),
        F.coalesce(F.col("last_label"), F.lit("IDLE")).alias("decision"),
        F.col("_st").alias("station_id"), link.alias("link"))


def status_bands(vehicles: DataFrame, stations: DataFrame, latest_prices: DataFrame) -> DataFrame:
    cars = vehicles.select(F.lit("car").alias("kind"), F.col("car_id").alias("id"), soc_band("current_soc").alias("band"))
    st = (stations.select("station_id", "base_price")
          .join(latest_prices.select("station_id", "current_price"), "station_id", "left")
          .select(F.lit("station").alias("kind"), F.col("station_id").alias("id"),
                  price_band("current_price", "base_price").alias("band")))
    return cars.unionByName(st)


def charging_sessions(commands: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Charging sessions: runs of consecutive starts at one station per car.

    A run ends at the car's first stop after it, else at the start of its next
    run. Runs are numbered by a running count over the car's log (a few rows
    per tick); everything after that is an aggregate.
    """
    d = decisions(commands).filter(F.col("car_id").isNotNull())
    w = Window.partitionBy("car_id").orderBy("ts", "action", "station_id", "reason")
    prev_action = F.lag("action").over(w)
    prev_station = F.lag("station_id").over(w)
    is_start = F.col("action") == START
    new_run = is_start & (F.coalesce(prev_action != START, F.lit(True)) | ~prev_station.eqNullSafe(F.col("station_id")))
    d = (d.withColumn("_new", new_run.cast("int"))
         .withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    runs = (d.filter(is_start & (F.col("_run") > 0)).groupBy("car_id", "_run")
            .agg(F.first("station_id").alias("station_id"), F.min("ts").alias("start_ts"),
                 F.count(F.lit(1)).alias("n_slots"), F.sum(_cost(cfg=cfg)).alias("cost_eur"),
                 F.max(is_emergency_reason("reason")).alias("emergency")))
    stops = (d.filter((F.col("action") == STOP) & (F.col("_run") > 0)).groupBy("car_id", "_run")
             .agg(F.min("ts").alias("_stop_ts")))
    following = runs.select("car_id", (F.col("_run") - 1).alias("_run"), F.col("start_ts").alias("_next_ts"))
    j = runs.join(stops, ["car_id", "_run"], "left").join(following, ["car_id", "_run"], "left")
    return j.select("car_id", "station_id", "start_ts", F.coalesce("_stop_ts", "_next_ts").alias("end_ts"), "n_slots",
                    (dbl(cfg.energy_per_slot_kwh) * F.col("n_slots")).alias("energy_kwh"), "cost_eur", "emergency")


def energy_cost_per_car_day(commands: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    s = starts(commands).filter(F.col("car_id").isNotNull())
    return (s.groupBy("car_id", F.to_date("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_slots"), F.sum(_cost(cfg=cfg)).alias("cost_eur"),
                 F.avg("charging_price").alias("avg_price"), F.count_distinct("station_id").alias("stations"))
            .select("car_id", "day", "n_slots", (dbl(cfg.energy_per_slot_kwh) * F.col("n_slots")).alias("energy_kwh"),
                    "cost_eur", "avg_price", "stations"))


def station_utilization_daily(commands: DataFrame, stations: DataFrame, days=("2026-03-02", "2026-03-03"),
                              cfg: FleetConfig = DEFAULT) -> DataFrame:
    s = starts(commands).filter(F.col("station_id").isNotNull())
    per = (s.groupBy("station_id", F.to_date("ts").alias("day"))
           .agg(F.count(F.lit(1)).alias("_slots"), F.count_distinct("car_id").alias("_cars"),
                F.sum(_cost(cfg=cfg)).alias("_rev")))
    dense = stations.select("station_id", "capacity",
                            F.explode(F.array(*[F.to_date(F.lit(d)) for d in days])).alias("day"))
    j = dense.join(per, ["station_id", "day"], "left")
    slots = F.coalesce(F.col("_slots"), F.lit(0)).cast("long")
    return j.select("station_id", "day", slots.alias("car_slots"),
                    F.coalesce(F.col("_cars"), F.lit(0)).cast("long").alias("distinct_cars"),
                    F.when(F.col("capacity") != 0,
                           slots.cast("double") / (F.col("capacity") * F.lit(cfg.slots_per_day)).cast("double"))
                    .alias("utilization"),
                    F.coalesce(F.col("_rev"), dbl(0.0)).alias("revenue_eur"))


def reservation_no_shows(plans: DataFrame, commands: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    entries = plans.select("car_id", "station_id", F.explode(F.array_distinct("reserved_slots")).alias("slot"))
    shows = (starts(commands).select("car_id", "station_id", tick_of("ts", cfg).alias("slot"))
             .filter(F.col("slot").between(0, cfg.slots_per_day - 1)).distinct()
             .withColumn("showed", F.lit(True)))
    j = entries.join(shows, ["car_id", "station_id", "slot"], "left")
    return j.select("car_id", F.col("slot").cast("int").alias("slot"), "station_id",
                    F.coalesce(F.col("showed"), F.lit(False)).alias("showed"))


def twin_pair_comparison(commands: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Paired heuristic and AI cars, which start identically, side by side."""
    d = decisions(commands)
    m = F.regexp_extract("car_id", r"^([ha])_car_(\d+)$", 1)
    n = F.regexp_extract("car_id", r"^([ha])_car_(\d+)$", 2)
    per = (d.filter(m != "").groupBy(m.alias("side"), n.alias("num"))
           .agg(F.count_if(F.col("action") == START).alias("starts"),
                F.count_if((F.col("action") == START) & is_emergency_reason("reason")).alias("emergencies"),
                F.sum(F.when(F.col("action") == START, _cost(cfg=cfg)).otherwise(dbl(0.0))).alias("cost"),
                F.max_by("new_soc", F.struct("ts", "new_soc")).alias("last_soc")))
    h = per.filter(F.col("side") == "h").select("num", *[F.col(c).alias(f"h_{c}") for c in ("starts", "emergencies", "cost", "last_soc")])
    a = per.filter(F.col("side") == "a").select("num", *[F.col(c).alias(f"a_{c}") for c in ("starts", "emergencies", "cost", "last_soc")])
    j = h.join(a, "num")
    return j.select(F.col("num").cast("long").alias("pair_no"), "h_starts", "a_starts", "h_emergencies",
                    "a_emergencies", F.col("h_cost").alias("h_cost_eur"), F.col("a_cost").alias("a_cost_eur"),
                    (F.col("a_cost") - F.col("h_cost")).alias("cost_diff"), "h_last_soc", "a_last_soc")


def zone_daily_report(telemetry: DataFrame, commands: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Daily per-zone report: reporting cars, mean charge, starts, emergencies, energy, cost."""
    t = telemetry.filter(valid_id("car_id"))
    cars = t.groupBy("zone_id", F.to_date("ts").alias("day")).agg(F.count_distinct("car_id").alias("_cars"))
    soc = F.col("current_soc")
    socs = (t.distinct().filter(soc.isNotNull() & ~F.isnan(soc) & (soc >= 0) & (soc <= 1))
            .groupBy("zone_id", F.to_date("ts").alias("day")).agg(F.avg(soc).alias("mean_soc")))
    s = (starts(commands).groupBy("zone_id", F.to_date("ts").alias("day"))
         .agg(F.count(F.lit(1)).alias("_starts"), F.count_if(is_emergency_reason("reason")).alias("_em"),
              F.sum(_cost(cfg=cfg)).alias("_cost")))
    keys = cars.select("zone_id", "day").unionByName(s.select("zone_id", "day")).distinct()
    j = keys.join(cars, ["zone_id", "day"], "left").join(socs, ["zone_id", "day"], "left").join(s, ["zone_id", "day"], "left")
    n = F.coalesce(F.col("_starts"), F.lit(0)).cast("long")
    return j.select("zone_id", "day", F.coalesce(F.col("_cars"), F.lit(0)).cast("long").alias("reporting_cars"),
                    "mean_soc", n.alias("starts"),
                    F.coalesce(F.col("_em"), F.lit(0)).cast("long").alias("emergency_starts"),
                    (dbl(cfg.energy_per_slot_kwh) * n).alias("energy_kwh"),
                    F.coalesce(F.col("_cost"), dbl(0.0)).alias("cost_eur"))


# ------------------------------------------------------------ status records

def unpack_status_curves(status: DataFrame) -> DataFrame:
    """One row per status record, station and slot of its projected price curve."""
    st = status.select("kpartition", "koffset", "interval_idx",
                       F.explode("rec.stations").alias("station_id", "e"))
    p = st.select("kpartition", "koffset", "interval_idx", "station_id", "e",
                  F.posexplode("e.projected_prices").alias("slot", "projected_price"))
    count = F.coalesce(F.try_element_at(F.col("e.reservation_counts"), F.col("slot").cast("string")), F.lit(0))
    return p.select("kpartition", "koffset", "interval_idx", "station_id", F.col("slot").cast("int").alias("slot"),
                    "projected_price", count.cast("int").alias("reservation_count"),
                    F.col("e.capacity").alias("capacity"), F.col("e.base_price").alias("base_price"))


def curve_snapshots(status: DataFrame, keep: int = 3, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Last ``keep`` full-day price curves captured at midnight and every 32 slots, per zone."""
    w = Window.partitionBy("kkey").orderBy("kts", "koffset")
    s = status.select("kkey", "kts", "koffset", "interval_idx", F.col("rec.projected_prices").alias("prices"))
    s = s.withColumn("_prev", F.lag("interval_idx").over(w)).withColumn("_has_prev", F.lag(F.lit(1)).over(w).isNotNull())
    idx, prev = F.col("interval_idx"), F.col("_prev")
    take = (F.col("_has_prev")
            & (((idx == 0) & ~prev.eqNullSafe(F.lit(0)))
               | ((idx > 0) & (F.pmod(idx, F.lit(32)) == 0) & ~prev.eqNullSafe(idx)))
            & (F.size("prices") == cfg.slots_per_day))
    snaps = s.filter(F.coalesce(take, F.lit(False)))
    last = Window.partitionBy("kkey").orderBy(F.col("kts").desc(), F.col("koffset").desc())
    kept = snaps.withColumn("_r", F.row_number().over(last)).filter(F.col("_r") <= keep)
    n = F.count(F.lit(1)).over(Window.partitionBy("kkey"))
    return kept.select(F.col("kkey").alias("zone_key"), (n - F.col("_r") + 1).cast("int").alias("snapshot_no"),
                       "interval_idx", "kts", "prices")


def unmet_demand_daily(commands: DataFrame) -> DataFrame:
    """Per station and day: refusals for a full station, distinct refused cars, reserved cars still in transit.

    A stop names a station only when the station was full or the car was still
    on its way, so these rows measure demand the station could not serve.
    """
    stops = (commands.filter((F.col("action") == STOP) & F.col("station_id").isNotNull()).distinct()
             .withColumn("_r", F.lower(F.coalesce(F.col("reason"), F.lit("")))))
    full = F.col("_r").contains("full")
    return (stops.groupBy("station_id", F.to_date("ts").alias("day"))
            .agg(F.count_if(full).alias("refused"),
                 F.count_distinct(F.when(full, F.col("car_id"))).alias("refused_cars"),
                 F.count_if(F.col("_r").contains("transit")).alias("in_transit")))


def station_session_stats(sessions: DataFrame) -> DataFrame:
    """Per station and day of session start: sessions, mean and longest length, emergencies, energy."""
    return (sessions.filter(F.col("station_id").isNotNull())
            .groupBy("station_id", F.to_date("start_ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("sessions"), F.avg("n_slots").alias("mean_slots"),
                 F.max("n_slots").alias("max_slots"), F.count_if(F.col("emergency")).alias("emergency_sessions"),
                 F.sum("energy_kwh").alias("energy_kwh")))
