"""Reports that judge the dispatcher: incidents, broken promises, saturation and prices paid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltgrid.config import DEFAULT, FleetConfig
from voltgrid.functions.columns import dbl, tick_of
from voltgrid.operators.keyed import asof_latest
from voltgrid.operators.reports import START, charge_cost_eur, decisions, is_emergency_reason, starts

# Cars per charger up to which a zone counts as optimal, stressed or saturated.
LOAD_BANDS = ((3.3, "optimal"), (8.2, "stressed"))
SATURATED = 12.3


def _fleet_group():
    return F.when(F.col("car_group") == "ai", F.lit("ai")).otherwise(F.lit("heuristic")).alias("fleet_group")


def emergency_incidents(commands: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Runs of critical decisions per car, with the decisions it waited for its first charge.

    A decision is critical if its reason is an emergency or the battery is nearly
    empty (sent as null). Rows of a car at the same time are one decision.
    """
    critical = F.coalesce(is_emergency_reason("reason"), F.lit(False)) | F.coalesce(F.col("new_soc") < cfg.emergency_soc, F.lit(True))
    d = decisions(commands).groupBy("car_id", "ts").agg(F.max(F.col("action") == START).alias("start"), F.max(critical).alias("critical"))
    car = Window.partitionBy("car_id")
    d = (d.withColumn("run", F.count_if(~F.col("critical")).over(car.orderBy("ts"))).withColumn("last", F.max("ts").over(car))
         .filter("critical"))
    place = F.row_number().over(Window.partitionBy("car_id", "run").orderBy("ts"))
    g = d.withColumn("place", place).groupBy("car_id", "run").agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.count("*").alias("decisions"), F.count_if("start").alias("charged_slots"),
        F.min(F.when(F.col("start"), F.col("place"))).alias("first"), F.max("last").alias("last"))
    return g.select("car_id", "start_ts", "end_ts", "decisions", "charged_slots",
                    F.coalesce(F.col("first") - 1, F.col("decisions")).cast("long").alias("waited_slots"), (F.col("last") > F.col("end_ts")).alias("recovered"))


def dispatch_log_audit(commands: DataFrame, vehicles: DataFrame, stations: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """One row per breach: cars with several or no decisions in a tick, stations filled beyond their chargers or unknown."""
    d = decisions(commands).select(tick_of("ts", cfg).alias("tick"), "car_id", "action", "station_id")
    per_car = d.groupBy("tick", "car_id").agg(F.count("*").alias("n"))
    several = per_car.filter("n > 1").select(F.lit("several_decisions").alias("rule"), "tick", F.col("car_id").alias("subject_id"), "n")
    # One row holds the ticks of the log, at most 96 a day.
    ticks = d.agg(F.collect_set("tick").alias("all_ticks"))
    own = vehicles.select("car_id").distinct().join(per_car.groupBy("car_id").agg(F.collect_set("tick").alias("own")), "car_id", "left")
    missing = F.array_except("all_ticks", F.coalesce("own", F.array().cast("array<bigint>")))
    none = (own.join(F.broadcast(ticks)).select("car_id", F.explode(missing).alias("tick"))
            .select(F.lit("no_decision").alias("rule"), "tick", F.col("car_id").alias("subject_id"), F.lit(0).cast("long").alias("n")))
    load = (d.filter((F.col("action") == START) & F.col("station_id").isNotNull()).select("tick", "station_id", "car_id").distinct()
            .groupBy("tick", "station_id").agg(F.count("*").alias("n")))
    known = load.join(stations.select("station_id", "capacity"), "station_id", "left")
    breach = F.when(F.col("capacity").isNull(), "unknown_station").when(F.col("n") > F.col("capacity"), "over_capacity")
    places = known.select(breach.alias("rule"), "tick", F.col("station_id").alias("subject_id"), "n").filter("rule is not null")
    return several.unionByName(none).unionByName(places)


def saturation_report(commands: DataFrame, vehicles: DataFrame, stations: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Cost, emergencies, charges and charge level of both fleet groups in every zone, beside the zone's load."""
    chargers = stations.groupBy("zone_id").agg(F.sum("capacity").alias("chargers"))
    zones = vehicles.groupBy("zone_id").agg(F.count("*").alias("cars")).join(chargers, "zone_id", "left")
    ratio = F.when(F.col("chargers") > 0, F.col("cars").cast("double") / F.col("chargers"))
    band = F.when(ratio.isNull(), None)
    for top, name in LOAD_BANDS:
        band = band.when(ratio < top, name)
    band = band.when(ratio <= SATURATED, "saturated").otherwise("paralysed")
    rows = zones.select("zone_id", F.explode(F.array(F.lit("heuristic"), F.lit("ai"))).alias("fleet_group"), ratio.alias("cars_per_charger"), band.alias("load_band"))
    charged = (F.col("action") == START) & F.coalesce(F.col("charging_price") != 0, F.lit(False))
    g = decisions(commands).groupBy("zone_id", _fleet_group()).agg(
        F.count_if(charged).alias("charge_count"), F.count_if(is_emergency_reason("reason")).alias("emergency_count"),
        F.avg(F.when(charged, charge_cost_eur("charging_price", cfg))).alias("avg_cost_eur"), F.avg(F.coalesce("new_soc", dbl(0.0))).alias("avg_soc"))
    joined = rows.join(g, ["zone_id", "fleet_group"], "left")
    return joined.fillna(0, ["charge_count", "emergency_count", "avg_cost_eur", "avg_soc"])


def price_regret_by_group(commands: DataFrame, feed: DataFrame, stations: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Per day and fleet group, what charging cost and what the zone's cheapest station asked at that moment.

    ``feed`` has one price row per station and tick.
    """
    cheapest = (feed.select("station_id", "tick", "current_price").join(stations.select("station_id", "zone_id"), "station_id")
                .filter(F.coalesce(F.col("current_price") != 0, F.lit(False))).groupBy("zone_id", "tick").agg(F.min("current_price").alias("cheapest")))
    s = starts(commands).filter(F.col("charging_price").isNotNull()).withColumn("tick", tick_of("ts", cfg))
    joined = s.join(cheapest, ["zone_id", "tick"], "left")
    priced = F.col("cheapest").isNotNull()
    total = lambda price: F.coalesce(F.sum(F.when(priced, charge_cost_eur(price, cfg))), dbl(0.0))
    return joined.groupBy(F.to_date("ts").alias("day"), _fleet_group()).agg(
        F.count_if(priced).alias("priced_starts"), F.count_if(~priced).alias("unpriced_starts"), total("charging_price").alias("paid_eur"),
        total("cheapest").alias("cheapest_eur"))


def command_compliance(commands: DataFrame, telemetry: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Per car, how many start and stop commands its next report confirms, and how many no report answers.

    A report answers a command if it is the first one after it and not later than
    the car's next command. Of commands or reports of a car at the same time, a
    start and a plugged-in report count.
    """
    car = Window.partitionBy("car_id").orderBy("ts")
    told = (decisions(commands).groupBy("car_id", "ts").agg(F.max(F.col("action") == START).alias("start"))
            .withColumn("until", F.lead("ts").over(car)))
    # On a clock that runs backwards, the first report after a command is the latest one before it.
    backwards = told.withColumn("asked", F.timestamp_micros(-F.unix_micros("ts") - 1))
    reports = (telemetry.filter(F.col("car_id").isNotNull() & F.col("plugged_in").isNotNull())
               .select("car_id", F.timestamp_micros(-F.unix_micros("ts")).alias("at"), "plugged_in"))
    answered = asof_latest(backwards, reports, ["car_id"], "asked", "at", ["at", "plugged_in"], [], cfg.slot_seconds)
    in_time = F.col("until").isNull() | (-F.unix_micros("match.at") <= F.unix_micros("until"))
    a = answered.select("car_id", "start", F.when(in_time, F.col("match.plugged_in")).alias("plugged"))
    return a.groupBy("car_id").agg(
        F.count_if("start").alias("starts"), F.count_if(F.col("start") & F.col("plugged")).alias("starts_obeyed"),
        F.count_if(~F.col("start")).alias("stops"), F.count_if(~F.col("start") & ~F.col("plugged")).alias("stops_obeyed"),
        F.count_if(F.col("plugged").isNull()).alias("unanswered"))


def station_herding_by_group(commands: DataFrame, stations: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Per zone and fleet group, how often two cars that start in the same tick do so at a common station, and the price they pay over the base price.

    Pairs are counted, never built: n cars at a station make n(n-1)/2 of them. Two
    cars that share several stations in one tick were then counted once for each,
    so the surplus is taken off; only cars with several stations in a tick can cause it.
    """
    s = (starts(commands).filter(F.col("station_id").isNotNull())
         .select("zone_id", _fleet_group(), tick_of("ts", cfg).alias("tick"), "car_id", "station_id", "charging_price"))
    group, moment = ["zone_id", "fleet_group"], ["zone_id", "fleet_group", "tick"]
    pairs_of = lambda n: F.expr(f"{n} * ({n} - 1) div 2")
    visits = s.groupBy(*moment, "car_id").agg(F.array_sort(F.collect_set("station_id")).alias("visited"))
    met = visits.groupBy(*moment).agg(F.count("*").alias("n")).select(*group, pairs_of("n").alias("pairs"), F.lit(0).cast("long").alias("same"))
    shared = (visits.select(*moment, F.explode("visited").alias("station_id")).groupBy(*moment, "station_id").agg(F.count("*").alias("n"))
              .select(*group, F.lit(0).cast("long").alias("pairs"), pairs_of("n").alias("same")))
    several = visits.filter(F.size("visited") > 1).groupBy(*moment, "visited").agg(F.count("*").alias("n")).withColumn("station_id", F.explode("visited"))
    other = several.select(*moment, "station_id", F.col("visited").alias("other"), F.col("n").alias("m"))
    common = F.array_intersect("visited", "other")
    twice = (several.join(other, [*moment, "station_id"]).filter(F.col("visited") <= F.col("other")).filter(F.array_min(common) == F.col("station_id"))
             .select(*group, F.lit(0).cast("long").alias("pairs"),
                     ((1 - F.size(common)) * F.when(F.col("visited") == F.col("other"), pairs_of("n")).otherwise(F.col("n") * F.col("m"))).alias("same")))
    counts = met.unionByName(shared).unionByName(twice).groupBy(*group).agg(F.sum("pairs").alias("pairs"), F.sum("same").alias("same_station_pairs"))
    ratio = (s.join(stations.filter("base_price > 0").select("station_id", "base_price"), "station_id")
             .groupBy(*group).agg(F.avg(F.col("charging_price") / F.col("base_price")).alias("price_ratio")))
    # Zones may be unknown, so the join takes nulls as equal.
    named = ratio.select(F.col("zone_id").alias("z"), F.col("fleet_group").alias("g"), "price_ratio")
    joined = counts.join(named, F.col("zone_id").eqNullSafe(F.col("z")) & (F.col("fleet_group") == F.col("g")), "left")
    return joined.select(*group, "pairs", "same_station_pairs",
                         F.when(F.col("pairs") > 0, F.col("same_station_pairs") / F.col("pairs")).alias("herding"), "price_ratio")
