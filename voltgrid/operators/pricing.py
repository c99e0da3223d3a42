"""Occupancy pricing: active chargers, learned hourly peaks and station prices.

Occupancy comes from the command log: a start adds the car to the station's
set, a stop removes it from every set. Rather than replaying sets row by row,
each car's log is cut into sessions at its stops; the first start at a station
within a session is +1 there, the stop that ends the session is -1. A running
sum over a station's ticks then gives its occupancy.

A price depends on the earlier ticks of the same hour of day at that station,
which is a window partitioned by (station, hour) and framed up to the
previous row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltgrid.config import DEFAULT, FleetConfig
from voltgrid.functions.columns import round_to, dbl, tick_of, tier_multiplier, tier_state
from voltgrid.operators.keyed import asof_latest, latest_per_key

TICKS = 192


# ------------------------------------------------------------- occupancy

def active_chargers(commands: DataFrame, stations: DataFrame, n_ticks: int = TICKS,
                    cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Cars charging at each station at each tick, as the pricing service counts them.

    A start or stop that is sent again changes nothing, so repeated rows may stay.
    """
    c = (commands.filter(F.col("action").isin("START_CHARGING", "STOP_CHARGING"))
         .select("car_id", "action", "station_id", "ts", tick_of("ts", cfg).alias("tick")))
    is_stop = (F.col("action") == "STOP_CHARGING").cast("int")
    w = Window.partitionBy("car_id").orderBy("ts", "action").rowsBetween(Window.unboundedPreceding, -1)
    c = c.withColumn("session", F.coalesce(F.sum(is_stop).over(w), F.lit(0)))
    starts = (c.filter((F.col("action") == "START_CHARGING") & F.col("station_id").isNotNull())
              .groupBy("car_id", "session", "station_id").agg(F.min("tick").alias("on_tick")))
    stops = (c.filter(F.col("action") == "STOP_CHARGING")
             .groupBy("car_id", "session").agg(F.min("tick").alias("off_tick")))
    spans = starts.join(stops, ["car_id", "session"], "left")
    deltas = (spans.select("station_id", F.greatest(F.col("on_tick"), F.lit(0)).alias("tick"), F.lit(1).alias("d"))
              .unionByName(spans.filter(F.col("off_tick").isNotNull())
                           .select("station_id", F.greatest(F.col("off_tick"), F.lit(0)).alias("tick"),
                                   F.lit(-1).alias("d")))
              .groupBy("station_id", "tick").agg(F.sum("d").alias("d")))
    dense = stations.select("station_id", "zone_id",
                            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_ticks - 1).cast("long"))).alias("tick"))
    run = Window.partitionBy("station_id").orderBy("tick").rowsBetween(Window.unboundedPreceding, 0)
    return (dense.join(deltas, ["station_id", "tick"], "left")
            .withColumn("active", F.sum(F.coalesce(F.col("d"), F.lit(0))).over(run).cast("int"))
            .select("station_id", "zone_id", "tick", "active"))


# ------------------------------------------------------------------ prices

def price_with_history(rows: DataFrame, active_col: str, hour_col: str, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Adds state, instant, learned and blended price to (station, tick) rows.

    The learned part reads only earlier ticks of the same station and hour.
    """
    lo_w, hi_w = cfg.instant_weight, cfg.historic_weight
    r = (rows.withColumn("price_state", tier_state(active_col, "capacity", cfg))
         .withColumn("instant_price", F.col("base_price") * tier_multiplier(active_col, "capacity", cfg)))
    w = (Window.partitionBy("station_id", hour_col).orderBy("tick")
         .rowsBetween(Window.unboundedPreceding, -1))
    n = F.count(F.lit(1)).over(w)
    k = F.count_if(F.col("price_state") == "peak").over(w)
    r = r.withColumn("_n", n).withColumn("_k", k)
    freq = F.when(F.col("_n") >= cfg.min_history, F.col("_k").cast("double") / F.col("_n").cast("double"))
    r = r.withColumn("_freq", freq)
    hist = F.when(F.col("_freq").isNotNull(),
                  F.col("base_price") * (dbl(cfg.learned_base) + dbl(cfg.learned_slope) * F.col("_freq"))) \
        .otherwise(F.col("instant_price"))
    boost = (F.col("price_state") == "peak") & F.coalesce(F.col("_freq") >= cfg.peak_boost_freq, F.lit(False))
    blended = dbl(lo_w) * F.col("instant_price") + dbl(hi_w) * F.col("_hist")
    return (r.withColumn("_hist", hist).withColumn("compound_boost", boost)
            .withColumn("_price", F.when(boost, blended * dbl(cfg.peak_boost)).otherwise(blended)))


def pricing_series(occupancy: DataFrame, stations: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Price of every station at every tick from occupancy and learned hourly peaks."""
    rows = (occupancy.join(stations.select("station_id", "capacity", "base_price"), "station_id")
            .withColumn("hour", F.floor(F.pmod(F.col("tick"), F.lit(cfg.slots_per_day)) / 4).cast("int")))
    p = price_with_history(rows, "active", "hour", cfg)
    return p.select("station_id", "zone_id", "tick", F.col("active").alias("active_chargers"), "price_state",
                    round_to("instant_price", 4).alias("instant_price"), round_to("_hist", 4).alias("hist_price"),
                    round_to("_freq", 3).alias("peak_freq"), "compound_boost",
                    round_to("_price", 4).alias("current_price"))


def feed_rows(price_rows: DataFrame) -> DataFrame:
    """Price feed rows with a repeated (station, tick) resolved to the latest record."""
    return latest_per_key(price_rows, ["station_id", "tick"], ["kpartition", "koffset"])


def dynamic_station_price(price_rows: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Prices recomputed from the occupancy each price record reports."""
    r = price_rows.filter(F.col("active_chargers").isNotNull() & F.col("capacity").isNotNull()
                          & F.col("base_price").isNotNull())
    r = feed_rows(r).withColumn("hour", F.floor(F.col("interval_idx") / 4).cast("int"))
    p = price_with_history(r, "active_chargers", "hour", cfg)
    return p.select("station_id", "tick", "price_state", round_to("_freq", 3).alias("peak_freq"),
                    "compound_boost", round_to("_price", 4).alias("price"))


def hourly_peak_profile(price_rows: DataFrame) -> DataFrame:
    """Observations and peak observations per station and hour of day."""
    r = feed_rows(price_rows).filter(F.col("interval_idx").isNotNull())
    return (r.groupBy("station_id", F.floor(F.col("interval_idx") / 4).cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("total_count"),
                 F.count_if(F.col("price_state") == "peak").alias("peak_count")))


def _hours():
    return F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")


def network_hourly_profile(profile: DataFrame, stations: DataFrame) -> DataFrame:
    """The hourly profile summed over each zone's stations, zero-filled for 24 hours."""
    zoned = profile.join(stations.select("station_id", "zone_id"), "station_id")
    sums = zoned.groupBy("zone_id", "hour").agg(F.sum("total_count").alias("t"), F.sum("peak_count").alias("p"))
    dense = stations.select("zone_id").distinct().select("zone_id", _hours())
    return (dense.join(sums, ["zone_id", "hour"], "left")
            .select("zone_id", "hour", F.coalesce("t", F.lit(0)).cast("long").alias("total_count"),
                    F.coalesce("p", F.lit(0)).cast("long").alias("peak_count")))


def learned_hourly_prices(profile: DataFrame, stations: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Peak frequency and learned price per station and hour of day."""
    dense = stations.select("station_id", "base_price", _hours())
    j = dense.join(profile, ["station_id", "hour"], "left")
    total = F.coalesce(F.col("total_count"), F.lit(0)).cast("long")
    peak = F.coalesce(F.col("peak_count"), F.lit(0)).cast("long")
    freq = F.when(total >= cfg.min_history, peak.cast("double") / total.cast("double"))
    return j.select("station_id", "hour", total.alias("total_count"), peak.alias("peak_count"),
                    freq.alias("peak_freq"),
                    (F.col("base_price") * (dbl(cfg.learned_base) + dbl(cfg.learned_slope) * freq))
                    .alias("learned_price"))


def network_price(price_messages: DataFrame) -> DataFrame:
    """Headline and capacity-weighted price and charger counts per zone and tick.

    Station entries are folded with higher-order functions inside each record,
    so no explode or extra shuffle is needed.
    """
    m = latest_per_key(price_messages.select("zone_id", "tick", "kpartition", "koffset", "rec"),
                       ["zone_id", "tick"], ["kpartition", "koffset"])
    entries = F.map_values(F.coalesce(F.col("rec.stations"), F.create_map().cast(
        price_messages.schema["rec"].dataType["stations"].dataType)))
    priced = F.filter(entries, lambda e: e["current_price"].isNotNull() & e["capacity"].isNotNull())
    num = F.aggregate(priced, dbl(0.0), lambda a, e: a + e["current_price"] * e["capacity"])
    den = F.aggregate(priced, F.lit(0).cast("long"), lambda a, e: a + e["capacity"])
    weighted = F.when(den != 0, num / den.cast("double"))
    has_entries = F.size(entries) > 0
    act = F.when(has_entries, F.aggregate(entries, F.lit(0), lambda a, e: a + F.coalesce(e["active_chargers"], F.lit(0))))
    cap = F.when(has_entries, F.aggregate(entries, F.lit(0), lambda a, e: a + F.coalesce(e["capacity"], F.lit(0))))
    return m.select(
        "zone_id", "tick",
        F.coalesce(F.col("rec.current_price"), weighted).alias("headline_price"),
        weighted.alias("weighted_price"),
        F.coalesce(F.col("rec.active_chargers"), act).cast("int").alias("active_chargers"),
        F.coalesce(F.col("rec.total_chargers"), cap).cast("int").alias("total_chargers"))


def recent_price_history(price_rows: DataFrame, n: int = 120) -> DataFrame:
    """The last ``n`` price observations of each station, rank 1 the latest."""
    r = feed_rows(price_rows)
    w = Window.partitionBy("station_id").orderBy(F.col("tick").desc())
    return (r.withColumn("recency_rank", F.row_number().over(w)).filter(F.col("recency_rank") <= n)
            .select("station_id", "tick", "current_price", "active_chargers",
                    F.col("recency_rank").cast("int").alias("recency_rank")))


def network_price_history(network: DataFrame, n: int = 120, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """The last ``n`` headline prices and busy chargers of each zone, rank 1 the latest."""
    r = network.filter(F.col("zone_id").isNotNull() & F.col("headline_price").isNotNull())
    minutes = F.pmod(F.col("tick"), F.lit(cfg.slots_per_day)) * cfg.slot_minutes
    label = F.concat_ws(":", F.lpad(F.floor(minutes / 60).cast("string"), 2, "0"), F.lpad((minutes % 60).cast("string"), 2, "0"))
    w = Window.partitionBy("zone_id").orderBy(F.col("tick").desc())
    return (r.withColumn("recency_rank", F.row_number().over(w).cast("int")).filter(F.col("recency_rank") <= n)
            .select("zone_id", "tick", label.alias("time_label"), F.col("headline_price").alias("price"),
                    F.coalesce("active_chargers", F.lit(0)).alias("active_chargers"), "recency_rank"))


def hourly_profile_as_of_tick(series: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """The hourly peak profile of every station and zone as known at each tick, that tick included."""
    own = F.floor(F.pmod(F.col("tick"), F.lit(cfg.slots_per_day)) / 4).cast("int")
    r = series.select("station_id", "zone_id", "tick", "price_state", own.alias("own"), _hours())
    so_far = Window.partitionBy("station_id", "hour").orderBy("tick")
    mine = F.col("hour") == F.col("own")
    counted = r.select("station_id", "zone_id", "tick", "hour", F.count_if(mine).over(so_far).alias("total_count"),
                       F.count_if(mine & (F.col("price_state") == "peak")).over(so_far).alias("peak_count"))
    zones = counted.groupBy("zone_id", "tick", "hour").agg(F.sum("total_count").alias("zone_total_count"), F.sum("peak_count").alias("zone_peak_count"))
    return counted.join(zones, ["zone_id", "tick", "hour"]).select("station_id", "zone_id", "tick", "hour", "total_count", "peak_count", "zone_total_count", "zone_peak_count")


def station_price_volatility(price_rows: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Daily price level, spread and time in each price state per station."""
    r = feed_rows(price_rows).withColumn("day", F.floor(F.col("tick") / cfg.slots_per_day).cast("long"))
    return (r.groupBy("station_id", "day")
            .agg(F.count(F.lit(1)).alias("n"), F.min("current_price").alias("min_price"),
                 F.max("current_price").alias("max_price"), F.avg("current_price").alias("avg_price"),
                 F.stddev_samp("current_price").alias("std_price"),
                 F.count_if(F.col("price_state") == "peak").alias("n_peak"),
                 F.count_if(F.col("price_state") == "normal").alias("n_normal"),
                 F.count_if(F.col("price_state") == "off_peak").alias("n_off_peak")))


def latest_station_prices(price_rows: DataFrame) -> DataFrame:
    """The last price row of each station (0 kept as sent)."""
    r = price_rows.select("station_id", "zone_id", "tick", "kpartition", "koffset", "current_price")
    return latest_per_key(r, ["station_id"], ["tick", "kpartition", "koffset"]).select(
        "station_id", "zone_id", "tick", "current_price")


def live_price_lookup(starts: DataFrame, timed_prices: DataFrame, stations: DataFrame,
                      cfg: FleetConfig = DEFAULT) -> DataFrame:
    """The live station price in force at each charging start, with billing fallbacks.

    ``timed_prices`` has station_id, price_ts, kpartition, koffset, current_price.
    The latest price row at or before the start decides; if its price is null
    or 0 the station's base price applies, and 50 for an unknown station.
    """
    s = starts.select("car_id", "ts", "station_id", "charging_price")
    m = asof_latest(s, timed_prices, ["station_id"], "ts", "price_ts",
                    ["price_ts", "kpartition", "koffset"], ["current_price"], cfg.slot_seconds * 4)
    live = F.when(F.col("match.current_price") != 0, F.col("match.current_price"))
    base = stations.select("station_id", F.col("base_price").alias("_base"))
    j = m.join(base, "station_id", "left")
    return j.select("car_id", "ts", "station_id", "charging_price",
                    F.coalesce(live, F.col("_base"), dbl(cfg.default_price)).alias("live_price"),
                    F.when(live.isNotNull(), F.lit("live")).when(F.col("_base").isNotNull(), F.lit("base"))
                    .otherwise(F.lit("default")).alias("source"))


def projection_accuracy(curves: DataFrame, status: DataFrame, price_rows: DataFrame) -> DataFrame:
    """How well projected prices from the booking board predicted the live price.

    ``curves`` holds one projected price per status record, station and slot;
    ``status`` gives each record's tick. Every projection for a slot still
    ahead on the record's day is matched with the station's live price at that
    slot's tick. Per station: matched pairs, mean error (live minus projected),
    mean absolute error and root mean square error.
    """
    rec = status.select("kpartition", "koffset", "tick")
    ahead = (curves.join(rec, ["kpartition", "koffset"])
             .filter(F.col("slot") >= F.col("interval_idx"))
             .select("station_id", "projected_price",
                     (F.col("tick") - F.col("interval_idx") + F.col("slot")).alias("tick")))
    live = feed_rows(price_rows).select("station_id", "tick", F.col("current_price").alias("live_price"))
    err = ahead.join(live, ["station_id", "tick"]).withColumn("e", F.col("live_price") - F.col("projected_price"))
    return (err.groupBy("station_id")
            .agg(F.count(F.lit(1)).alias("pairs"), F.avg("e").alias("mean_error"),
                 F.avg(F.abs("e")).alias("mean_abs_error"), F.sqrt(F.avg(F.col("e") * F.col("e"))).alias("rmse")))
