"""Telemetry operators: latest reports, validation, sketches, sessions, upsert.

One chatty unit can send a large share of all rows, so nothing here puts all
rows of one car into one task: latest rows are ``max_by`` aggregates with
map-side partial aggregation, and reporting sessions are cut on 30-minute
buckets whose count per car is bounded by the time span, not by the row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltgrid.config import DEFAULT, FleetConfig
from voltgrid.functions.columns import dbl, distance_km, valid_id
from voltgrid.operators.keyed import asof_latest, latest_per_key

TELEMETRY_COLUMNS = ("car_id", "zone_id", "car_group", "current_soc", "current_battery_kwh", "priority",
                     "plugged_in", "in_transit", "x", "y", "target_x", "target_y", "ts", "ingest_ts")


def latest_telemetry(telemetry: DataFrame) -> DataFrame:
    """The latest report of every car by event time (ties: ingest time, SOC, x, y)."""
    t = telemetry.filter(valid_id("car_id")).select(*TELEMETRY_COLUMNS)
    return latest_per_key(t, ["car_id"], ["ts", "ingest_ts", "current_soc", "x", "y"]).select(*TELEMETRY_COLUMNS)


def telemetry_quality_report(telemetry: DataFrame, late_seconds: int = 300) -> DataFrame:
    """Per zone counts of missing ids, impossible charge values, missing positions,
    repeated rows and late arrivals."""
    # Fold exact copies first: the copy count gives repeated rows without a second pass.
    cols = list(telemetry.columns)
    folded = telemetry.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    c = F.col("_copies")
    soc = F.col("current_soc")
    nan = F.isnan(soc)

    def cnt(cond):
        return F.sum(F.when(cond, c).otherwise(F.lit(0))).cast("long")

    late = (F.unix_micros("ingest_ts") - F.unix_micros("ts")) > F.lit(late_seconds * 1_000_000)
    return (folded.groupBy("zone_id")
            .agg(F.sum(c).cast("long").alias("rows"),
                 cnt(F.col("car_id").isNull()).alias("null_id"),
                 cnt(F.col("car_id") == "").alias("empty_id"),
                 cnt((F.col("car_id") != "") & (F.trim(F.col("car_id")) == "")
                     & (F.regexp_replace("car_id", " ", "") == "")).alias("blank_id"),
                 cnt(soc.isNull()).alias("soc_null"),
                 cnt(F.coalesce(nan, F.lit(False))).alias("soc_nan"),
                 cnt(~nan & ((soc < 0) | (soc > 1))).alias("soc_out_of_range"),
                 cnt(F.col("x").isNull() | F.col("y").isNull()).alias("position_null"),
                 (F.sum(c) - F.count(F.lit(1))).cast("long").alias("repeated_rows"),
                 cnt(late).alias("late_rows")))


def telemetry_quarantine(telemetry: DataFrame, late_seconds: int = 300) -> DataFrame:
    """Rows failing validation, one row per failed rule."""
    soc = F.col("current_soc")
    rules = F.array_compact(F.array(
        F.when(F.col("car_id").isNull(), F.lit("null_id")),
        F.when(F.col("car_id") == "", F.lit("empty_id")),
        F.when((F.col("car_id") != "") & (F.regexp_replace("car_id", " ", "") == ""), F.lit("blank_id")),
        F.when(soc.isNull(), F.lit("soc_null")),
        F.when(F.isnan(soc), F.lit("soc_nan")),
        F.when(~F.isnan(soc) & ((soc < 0) | (soc > 1)), F.lit("soc_out_of_range")),
        F.when(F.col("x").isNull() | F.col("y").isNull(), F.lit("position_null")),
        F.when((F.unix_micros("ingest_ts") - F.unix_micros("ts")) > F.lit(late_seconds * 1_000_000),
               F.lit("late")),
    ))
    return telemetry.withColumn("failed_rule", F.explode(rules))


def _hourly_valid(telemetry: DataFrame) -> DataFrame:
    return telemetry.filter(valid_id("car_id")).withColumn("hour", F.date_trunc("hour", "ts"))


def fleet_soc_quantiles(telemetry: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th SOC percentiles per zone and hour.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial
    sketches. Tied values can make its answer overshoot the wanted rank, so a
    second pass counts, per group, the values at or below and strictly below
    each answer and steps down to the previous value when that rank is closer.
    Both passes are aggregates; no group is collected.
    """
    soc = F.col("current_soc")
    t = (_hourly_valid(telemetry.distinct())
         .filter(soc.isNotNull() & ~F.isnan(soc) & (soc >= 0) & (soc <= 1))
         .select("zone_id", "hour", "current_soc"))
    qs = (0.1, 0.5, 0.9)
    names = ("p10", "p50", "p90")
    sketch = (t.groupBy("zone_id", "hour")
              .agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("current_soc", list(qs), accuracy).alias("_q"))
              .select("zone_id", "hour", "n", *[F.col("_q")[i].alias(f"_{m}") for i, m in enumerate(names)]))
    checks = []
    for m in names:
        v = F.col(f"_{m}")
        checks += [F.count_if(soc <= v).alias(f"_le_{m}"), F.count_if(soc < v).alias(f"_lt_{m}"),
                   F.max(F.when(soc < v, soc)).alias(f"_prev_{m}")]
    counted = t.join(sketch, ["zone_id", "hour"]).groupBy("zone_id", "hour", "n", *[f"_{m}" for m in names]).agg(*checks)
    out = []
    for q, m in zip(qs, names):
        target = F.col("n").cast("double") * F.lit(q)
        step_down = (F.col(f"_prev_{m}").isNotNull()
                     & (F.abs(F.col(f"_lt_{m}") - target) < F.abs(F.col(f"_le_{m}") - target)))
        out.append(F.when(step_down, F.col(f"_prev_{m}")).otherwise(F.col(f"_{m}")).alias(m))
    return counted.select("zone_id", "hour", "n", *out)


def distinct_cars_per_zone_hour(telemetry: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Exact row count and HyperLogLog++ distinct car estimate per zone and hour."""
    t = _hourly_valid(telemetry)
    return (t.groupBy("zone_id", "hour")
            .agg(F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("car_id", rsd).alias("cars_estimate")))


def telemetry_gap_sessions(telemetry: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Reporting sessions per car, split at silences longer than ``gap_minutes``.

    Rows are folded into buckets of ``gap_minutes``: two rows of one bucket are
    never more than the gap apart, so a session can only break between
    consecutive non-empty buckets. The window then runs over buckets, whose
    number per car is bounded by the time span.
    """
    gap_us = gap_minutes * 60 * 1_000_000
    t = telemetry.filter(valid_id("car_id")).select("car_id", "ts")
    buckets = (t.groupBy("car_id", F.floor(F.unix_micros("ts") / F.lit(gap_us)).alias("b"))
               .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("car_id").orderBy("b")
    prev_last = F.lag("last_ts").over(w)
    gap = (F.unix_micros("first_ts") - F.unix_micros(prev_last)) > F.lit(gap_us)
    buckets = buckets.withColumn("_new", F.when(prev_last.isNull() | gap, F.lit(1)).otherwise(F.lit(0)))
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    buckets = buckets.withColumn("session_no", F.sum("_new").over(running).cast("int"))
    return (buckets.groupBy("car_id", "session_no")
            .agg(F.min("first_ts").alias("start_ts"), F.max("last_ts").alias("end_ts"),
                 F.sum("n").cast("long").alias("reports")))


def soc_at_command(starts: DataFrame, telemetry: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Each charging start joined to the car's latest report at or before it."""
    t = telemetry.filter(valid_id("car_id")).select("car_id", F.col("ts").alias("rep_ts"), "ingest_ts", "current_soc")
    s = starts.select("car_id", "ts", "station_id")
    m = asof_latest(s, t, ["car_id"], "ts", "rep_ts", ["rep_ts", "ingest_ts", "current_soc"], [],
                    cfg.slot_seconds * 4)
    stale = (F.unix_micros("ts") - F.unix_micros("match.rep_ts")).cast("double") / F.lit(1_000_000.0)
    return m.select("car_id", "ts", "station_id", F.col("match.current_soc").alias("reported_soc"),
                    stale.alias("staleness_s"))


def driving_energy_daily(telemetry: DataFrame) -> DataFrame:
    """Per car and UTC day: distance driven, energy used and charged, and use per km, from one report to the next.

    Rows without an id, position or battery level are left out; of a car's rows with the
    same time the last to arrive counts. Reports follow each other within the hour first,
    and each hour's first one follows the last of the hour before it, so a chatty car is
    spread over its hours.
    """
    known = F.col("car_id").rlike(r"\S")
    for c in ("x", "y", "current_battery_kwh"):
        known &= F.col(c).isNotNull() & ~F.isnan(c)
    spot = F.struct("ts", "x", "y", F.col("current_battery_kwh").alias("kwh"))
    reports = (telemetry.filter(known).groupBy("car_id", "ts").agg(F.max(F.struct("ingest_ts", "current_battery_kwh", "x", "y")).alias("r"))
               .select("car_id", "ts", "r.x", "r.y", "r.current_battery_kwh").select("car_id", F.floor(F.unix_micros("ts") / 3_600_000_000).alias("hour"), spot.alias("at")))
    hours = reports.groupBy("car_id", "hour").agg(F.max("at").alias("last"))
    earlier = hours.select("car_id", "hour", F.lag("last").over(Window.partitionBy("car_id").orderBy("hour")).alias("earlier"))
    inside = F.lag("at").over(Window.partitionBy("car_id", "hour").orderBy("at"))
    legs = (reports.withColumn("inside", inside).join(earlier, ["car_id", "hour"]).withColumn("from", F.coalesce("inside", "earlier")).filter("from is not null")
            .select("car_id", F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("hour") / 24).cast("int")).alias("day"),
                    distance_km("at.x", "at.y", "from.x", "from.y").alias("km"), (F.col("at.kwh") - F.col("from.kwh")).alias("rise")))
    total = legs.groupBy("car_id", "day").agg(F.count(F.lit(1)).alias("legs"), F.sum("km").alias("km"), F.sum(F.greatest(-F.col("rise"), dbl(0.0))).alias("used_kwh"),
                                              F.sum(F.greatest(F.col("rise"), dbl(0.0))).alias("charged_kwh"))
    return total.withColumn("kwh_per_km", F.when(F.col("km") != 0, F.col("used_kwh") / F.col("km")))


# Parts into which the reports of each car are dealt.
REPORT_SALTS = 16

VEHICLE_COLUMNS = ("car_id", "zone_id", "car_group", "current_soc", "current_battery_kwh", "priority",
                   "plugged_in", "in_transit", "x", "y", "target_x", "target_y", "ts", "managed",
                   "emergency_charging", "was_charging")


def vehicle_state_upsert(vehicles: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Merge raw telemetry into the vehicle table by car.

    Reports older than the stored row are skipped. An unmanaged (or new) car is
    replaced by its last report. A managed car keeps its state except for
    priority (last non-null), plugged_in (last value, null as false) and x, y
    (last non-null), as if the reports were applied one by one.

    Reports are dealt out by car and salt, with the car's stored time repeated
    for each salt. They are folded per salt first and then per car, so the
    reports of a chatty car never meet in one task.
    """
    v = vehicles.select(*VEHICLE_COLUMNS)
    stored = v.select("car_id", F.col("ts").alias("_stored_ts"), F.explode(F.sequence(F.lit(0), F.lit(REPORT_SALTS - 1))).alias("_salt"))
    t = (telemetry.filter(valid_id("car_id"))
         .withColumn("_salt", F.pmod(F.xxhash64("ts", "ingest_ts"), F.lit(REPORT_SALTS)).cast("int"))
         .join(stored, ["car_id", "_salt"], "left")
         .filter(F.col("_stored_ts").isNull() | (F.col("ts") > F.col("_stored_ts"))))
    order = F.struct("ts", "ingest_ts", "current_soc", "x", "y")
    report_cols = ("zone_id", "car_group", "current_soc", "current_battery_kwh", "priority", "plugged_in",
                   "in_transit", "x", "y", "target_x", "target_y", "ts")
    kept = {"_r": F.struct(*report_cols), "_priority": F.col("priority"), "_x": F.col("x"), "_y": F.col("y")}

    def latest(name, value):
        present = value.isNotNull()
        return F.max(F.when(present, F.struct(order.alias("at"), value.alias("value")))).alias(name)

    per_salt = t.groupBy("car_id", "_salt").agg(*[latest(name, value) for name, value in kept.items()])
    agg = per_salt.groupBy("car_id").agg(*[F.max(name).getField("value").alias(name) for name in kept])
    j = v.join(agg, "car_id", "full_outer")
    has = F.col("_r").isNotNull()
    known = F.col("ts").isNotNull() | F.col("managed").isNotNull()
    managed = F.coalesce(F.col("managed"), F.lit(False)) & known

    def pick(c):
        replaced = F.col(f"_r.{c}")
        if c == "priority":
            keep = F.coalesce(F.col("_priority"), F.col(c))
        elif c == "plugged_in":
            keep = F.coalesce(F.col("_r.plugged_in"), F.lit(False))
        elif c in ("x", "y"):
            keep = F.coalesce(F.col(f"_{c}"), F.col(c))
        elif c == "ts":
            keep = replaced
        else:
            keep = F.col(c)
        return F.when(~has, F.col(c)).when(managed, keep).otherwise(replaced).alias(c)

    out = [F.col("car_id")]
    for c in VEHICLE_COLUMNS[1:]:
        if c == "zone_id":
            out.append(F.when(has & ~managed, F.col("_r.zone_id")).otherwise(F.coalesce(F.col("zone_id"), F.col("_r.zone_id"))).alias(c))
        elif c in report_cols:
            out.append(pick(c))
        elif c in ("managed", "emergency_charging"):
            out.append(F.when(~has, F.col(c)).when(managed, F.col(c)).otherwise(F.lit(False)).alias(c))
        else:  # was_charging
            out.append(F.coalesce(F.col(c), F.lit(False)).alias(c))
    return j.select(*out)
