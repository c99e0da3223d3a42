"""Column expressions shared by the operators.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from voltgrid.config import DEFAULT, FleetConfig


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dbl(value: float) -> Column:
    return F.lit(float(value)).cast("double")


# ---------------------------------------------------------------- geometry

def rounded_half_up(x: float, places: int) -> float:
    """A plain number rounded as ``round_to`` rounds a column."""
    scale = 10.0 ** places
    return math.floor(x * scale + 0.5) / scale if math.isfinite(x) else x


def distance_km(x1, y1, x2, y2) -> Column:
    """Planar Euclidean distance in km."""
    dx = col(x1) - col(x2)
    dy = col(y1) - col(y2)
    return F.sqrt(dx * dx + dy * dy)


def travel_cost_eur(dist, base_price, cfg: FleetConfig = DEFAULT) -> Column:
    """Round-trip energy cost of driving ``dist`` km at the station's base price."""
    return dbl(cfg.trip_factor) * col(dist) * dbl(cfg.kwh_per_km) * col(base_price) / dbl(1000.0)


def position(c, default: float = 5.0) -> Column:
    """A coordinate with the dispatcher's default for a missing value."""
    return F.coalesce(col(c), dbl(default))


# ------------------------------------------------------------- tariff tiers

def occupancy_ratio(count, capacity) -> Column:
    return col(count).cast("double") / F.greatest(col(capacity), F.lit(1)).cast("double")


def tier_multiplier(count, capacity, cfg: FleetConfig = DEFAULT) -> Column:
    r = occupancy_ratio(count, capacity)
    lo, mid = cfg.tier_bounds
    m0, m1, m2 = cfg.tier_multipliers
    return F.when(r <= lo, dbl(m0)).when(r <= mid, dbl(m1)).otherwise(dbl(m2))


def tier_state(count, capacity, cfg: FleetConfig = DEFAULT) -> Column:
    r = occupancy_ratio(count, capacity)
    lo, mid = cfg.tier_bounds
    s0, s1, s2 = cfg.tier_states
    return F.when(r <= lo, F.lit(s0)).when(r <= mid, F.lit(s1)).otherwise(F.lit(s2))


def tier_price(count, capacity, base_price, cfg: FleetConfig = DEFAULT) -> Column:
    """Projected price of a station at an occupancy (bookings or busy chargers)."""
    return col(base_price) * tier_multiplier(count, capacity, cfg)


# --------------------------------------------------------- state of charge

def soc_or_full(c="current_soc") -> Column:
    return F.coalesce(col(c), dbl(1.0))


def target_soc(soc, cfg: FleetConfig = DEFAULT) -> Column:
    s = col(soc)
    return (F.when(s < cfg.emergency_soc, dbl(cfg.emergency_target))
            .when(s < cfg.plan_soc, dbl(cfg.normal_target)))


def slots_needed(soc, cfg: FleetConfig = DEFAULT) -> Column:
    """Charging slots to reach the target, with a buffer outside emergencies."""
    s = col(soc)
    target = target_soc(s, cfg)
    buffer = F.when(s < cfg.emergency_soc, dbl(1.0)).otherwise(dbl(cfg.slot_buffer))
    raw = F.ceil((target - s) * dbl(cfg.battery_kwh) * buffer / dbl(cfg.energy_per_slot_kwh))
    return F.when(target.isNull(), F.lit(0)).otherwise(raw.cast("int"))


def normal_slots_needed(soc, cfg: FleetConfig = DEFAULT) -> Column:
    """Slots for a normal (non-emergency) charge to a full battery."""
    raw = (dbl(cfg.normal_target) - col(soc)) * dbl(cfg.battery_kwh) * dbl(cfg.slot_buffer)
    return F.ceil(raw / dbl(cfg.energy_per_slot_kwh)).cast("int")


def emergency_slots_needed(soc, cfg: FleetConfig = DEFAULT) -> Column:
    raw = (dbl(cfg.emergency_target) - col(soc)) * dbl(cfg.battery_kwh)
    return F.ceil(raw / dbl(cfg.energy_per_slot_kwh)).cast("int")


def acceptable_price(soc, was_charging, cfg: FleetConfig = DEFAULT) -> Column:
    """Highest price (EUR/MWh) a car bids at, by charge band, with hysteresis."""
    s = col(soc)
    m = (F.when(s < 0.30, dbl(2.5)).when(s < 0.50, dbl(1.8))
         .when(s < 1.01, dbl(0.0)).otherwise(dbl(0.5)))
    m = m + F.when(F.coalesce(col(was_charging), F.lit(False)), dbl(0.6)).otherwise(dbl(0.0))
    return dbl(cfg.default_price) * m


def wants_charge(soc, price, was_charging, cfg: FleetConfig = DEFAULT) -> Column:
    s = col(soc)
    return (F.when(s >= cfg.full_soc, F.lit(False))
            .when(s < cfg.emergency_soc, F.lit(True))
            .otherwise(col(price) <= acceptable_price(s, was_charging, cfg)))


# ------------------------------------------------------------------- clock

def tick_of(ts, cfg: FleetConfig = DEFAULT) -> Column:
    """Slot counter since the clock origin for a timestamp column."""
    micros = F.unix_micros(col(ts)) - F.lit(cfg.epoch_seconds * 1_000_000)
    return F.floor(micros.cast("double") / dbl(cfg.slot_seconds * 1_000_000)).cast("long")


def tick_of_epoch(seconds, cfg: FleetConfig = DEFAULT) -> Column:
    """Slot counter for an epoch-seconds double (as sent on the bus)."""
    return F.floor((col(seconds) - dbl(cfg.epoch_seconds)) / dbl(cfg.slot_seconds)).cast("long")


def epoch_to_ts(seconds) -> Column:
    """Epoch seconds (double) to a microsecond timestamp."""
    return F.timestamp_micros(F.round(col(seconds) * dbl(1_000_000.0)).cast("long"))


def slot_of(tick, cfg: FleetConfig = DEFAULT) -> Column:
    return F.pmod(col(tick), F.lit(cfg.slots_per_day)).cast("int")


def weekday_of(tick, cfg: FleetConfig = DEFAULT) -> Column:
    return F.pmod(F.floor(col(tick) / F.lit(cfg.slots_per_day)), F.lit(7)).cast("int")


def hour_of_slot(slot, cfg: FleetConfig = DEFAULT) -> Column:
    return F.floor(col(slot) * F.lit(cfg.slot_minutes) / F.lit(60)).cast("int")


def slot_label(slot, cfg: FleetConfig = DEFAULT) -> Column:
    minutes = col(slot) * F.lit(cfg.slot_minutes)
    return F.format_string("%02d:%02d", F.floor(minutes / 60).cast("int"), F.pmod(minutes, F.lit(60)).cast("int"))


def demand_factor(weekday, slot) -> Column:
    """Calendar demand factor of a slot: weekend lull, weekday night and evening peak."""
    w, s = col(weekday), col(slot)
    return (F.when(((w == 4) & (s >= 72)) | (w == 5), dbl(0.4))
            .when(w == 6, dbl(0.7))
            .when((w <= 3) & (s < 32), dbl(0.3))
            .when((w <= 3) & (s >= 64) & (s <= 79), dbl(2.5))
            .otherwise(dbl(1.0)))


# ----------------------------------------------------------------- labels

def decision_label(action, reason) -> Column:
    """Operator-facing label of a command (a full battery and a full station share one)."""
    a = col(action)
    r = F.lower(F.coalesce(col(reason), F.lit("")))
    start = F.when(r.contains("emergency"), F.lit("EMERGENCY")).otherwise(F.lit("CHARGING"))
    stop = (F.when(r.contains("transit"), F.lit("TRANSIT"))
            .when(r.contains("full"), F.lit("DEFERRED_FULL"))
            .when(r.contains("price"), F.lit("DEFERRED_PRICE"))
            .otherwise(F.lit("IDLE")))
    return (F.when(a == "START_CHARGING", start)
            .when(a == "SET_TARGET", F.lit("TRANSIT"))
            .when(a == "STOP_CHARGING", stop)
            .otherwise(F.lit("IDLE")))


def soc_band(soc) -> Column:
    s = col(soc)
    return (F.when(s.isNull(), F.lit("unknown")).when(s < 0.15, F.lit("critical"))
            .when(s < 0.40, F.lit("low")).when(s < 0.75, F.lit("medium")).otherwise(F.lit("high")))


def price_band(price, base_price) -> Column:
    p, b = col(price), col(base_price)
    return (F.when(p.isNull(), F.lit("unknown")).when(p <= dbl(1.05) * b, F.lit("cheap"))
            .when(p > dbl(1.4) * b, F.lit("expensive")).otherwise(F.lit("normal")))


def occupancy_band(active, capacity) -> Column:
    """Display band of a station's busy chargers: idle, light (<= 40%), busy (<= 80%), full."""
    r = col(active).cast("double") / F.greatest(col(capacity), F.lit(1)).cast("double")
    return (F.when(col(active) == 0, F.lit("idle")).when(r <= 0.4, F.lit("light"))
            .when(r <= 0.8, F.lit("busy")).otherwise(F.lit("full")))


def peak_band(freq) -> Column:
    """Display band of a learned peak frequency: frequent (>= 0.6), occasional (>= 0.25), rare, unknown."""
    f = col(freq)
    return (F.when(f.isNull(), F.lit("unknown")).when(f >= 0.6, F.lit("frequent"))
            .when(f >= 0.25, F.lit("occasional")).otherwise(F.lit("rare")))


def is_emergency_reason(reason) -> Column:
    return F.coalesce(F.lower(col(reason)).contains("emergency"), F.lit(False))


def charge_cost_eur(price, cfg: FleetConfig = DEFAULT) -> Column:
    """Cost of one slot of energy at ``price`` EUR/MWh."""
    return col(price) * dbl(cfg.energy_per_slot_kwh) / dbl(1000.0)


def valid_id(c="car_id") -> Column:
    return col(c).isNotNull() & (col(c) != "")


def group_from_prefix(car_id) -> Column:
    c = col(car_id)
    return F.when(c.startswith("h_car_"), F.lit("heuristic")).when(c.startswith("a_car_"), F.lit("ai"))


def round_to(c, places: int) -> Column:
    """Round to ``places`` decimals by scaling in binary floating point first.

    ``round(x * 10^places) / 10^places`` rounds the binary value (0.174955,
    stored as 0.17495499..., goes to 0.17495), as SQL engines that scale in
    double precision do; Spark's decimal ``round`` alone would give 0.17496.
    """
    scale = float(10 ** places)
    return F.round(col(c) * dbl(scale), 0) / dbl(scale)
