"""Domain constants of the charging dispatcher, kept in one frozen object.

Every operator reads its numbers from here so that a deployment can run a
different fleet (battery size, tariff tiers, learning rates) by building its
own ``FleetConfig`` and passing it down.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class FleetConfig:
    # Charger power (kW) and the energy one 15-minute slot delivers (kWh).
    charger_kw: float = 11.0
    energy_per_slot_kwh: float = 2.75
    # Battery capacity (kWh) and slots per day.
    battery_kwh: float = 60.0
    slots_per_day: int = 96
    slot_minutes: int = 15
    # Arrival radius (km), consumption (kWh/km) and round-trip factor.
    arrival_radius_km: float = 0.3
    kwh_per_km: float = 0.2
    trip_factor: float = 2.0
    # Occupancy tiers: ratio upper bounds (inclusive) and price multipliers.
    tier_bounds: tuple = (0.30, 0.60)
    tier_multipliers: tuple = (0.6, 1.0, 1.8)
    tier_states: tuple = ("off_peak", "normal", "peak")
    # Blend of instant and learned price, minimum observations, peak boost.
    instant_weight: float = 0.6
    historic_weight: float = 0.4
    min_history: int = 4
    peak_boost: float = 1.3
    peak_boost_freq: float = 0.6
    learned_base: float = 0.6
    learned_slope: float = 1.2
    # Base price used by bidding and as the last-resort live price (EUR/MWh).
    default_price: float = 50.0
    # State-of-charge thresholds.
    emergency_soc: float = 0.15
    plan_soc: float = 0.50
    full_soc: float = 0.99
    emergency_target: float = 0.50
    normal_target: float = 1.00
    slot_buffer: float = 1.15
    # Replanning triggers.
    replan_soc_drop: float = 0.10
    replan_age_slots: int = 16
    # Tabular Q-learning.
    alpha: float = 0.15
    gamma: float = 0.85
    epsilon_start: float = 0.80
    epsilon_min: float = 0.10
    epsilon_decay: float = 0.997
    # Day-ahead planning: hourly intervals of 11 kWh, sessions per day.
    day_ahead_intervals: int = 24
    day_ahead_interval_kwh: float = 11.0
    day_ahead_sessions: int = 3
    missing_day_price: float = 999.0
    # Default station when a car has no plan: the zone's first station.
    default_station_ord: int = 0
    # Clock origin: Monday 2026-03-02 00:00 UTC, in epoch seconds.
    epoch_seconds: int = 1772409600
    # Number of salt buckets used to spread a hot zone over several tasks.
    zone_salts: int = 8
    rng_seed: int = 7
    extra: dict = field(default_factory=dict)

    @property
    def slot_seconds(self) -> int:
        return self.slot_minutes * 60


DEFAULT = FleetConfig()
