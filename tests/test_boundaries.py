"""Boundary cases worked out by hand from the dispatcher's formulas."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from voltgrid.functions import columns as C
from voltgrid.operators import day_ahead, policy, pricing, rules


def values(df, col):
    return [r[col] for r in df.collect()]


def test_travel_cost(spark):
    df = spark.createDataFrame([(14.0, 50.0)], "d double, base double")
    assert values(df.select(C.travel_cost_eur("d", "base").alias("v")), "v")[0] == pytest.approx(0.28)


def test_tier_price_bounds_are_inclusive(spark):
    df = spark.createDataFrame([(n,) for n in range(6)], "n int")
    out = df.orderBy("n").select(C.tier_price("n", F.lit(5), F.lit(50.0)).alias("p"))
    assert values(out, "p") == pytest.approx([30, 30, 50, 50, 90, 90])


def test_slots_needed(spark):
    socs = [0.0, 0.10, 0.149, 0.15, 0.30, 0.49, 0.50]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(socs)], "i int, soc double")
    assert values(df.orderBy("i").select(C.slots_needed("soc").alias("n")), "n") == [11, 9, 8, 22, 18, 13, 0]


def test_acceptable_price_with_hysteresis(spark):
    rows = [(i, s, c) for i, (s, c) in enumerate([(0.2, False), (0.3, False), (0.5, False),
                                                   (0.2, True), (0.3, True), (0.5, True)])]
    df = spark.createDataFrame(rows, "i int, soc double, charging boolean")
    out = df.orderBy("i").select(C.acceptable_price("soc", "charging").alias("p"))
    assert values(out, "p") == pytest.approx([125, 90, 0, 155, 120, 30])


def test_replan_soc_drop_uses_double_arithmetic(spark):
    vehicles = spark.createDataFrame([("a", 0.2), ("b", 0.3), ("c", 0.45)], "car_id string, current_soc double")
    plans = spark.createDataFrame(
        [("a", [50], 0.3, 40), ("b", [50], 0.4, 40), ("c", [50], 0.45, 40)],
        "car_id string, reserved_slots array<int>, planned_soc double, planned_at_idx int")
    out = {r.car_id: (r.due, r.reason) for r in rules.replan_due(vehicles, plans, 40).collect()}
    assert out == {"a": (False, None), "b": (True, "soc_drop"), "c": (False, None)}


def test_replan_reasons_in_order(spark):
    vehicles = spark.createDataFrame([("n", 0.3), ("e", 0.3), ("s", 0.3), ("p", 0.3)], "car_id string, current_soc double")
    plans = spark.createDataFrame(
        [("e", [], 0.3, 40), ("s", [50], 0.3, 24), ("p", [10, 20], 0.3, 39)],
        "car_id string, reserved_slots array<int>, planned_soc double, planned_at_idx int")
    out = {r.car_id: r.reason for r in rules.replan_due(vehicles, plans, 40).collect()}
    assert out == {"n": "no_plan", "e": "no_slots", "s": "stale", "p": "past"}


def test_apply_charge_caps_the_battery(spark):
    vehicles = spark.createDataFrame(
        [("a", 30.0, 0.5, False, False), ("b", 59.0, 0.98, False, False), ("c", 20.0, 0.3, True, True)],
        "car_id string, current_battery_kwh double, current_soc double, plugged_in boolean, managed boolean")
    ts = dt.datetime(2026, 3, 2, 10, 0, 5)  # slot 40
    commands = spark.createDataFrame(
        [("a", "START_CHARGING", ts), ("b", "START_CHARGING", ts), ("c", "STOP_CHARGING", ts)],
        "car_id string, action string, ts timestamp")
    out = {r.car_id: r for r in rules.apply_charge(vehicles, commands, 40).collect()}
    assert out["a"].current_battery_kwh == pytest.approx(32.75)
    assert out["b"].current_battery_kwh == pytest.approx(60.0)
    assert out["a"].plugged_in and out["a"].managed
    assert out["c"].plugged_in is False and out["c"].managed is False


def _price_rows(spark, history):
    """One station (base 48, capacity 6) observed at ticks of one hour."""
    rows = [("s", t, a) for t, a in enumerate(history)]
    occ = spark.createDataFrame(rows, "station_id string, tick long, active int").withColumn("zone_id", F.lit(1))
    stations = spark.createDataFrame([("s", 6, 48.0)], "station_id string, capacity int, base_price double")
    return pricing.pricing_series(occ.withColumn("tick", F.col("tick") * 96), stations)


def test_dynamic_price_without_history(spark):
    out = _price_rows(spark, [0]).collect()[0]
    assert out.current_price == pytest.approx(28.8)
    out = _price_rows(spark, [4]).collect()[0]
    assert out.current_price == pytest.approx(86.4)


@pytest.mark.parametrize("peaks,active,expected", [
    (2, 4, 74.88), (None, 4, 100.3392), (4, 4, 112.32), (4, 0, 51.84)])
def test_dynamic_price_with_history(spark, peaks, active, expected):
    # Earlier ticks of the same hour: ``peaks`` of 4 (or 3 of 5 for frequency 0.6) at peak.
    history = [5] * 3 + [0] * 2 if peaks is None else [5] * peaks + [0] * (4 - peaks)
    rows = _price_rows(spark, history + [active]).orderBy(F.col("tick").desc()).collect()
    assert rows[0].current_price == pytest.approx(expected)


def test_active_chargers_start_elsewhere_keeps_first_station(spark):
    t0 = dt.datetime(2026, 3, 2, 0, 0, 1)
    cmds = spark.createDataFrame(
        [("c", "START_CHARGING", "A", t0), ("c", "START_CHARGING", "B", t0 + dt.timedelta(minutes=15)),
         ("c", "STOP_CHARGING", None, t0 + dt.timedelta(minutes=30))],
        "car_id string, action string, station_id string, ts timestamp")
    stations = spark.createDataFrame([("A", 1), ("B", 1)], "station_id string, zone_id long")
    out = {(r.station_id, r.tick): r.active for r in pricing.active_chargers(cmds, stations, 3).collect()}
    assert [(out[("A", t)], out[("B", t)]) for t in range(3)] == [(1, 0), (1, 1), (0, 0)]


def test_reward_example(spark):
    vehicles = spark.createDataFrame([("a_car_1", 0.30, 0.0, 0.0)], "car_id string, current_soc double, x double, y double")
    plans = spark.createDataFrame([("a_car_1", "s", list(range(18)))], "car_id string, station_id string, reserved_slots array<int>")
    stations = spark.createDataFrame([("s", 48.0, 4.0, 0.0)], "station_id string, base_price double, x double, y double")
    prices = spark.createDataFrame([("s", 28.8)], "station_id string, current_price double")
    out = policy.reward_computation(vehicles, plans, stations, prices).collect()[0]
    assert out.reward == pytest.approx(26.046)


def test_first_q_update_and_exploration_decay(spark):
    q = spark.createDataFrame([], "car_id string, state_id int, action int, q double")
    log = spark.createDataFrame([("a_car_1", 1, 5, 0, 26.046, 5, dt.datetime(2026, 3, 2))],
                                "car_id string, step long, state_id int, action int, reward double, "
                                "next_state_id int, ts timestamp")
    out = {(r.state_id, r.action): r.q for r in policy.q_learning_replay(q, log).collect()}
    assert out[(5, 0)] == pytest.approx(3.9069, abs=1e-4)
    hist = policy.agent_history(log).collect()[0]
    assert hist.epsilon == pytest.approx(0.7976, abs=1e-4)
    steps = spark.createDataFrame([(692,), (693,)], "steps long")
    eps = steps.select(F.greatest(F.lit(0.1), F.lit(0.8) * F.pow(F.lit(0.997), "steps")).alias("e")).collect()
    assert eps[0].e > 0.1 and eps[1].e == pytest.approx(0.1)


def test_day_ahead_emergency_starts_now_and_overfill_is_infeasible(spark):
    vehicles = spark.createDataFrame([("a", 1, 0.10, 6.0), ("b", 1, 0.70, 42.0)],
                                     "car_id string, zone_id long, current_soc double, current_battery_kwh double")
    prices = spark.createDataFrame(
        [(1, dt.date(2026, 3, 2), h, float(50 - h), dt.datetime(2026, 3, 1)) for h in range(24)],
        "zone_id long, delivery_day date, hour int, price double, published_at timestamp")
    demand = day_ahead.day_ahead_demand(vehicles, prices)
    chargers = spark.createDataFrame([(1, 5)], "zone_id long, chargers long")
    sched = day_ahead.day_ahead_schedule(demand, chargers).collect()
    a = sorted(r.interval_hour for r in sched if r.car_id == "a")
    assert len(a) == 2 and a[0] == 0
    assert not [r for r in sched if r.car_id == "b"]
