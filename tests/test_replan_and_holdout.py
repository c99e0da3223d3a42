"""Replanning the rest of a day and judging the policy on unseen decisions, against plain replays."""

import datetime
import os
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from oracle import duck_frame
from voltgrid.operators import day_ahead
from voltgrid.plans import dispatch_jobs, report_sql

NOON = "TIMESTAMP '2026-03-02 12:00:00'"
CARS_SQL = f"""
WITH told AS (SELECT car_id, max({{'t': ts, 's': new_soc}}).s AS soc FROM commands
  WHERE action <> 'SET_TARGET' AND ts < {NOON} AND new_soc IS NOT NULL AND NOT isnan(new_soc) GROUP BY car_id),
begun AS (SELECT car_id, count(*) AS used FROM ({report_sql.CHARGING_SESSIONS_SQL})
  WHERE start_ts >= TIMESTAMP '2026-03-02 00:00:00' AND start_ts < {NOON} GROUP BY car_id)
SELECT car_id, zone_id, coalesce(soc, CASE WHEN NOT isnan(current_soc) THEN current_soc END) AS soc, coalesce(used, 0) AS used
FROM vehicle_state LEFT JOIN told USING (car_id) LEFT JOIN begun USING (car_id)
"""


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_midday_plan_equals_one_car_after_the_other(spark, data_root, name):
    folder = os.path.join(data_root, name)
    prices = {(r.zone_id, r.hour): r.price for r in day_ahead.cleaned_day_prices(spark.read.parquet(f"{folder}/day_prices.parquet"), "2026-03-02").collect()}
    taken, want = Counter(), set()
    cars = duck_frame(CARS_SQL, folder).dropna(subset=["car_id", "soc"])
    for c in cars.sort_values(["soc", "car_id"]).itertuples():
        need = max(0.0, 60 * next((t for bound, t in ((0.15, 0.4), (0.4, 0.6), (0.6, 0.8)) if c.soc < bound), 1.0) - 60 * c.soc)
        k, left, urgent = int(np.ceil(need / 11)), 3 - c.used, c.soc < 0.15
        price = {h: prices.get((c.zone_id, h), 999.0) for h in range(12, 24)}
        best = None
        for hours in combinations(price, k) if need > 0 and left > 0 and 60 * c.soc + 11 * k <= 60 + 1e-9 else ():
            runs = 1 + sum(b - a > 1 for a, b in zip(hours, hours[1:]))
            if runs <= left and (not urgent or hours[0] == 12) and all(taken[c.zone_id, h] < 5 for h in hours):
                best = min(best or (np.inf,), (round(sum(price[h] for h in hours), 9), hours))
        if best:
            taken.update((c.zone_id, h) for h in best[1])
        hours = best[1] if best else range(12, 16) if urgent and left > 0 and need > 0 else ()
        want |= {(c.car_id, c.zone_id, h, 11.0, price[h]) for h in hours}
    got = [tuple(r) for r in dispatch_jobs.midday_replan_job(spark, folder).collect()]
    assert len(got) == len(set(got)) and set(got) == want and want


def test_sessions_left_bound_the_plan(spark):
    """Made-up prices: the two cheapest hours lie apart, so a car with one session left takes two in a row."""
    price = dict.fromkeys(range(12, 24), 50.0) | {13: 1.0, 15: 2.0, 16: 9.0}
    cars = [("fresh", 0.45), ("used_two", 0.45), ("used_three", 0.05)]
    demand = spark.createDataFrame([(car, 1, soc, 60 * soc, 20.0, h, p) for car, soc in cars for h, p in price.items()],
                                   "car_id string, zone_id long, current_soc double, current_battery_kwh double, need_kwh double, hour int, price double")
    used = spark.createDataFrame([("used_two", 2), ("used_three", 3)], "car_id string, used long")
    plan = defaultdict(list)
    for r in day_ahead.schedule_rest_of_day(demand, used, 12).orderBy("interval_hour").collect():
        plan[r.car_id].append(r.interval_hour)
    assert plan == {"fresh": [13, 15], "used_two": [15, 16]}
