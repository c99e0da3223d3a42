"""Properties of admission and routing over small generated fleets."""

import json
import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from voltgrid.functions.columns import occupancy_band, peak_band
from voltgrid.operators import allocation, board
from voltgrid.plans import routing_jobs
from voltgrid.sources.bus import tagged_union
from voltgrid.sources.sinks import command_records

STATION_SCHEMA = "station_id string, zone_id long, station_ord int, x double, y double, base_price double, capacity int"
VEHICLE_SCHEMA = ("car_id string, zone_id long, car_group string, current_soc double, current_battery_kwh double, "
                  "x double, y double, emergency_charging boolean, was_charging boolean")

fleets = st.tuples(
    st.lists(st.integers(0, 3), min_size=1, max_size=4),
    st.lists(st.tuples(st.floats(0.0, 1.0), st.floats(0.0, 20.0), st.floats(0.0, 20.0), st.booleans()),
             min_size=1, max_size=25))


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(fleets)
def test_admission_respects_capacity_and_decides_every_car_once(spark, fleet):
    capacities, cars = fleet
    stations = spark.createDataFrame(
        [(f"s{i}", 1, i, float(3 * i), float(2 * i), 50.0 + i, c) for i, c in enumerate(capacities)], STATION_SCHEMA)
    # Made-up cars for the property: positions, charge levels and flags are random.
    vehicles = spark.createDataFrame(
        [(f"{'a' if i % 2 else 'h'}_car_{i}", 1, "ai" if i % 2 else "heuristic", soc, 60.0 * soc, x, y, flag, flag)
         for i, (soc, x, y, flag) in enumerate(cars)], VEHICLE_SCHEMA)
    plans = spark.createDataFrame([], "car_id string, zone_id long, station_id string, reserved_slots array<int>, "
                                      "planned_soc double, planned_at_idx int")
    res = spark.createDataFrame([], "station_id string, slot int, car_id string, zone_id long")
    prices = spark.createDataFrame([], "station_id string, zone_id long, tick long, current_price double")
    grid = board.slot_price_grid(stations, res)
    cands = allocation.admission_candidates(vehicles, plans, stations, grid, prices, 40, 40)
    out = allocation.charger_admission(cands, stations).collect()
    assert sorted(r.car_id for r in out) == sorted(r.car_id for r in vehicles.collect())
    load = {}
    for r in out:
        if r.charge:
            load[r.station_id] = load.get(r.station_id, 0) + 1
    cap = dict(zip([f"s{i}" for i in range(len(capacities))], capacities))
    assert all(n <= cap[s] for s, n in load.items())
    free, served = dict(cap), {}
    for car in sorted(cands.collect(), key=lambda r: (r.priority_class, r.soc, r.draw, r.car_id)):
        station = next((p.station_id for p in car.prefs if free[p.station_id] > 0), None)
        if station is not None:
            served[car.car_id] = station
            free[station] -= 1
    assert served == {r.car_id: r.station_id for r in out if r.charge}


def test_best_station_does_not_depend_on_partition_count(spark, data_root):
    folder = os.path.join(data_root, "odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(map(tuple, routing_jobs.best_station_job(spark, folder).collect()))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = sorted(map(tuple, routing_jobs.best_station_job(spark, folder).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_display_bands(spark):
    df = spark.createDataFrame([(0, 5, None), (2, 5, 0.1), (4, 5, 0.3), (5, 5, 0.6)], "a int, c int, f double")
    rows = df.select(occupancy_band("a", "c").alias("o"), peak_band("f").alias("p")).collect()
    assert [r.o for r in rows] == ["idle", "light", "busy", "full"]
    assert [r.p for r in rows] == ["unknown", "rare", "occasional", "frequent"]


def test_command_records_round_trip(spark):
    cmds = spark.createDataFrame([("h_car_1", "heuristic", "STOP_CHARGING", None, [3, 4], 0.5)],
                                 "car_id string, car_group string, action string, station_id string, "
                                 "reserved_slots array<int>, new_soc double")
    rec = command_records(cmds).collect()[0]
    value = json.loads(rec.value)
    assert rec.key == "h_car_1" and value["group"] == "heuristic" and value["reserved_slots"] == [3, 4]
    back = spark.createDataFrame([(rec.value,)], "value string").select(
        F.from_json("value", "car_id string, `group` string, action string, reserved_slots array<int>").alias("r"))
    assert back.first().r.action == "STOP_CHARGING"


def test_tagged_union_keeps_both_sides(spark):
    p = spark.createDataFrame([(1, "s", 50.0)], "zone_id long, station_id string, current_price double")
    t = spark.createDataFrame([(1, "c", 0.5)], "zone_id long, car_id string, current_soc double")
    rows = tagged_union(p, t).collect()
    assert sorted(r.source for r in rows) == ["CAR", "PRICE"]


def test_dispatch_tick_invariants(spark, data_root):
    from voltgrid.operators.dispatch import run_tick
    from voltgrid.plans import dispatch_jobs
    folder = os.path.join(data_root, "sf0.01")
    state = dispatch_jobs.tick_state(spark, folder)
    result = run_tick(state, 40)
    decisions = result.commands.filter(F.col("action").isin("START_CHARGING", "STOP_CHARGING")).collect()
    cars = [r.car_id for r in state.vehicles.collect()]
    assert sorted(r.car_id for r in decisions) == sorted(cars)
    cap = {r.station_id: r.capacity for r in state.stations.collect()}
    load = {}
    for r in decisions:
        if r.action == "START_CHARGING":
            load[r.station_id] = load.get(r.station_id, 0) + 1
    assert all(n <= cap[s] for s, n in load.items())
    assert all(r.current_battery_kwh is None or r.current_battery_kwh <= 60.0 for r in result.vehicles.collect())
    booked = result.outcomes.filter(F.col("outcome") == "booked").collect()
    assert all(r.station_id in cap and r.reserved_slots == sorted(set(r.reserved_slots)) for r in booked)


def test_fleet_graph_export_round_trip(spark, data_root, tmp_path):
    from voltgrid.operators.graph import export_graph
    folder = os.path.join(data_root, "sf0.001")
    graph = routing_jobs.fleet_graph_export_job(spark, folder)
    export_graph(graph, str(tmp_path))
    vertices = spark.read.json(str(tmp_path / "vertices"))
    edges = spark.read.json(str(tmp_path / "edges"))
    assert vertices.count() + edges.count() == graph.count()
    ids = {r.id for r in vertices.collect()}
    assert all(r.src in ids and r.dst in ids for r in edges.collect())
