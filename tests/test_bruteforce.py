"""Order-dependent and parsing operators against plain-Python replays."""

import json
import math
import os
from collections import defaultdict

import pandas as pd
import pytest

from voltgrid.operators import allocation, board, policy, routing
from voltgrid.plans import dispatch_jobs, pricing_jobs, report_jobs
from voltgrid.sources.tables import read_table

EPOCH = pd.Timestamp("2026-03-02", tz="UTC")


def _tick(ts):
    ts = pd.Timestamp(ts)
    ts = ts.tz_localize("UTC") if ts.tzinfo is None else ts
    return math.floor((ts - EPOCH).total_seconds() / 900)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_active_chargers_matches_set_replay(spark, folder):
    cmds = pd.read_parquet(os.path.join(folder, "commands.parquet")).drop_duplicates(
        subset=["car_id", "zone_id", "car_group", "action", "station_id", "ts", "reason", "new_soc", "charging_price"])
    cmds = cmds[cmds.action.isin(["START_CHARGING", "STOP_CHARGING"])].sort_values(["ts", "action"], kind="stable")
    stations = pd.read_parquet(os.path.join(folder, "stations.parquet"))
    sets = defaultdict(set)
    by_tick = defaultdict(list)
    for r in cmds.itertuples():
        by_tick[max(_tick(r.ts), 0)].append(r)
    expected = {}
    for t in range(192):
        for r in by_tick.get(t, []):
            if r.action == "START_CHARGING" and r.station_id is not None:
                sets[r.station_id].add(r.car_id)
            elif r.action == "STOP_CHARGING":
                for s in sets.values():
                    s.discard(r.car_id)
        for s in stations.station_id:
            expected[(s, t)] = len(sets[s])
    got = {(r.station_id, r.tick): r.active for r in pricing_jobs.active_chargers_job(spark, folder).collect()}
    assert got == expected


def test_admission_equals_serving_every_car_in_order(spark, folder):
    def t(name):
        return read_table(spark, folder, name)

    stations = t("stations")
    grid = board.slot_price_grid(stations, t("reservations"))
    cands = allocation.admission_candidates(t("vehicle_state"), t("plans"), stations, grid,
                                            dispatch_jobs.latest_prices(spark, folder), 40, 40).persist()
    fold = {r.car_id: r.station_id for r in allocation.admit_by_zone(cands, stations).collect()}
    free = {r.station_id: r.capacity for r in stations.collect()}
    served = {}
    for car in sorted(cands.collect(), key=lambda r: (r.priority_class, r.soc, r.draw, r.car_id)):
        station = next((p.station_id for p in car.prefs if free.get(p.station_id, 0) > 0), None)
        if station is not None:
            served[car.car_id] = station
            free[station] -= 1
    assert fold == served
    cap = {r.station_id: r.capacity for r in stations.collect()}
    load = defaultdict(int)
    for s in fold.values():
        load[s] += 1
    assert all(load[s] <= cap[s] for s in load)


def test_q_learning_replay_matches_sequential_updates(spark, folder):
    q = pd.read_parquet(os.path.join(folder, "q_table.parquet")).drop_duplicates(["car_id", "state_id", "action"])
    log = pd.read_parquet(os.path.join(folder, "transitions.parquet")).drop_duplicates(["car_id", "step"])
    table = defaultdict(lambda: [0.0] * 4)
    for r in q.itertuples():
        table[(r.car_id, r.state_id)][r.action] = r.q
    for r in log.sort_values(["car_id", "step"]).itertuples():
        row = table[(r.car_id, r.state_id)]
        best = max(table[(r.car_id, r.next_state_id)])
        row[r.action] = row[r.action] + 0.15 * (r.reward + 0.85 * best - row[r.action])
    got = {(r.car_id, r.state_id, r.action): r.q for r in policy.q_learning_replay(
        read_table(spark, folder, "q_table"), read_table(spark, folder, "transitions")).collect()}
    want = {(c, s, a): v[a] for (c, s), v in table.items() for a in range(4)}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k]) for k in want)


def test_lane_assignment_never_double_books_a_charger(spark, folder):
    lanes = dispatch_jobs.lane_assignment_job(spark, folder).collect()
    cap = {r.station_id: r.capacity for r in read_table(spark, folder, "stations").collect()}
    seen = set()
    for r in lanes:
        if r.charger is None:
            continue
        assert 0 <= r.charger < cap[r.station_id]
        key = (r.station_id, r.slot, r.charger)
        assert key not in seen
        seen.add(key)


def _json_type_ok(v, kind):
    if v is None:
        return True
    if kind == "str":
        return isinstance(v, str)
    if kind == "int":
        return isinstance(v, int) and not isinstance(v, bool)
    if kind == "bool":
        return isinstance(v, bool)
    return isinstance(v, (int, float)) and not isinstance(v, bool)


TELEMETRY_TYPES = {"id": "str", "group": "str", "priority": "int", "plugged_in": "bool", "in_transit": "bool",
                   "current_soc": "num", "current_battery_kwh": "num", "x": "num", "y": "num", "target_x": "num",
                   "target_y": "num", "timestamp": "num"}


def test_ingest_telemetry_matches_python_parse(spark, folder):
    bus = pd.read_parquet(os.path.join(folder, "bus_messages.parquet"))
    bus = bus[bus.topic == "cars_real"].drop_duplicates(["kpartition", "koffset"])
    want = {}
    for r in bus.itertuples():
        try:
            rec = json.loads(r.value) if r.value is not None else None
        except ValueError:
            rec = None
        if not isinstance(rec, dict) or not all(_json_type_ok(rec.get(k), t) for k, t in TELEMETRY_TYPES.items()):
            continue
        if rec.get("id") in (None, ""):
            continue
        want[(r.kpartition, r.koffset)] = (rec["id"], rec.get("group") or "heuristic",
                                           rec.get("current_soc", 1.0) if rec.get("current_soc") is not None else 1.0)
    got = {(r.kpartition, r.koffset): (r.car_id, r.car_group, r.current_soc)
           for r in pricing_jobs.ingest_telemetry_job(spark, folder).collect()}
    assert got.keys() == want.keys()
    assert all(got[k][:2] == want[k][:2] and got[k][2] == pytest.approx(want[k][2]) for k in want)


def test_topic_health_counts_match_python(spark, folder):
    bus = pd.read_parquet(os.path.join(folder, "bus_messages.parquet"))
    want = {}
    for topic, g in bus.groupby("topic"):
        recs = g.drop_duplicates(["kpartition", "koffset"])
        bad = 0
        for v in recs.value:
            try:
                ok = isinstance(json.loads(v), dict) if v is not None else False
            except ValueError:
                ok = False
            bad += not ok
        want[topic] = (len(g), len(recs), bad)
    got = {r.topic: (r.n_rows, r.n_records, r.n_bad) for r in pricing_jobs.topic_health_counts_job(spark, folder).collect()}
    assert got == want


def test_vehicle_upsert_matches_sequential_merge(spark, folder):
    vs = pd.read_parquet(os.path.join(folder, "vehicle_state.parquet"))
    tel = pd.read_parquet(os.path.join(folder, "telemetry.parquet"))
    tel = tel[tel.car_id.notna() & (tel.car_id != "")]
    state = {r.car_id: dict(r._asdict()) for r in vs.itertuples(index=False)}
    tel = tel.sort_values(["ts", "ingest_ts", "current_soc", "x", "y"], na_position="first", kind="stable")
    for r in tel.itertuples(index=False):
        cur = state.get(r.car_id)
        if cur is not None and not (r.ts > cur["ts"]):
            continue
        if cur is not None and bool(cur["managed"]):
            if not pd.isna(r.priority):
                cur["priority"] = r.priority
            cur["plugged_in"] = bool(r.plugged_in) if not pd.isna(r.plugged_in) else False
            if not pd.isna(r.x):
                cur["x"] = r.x
            if not pd.isna(r.y):
                cur["y"] = r.y
            cur["ts"] = r.ts
        else:
            new = dict(r._asdict())
            new.pop("ingest_ts")
            new.update(managed=False, emergency_charging=False,
                       was_charging=bool(cur["was_charging"]) if cur is not None else False)
            state[r.car_id] = new
    got = {r.car_id: r for r in report_jobs.vehicle_state_upsert_job(spark, folder).collect()}
    assert got.keys() == state.keys()
    for car, want in state.items():
        g = got[car]
        assert pd.Timestamp(g.ts).tz_localize("UTC") == pd.Timestamp(want["ts"]).tz_convert("UTC")
        assert g.managed == bool(want["managed"])
        for c in ("zone_id", "car_group", "priority", "plugged_in", "in_transit", "emergency_charging", "was_charging"):
            a, b = getattr(g, c), want[c]
            assert (a is None and pd.isna(b)) or a == b, (car, c, a, b)
        for c in ("current_soc", "current_battery_kwh", "x", "y", "target_x", "target_y"):
            a, b = getattr(g, c), want[c]
            assert (a is None and pd.isna(b)) or (a is not None and not pd.isna(b) and
                                                  (a == pytest.approx(b) or (math.isnan(a) and math.isnan(b))))


def test_urgency_rank_laws(spark, folder):
    rows = routing.urgency_rank(read_table(spark, folder, "vehicle_state"), 40).collect()
    by_zone = defaultdict(list)
    for r in rows:
        by_zone[r.zone_id].append(r)
    for zone_rows in by_zone.values():
        assert sorted(r.urgency_rank for r in zone_rows) == list(range(1, len(zone_rows) + 1))
        ordered = sorted(zone_rows, key=lambda r: r.urgency_rank)
        assert all(a.soc <= b.soc for a, b in zip(ordered, ordered[1:]))


def test_sketches_within_their_error_bounds(spark, folder):
    tel = pd.read_parquet(os.path.join(folder, "telemetry.parquet"))
    tel = tel[tel.car_id.notna() & (tel.car_id != "")].copy()
    tel["hour"] = tel.ts.dt.floor("h").dt.tz_localize(None)
    exact = tel.groupby(["zone_id", "hour"]).car_id.nunique()
    for r in report_jobs.distinct_cars_per_zone_hour_job(spark, folder).collect():
        n = exact[(r.zone_id, pd.Timestamp(r.hour))]
        assert abs(r.cars_estimate - n) <= max(1, 0.05 * n)
    valid = tel.drop_duplicates()
    valid = valid[valid.current_soc.between(0, 1)]
    groups = {k: g.current_soc.to_numpy() for k, g in valid.groupby(["zone_id", "hour"])}
    for r in report_jobs.fleet_soc_quantiles_job(spark, folder).collect():
        socs = groups[(r.zone_id, pd.Timestamp(r.hour))]
        assert r.n == len(socs)
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert abs((socs <= v).sum() - q * len(socs)) <= 0.01 * len(socs) + 1


def test_day_ahead_schedule_passes_its_audit(spark, folder):
    audit = dispatch_jobs.schedule_audit_job(spark, folder).collect()
    feasible = {r.car_id for r in dispatch_jobs.day_ahead_feasibility_job(spark, folder).filter("feasible").collect()}
    assert len(feasible) > 0.5 * len(audit)
    assert all(r.within_battery and r.emergency_start_ok and r.sessions_ok and r.capacity_ok for r in audit)
    assert all(r.target_met for r in audit if r.car_id in feasible)
