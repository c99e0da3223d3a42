"""Price feed and command topic jobs against a plain-Python parse of the bus."""

import json
import math
import os
from collections import defaultdict

import pandas as pd
import pytest

from voltgrid.plans import pricing_jobs, report_jobs

NUM, INT, BOOL, STR = "num", "int", "bool", "str"
ENTRY = {"current_price": NUM, "instant_price": NUM, "hist_price": NUM, "peak_freq": NUM, "compound_boost": BOOL,
         "price_state": STR, "active_chargers": INT, "capacity": INT, "base_price": NUM}
PRICE_TOP = {"type": STR, "interval_idx": INT, "sim_hour": INT, "timestamp": NUM, "current_price": NUM,
             "active_chargers": INT, "total_chargers": INT}


def ok(v, kind):
    if v is None:
        return True
    if kind == STR:
        return isinstance(v, str)
    if kind == BOOL:
        return isinstance(v, bool)
    if kind == INT:
        return isinstance(v, int) and not isinstance(v, bool)
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def good_records(folder, topic):
    bus = pd.read_parquet(os.path.join(folder, "bus_messages.parquet"))
    bus = bus[bus.topic == topic].drop_duplicates(["kpartition", "koffset"])
    out = []
    for r in bus.itertuples():
        try:
            rec = json.loads(r.value) if r.value is not None else None
        except ValueError:
            continue
        if isinstance(rec, dict):
            out.append((r, rec))
    return out


def price_rows(folder):
    stations = pd.read_parquet(os.path.join(folder, "stations.parquet"))
    first = {z: s for z, s, o in zip(stations.zone_id, stations.station_id, stations.station_ord) if o == 0}
    rows = []
    for r, rec in good_records(folder, "energy_data"):
        if not all(ok(rec.get(k), t) for k, t in PRICE_TOP.items()):
            continue
        st = rec.get("stations")
        if st is not None and not (isinstance(st, dict) and all(
                isinstance(e, dict) and all(ok(e.get(k), t) for k, t in ENTRY.items()) for e in st.values())):
            continue
        try:
            zone = int(r.kkey)
        except (TypeError, ValueError):
            zone = None
        tick = math.floor((rec["timestamp"] - 1772409600) / 900) if rec.get("timestamp") is not None else None
        base = dict(kpartition=r.kpartition, koffset=r.koffset, zone_id=zone, tick=tick, interval_idx=rec.get("interval_idx"))
        if st:
            for sid, e in st.items():
                if e.get("current_price") is not None:
                    rows.append({**base, "station_id": sid, **{k: e.get(k) for k in ENTRY}})
        elif rec.get("current_price") is not None and zone in first:
            rows.append({**base, "station_id": first[zone], **{k: None for k in ENTRY},
                         "current_price": rec["current_price"]})
    return rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def latest_rows(rows):
    best = {}
    for r in rows:
        k = (r["station_id"], r["tick"])
        if k not in best or (r["kpartition"], r["koffset"]) > (best[k]["kpartition"], best[k]["koffset"]):
            best[k] = r
    return best


def test_ingest_price_messages(spark, folder):
    want = {(r["kpartition"], r["koffset"], r["station_id"]): r for r in price_rows(folder)}
    got = {(r.kpartition, r.koffset, r.station_id): r for r in pricing_jobs.ingest_price_messages_job(spark, folder).collect()}
    assert got.keys() == want.keys()
    for k, w in want.items():
        g = got[k]
        assert (g.zone_id, g.tick, g.price_state) == (w["zone_id"], w["tick"], w["price_state"])
        assert g.current_price == pytest.approx(w["current_price"])


def test_latest_station_prices(spark, folder):
    best = {}
    for r in price_rows(folder):
        k = r["station_id"]
        if k not in best or (r["tick"], r["kpartition"], r["koffset"]) > (best[k]["tick"], best[k]["kpartition"], best[k]["koffset"]):
            best[k] = r
    got = {r.station_id: (r.tick, r.current_price) for r in pricing_jobs.latest_station_prices_job(spark, folder).collect()}
    assert got == {k: (v["tick"], v["current_price"]) for k, v in best.items()}


def test_hourly_profile_and_dynamic_price(spark, folder):
    rows = latest_rows(price_rows(folder))
    prof = defaultdict(lambda: [0, 0])
    for r in rows.values():
        if r["interval_idx"] is None:
            continue
        p = prof[(r["station_id"], r["interval_idx"] // 4)]
        p[0] += 1
        p[1] += r["price_state"] == "peak"
    got = {(r.station_id, r.hour): [r.total_count, r.peak_count]
           for r in pricing_jobs.hourly_peak_profile_job(spark, folder).collect()}
    assert got == dict(prof)
    # Dynamic price: replay ticks in order per station and hour.
    usable = sorted((r for r in rows.values() if None not in (r["active_chargers"], r["capacity"], r["base_price"])),
                    key=lambda r: r["tick"])
    seen = defaultdict(lambda: [0, 0])
    want = {}
    for r in usable:
        hour = r["interval_idx"] // 4 if r["interval_idx"] is not None else None
        ratio = r["active_chargers"] / max(r["capacity"], 1)
        mult, state = (0.6, "off_peak") if ratio <= 0.3 else (1.0, "normal") if ratio <= 0.6 else (1.8, "peak")
        instant = r["base_price"] * mult
        n, k = seen[(r["station_id"], hour)]
        freq = k / n if n >= 4 else None
        hist = r["base_price"] * (0.6 + 1.2 * freq) if freq is not None else instant
        price = 0.6 * instant + 0.4 * hist
        if state == "peak" and freq is not None and freq >= 0.6:
            price *= 1.3
        want[(r["station_id"], r["tick"])] = (state, price)
        seen[(r["station_id"], hour)][0] += 1
        seen[(r["station_id"], hour)][1] += state == "peak"
    got = {(r.station_id, r.tick): (r.price_state, r.price)
           for r in pricing_jobs.dynamic_station_price_job(spark, folder).collect()}
    assert got.keys() == want.keys()
    for k, (state, price) in want.items():
        assert got[k][0] == state and got[k][1] == pytest.approx(price, abs=6e-5)


def test_network_price(spark, folder):
    best = {}
    for r, rec in good_records(folder, "energy_data"):
        if not all(ok(rec.get(k), t) for k, t in PRICE_TOP.items()):
            continue
        st = rec.get("stations")
        if st is not None and not (isinstance(st, dict) and all(
                isinstance(e, dict) and all(ok(e.get(k), t) for k, t in ENTRY.items()) for e in st.values())):
            continue
        try:
            zone = int(r.kkey)
        except (TypeError, ValueError):
            zone = None
        tick = math.floor((rec["timestamp"] - 1772409600) / 900)
        k = (zone, tick)
        if k not in best or (r.kpartition, r.koffset) > best[k][0]:
            best[k] = ((r.kpartition, r.koffset), rec)
    want = {}
    for k, (_, rec) in best.items():
        entries = list((rec.get("stations") or {}).values())
        priced = [e for e in entries if e.get("current_price") is not None and e.get("capacity") is not None]
        den = sum(e["capacity"] for e in priced)
        weighted = sum(e["current_price"] * e["capacity"] for e in priced) / den if den else None
        head = rec.get("current_price") if rec.get("current_price") is not None else weighted
        want[k] = (head, weighted)
    got = {(r.zone_id, r.tick): (r.headline_price, r.weighted_price)
           for r in pricing_jobs.network_price_job(spark, folder).collect()}
    assert got.keys() == want.keys()
    for k, (h, w) in want.items():
        assert got[k][0] == pytest.approx(h) if h is not None else got[k][0] is None
        assert got[k][1] == pytest.approx(w) if w is not None else got[k][1] is None


def test_cumulative_group_metrics(spark, folder):
    sums = defaultdict(lambda: [0, 0, 0, 0.0, 0.0])
    for r, rec in good_records(folder, "charging_commands"):
        if rec.get("type") != "RESERVATION_STATUS" or not isinstance(rec.get("interval_idx", 0), int):
            continue
        for g, m in (rec.get("group_metrics") or {}).items():
            s = sums[g]
            cc, ec, car = m.get("charge_count") or 0, m.get("emergency_count") or 0, m.get("car_count") or 0
            s[0] += cc
            s[1] += ec
            s[2] += car
            s[3] += (m.get("avg_cost_eur") or 0.0) * cc
            s[4] += (m.get("avg_soc") or 0.0) * car
    got = {r.fleet_group: r for r in report_jobs.cumulative_group_metrics_job(spark, folder).collect()}
    assert got.keys() == sums.keys()
    for g, s in sums.items():
        r = got[g]
        assert (r.charge_count, r.emergency_count, r.car_count) == (s[0], s[1], s[2])
        assert r.avg_cost_eur == pytest.approx(s[3] / s[0] if s[0] else 0.0)
        assert r.avg_soc_pct == pytest.approx(100 * s[4] / s[2] if s[2] else 0.0)


COMMAND_TYPES = {"type": STR, "car_id": STR, "group": STR, "action": STR, "station_id": STR, "station_x": NUM,
                 "station_y": NUM, "timestamp": NUM, "interval_idx": INT, "day_of_week": INT, "reason": STR,
                 "power_kw": NUM, "charging_price": NUM, "reserved": BOOL, "new_soc": NUM}


def command_topic(folder):
    out = []
    for r, rec in good_records(folder, "charging_commands"):
        if not all(ok(rec.get(k), t) for k, t in COMMAND_TYPES.items()):
            continue
        slots = rec.get("reserved_slots")
        if slots is not None and not (isinstance(slots, list) and all(ok(x, INT) for x in slots)):
            continue
        out.append((r, rec))
    return out


def test_ingest_command_topic(spark, folder):
    want = {(r.kpartition, r.koffset): (rec.get("car_id"), rec.get("group"), rec.get("action"), rec.get("reason"),
                                        rec.get("reserved_slots"))
            for r, rec in command_topic(folder) if rec.get("type") != "RESERVATION_STATUS"}
    got = {(r.kpartition, r.koffset): (r.car_id, r.car_group, r.action, r.reason, r.reserved_slots)
           for r in pricing_jobs.ingest_command_topic_job(spark, folder).collect()}
    assert got == want


def test_unpack_status_curves(spark, folder):
    want = {}
    for r, rec in command_topic(folder):
        if rec.get("type") != "RESERVATION_STATUS":
            continue
        for sid, e in (rec.get("stations") or {}).items():
            for i, p in enumerate(e.get("projected_prices") or []):
                want[(r.kpartition, r.koffset, sid, i)] = (p, (e.get("reservation_counts") or {}).get(str(i), 0))
    got = {(r.kpartition, r.koffset, r.station_id, r.slot): (r.projected_price, r.reservation_count)
           for r in report_jobs.unpack_status_curves_job(spark, folder).collect()}
    assert got.keys() == want.keys()
    assert all(got[k][1] == w[1] and got[k][0] == pytest.approx(w[0]) for k, w in want.items())


def test_projection_accuracy(spark, folder):
    live = {k: r["current_price"] for k, r in latest_rows(price_rows(folder)).items()}
    errors = defaultdict(list)
    for r, rec in command_topic(folder):
        if rec.get("type") != "RESERVATION_STATUS" or rec.get("interval_idx") is None or rec.get("timestamp") is None:
            continue
        idx = rec["interval_idx"]
        tick = math.floor((rec["timestamp"] - 1772409600) / 900)
        for sid, e in (rec.get("stations") or {}).items():
            for slot, p in enumerate(e.get("projected_prices") or []):
                key = (sid, tick - idx + slot)
                if slot >= idx and key in live:
                    errors[sid].append(live[key] - p)
    got = {r.station_id: r for r in pricing_jobs.projection_accuracy_job(spark, folder).collect()}
    assert got.keys() == errors.keys()
    for sid, es in errors.items():
        assert got[sid].pairs == len(es)
        assert got[sid].mean_abs_error == pytest.approx(sum(abs(x) for x in es) / len(es))
