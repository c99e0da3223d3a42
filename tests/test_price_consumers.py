"""Queries that read the live price feed, against plain-Python replays."""

import os
from collections import defaultdict

import pandas as pd
import pytest

from test_price_feed import good_records, latest_rows, price_rows
from voltgrid.plans import pricing_jobs, report_jobs, rule_jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def latest_live(folder):
    best = {}
    for r in price_rows(folder):
        k = r["station_id"]
        if k not in best or (r["tick"], r["kpartition"], r["koffset"]) > (best[k]["tick"], best[k]["kpartition"], best[k]["koffset"]):
            best[k] = r
    return {k: v["current_price"] for k, v in best.items()}


def frame(folder, name):
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


def test_bid_decision(spark, folder):
    live = latest_live(folder)
    st = frame(folder, "stations")
    base = dict(zip(st.station_id, st.base_price))
    first = {z: s for z, s, o in zip(st.zone_id, st.station_id, st.station_ord) if o == 0}
    plans = dict(zip(frame(folder, "plans").car_id, frame(folder, "plans").station_id))
    want = {}
    for v in frame(folder, "vehicle_state").itertuples():
        soc = 1.0 if pd.isna(v.current_soc) else v.current_soc
        sid = plans.get(v.car_id, first.get(v.zone_id))
        p = live.get(sid)
        price = p if p not in (None, 0) else base.get(sid, 50.0)
        m = 2.5 if soc < 0.30 else 1.8 if soc < 0.50 else 0.0 if soc < 1.01 else 0.5
        acceptable = 50.0 * (m + (0.6 if v.was_charging else 0.0))
        wants = False if soc >= 0.99 else True if soc < 0.15 else price <= acceptable
        want[v.car_id] = (sid, price, acceptable, wants)
    got = {r.car_id: (r.station_id, r.price, r.acceptable_price, r.wants_charge)
           for r in rule_jobs.bid_decision_job(spark, folder).collect()}
    assert got.keys() == want.keys()
    for k, w in want.items():
        assert got[k][0] == w[0] and got[k][3] == w[3]
        assert got[k][1] == pytest.approx(w[1]) and got[k][2] == pytest.approx(w[2])


def test_status_bands(spark, folder):
    live = latest_live(folder)
    want = {}
    for v in frame(folder, "vehicle_state").itertuples():
        s = v.current_soc
        want[("car", v.car_id)] = ("unknown" if pd.isna(s) else "critical" if s < 0.15 else "low" if s < 0.40
                                   else "medium" if s < 0.75 else "high")
    for s in frame(folder, "stations").itertuples():
        p = live.get(s.station_id)
        want[("station", s.station_id)] = ("unknown" if p is None else "cheap" if p <= 1.05 * s.base_price
                                           else "expensive" if p > 1.4 * s.base_price else "normal")
    got = {(r.kind, r.id): r.band for r in report_jobs.status_bands_job(spark, folder).collect()}
    assert got == want


def test_learned_and_network_hourly_profiles(spark, folder):
    prof = defaultdict(lambda: [0, 0])
    for r in latest_rows(price_rows(folder)).values():
        if r["interval_idx"] is not None:
            p = prof[(r["station_id"], r["interval_idx"] // 4)]
            p[0] += 1
            p[1] += r["price_state"] == "peak"
    st = frame(folder, "stations")
    learned = {}
    zone = defaultdict(lambda: [0, 0])
    for s in st.itertuples():
        for h in range(24):
            t, k = prof.get((s.station_id, h), (0, 0))
            f = k / t if t >= 4 else None
            learned[(s.station_id, h)] = (t, k, f, None if f is None else s.base_price * (0.6 + 1.2 * f))
            zone[(s.zone_id, h)][0] += t
            zone[(s.zone_id, h)][1] += k
    got = {(r.station_id, r.hour): (r.total_count, r.peak_count, r.peak_freq, r.learned_price)
           for r in pricing_jobs.learned_hourly_prices_job(spark, folder).collect()}
    assert got.keys() == learned.keys()
    for k, w in learned.items():
        assert got[k][:2] == w[:2]
        assert (got[k][2] is None) == (w[2] is None)
        if w[2] is not None:
            assert got[k][2] == pytest.approx(w[2]) and got[k][3] == pytest.approx(w[3])
    net = {(r.zone_id, r.hour): [r.total_count, r.peak_count]
           for r in pricing_jobs.network_hourly_profile_job(spark, folder).collect()}
    assert net == dict(zone)


def test_recent_history_and_volatility(spark, folder):
    rows = latest_rows(price_rows(folder))
    per = defaultdict(list)
    for (sid, tick), r in rows.items():
        per[sid].append(r)
    want_hist = {}
    for sid, rs in per.items():
        for rank, r in enumerate(sorted(rs, key=lambda r: -r["tick"])[:120], start=1):
            want_hist[(sid, r["tick"])] = rank
    got = {(r.station_id, r.tick): r.recency_rank for r in pricing_jobs.recent_price_history_job(spark, folder).collect()}
    assert got == want_hist
    days = defaultdict(list)
    for (sid, tick), r in rows.items():
        days[(sid, tick // 96)].append(r)
    for r in pricing_jobs.station_price_volatility_job(spark, folder).collect():
        rs = days[(r.station_id, r.day)]
        prices = [x["current_price"] for x in rs]
        assert r.n == len(rs) and r.max_price == pytest.approx(max(prices))
        assert r.n_peak == sum(x["price_state"] == "peak" for x in rs)
        if len(rs) > 1:
            assert r.std_price == pytest.approx(pd.Series(prices).std())


def test_live_price_lookup(spark, folder):
    timed = defaultdict(list)
    rows = price_rows(folder)
    ts_of = {}
    for r, rec in good_records(folder, "energy_data"):
        if rec.get("timestamp") is not None:
            ts_of[(r.kpartition, r.koffset)] = round(rec["timestamp"] * 1_000_000)
    for row in rows:
        us = ts_of.get((row["kpartition"], row["koffset"]))
        if us is not None:
            timed[row["station_id"]].append((us, row["kpartition"], row["koffset"], row["current_price"]))
    st = frame(folder, "stations")
    base = dict(zip(st.station_id, st.base_price))
    cmds = frame(folder, "commands").drop_duplicates(
        subset=[c for c in frame(folder, "commands").columns if c != "reserved_slots"])
    want = []
    for c in cmds[(cmds.action == "START_CHARGING") & cmds.station_id.notna()].itertuples():
        us = int(pd.Timestamp(c.ts).value // 1000)
        cands = [x for x in timed.get(c.station_id, []) if x[0] <= us]
        live = max(cands)[3] if cands else None
        if live not in (None, 0):
            want.append((c.car_id, c.station_id, live, "live"))
        elif c.station_id in base:
            want.append((c.car_id, c.station_id, base[c.station_id], "base"))
        else:
            want.append((c.car_id, c.station_id, 50.0, "default"))
    got = [(r.car_id, r.station_id, r.live_price, r.source) for r in pricing_jobs.live_price_lookup_job(spark, folder).collect()]
    def key(x):
        return (x[0], x[1], x[3], round(x[2], 6))

    assert sorted(map(key, got)) == sorted(map(key, want))


def test_curve_snapshots(spark, folder):
    per_zone = defaultdict(list)
    for r, rec in good_records(folder, "charging_commands"):
        if rec.get("type") == "RESERVATION_STATUS" and isinstance(rec.get("interval_idx", 0), int):
            per_zone[r.kkey].append((pd.Timestamp(r.kts), r.koffset, rec))
    want = {}
    for zone, recs in per_zone.items():
        recs.sort(key=lambda x: (x[0], x[1]))
        snaps = []
        for (kts, off, rec), (_, _, prev) in zip(recs[1:], recs[:-1]):
            idx, p = rec.get("interval_idx"), prev.get("interval_idx")
            if idx is None:
                continue
            take = (idx == 0 and p != 0) or (idx > 0 and idx % 32 == 0 and p != idx)
            if take and len(rec.get("projected_prices") or []) == 96:
                snaps.append((idx, kts))
        for n, (idx, kts) in enumerate(snaps[-3:], start=1):
            want[(zone, n)] = (idx, kts)
    got = {(r.zone_key, r.snapshot_no): (r.interval_idx, pd.Timestamp(r.kts).tz_localize("UTC"))
           for r in report_jobs.curve_snapshots_job(spark, folder).collect()}
    assert got == want
