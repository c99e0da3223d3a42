"""The dispatcher of one zone as keyed state of a stream.

Telemetry and prices arrive in one stream keyed by zone and wait until event time has
passed their tick. A timer then closes every such tick in order, also ticks in which
nothing arrived: reports are merged into the cars, due cars rebook, chargers are given
out, and every car gets one decision. The ordered passes over bookings and chargers are
the same ones that the single-tick job runs; all else is worked out for all cars at once.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from voltgrid.config import FleetConfig
from voltgrid.functions.columns import rounded_half_up
from voltgrid.operators.allocation import admit
from voltgrid.operators.planning import BookingDesk
from voltgrid.operators.status import STATUS_TYPE

DECISION_SCHEMA = (
    "tick bigint, zone_id bigint, car_id string, car_group string, action string, station_id string, station_x double, station_y double, "
    "interval_idx int, day_of_week int, reason string, power_kw double, charging_price double, reserved boolean, reserved_slots array<int>, "
    "new_soc double, value string"
)
DECISION_COLUMNS = [c.split()[0] for c in DECISION_SCHEMA.split(", ")]
NUMBERS = ("current_soc", "current_battery_kwh", "priority", "x", "y", "target_x", "target_y")
REPORT_FIELDS = ("car_group", *NUMBERS, "plugged_in", "in_transit", "ts")
# Stands for a missing number in reports and cars, since arrays don't tell null from NaN.
MISSING = -math.inf
REPORTS = pa.schema([("id", pa.string()), ("ts", pa.int64()), ("ingest_ts", pa.int64()), ("car_group", pa.string()),
                     *[(c, pa.float64()) for c in NUMBERS], ("plugged_in", pa.bool_()), ("in_transit", pa.bool_())])
# Reports that are sorted by tick together, and decisions that are returned together.
REPORTS_AT_ONCE, DECISIONS_AT_ONCE = 300_000, 10_000


def column_hash(*values: int | str, seed: int = 42) -> int:
    """The signed 64-bit hash that ``xxhash64`` gives for literal ints and strings; ``seed`` is the hash of values before them."""
    for value in values:
        seed = xxhash.xxh64_intdigest(value.encode() if isinstance(value, str) else value.to_bytes(4, "little", signed=True), seed % (1 << 64))
    return seed - (1 << 64) if seed >> 63 else seed


def _draw(seed: int, purpose: str) -> float:
    return column_hash(purpose, seed=seed) % (1 << 53) / (1 << 53)


def _objects(values) -> np.ndarray:
    values = list(values)
    return np.fromiter(values, object, len(values))


class Zone:
    """Stations, live prices, booked cars by station and slot, and the cars as one array per field, in order of their ids.

    Stations are known by their place in ``names``: first those of the zone in order, then
    others that plans name, last None for no station.
    """

    def __init__(self, zone_id: int, cfg: FleetConfig, stations: dict[str, dict], prices: dict[str, list], board: dict[str, dict[str, list]], cars: dict[str, dict]) -> None:
        self.zone_id, self.cfg, self.prices = zone_id, cfg, prices
        order = sorted(stations, key=lambda s: stations[s]["station_ord"])
        others = {c["plan"]["station_id"] for c in cars.values() if c.get("plan")} | board.keys()
        self.n, self.names = len(order), _objects([*order, *sorted(others - stations.keys()), None])
        self.place = {s: i for i, s in enumerate(self.names)}
        known, rest = [stations[s] for s in order], len(self.names) - len(order)
        self.x, self.y, self.base = (np.array([s[c] for s in known] + [math.nan] * rest, float) for c in ("x", "y", "base_price"))
        self.capacity = np.array([s["capacity"] for s in known] + [0] * rest, int)
        # A station has one price per occupancy tier, in the text of status records.
        self.tariffs = [[json.dumps(rounded_half_up(base * m, 4)) for m in cfg.tier_multipliers] for base in self.base[:self.n].tolist()]
        self.first = next((i for i, s in enumerate(known) if s["station_ord"] == cfg.default_station_ord), -1)
        self.board = defaultdict(set, {(self.place[s], int(slot)): set(held) for s, cells in board.items() for slot, held in cells.items() if 0 <= int(slot) < cfg.slots_per_day})
        self.booked = np.zeros((len(self.names), cfg.slots_per_day), int)
        for (at, slot), held in self.board.items():
            self.booked[at, slot] = len(held)
        self.agents = {name: c["agent"] for name, c in cars.items() if c.get("agent")}
        self.q = {name: c["q"] for name, c in cars.items() if c.get("q")}
        self._set_cars(self._columns(dict(sorted(cars.items()))))

    def _columns(self, cars: dict[str, dict]) -> dict[str, np.ndarray]:
        def numbers(rows, name: str) -> np.ndarray:
            return np.array([MISSING if r.get(name) is None else float(r[name]) for r in rows], float)

        rows, plans, n = list(cars.values()), [c.get("plan") or {} for c in cars.values()], len(cars)
        start, slots = column_hash(self.cfg.rng_seed), _objects(p.get("reserved_slots") or [] for p in plans)
        hours = np.zeros((n, self.cfg.slots_per_day), bool)
        for i, held in enumerate(slots):
            hours[i, [s for s in held if 0 <= s < self.cfg.slots_per_day]] = True
        return ({c: numbers(rows, c) for c in NUMBERS}
                | {c: np.array([bool(r.get(c)) for r in rows], bool) for c in ("plugged_in", "in_transit", "managed", "emergency_charging", "was_charging")}
                | {"id": _objects(cars), "car_group": _objects(r.get("car_group") for r in rows), "hash": _objects(column_hash(c, seed=start) for c in cars),
                   "ts": np.array([np.iinfo(np.int64).min if r.get("ts") is None else r["ts"] for r in rows], np.int64),
                   "plan": np.array([self.place[p.get("station_id")] if p else -1 for p in plans], int), "slots": slots, "hours": hours,
                   **{c: np.array([p.get(c, math.nan) for p in plans], float) for c in ("planned_soc", "planned_at_idx")}})

    def _set_cars(self, cars: dict[str, np.ndarray]) -> None:
        self.cars, self.row = cars, {name: i for i, name in enumerate(cars["id"])}

    def records(self) -> Iterator[tuple[str, dict]]:
        """The cars as they are kept between timers."""
        c = {k: v.tolist() for k, v in self.cars.items() if k != "hours"}
        for i, name in enumerate(c["id"]):
            car = {k: None if c[k][i] == MISSING else c[k][i] for k in (*REPORT_FIELDS, "managed", "emergency_charging", "was_charging")}
            if c["plan"][i] >= 0:
                car["plan"] = {"station_id": self.names[c["plan"][i]], "reserved_slots": c["slots"][i], "planned_soc": c["planned_soc"][i], "planned_at_idx": c["planned_at_idx"][i]}
            yield name, car | {k: part[name] for k, part in (("agent", self.agents), ("q", self.q)) if name in part}

    def cells(self) -> dict[str, dict[int, list[str]]]:
        """Booked cars by station and slot."""
        board = defaultdict(dict)
        for (at, slot), held in self.board.items():
            if held:
                board[self.names[at]][slot] = sorted(held)
        return board

    def merge(self, r: dict[str, np.ndarray]) -> None:
        """Merges a tick's reports in order; those not newer than what a car had before the tick change nothing.

        A managed car keeps its charge, any other takes all of its last report.
        """
        if new := set(r["id"]) - self.row.keys():
            added = self._columns({name: {} for name in sorted(new)})
            order = np.argsort(np.concatenate([self.cars["id"], added["id"]]), kind="stable")
            self._set_cars({k: np.concatenate([v, added[k]])[order] for k, v in self.cars.items()})
        c, row = self.cars, np.array([self.row[name] for name in r["id"]], int)
        order = np.lexsort((r["y"], r["x"], r["current_soc"], r["ingest_ts"], r["ts"], row))
        order = order[r["ts"][order] > c["ts"][row[order]]]
        if not len(order):
            return
        starts = np.flatnonzero(np.diff(row[order], prepend=-1))
        cars, last = row[order[starts]], order[np.append(starts[1:], len(order)) - 1]
        managed = c["managed"][cars]
        for name in REPORT_FIELDS:
            values = r[name][last]
            if name in ("priority", "x", "y"):
                told = np.maximum.reduceat(np.where(r[name][order] == MISSING, -1, np.arange(len(order))), starts)
                values = np.where(managed, np.where(told < 0, c[name][cars], r[name][order[told]]), values)
            elif name not in ("plugged_in", "ts"):
                values = np.where(managed, c[name][cars], values)
            c[name][cars] = values
        c["emergency_charging"][cars] &= managed

    def _live_prices(self) -> np.ndarray:
        return np.array([math.nan if (p := self.prices.get(s, [None])[-1]) is None else p for s in self.names], float)

    def _due(self, slot: int) -> np.ndarray:
        c, cfg = self.cars, self.cfg
        kept = ((c["plan"] >= 0) & (c["planned_soc"] - c["current_soc"] < cfg.replan_soc_drop) & (slot - c["planned_at_idx"] < cfg.replan_age_slots)
                & c["hours"][:, slot:].any(axis=1))
        return np.flatnonzero(~kept & (c["current_soc"] != MISSING))

    def _slots_needed(self, soc: np.ndarray) -> np.ndarray:
        cfg, urgent = self.cfg, soc < self.cfg.emergency_soc
        missing = (np.where(urgent, cfg.emergency_target, cfg.normal_target) - soc) * cfg.battery_kwh * np.where(urgent, 1.0, cfg.slot_buffer)
        return np.where(soc < cfg.plan_soc, np.ceil(missing / cfg.energy_per_slot_kwh), 0)

    def _learner(self, name: str, seed: int):
        """What the car's agent knows and draws in this tick."""
        known = self.q.get(name, {})
        return (lambda state: known.get(str(state), [0.0] * 4), self.agents.get(name, {}).get("epsilon", self.cfg.epsilon_start),
                _draw(seed, "explore"), int(_draw(seed, "action") * 4))

    def _rebook(self, tick: int, slot: int, live: np.ndarray) -> list[tuple]:
        """Due cars give back their plan and book anew, the most urgent first; returns their new targets."""
        c, cfg, n, due = self.cars, self.cfg, self.n, self._due(slot)
        needed = self._slots_needed(c["current_soc"][due])
        for i in due[~(needed > 0) & (c["plan"][due] >= 0)]:
            self._release(i)
        due, needed = due[needed > 0], needed[needed > 0]
        if not len(due):
            return []
        seeds = np.array([column_hash(tick, seed=h) for h in c["hash"][due]], np.int64)
        order = np.lexsort((due, seeds, c["current_soc"][due]))
        due, (x, y), asked = due[order], self._positions(due[order]), []
        for i, x, y, slots, seed in zip(due.tolist(), x.tolist(), y.tolist(), needed[order].astype(int).tolist(), seeds[order].tolist()):
            name, old = c["id"][i], int(c["plan"][i])
            held = [s for s in set(c["slots"][i]) if name in self.board.get((old, s), ())] if 0 <= old < n else []
            asked.append((float(c["current_soc"][i]), x, y, c["car_group"][i] == "ai", slots, old if held else None, held, lambda name=name, seed=seed: self._learner(name, seed)))
        desk, targets = BookingDesk(slot, cfg, self.x[:n], self.y[:n], self.base[:n], self.capacity[:n].astype(float), live[:n], self.booked[:n].astype(float)), []
        for i, (_, at, slots, state, action, reward, q_value) in zip(due.tolist(), desk.book(asked)):
            self._release(i)
            name = c["id"][i]
            if q_value is not None and not np.isnan(q_value):
                agent = self.agents.setdefault(name, {"steps": 0, "epsilon": cfg.epsilon_start, "rewards": []})
                agent.update(steps=agent["steps"] + 1, epsilon=max(cfg.epsilon_min, agent["epsilon"] * cfg.epsilon_decay), rewards=[float(reward), *agent["rewards"]][:20])
                self.q.setdefault(name, {}).setdefault(str(state), [0.0] * 4)[action] = q_value
            if at is not None:
                c["plan"][i], c["slots"][i], c["planned_soc"][i], c["planned_at_idx"][i] = at, slots, c["current_soc"][i], slot
                c["hours"][i, slots] = True
                for s in slots:
                    self.board[at, s].add(name)
                    self.booked[at, s] = len(self.board[at, s])
                targets.append((tick, self.zone_id, name, c["car_group"][i] or "heuristic", "SET_TARGET", self.names[at], self.x[at], self.y[at], *[None] * 9))
        return targets

    def _release(self, i: int) -> None:
        c, at = self.cars, int(self.cars["plan"][i])
        for s in c["slots"][i] if at >= 0 else ():
            if held := self.board.get((at, s)):
                held.discard(c["id"][i])
                self.booked[at, s] = len(held)
        c["plan"][i], c["slots"][i], c["hours"][i] = -1, [], False

    def _positions(self, cars=slice(None)) -> tuple[np.ndarray, ...]:
        return tuple(np.where(v == MISSING, 5.0, v) for v in (self.cars["x"][cars], self.cars["y"][cars]))

    def _decide(self, tick: int, slot: int, live: np.ndarray) -> dict[str, np.ndarray]:
        """Gives out the chargers and returns one start or stop per car, as columns."""
        c, cfg, n = self.cars, self.cfg, len(self.cars["id"])
        price = np.where(np.isnan(self.base), cfg.default_price, np.where(np.isnan(live) | (live == 0), self.base, live))
        soc, (x, y), planned = np.where(c["current_soc"] == MISSING, 1.0, c["current_soc"]), self._positions(), c["plan"]
        dx, dy = x[:, None] - self.x, y[:, None] - self.y
        km, open_ = np.sqrt(dx * dx + dy * dy), self.booked[:, slot] < self.capacity
        near = np.argmin(np.where(open_, km, np.inf), axis=1) if open_.any() else np.full(n, -1)
        bid = np.where(planned >= 0, planned, self.first)
        arrived = km[np.arange(n), bid] <= cfg.arrival_radius_km
        reserved = c["hours"][:, slot].copy()
        rank = np.where((soc < cfg.emergency_soc) | (c["emergency_charging"] & (soc < cfg.plan_soc)), 1, np.where(reserved, 2, 3))
        full = ~(soc < cfg.full_soc)
        band = np.select([soc < 0.30, soc < 0.50, soc < 1.01], [2.5, 1.8, 0.0], 0.5)
        wants = ~full & ((soc < cfg.emergency_soc) | (price[bid] <= cfg.default_price * (band + np.where(c["was_charging"], 0.6, 0.0))))

        asking = np.flatnonzero(~full & np.where(rank == 1, (planned >= 0) | (near >= 0), arrived | ((rank == 3) & wants)))
        draws = np.array([column_hash(tick, seed=h) for h in c["hash"][asking]], np.int64)

        def wishes(i: int) -> Iterator[int]:
            if rank[i] == 1:
                yield from (int(s) for s in (planned[i], near[i]) if s >= 0)
                return
            if arrived[i]:
                yield int(bid[i])
            if rank[i] == 3 and wants[i]:
                yield from np.argsort(km[i, :self.n], kind="stable").tolist()

        order = asking[np.lexsort((asking, draws, soc[asking], rank[asking]))].tolist()
        won = list(admit(dict(enumerate(self.capacity.tolist())), ((i, wishes(i)) for i in order)))
        charge, station = np.zeros(n, bool), np.where(full, -1, np.select([rank == 1, rank == 2], [near, planned], -1))
        reason = np.select([full, rank == 1, rank == 2], ["full", "station full", np.where(arrived, "station full", "in_transit")], np.where(wants, "station full", "price too high")).astype(object)
        for i, wish, at in won:
            charge[i], station[i] = True, at
            reason[i] = "emergency" if rank[i] == 1 else "reserved" if rank[i] == 2 else "arrived" if arrived[i] and wish == 0 else "opportunistic"

        before = np.where(np.isfinite(c["current_battery_kwh"]), c["current_battery_kwh"], cfg.battery_kwh)
        kwh = np.maximum(np.minimum(cfg.battery_kwh, before + cfg.energy_per_slot_kwh), before)
        c["current_battery_kwh"] = np.where(charge, kwh, c["current_battery_kwh"])
        c["current_soc"] = np.where(charge, kwh / cfg.battery_kwh, c["current_soc"])
        leaves = ~charge & c["plugged_in"]
        c["emergency_charging"] = np.where(charge, reason == "emergency", c["emergency_charging"] & ~(leaves & ~np.isin(reason, ("full", "price too high"))))
        c["managed"], c["plugged_in"], c["was_charging"] = charge | (c["managed"] & ~leaves), charge.copy(), charge
        paid = np.array([rounded_half_up(p, 4) for p in price.tolist()])
        shown = charge | ((c["current_soc"] != MISSING) & ~(c["current_soc"] <= 0.01))
        return {"tick": np.full(n, tick), "zone_id": np.full(n, self.zone_id), "car_id": c["id"], "car_group": _objects(g or "heuristic" for g in c["car_group"]),
                "action": np.where(charge, "START_CHARGING", "STOP_CHARGING").astype(object), "station_id": self.names[station], "station_x": self.x[station],
                "station_y": self.y[station], "interval_idx": np.full(n, slot), "day_of_week": np.full(n, tick // cfg.slots_per_day % 7), "reason": reason,
                "power_kw": np.where(charge, cfg.charger_kw, 0.0), "charging_price": np.where(charge, paid[station], np.nan), "reserved": reserved,
                "reserved_slots": c["slots"].copy(), "new_soc": np.where(shown, c["current_soc"], MISSING), "value": np.full(n, None)}

    def _status(self, tick: int, slot: int, d: dict[str, np.ndarray]) -> tuple:
        """The tick's status record: bookings and projected prices by station, results by fleet group, learning totals."""
        cfg, n, stations = self.cfg, self.n, []
        levels = (self.booked[:n, :, None] / np.maximum(self.capacity[:n, None, None], 1) > np.array(cfg.tier_bounds)).sum(axis=2).tolist()
        for name, counts, level, capacity, base, prices in zip(self.names, self.booked[:n].tolist(), levels, self.capacity.tolist(), self.base.tolist(), self.tariffs):
            facts = json.dumps({"reservation_counts": {i: k for i, k in enumerate(counts) if k}, "capacity": capacity, "base_price": base})
            stations.append(f'{json.dumps(name)}: {facts[:-1]}, "projected_prices": [{", ".join([prices[i] for i in level])}]}}')
        metrics, ai = {}, d["car_group"] == "ai"
        for is_ai in dict.fromkeys(ai.tolist()):
            rows = ai == is_ai
            price, soc = d["charging_price"][rows], d["new_soc"][rows]
            paid = (price[~np.isnan(price) & (price != 0)] * cfg.energy_per_slot_kwh / 1000.0).tolist()
            metrics["ai" if is_ai else "heuristic"] = {
                "charge_count": len(paid), "emergency_count": int((d["reason"][rows] == "emergency").sum()), "car_count": len(soc),
                "avg_cost_eur": rounded_half_up(sum(paid) / len(paid), 5) if paid else 0.0,
                "avg_soc": rounded_half_up(sum(np.where(soc == MISSING, 0.0, soc).tolist()) / len(soc), 4)}
        agents = self.agents.values()
        learning = {"agent_count": len(agents), "steps": sum(a["steps"] for a in agents),
                    "epsilon": rounded_half_up(sum(a["epsilon"] for a in agents) / len(agents), 3) if agents else cfg.epsilon_start,
                    "reward_history": sorted((r for a in agents for r in a["rewards"][:5]), reverse=True)[:50][::-1]}
        head = json.dumps({"type": STATUS_TYPE, "car_id": "__reservation_status__", "interval_idx": slot, "timestamp": float(cfg.epoch_seconds + tick * cfg.slot_seconds)})
        results = json.dumps({"group_metrics": metrics, "q_agent_stats": learning})
        return (tick, self.zone_id, None, None, STATUS_TYPE, *[None] * 11, f'{head[:-1]}, "stations": {{{", ".join(stations)}}}, {results[1:]}')

    def run(self, tick: int) -> tuple[dict[str, np.ndarray], list[tuple]]:
        """Decides one tick; returns the cars' decisions as columns, and new targets and the status record as rows."""
        slot = tick % self.cfg.slots_per_day
        if slot == 0:
            self.board.clear()
            self.booked[:] = 0
            self.cars.update(plan=np.full_like(self.cars["plan"], -1), slots=_objects([] for _ in self.row), hours=np.zeros_like(self.cars["hours"]))
        else:
            for at in np.flatnonzero(self.booked[:, slot - 1]).tolist():
                del self.board[at, slot - 1]
            self.booked[:, slot - 1] = 0
        live = self._live_prices()
        targets = self._rebook(tick, slot, live) if self.n else []
        decisions = self._decide(tick, slot, live)
        status = self._status(tick, slot, decisions)
        decisions["new_soc"][decisions["new_soc"] == MISSING] = np.nan
        return decisions, [*targets, status]


class ZoneDispatcher(StatefulProcessor):
    """Keeps a :class:`Zone` in the stream's state, one entry per car and station, and runs its closed ticks.

    Reports wait in entries of their own for each tick, so a timer reads only those of the tick that it closes.
    """

    def __init__(self, cfg: FleetConfig, first_tick: int) -> None:
        self._cfg, self._first = cfg, first_tick

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._handle = handle
        self._parts = {kind: handle.getMapState(kind, "id string", "value string") for kind in ("stations", "prices", "board", "cars")}
        self._quotes = handle.getListState("quotes", "at bigint, id string, value string")
        self._reports = handle.getMapState("reports", "tick bigint, part int", "rows binary")
        self._next = handle.getValueState("next_tick", "tick bigint")

    def _end(self, tick: int) -> int:
        return self._cfg.epoch_seconds + (tick + 1) * self._cfg.slot_seconds

    def _start(self) -> None:
        if not self._next.exists():
            self._next.update((self._first,))
            self._handle.registerTimer(self._end(self._first) * 1000)

    def handleInitialState(self, key, initialState: pd.DataFrame, timerValues) -> None:
        for row in initialState.itertuples(index=False):
            self._parts[row.kind].updateValue((row.id,), (row.value,))
        self._start()

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        if key[0] is not None:
            self._start()
            reports = []
            for pdf in rows:
                pdf["ts"] = pdf["ts"].astype("datetime64[us]").astype("int64")
                priced = pdf["source"] == "PRICE"
                if priced.any():
                    self._quotes.appendList(list(pdf.loc[priced, ["ts", "id", "value"]].itertuples(index=False, name=None)))
                reports.append(pa.RecordBatch.from_pandas(pdf.loc[~priced, REPORTS.names], REPORTS, preserve_index=False))
                if sum(map(len, reports)) >= REPORTS_AT_ONCE:
                    self._put_aside(reports)
                    reports = []
            self._put_aside(reports)
        return iter(())

    def _put_aside(self, reports: list[pa.RecordBatch]) -> None:
        """Keeps reports under the tick that takes them: their own, or the next one if that is closed."""
        table = pa.Table.from_batches(reports, REPORTS)
        ticks = np.maximum((table["ts"].to_numpy() // 1_000_000 - self._cfg.epoch_seconds) // self._cfg.slot_seconds, self._next.get()[0])
        order = np.argsort(ticks, kind="stable")
        ticks, table = ticks[order], table.take(order).combine_chunks()
        starts = np.flatnonzero(np.diff(ticks, prepend=-1)).tolist()
        for a, b in zip(starts, [*starts[1:], len(ticks)]):
            tick = int(ticks[a])
            part = next(n for n in count() if not self._reports.containsKey((tick, n)))
            self._reports.updateValue((tick, part), (table.slice(a, b - a).to_batches()[0].serialize().to_pybytes(),))

    def _take(self, tick: int) -> dict[str, np.ndarray] | None:
        """The reports that wait for ``tick``, as columns; they wait no longer."""
        parts = []
        while part := self._reports.getValue((tick, len(parts))):
            self._reports.removeKey((tick, len(parts)))
            parts.append(pa.ipc.read_record_batch(pa.py_buffer(bytes(part[0])), REPORTS))
        return {c: pa.Table.from_batches(parts)[c].to_numpy() for c in REPORTS.names} if parts else None

    def _zone(self, zone_id: int) -> Zone:
        return Zone(zone_id, self._cfg, **{kind: {k[0]: json.loads(v[0]) for k, v in part.iterator()} for kind, part in self._parts.items()})

    def _save(self, zone: Zone) -> None:
        board = zone.cells()
        for kind, part in (("prices", zone.prices.items()), ("board", board.items()), ("cars", zone.records())):
            for name, value in part:
                self._parts[kind].updateValue((name,), (json.dumps(value),))
        for station in [k[0] for k in self._parts["board"].keys() if k[0] not in board]:
            self._parts["board"].removeKey((station,))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        """Runs every tick that event time has passed; the others keep waiting."""
        watermark, zone, tick = timerValues.getCurrentWatermarkInMs(), self._zone(key[0]), self._next.get()[0]
        quotes, done, decided, others = sorted((tuple(q) for q in self._quotes.get()), key=lambda q: q[0]), 0, [], []
        while self._end(tick) * 1000 <= watermark:
            while done < len(quotes) and quotes[done][0] < self._end(tick) * 1_000_000:
                (_, name, value), done = quotes[done], done + 1
                quote = json.loads(value)
                zone.prices[name] = max(zone.prices.get(name, [-1]), [quote["tick"], quote["kpartition"], quote["koffset"], quote["current_price"]])
            if reports := self._take(tick):
                zone.merge(reports)
            decisions, rows = zone.run(tick)
            decided.append(decisions)
            others += rows
            tick += 1
            if sum(len(d["tick"]) for d in decided) >= DECISIONS_AT_ONCE or self._end(tick) * 1000 > watermark:
                yield pd.DataFrame({c: np.concatenate([d[c] for d in decided]) for c in DECISION_COLUMNS})
                yield pd.DataFrame(others, columns=DECISION_COLUMNS)
                decided, others = [], []
        self._save(zone)
        self._quotes.clear()
        if done < len(quotes):
            self._quotes.put(quotes[done:])
        self._next.update((tick,))
        self._handle.registerTimer(self._end(tick) * 1000)

    def close(self) -> None:
        pass
