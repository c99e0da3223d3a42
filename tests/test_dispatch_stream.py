"""The dispatcher stream decides like the single-tick job, once per car and tick, whatever the files and restarts."""

import json
import os
from types import SimpleNamespace

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from voltgrid.config import DEFAULT
from voltgrid.functions.columns import tick_of
from voltgrid.operators import policy, pricing, telemetry
from voltgrid.operators.allocation import admit
from voltgrid.operators.dispatch import TickState, run_tick
from voltgrid.session import cut_lineage
from voltgrid.sources import bus
from voltgrid.streaming import dispatch_stream as service
from voltgrid.streaming.zone_dispatcher import NUMBERS, ZoneDispatcher, column_hash

SAME = ["car_id", "action", "station_id", "reason", "charging_price", "reserved", "reserved_slots", "new_soc", "interval_idx", "station_x"]


@pytest.fixture(scope="module")
def run(spark, data_root, tmp_path_factory):
    work = str(tmp_path_factory.mktemp("dispatch"))
    return work, service.dispatch_stream(spark, os.path.join(data_root, "sf0.01"), work).cache()


def plain(rows):
    return sorted((tuple(round(v, 9) if isinstance(v, float) else tuple(sorted(v)) if isinstance(v, list) else v for v in (r[c] for c in SAME)) for r in rows), key=repr)


def test_first_ticks_equal_the_single_tick_job(spark, data_root, run):
    def t(name):
        return spark.read.parquet(os.path.join(data_root, "sf0.01", f"{name}.parquet"))

    prices = bus.price_rows(t("bus_messages"), t("stations"))
    state = {"vehicles": t("vehicle_state"), "plans": t("plans"), "reservations": t("reservations"), "q_table": t("q_table"), "agents": policy.agent_state(t("transitions"))}
    for tick in range(2):
        state["vehicles"] = cut_lineage(telemetry.vehicle_state_upsert(state["vehicles"], t("telemetry").filter(tick_of("ts") == tick)))
        result = run_tick(TickState(stations=t("stations"), latest_prices=pricing.latest_station_prices(prices.filter(F.col("tick") <= tick)), **state), tick)
        state = {name: cut_lineage(getattr(result, name)) for name in state}
        decided = run[1].filter(F.col("tick") == tick)
        assert plain(decided.filter("value is null").collect()) == plain(result.commands.collect())
        got = {r.zone_id: json.loads(r.value) for r in decided.filter("value is not null").collect()}
        for row in result.status.collect():
            want, status = json.loads(row.value), got[row.zone_id]
            assert status["group_metrics"] == want["group_metrics"]
            assert status["stations"] == want["stations"]
            learning = want.get("q_agent_stats", {"agent_count": 0})
            assert {k: v for k, v in status["q_agent_stats"].items() if k in learning} == {k: v for k, v in learning.items() if k != "per_car"}


def test_every_car_decides_once_in_every_tick(spark, data_root, run):
    decisions = run[1].filter(F.col("action").isin("START_CHARGING", "STOP_CHARGING"))
    assert decisions.count() == decisions.select("zone_id", "car_id", "tick").distinct().count()
    known = spark.read.parquet(os.path.join(data_root, "sf0.01", "vehicle_state.parquet")).count()
    per_tick = decisions.groupBy("tick").count().collect()
    assert len(per_tick) == 192 and all(r["count"] >= known for r in per_tick)
    records = spark.read.json(os.path.join(run[0], "messages"))
    assert records.count() == run[1].count()


def test_files_and_a_restart_midway_change_nothing(spark, data_root, run, tmp_path):
    source, folder, work = os.path.join(data_root, "sf0.01"), tmp_path / "data", str(tmp_path / "run")
    folder.mkdir()
    for name in ("vehicle_state", "plans", "reservations", "stations", "q_table", "transitions"):
        os.symlink(os.path.join(source, f"{name}.parquet"), folder / f"{name}.parquet")
    parts = {}
    for name, order in (("telemetry", "ts"), ("bus_messages", "kts")):
        rows = pq.read_table(os.path.join(source, f"{name}.parquet")).sort_by(order)
        (folder / f"{name}.parquet").mkdir()
        times = rows[order].to_pandas()
        half = int(times.searchsorted(times.iloc[0] + (times.iloc[-1] - times.iloc[0]) / 2))
        parts[name] = rows.slice(half)
        pq.write_table(rows.slice(0, half), folder / f"{name}.parquet" / "part-0.parquet")
    service.run_dispatcher(spark, str(folder), work, max_files=1)
    early = spark.read.parquet(os.path.join(work, "decisions")).agg(F.max("tick")).first()[0]
    assert 60 < early < 120
    for name, rows in parts.items():
        pq.write_table(rows, folder / f"{name}.parquet" / "part-1.parquet")
    again = service.dispatch_stream(spark, str(folder), work, max_files=1)
    assert again.count() == run[1].count() and again.exceptAll(run[1]).count() == 0


def test_draws_equal_the_column_hash(spark):
    row = spark.range(1).select(F.xxhash64(F.lit(7), F.lit("h_car_1"), F.lit(40), F.lit("explore")).alias("h")).first()
    assert column_hash(7, "h_car_1", 40, "explore") == row.h


class Entries(dict):
    """A map state in memory that counts how often it is written."""

    written = 0
    getValue, containsKey, removeKey, iterator = dict.get, dict.__contains__, dict.__delitem__, dict.items

    def updateValue(self, key, value):
        self[key] = value
        self.written += 1


def test_state_calls_grow_with_ticks_and_cars_not_with_reports():
    states = {}
    single = SimpleNamespace(exists=lambda: "next" in states, get=lambda: states.get("next"), update=lambda v: states.update(next=v))
    lists = SimpleNamespace(get=lambda: iter(()), clear=lambda: None, put=None, appendList=None)
    dispatcher = ZoneDispatcher(DEFAULT, 0)
    dispatcher.init(SimpleNamespace(getMapState=lambda name, *_: states.setdefault(name, Entries()), getListState=lambda *_: lists,
                                    getValueState=lambda *_: single, registerTimer=lambda at: None))
    n, ticks = 6_000, 3
    reports = pd.DataFrame({"ts": pd.to_datetime([DEFAULT.epoch_seconds + i * ticks * DEFAULT.slot_seconds // n for i in range(n)], unit="s"), "source": "CAR",
                            "id": [f"h_car_{i % 7}" for i in range(n)], "value": None, "ingest_ts": range(n), "car_group": "heuristic", **dict.fromkeys(NUMBERS, 0.4), "plugged_in": False, "in_transit": False})
    list(dispatcher.handleInputRows((1,), iter([reports[:n // 2].copy(), reports[n // 2:].copy()]), None))
    assert states["reports"].written == ticks
    end = (DEFAULT.epoch_seconds + ticks * DEFAULT.slot_seconds) * 1000
    decided = pd.concat(dispatcher.handleExpiredTimer((1,), SimpleNamespace(getCurrentWatermarkInMs=lambda: end), None))
    assert decided["car_id"].value_counts().to_dict() == {f"h_car_{i}": ticks for i in range(7)}
    assert not states["reports"] and states["cars"].written == 7


def test_admission_asks_no_more_cars_than_there_are_chargers():
    asked = []
    cars = ((i, asked.append(i) or ["full", "open"]) for i in range(1_000))
    assert list(admit({"full": 0, "open": 2}, cars)) == [(0, 1, "open"), (1, 1, "open")]
    assert asked == [0, 1]
