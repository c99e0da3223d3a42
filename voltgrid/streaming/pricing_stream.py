"""The pricing service as a stream: commands in, station prices and price messages out.

Each zone keeps in the stream's state which cars charge at its stations, how often each
hour of the day was busy, and the commands of ticks that are still open. A timer closes
a tick once event time has passed it, whether or not a command came: its commands are
applied in order of time, every station of the zone is priced, and the tick enters the
hourly profile. Time advances with the commands, or with records on a clock stream where
no command arrives. A restart goes on from the checkpoint with the same prices.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from voltgrid.config import DEFAULT, FleetConfig
from voltgrid.functions.columns import rounded_half_up
from voltgrid.operators.pricing import TICKS
from voltgrid.operators.status import PRICE_TYPE
from voltgrid.sources.sinks import bus_records, write_records
from voltgrid.streaming.clock import LATE, advance_clock, clock_stream, keyed_state
from voltgrid.streaming.queries import file_stream

PRICE_SCHEMA = (
    "station_id string, zone_id bigint, tick bigint, active_chargers int, price_state string, "
    "instant_price double, hist_price double, peak_freq double, compound_boost boolean, current_price double"
)
PRICE_COLUMNS = [c.split()[0] for c in PRICE_SCHEMA.split(", ")]


def station_price(active: int, capacity: int, base: float, seen: int, peaks: int, cfg: FleetConfig) -> tuple:
    """State, instant and learned price, peak frequency, boost and blended price of a station from its occupancy and the same hour's history."""
    ratio = active / max(capacity, 1)
    level = sum(ratio > bound for bound in cfg.tier_bounds)
    state, instant = cfg.tier_states[level], base * cfg.tier_multipliers[level]
    freq = peaks / seen if seen >= cfg.min_history else None
    learned = instant if freq is None else base * (cfg.learned_base + cfg.learned_slope * freq)
    boost = state == cfg.tier_states[-1] and freq is not None and freq >= cfg.peak_boost_freq
    price = (cfg.instant_weight * instant + cfg.historic_weight * learned) * (cfg.peak_boost if boost else 1.0)
    return state, rounded_half_up(instant, 4), rounded_half_up(learned, 4), None if freq is None else rounded_half_up(freq, 3), boost, rounded_half_up(price, 4)


class ZonePricer(StatefulProcessor):
    """Prices one zone's stations tick by tick."""

    def __init__(self, cfg: FleetConfig) -> None:
        self._cfg = cfg

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._handle = handle
        self._stations = handle.getMapState("stations", "station_id string", "capacity int, base_price double")
        self._charging = handle.getMapState("charging", "station_id string", "cars array<string>")
        self._hours = handle.getMapState("hours", "station_id string, hour int", "seen int, peaks int")
        self._open = handle.getListState("open_commands", "at bigint, action string, car_id string, station_id string")
        self._next = handle.getValueState("next_tick", "tick bigint")

    def _end_ms(self, tick: int) -> int:
        return (self._cfg.epoch_seconds + (tick + 1) * self._cfg.slot_seconds) * 1000

    def handleInitialState(self, key, initialState: pd.DataFrame, timerValues) -> None:
        for s in initialState.itertuples(index=False):
            self._stations.updateValue((s.station_id,), (int(s.capacity), float(s.base_price)))
        if not self._next.exists():
            self._next.update((0,))
            self._handle.registerTimer(self._end_ms(0))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        if self._next.exists():
            for pdf in rows:
                at = pdf["ts"].astype("datetime64[us]").astype("int64").tolist()
                named = [s if isinstance(s, str) else None for s in pdf["station_id"]]
                self._open.appendList(list(zip(at, pdf["action"], pdf["car_id"], named)))
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        """Closes every tick that event time has passed."""
        watermark, cfg, tick = timerValues.getCurrentWatermarkInMs(), self._cfg, self._next.get()[0]
        stations = {k[0]: tuple(v) for k, v in self._stations.iterator()}
        charging = {k[0]: set(v[0]) for k, v in self._charging.iterator()}
        hours = {tuple(k): tuple(v) for k, v in self._hours.iterator()}
        waiting = sorted((tuple(c) for c in self._open.get()), key=lambda c: c[:2])
        out, done = [], 0
        while self._end_ms(tick) <= watermark:
            while done < len(waiting) and waiting[done][0] < self._end_ms(tick) * 1000:
                _, action, car, station = waiting[done]
                done += 1
                if action == "STOP_CHARGING":
                    for cars in charging.values():
                        cars.discard(car)
                elif station in stations:
                    charging.setdefault(station, set()).add(car)
            hour = tick % cfg.slots_per_day // 4
            for station, (capacity, base) in stations.items():
                active, (seen, peaks) = len(charging.get(station, ())), hours.get((station, hour), (0, 0))
                priced = station_price(active, capacity, base, seen, peaks, cfg)
                out.append((station, key[0], tick, active, *priced))
                hours[station, hour] = (seen + 1, peaks + (priced[0] == cfg.tier_states[-1]))
            tick += 1
        for station, cars in charging.items():
            self._charging.updateValue((station,), (sorted(cars),))
        for place, counts in hours.items():
            self._hours.updateValue(place, counts)
        self._open.clear()
        if done < len(waiting):
            self._open.put(waiting[done:])
        self._next.update((tick,))
        self._handle.registerTimer(self._end_ms(tick))
        yield pd.DataFrame(out, columns=PRICE_COLUMNS)

    def close(self) -> None:
        pass


def price_updates(commands: DataFrame, stations: DataFrame, cfg: FleetConfig = DEFAULT, late: str = LATE) -> DataFrame:
    """A stream of prices: one row per station and closed tick, idle stations and zones included.

    ``commands`` has zone_id, car_id, action, station_id and ts; a row without a zone only moves the
    clock. Commands may come up to ``late`` after later ones. Repeated commands change
    nothing. The stations of the first run hold for the life of the checkpoint.
    """
    roster = stations.select("zone_id", "station_id", "capacity", "base_price").groupBy("zone_id")
    return commands.withWatermark("ts", late).groupBy("zone_id").transformWithStateInPandas(
        ZonePricer(cfg), PRICE_SCHEMA, "Append", "EventTime", roster)


def price_records(prices: DataFrame, stations: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """One price message per zone and tick as a bus record, with all stations of the zone."""
    known = prices.join(stations.select("station_id", "station_ord", "capacity", "base_price"), "station_id")
    entry = F.struct("current_price", "instant_price", "hist_price", "peak_freq", "compound_boost", "price_state", "active_chargers", "capacity", "base_price")
    messages = known.groupBy("zone_id", "tick").agg(
        F.min_by("current_price", "station_ord").alias("current_price"), F.sum("active_chargers").cast("int").alias("active_chargers"),
        F.sum("capacity").cast("int").alias("total_chargers"), F.map_from_entries(F.collect_list(F.struct("station_id", entry))).alias("stations"))
    timed = messages.select("*", F.lit(PRICE_TYPE).alias("type"), F.pmod("tick", F.lit(cfg.slots_per_day)).cast("int").alias("interval_idx"),
                            (F.lit(float(cfg.epoch_seconds)) + F.col("tick") * float(cfg.slot_seconds)).alias("timestamp"))
    return bus_records(timed, "zone_id", ["type", "interval_idx", "timestamp", "current_price", "active_chargers", "total_chargers", "stations"])


def run_pricing(spark: SparkSession, data_dir: str, work_dir: str, cfg: FleetConfig = DEFAULT, max_files: int | None = None) -> None:
    """Prices the ticks that the command files present now, and the clock, have closed.

    Writes station prices below ``prices`` and the messages below ``messages``, in a folder
    of its own for every batch.
    """
    stations = spark.read.parquet(os.path.join(data_dir, "stations.parquet"))
    commands = (file_stream(spark, data_dir, "commands", max_files).filter(F.col("action").isin("START_CHARGING", "STOP_CHARGING"))
                .select("zone_id", "car_id", "action", "station_id", "ts"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        batch.write.mode("overwrite").parquet(os.path.join(work_dir, "prices", f"batch={batch_id}"))
        write_records(price_records(batch, stations, cfg), os.path.join(work_dir, "messages", f"batch={batch_id}"))
        batch.unpersist()

    with keyed_state(spark):
        updates = price_updates(commands.unionByName(clock_stream(spark, work_dir), allowMissingColumns=True), stations, cfg)
        updates.writeStream.foreachBatch(publish).option("checkpointLocation", os.path.join(work_dir, "checkpoint")).trigger(availableNow=True).start().awaitTermination()


def pricing_stream(spark: SparkSession, data_dir: str, work_dir: str, cfg: FleetConfig = DEFAULT, max_files: int | None = None,
                   until_tick: int = TICKS) -> DataFrame:
    """Runs the pricing service over the command files, closes all ticks before ``until_tick`` and returns the prices."""
    run_pricing(spark, data_dir, work_dir, cfg, max_files)
    advance_clock(spark, work_dir, until_tick, cfg)
    run_pricing(spark, data_dir, work_dir, cfg, max_files)
    return spark.read.schema(PRICE_SCHEMA).parquet(os.path.join(work_dir, "prices")).select(*PRICE_COLUMNS)
