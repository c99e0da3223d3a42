"""Live bills: charging starts joined to the price feed while both streams run.

Starts and prices form one stream keyed by station. A station keeps both in the stream's
state, day by day, so either may arrive first and however late: a start is priced with what
is known, and again when a price turns up that applies to it. Every batch writes the starts
whose price is new or has changed, and a bill sums the latest row of each start, so neither
repeated rows nor a restart can bill a start twice.

A station's share of the stream is bounded by its chargers, and a batch reads and writes
only the days that it touches.
"""

from __future__ import annotations

import os
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from voltgrid.config import DEFAULT, FleetConfig
from voltgrid.functions.columns import charge_cost_eur, dbl
from voltgrid.operators.reports import START
from voltgrid.sources import bus
from voltgrid.sources.tables import read_table
from voltgrid.streaming.clock import keyed_state
from voltgrid.streaming.queries import file_stream
from voltgrid.streaming.sinks import read_latest, run_available

PRICED_SCHEMA = "start_id string, car_id string, station_id string, day int, charging_price double, live_price double"
PRICED_COLUMNS = [c.split()[0] for c in PRICED_SCHEMA.split(", ")]
DAY_MICROS = 86_400_000_000


class StationBilling(StatefulProcessor):
    """Prices the charging starts of one station. A live price of 0 stands for none."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._prices = handle.getMapState("prices", "day int", "at array<bigint>, kpartition array<int>, koffset array<bigint>, price array<double>")
        self._starts = handle.getMapState("starts", "day int", "at array<bigint>, start_id array<string>, car_id array<string>, charged array<double>, live array<double>")

    def _rows(self, state, day: int) -> list[tuple]:
        return list(zip(*state.getValue((day,)))) if state.containsKey((day,)) else []

    def _add_prices(self, day: int, new: pd.DataFrame) -> None:
        known = {r[:3]: r[3] for r in self._rows(self._prices, day)}
        known.update({(at, part, offset): price for at, part, offset, price in zip(*(new[c].tolist() for c in ("at", "kpartition", "koffset", "price")))})
        self._prices.updateValue((day,), tuple(map(list, zip(*[(*k, known[k]) for k in sorted(known)]))))

    def _add_starts(self, day: int, new: pd.DataFrame) -> set[str]:
        """Keeps the starts that were not known and returns their ids."""
        rows = self._rows(self._starts, day)
        known = {r[1] for r in rows}
        new = new[~new["start_id"].isin(known)].drop_duplicates("start_id")
        if len(new):
            rows += list(zip(*(new[c].tolist() for c in ("at", "start_id", "car_id", "price")), [0.0] * len(new)))
            self._starts.updateValue((day,), tuple(map(list, zip(*rows))))
        return set(new["start_id"])

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        priced_days, fresh = set(), {}
        for pdf in rows:
            for (source, day), part in pdf.groupby(["source", pdf["at"] // DAY_MICROS]):
                if source == "PRICE":
                    self._add_prices(int(day), part)
                    priced_days.add(int(day))
                else:
                    fresh.setdefault(int(day), set()).update(self._add_starts(int(day), part))
        price_days = sorted(k[0] for k in self._prices.keys())
        for day in sorted(k[0] for k in self._starts.keys()):
            before = bisect_left(price_days, day) - 1
            earlier = price_days[before] if before >= 0 else None
            if fresh.get(day) or day in priced_days or earlier in priced_days:
                yield self._price_day(key[0], day, earlier, fresh.get(day, set()))

    def _price_day(self, station: str, day: int, earlier: int | None, fresh: set[str]) -> pd.DataFrame:
        """The day's starts whose live price is new or has changed; before the day's first price the last one of day ``earlier`` holds."""
        prices = self._rows(self._prices, day)
        times, carried = [p[0] for p in prices], self._rows(self._prices, earlier)[-1][3] if earlier is not None else 0.0
        starts, changed = [], []
        for at, start_id, car, charged, live in self._rows(self._starts, day):
            place = bisect_right(times, at)
            now = prices[place - 1][3] if place else carried
            starts.append((at, start_id, car, charged, now))
            if now != live or start_id in fresh:
                changed.append((start_id, car, station, day, charged, now))
        if changed:
            self._starts.updateValue((day,), tuple(map(list, zip(*starts))))
        return pd.DataFrame(changed, columns=PRICED_COLUMNS)

    def close(self) -> None:
        pass


def priced_starts(commands: DataFrame, prices: DataFrame) -> DataFrame:
    """A stream of charging starts with the live price in force, sent again whenever that price changes.

    ``commands`` are rows of the command log and ``prices`` those of the price feed. Rows
    equal in all columns are one start; starts without a station are left out.
    """
    start = F.col("action") == START
    whole = F.to_json(F.struct(*[c for c in commands.columns if c != "ts"], F.unix_micros("ts").alias("ts")))
    starts = commands.filter(start & F.col("station_id").isNotNull()).select(
        "station_id", F.unix_micros("ts").alias("at"), F.lit(0).alias("kpartition"), F.lit(0).cast("long").alias("koffset"),
        F.coalesce("charging_price", dbl(0.0)).alias("price"), F.sha2(whole, 256).alias("start_id"), "car_id")
    quoted = prices.filter(F.col("price_ts").isNotNull()).select(
        "station_id", F.unix_micros("price_ts").alias("at"), "kpartition", "koffset", F.coalesce("current_price", dbl(0.0)).alias("price"))
    return bus.tagged_union(quoted, starts).groupBy("station_id").transformWithStateInPandas(StationBilling(), PRICED_SCHEMA, "Append", "None")


def run_billing(spark: SparkSession, data_dir: str, work_dir: str, cfg: FleetConfig = DEFAULT, max_files: int | None = None) -> None:
    """Prices what the command and price files present now add, going on from the checkpoint in ``work_dir``."""
    prices = bus.price_rows(file_stream(spark, data_dir, "bus_messages", max_files), read_table(spark, data_dir, "stations"), cfg)
    with keyed_state(spark):
        run_available(priced_starts(file_stream(spark, data_dir, "commands", max_files), prices), os.path.join(work_dir, "priced"),
                      os.path.join(work_dir, "checkpoint"), "append")


def current_bills(spark: SparkSession, work_dir: str, stations: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Per car and UTC day, what charging cost and what it would have cost at live prices, as far as the streams have come.

    A start without a live price counts at the station's base price, or the default price at an unknown station.
    """
    rows = read_latest(spark, os.path.join(work_dir, "priced"), ["start_id"], PRICED_SCHEMA + ", batch long")
    live = F.when(F.col("live_price") != 0, F.col("live_price"))
    known = rows.join(stations.select("station_id", "base_price"), "station_id", "left")
    return known.groupBy("car_id", F.date_add(F.lit("1970-01-01").cast("date"), F.col("day")).alias("day")).agg(
        F.count("*").alias("starts"), F.sum(charge_cost_eur("charging_price", cfg)).alias("charged_eur"),
        F.sum(charge_cost_eur(F.coalesce(live, "base_price", dbl(cfg.default_price)), cfg)).alias("live_eur"), F.count_if(live.isNull()).alias("unpriced_starts"))


def live_billing_stream(spark: SparkSession, data_dir: str, work_dir: str, cfg: FleetConfig = DEFAULT, max_files: int | None = None) -> DataFrame:
    """Runs the billing stream over the files present now and returns the bills."""
    run_billing(spark, data_dir, work_dir, cfg, max_files)
    return current_bills(spark, work_dir, read_table(spark, data_dir, "stations"), cfg)
