"""The dispatcher as a stream: telemetry and prices in, one decision per car and tick out.

Both inputs form one stream keyed by zone. The stream's state starts from the persisted
tables and lives in the checkpoint, so a restart goes on with the next open tick.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltgrid.config import DEFAULT, FleetConfig
from voltgrid.functions.columns import valid_id
from voltgrid.operators import policy
from voltgrid.operators.pricing import TICKS
from voltgrid.operators.status import STATUS_TYPE
from voltgrid.sources import bus
from voltgrid.sources.sinks import command_records, write_records
from voltgrid.sources.tables import read_table
from voltgrid.streaming.clock import LATE, advance_clock, clock_stream, keyed_state
from voltgrid.streaming.queries import file_stream
from voltgrid.streaming.zone_dispatcher import DECISION_SCHEMA, MISSING, NUMBERS, REPORT_FIELDS, ZoneDispatcher


def initial_state(vehicles: DataFrame, plans: DataFrame, reservations: DataFrame, stations: DataFrame, q_table: DataFrame, agents: DataFrame) -> DataFrame:
    """The persisted tables as state entries (zone_id, kind, id, value), values in JSON."""
    def entries(df: DataFrame, kind: str, name: str, value) -> DataFrame:
        return df.select("zone_id", F.lit(kind).alias("kind"), F.col(name).alias("id"), F.to_json(value).alias("value"))

    cells = reservations.groupBy("zone_id", "station_id", "slot").agg(F.collect_list("car_id").alias("held"))
    board = cells.groupBy("zone_id", "station_id").agg(F.map_from_entries(F.collect_list(F.struct(F.col("slot").cast("string"), "held"))).alias("cells"))
    plan = plans.select("car_id", F.struct("station_id", "reserved_slots", "planned_soc", "planned_at_idx").alias("plan"))
    agent = agents.select("car_id", F.struct("steps", "epsilon", "rewards").alias("agent"))
    q = policy.q_row(q_table).groupBy("car_id").agg(
        F.map_from_entries(F.collect_list(F.struct(F.col("state_id").cast("string"), F.array("q0", "q1", "q2", "q3")))).alias("q"))
    cars = vehicles.join(plan, "car_id", "left").join(agent, "car_id", "left").join(q, "car_id", "left").withColumn("ts", F.unix_micros("ts"))
    return (entries(stations, "stations", "station_id", F.struct("station_ord", "x", "y", "base_price", "capacity"))
            .unionByName(entries(board, "board", "station_id", F.col("cells")))
            .unionByName(entries(cars, "cars", "car_id", F.struct(*REPORT_FIELDS, "managed", "emergency_charging", "was_charging", "plan", "agent", "q"))))


def dispatcher_inputs(telemetry: DataFrame, prices: DataFrame, clock: DataFrame, cfg: FleetConfig = DEFAULT, late: str = LATE) -> DataFrame:
    """Reports and prices in one stream, with a price as JSON in ``value``; a price holds from the start of its tick."""
    numbers = [F.coalesce(F.col(c).cast("double"), F.lit(MISSING)).alias(c) for c in NUMBERS]
    flags = [F.coalesce(c, F.lit(False)).alias(c) for c in ("plugged_in", "in_transit")]
    cars = telemetry.filter(valid_id("car_id")).select("zone_id", "ts", F.col("car_id").alias("id"), F.unix_micros("ingest_ts").alias("ingest_ts"), "car_group", *numbers, *flags)
    quoted = prices.select("zone_id", F.timestamp_seconds(F.lit(cfg.epoch_seconds) + F.col("tick") * cfg.slot_seconds).alias("ts"), F.col("station_id").alias("id"),
                           F.to_json(F.struct("tick", "kpartition", "koffset", "current_price")).alias("value"))
    # Each input carries the clock, since time advances with the slower of the two.
    timed = [df.unionByName(clock, allowMissingColumns=True).withWatermark("ts", late) for df in (quoted, cars)]
    return bus.tagged_union(*timed).select("zone_id", "ts", "source", "id", "value", "ingest_ts", "car_group", *NUMBERS, "plugged_in", "in_transit")


def run_dispatcher(spark: SparkSession, data_dir: str, work_dir: str, cfg: FleetConfig = DEFAULT, max_files: int | None = None) -> None:
    """Decides the ticks that the files present now, and the clock, have closed.

    Writes decisions and status records below ``decisions`` and both as records of the
    command topic below ``messages``, in a folder of its own for every batch.
    """
    tables = {name: read_table(spark, data_dir, name) for name in ("vehicle_state", "plans", "reservations", "stations", "q_table")}
    start = initial_state(*tables.values(), agents=policy.agent_state(read_table(spark, data_dir, "transitions"), cfg=cfg))
    prices = bus.price_rows(file_stream(spark, data_dir, "bus_messages", max_files), tables["stations"], cfg)
    inputs = dispatcher_inputs(file_stream(spark, data_dir, "telemetry", max_files), prices, clock_stream(spark, work_dir), cfg)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        batch.write.mode("overwrite").parquet(os.path.join(work_dir, "decisions", f"batch={batch_id}"))
        status = F.col("action") == STATUS_TYPE
        timed = batch.withColumn("ts", F.timestamp_seconds(F.lit(cfg.epoch_seconds) + F.col("tick") * cfg.slot_seconds))
        records = command_records(timed.filter(~status).drop("value")).unionByName(batch.filter(status).select(F.col("zone_id").cast("string").alias("key"), "value"))
        write_records(records, os.path.join(work_dir, "messages", f"batch={batch_id}"))
        batch.unpersist()

    with keyed_state(spark):
        decisions = inputs.groupBy("zone_id").transformWithStateInPandas(ZoneDispatcher(cfg, 0), DECISION_SCHEMA, "Append", "EventTime", start.groupBy("zone_id"))
        decisions.writeStream.foreachBatch(publish).option("checkpointLocation", os.path.join(work_dir, "checkpoint")).trigger(availableNow=True).start().awaitTermination()


def dispatch_stream(spark: SparkSession, data_dir: str, work_dir: str, cfg: FleetConfig = DEFAULT, max_files: int | None = None, until_tick: int = TICKS) -> DataFrame:
    """Runs the dispatcher over the files, closes all ticks before ``until_tick`` and returns every decision and status record."""
    run_dispatcher(spark, data_dir, work_dir, cfg, max_files)
    advance_clock(spark, work_dir, until_tick, cfg)
    run_dispatcher(spark, data_dir, work_dir, cfg, max_files)
    return spark.read.schema(DECISION_SCHEMA).parquet(os.path.join(work_dir, "decisions")).drop("batch")
