"""Streaming queries: zone activity windows, live prices and fleet metrics.

Sources are file streams over a folder of Parquet or JSON files (a message
bus connector plugs in the same way with ``format("kafka")``). Every query
declares its event-time watermark, keeps its state in the checkpoint, and
writes through the idempotent batch sink, so a restart resumes from committed
offsets and never counts a record twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltgrid.config import DEFAULT, FleetConfig
from voltgrid.functions.columns import dbl, valid_id
from voltgrid.session import file_system
from voltgrid.sources import bus
from voltgrid.streaming.sinks import read_latest, run_available


def file_stream(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """A stream over the Parquet files of table ``name`` in ``folder``."""
    path = os.path.join(folder, f"{name}.parquet")
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", f"{name}.parquet")
    files, where = file_system(spark, path)
    if files.getFileStatus(where).isDirectory():
        reader = spark.readStream.schema(schema)
        folder = path
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


# ------------------------------------------------------------- zone activity

def zone_activity_partials(telemetry: DataFrame, late: str = "3 hours", width: str = "15 minutes") -> DataFrame:
    """Per (zone, 15-minute window, car) partial sums, with late rows up to ``late``.

    Keying the state by car as well as zone spreads a busy zone over tasks; the
    per-window rollup reads only these compact rows.
    """
    soc = F.col("current_soc")
    valid_soc = soc.isNotNull() & ~F.isnan(soc) & (soc >= 0) & (soc <= 1)
    t = (telemetry.filter(valid_id("car_id")).withWatermark("ts", late)
         .dropDuplicatesWithinWatermark())
    return (t.groupBy("zone_id", F.window("ts", width).alias("w"), "car_id")
            .agg(F.count(F.lit(1)).alias("reports"),
                 F.sum(F.when(valid_soc, soc)).alias("soc_sum"),
                 F.count_if(valid_soc).alias("soc_n"),
                 F.count_if(F.col("plugged_in") == F.lit(True)).alias("plugged"),
                 F.count_if(F.col("plugged_in").isNotNull()).alias("plug_known"))
            .select("zone_id", F.col("w.start").alias("window_start"), "car_id", "reports", "soc_sum", "soc_n",
                    "plugged", "plug_known"))


def zone_activity_rollup(partials: DataFrame) -> DataFrame:
    g = partials.groupBy("zone_id", "window_start").agg(
        F.sum("reports").cast("long").alias("reports"), F.count(F.lit(1)).alias("cars"),
        F.sum("soc_sum").alias("_s"), F.sum("soc_n").alias("_n"),
        F.sum("plugged").alias("_p"), F.sum("plug_known").alias("_k"))
    return g.select("zone_id", "window_start", "reports", "cars",
                    F.when(F.col("_n") > 0, F.col("_s") / F.col("_n")).alias("mean_soc"),
                    F.when(F.col("_k") > 0, F.col("_p").cast("double") / F.col("_k")).alias("plugged_share"))


def zone_tick_activity(spark: SparkSession, data_dir: str, work_dir: str, max_files: int | None = None) -> DataFrame:
    """Run the activity stream over ``data_dir``'s telemetry and return the windows so far."""
    sink, ckpt = os.path.join(work_dir, "sink"), os.path.join(work_dir, "checkpoint")
    run_available(zone_activity_partials(file_stream(spark, data_dir, "telemetry", max_files)), sink, ckpt)
    return zone_activity_rollup(read_latest(spark, sink, ["zone_id", "window_start", "car_id"]))


# ------------------------------------------------------------- live prices

def live_price_updates(bus_stream: DataFrame, stations: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Latest price per station as streaming state (update mode)."""
    rows = bus.price_rows(bus_stream, stations, cfg)
    order = F.struct("tick", "kpartition", "koffset")
    return (rows.groupBy("station_id")
            .agg(F.max_by(F.struct("zone_id", "tick", "current_price"), order).alias("_r"))
            .select("station_id", "_r.zone_id", "_r.tick", "_r.current_price"))


def latest_station_prices_stream(spark: SparkSession, data_dir: str, work_dir: str,
                                 cfg: FleetConfig = DEFAULT) -> DataFrame:
    sink, ckpt = os.path.join(work_dir, "sink"), os.path.join(work_dir, "checkpoint")
    stations = spark.read.parquet(os.path.join(data_dir, "stations.parquet"))
    raw = file_stream(spark, data_dir, "bus_messages")
    run_available(live_price_updates(raw, stations, cfg), sink, ckpt)
    return read_latest(spark, sink, ["station_id"])


# ------------------------------------------------------------- fleet metrics

def status_metric_updates(bus_stream: DataFrame, cfg: FleetConfig = DEFAULT, late: str = "6 hours") -> DataFrame:
    """Running per-group totals from status records; redeliveries dropped by (partition, offset)."""
    recs = (bus_stream.filter(F.col("topic") == bus.COMMAND_TOPIC)
            .withWatermark("kts", late)
            .dropDuplicatesWithinWatermark(["kpartition", "koffset"]))
    parsed = bus.parse_topic(recs, bus.COMMAND_TOPIC).filter(~F.col("is_bad") & (F.col("rec.type") == bus.STATUS_TYPE))
    e = parsed.select(F.explode("rec.group_metrics").alias("fleet_group", "m"))

    def z(c):
        return F.coalesce(F.col(f"m.{c}"), F.lit(0))

    return e.groupBy("fleet_group").agg(
        F.sum(z("charge_count")).cast("long").alias("charge_count"),
        F.sum(z("emergency_count")).cast("long").alias("emergency_count"),
        F.sum(z("car_count")).cast("long").alias("car_count"),
        F.sum(F.coalesce(F.col("m.avg_cost_eur"), dbl(0.0)) * z("charge_count")).alias("cost_weight"),
        F.sum(F.coalesce(F.col("m.avg_soc"), dbl(0.0)) * z("car_count")).alias("soc_weight"))


def start_count_updates(commands: DataFrame, late: str = "6 hours") -> DataFrame:
    """Running start counts per fleet group and station; repeated rows counted once."""
    s = (commands.filter((F.col("action") == "START_CHARGING") & F.col("station_id").isNotNull()
                         & (F.col("station_id") != ""))
         .withWatermark("ts", late).dropDuplicatesWithinWatermark())
    grp = F.when((F.col("car_group") == "heuristic") | F.col("car_group").isNull(), F.lit("heuristic")).otherwise(F.lit("ai"))
    return s.groupBy(grp.alias("fleet_group"), "station_id").agg(F.count(F.lit(1)).alias("starts"))


def fleet_metrics(spark: SparkSession, data_dir: str, work_dir: str, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Run both metric streams and combine their current totals per fleet group."""
    s_sink, s_ckpt = os.path.join(work_dir, "status_sink"), os.path.join(work_dir, "status_checkpoint")
    c_sink, c_ckpt = os.path.join(work_dir, "starts_sink"), os.path.join(work_dir, "starts_checkpoint")
    run_available(status_metric_updates(file_stream(spark, data_dir, "bus_messages"), cfg), s_sink, s_ckpt)
    run_available(start_count_updates(file_stream(spark, data_dir, "commands")), c_sink, c_ckpt)
    totals = read_latest(spark, s_sink, ["fleet_group"]).select(
        "fleet_group", "charge_count", "emergency_count", "car_count",
        F.when(F.col("charge_count") > 0, F.col("cost_weight") / F.col("charge_count")).otherwise(dbl(0.0)).alias("avg_cost_eur"),
        F.when(F.col("car_count") > 0, dbl(100.0) * (F.col("soc_weight") / F.col("car_count"))).otherwise(dbl(0.0))
        .alias("avg_soc_pct"))
    starts = read_latest(spark, c_sink, ["fleet_group", "station_id"])
    entry = F.concat(F.upper(F.replace(F.col("station_id"), F.lit("station_"), F.lit(""))), F.lit(":"),
                     F.col("starts").cast("string"))
    summary = (starts.groupBy("fleet_group")
               .agg(F.array_sort(F.collect_list(F.struct("station_id", entry.alias("e")))).alias("_l"))
               .select("fleet_group", F.array_join(F.transform("_l", lambda x: x["e"]), "  ").alias("summary")))
    j = totals.join(summary, "fleet_group", "full_outer")
    return j.select("fleet_group",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("charge_count", "emergency_count", "car_count")],
                    F.coalesce(F.col("avg_cost_eur"), dbl(0.0)).alias("avg_cost_eur"),
                    F.coalesce(F.col("avg_soc_pct"), dbl(0.0)).alias("avg_soc_pct"),
                    F.coalesce(F.col("summary"), F.lit("—")).alias("summary"))



# ------------------------------------------------------------- command log

def dedup_command_log(spark: SparkSession, data_dir: str, out_dir: str, late: str = "6 hours") -> DataFrame:
    """Stream the command log into a table without repeated rows.

    Rows re-sent after a restart repeat every column, so a full-row
    ``dropDuplicatesWithinWatermark`` drops them while the watermark bounds the
    state. The file sink commits each batch with the checkpoint, so a reader of
    the table and a restarted writer never see a row twice.
    """
    commands = file_stream(spark, data_dir, "commands")
    q = (commands.withWatermark("ts", late).dropDuplicatesWithinWatermark()
         .writeStream.format("parquet").outputMode("append")
         .option("path", os.path.join(out_dir, "table"))
         .option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(os.path.join(out_dir, "table"))
