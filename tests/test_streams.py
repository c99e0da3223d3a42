"""Streams equal their batch forms, and a restart on the same checkpoint adds nothing."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from voltgrid.plans import pricing_jobs, report_jobs
from voltgrid.streaming import queries


@pytest.fixture()
def work(tmp_path):
    return str(tmp_path)


def _split_copy(src_folder, name, dst, parts, order):
    """Copy one table into ``parts`` files ordered by ``order`` (arrival order)."""
    df = pd.read_parquet(os.path.join(src_folder, f"{name}.parquet")).sort_values(order, kind="stable")
    out = os.path.join(dst, f"{name}.parquet")
    os.makedirs(out)
    step = max(1, -(-len(df) // parts))
    for i in range(0, len(df), step):
        df.iloc[i:i + step].to_parquet(os.path.join(out, f"part-{i // step:04d}.parquet"), index=False)
    return dst


def _batch_activity(spark, folder):
    t = spark.read.parquet(os.path.join(folder, "telemetry.parquet"))
    soc = F.col("current_soc")
    valid = soc.isNotNull() & ~F.isnan(soc) & (soc >= 0) & (soc <= 1)
    t = t.filter(F.col("car_id").isNotNull() & (F.col("car_id") != "")).distinct()
    g = t.groupBy("zone_id", F.window("ts", "15 minutes").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("reports"), F.count_distinct("car_id").alias("cars"),
        F.avg(F.when(valid, soc)).alias("mean_soc"),
        (F.count_if(F.col("plugged_in") == F.lit(True)) / F.count("plugged_in")).alias("plugged_share"))
    return {(r.zone_id, r.window_start): (r.reports, r.cars, r.mean_soc, r.plugged_share) for r in g.collect()}


def test_zone_activity_stream_in_arrival_order_equals_batch(spark, data_root, work):
    folder = os.path.join(data_root, "sf0.001")
    src = _split_copy(folder, "telemetry", os.path.join(work, "data"), 4, ["ingest_ts"])
    out = queries.zone_tick_activity(spark, src, os.path.join(work, "run"), max_files=1)
    got = {(r.zone_id, r.window_start): (r.reports, r.cars, r.mean_soc, r.plugged_share) for r in out.collect()}
    want = _batch_activity(spark, folder)
    assert got.keys() == want.keys()
    for k, w in want.items():
        assert got[k][:2] == w[:2]
        for a, b in zip(got[k][2:], w[2:]):
            assert (a is None and b is None) or a == pytest.approx(b)


def test_fleet_metrics_stream_restart_counts_nothing_twice(spark, data_root, work):
    folder = os.path.join(data_root, "sf0.001")
    run = os.path.join(work, "run")
    first = {r.fleet_group: tuple(r) for r in queries.fleet_metrics(spark, folder, run).collect()}
    again = {r.fleet_group: tuple(r) for r in queries.fleet_metrics(spark, folder, run).collect()}
    assert first == again
    cumulative = {r.fleet_group: r for r in report_jobs.cumulative_group_metrics_job(spark, folder).collect()}
    for g, r in cumulative.items():
        assert first[g][1:4] == (r.charge_count, r.emergency_count, r.car_count)


def test_live_price_stream_equals_batch(spark, data_root, work):
    folder = os.path.join(data_root, "sf0.001")
    got = {r.station_id: (r.tick, r.current_price)
           for r in queries.latest_station_prices_stream(spark, folder, os.path.join(work, "run")).collect()}
    want = {r.station_id: (r.tick, r.current_price)
            for r in pricing_jobs.latest_station_prices_job(spark, folder).collect()}
    assert got == want


def test_bus_ingestion_stream_restart_writes_nothing_twice(spark, data_root, work):
    from voltgrid.streaming.ingest import ingest_bus, read_ingested
    folder = os.path.join(data_root, "odd")
    src = _split_copy(folder, "bus_messages", os.path.join(work, "data"), 3, ["kts"])
    shutil_src = os.path.join(folder, "stations.parquet")
    pd.read_parquet(shutil_src).to_parquet(os.path.join(src, "stations.parquet"), index=False)
    out = os.path.join(work, "out")
    ingest_bus(spark, src, out, max_files=1)
    ingest_bus(spark, src, out, max_files=1)
    tel = read_ingested(spark, out, "telemetry")
    keys = tel.select("kpartition", "koffset")
    assert keys.count() == keys.distinct().count()
    want = pricing_jobs.ingest_telemetry_job(spark, folder).select("kpartition", "koffset")
    assert sorted(map(tuple, keys.collect())) == sorted(map(tuple, want.collect()))
    counts = read_ingested(spark, out, "counts").groupBy("topic").agg(F.sum("bad").alias("bad")).collect()
    health = {r.topic: r for r in pricing_jobs.topic_health_counts_job(spark, folder).collect()}
    assert all(r.bad >= health[r.topic].n_bad for r in counts)


def test_pricing_stream_equals_batch_prices_for_all_zones_across_restarts(spark, data_root, work):
    from voltgrid.sources import bus
    from voltgrid.streaming import pricing_stream as service
    folder, run = os.path.join(data_root, "sf0.01"), os.path.join(work, "run")
    src = _split_copy(folder, "commands", os.path.join(work, "data"), 3, ["ts"])
    stations = pd.read_parquet(os.path.join(folder, "stations.parquet"))
    idle = stations.head(2).assign(station_id=["idle_1", "idle_2"], zone_id=77)
    pd.concat([stations, idle]).to_parquet(os.path.join(src, "stations.parquet"), index=False)
    last = os.path.join(src, "commands.parquet", "part-0002.parquet")
    late = pd.read_parquet(last)
    late.head(0).to_parquet(last, index=False)
    service.run_pricing(spark, src, run, max_files=1)
    late.to_parquet(os.path.join(src, "commands.parquet", "part-0003.parquet"), index=False)
    prices = service.pricing_stream(spark, src, run, max_files=1)
    want = pricing_jobs.pricing_series_job(spark, src).select(*prices.columns)
    assert prices.count() == want.count() == (len(stations) + 2) * 192
    assert prices.exceptAll(want).count() == 0
    messages = spark.read.json(os.path.join(run, "messages"))
    raw = messages.select(F.lit(bus.PRICE_TOPIC).alias("topic"), F.lit(0).alias("kpartition"), F.monotonically_increasing_id().alias("koffset"),
                          F.lit(None).cast("timestamp").alias("kts"), F.col("key").alias("kkey"), "value")
    read = bus.price_rows(raw, spark.read.parquet(os.path.join(src, "stations.parquet"))).select("station_id", "zone_id", "tick", "current_price")
    assert read.count() == want.count() and read.exceptAll(want.select(*read.columns)).count() == 0


def test_command_log_dedup_stream_restart(spark, data_root, work):
    folder = os.path.join(data_root, "odd")
    src = _split_copy(folder, "commands", os.path.join(work, "data"), 3, ["ts"])
    out = os.path.join(work, "dedup")
    queries.dedup_command_log(spark, src, out)
    table = queries.dedup_command_log(spark, src, out)
    want = report_jobs.command_log_dedup_job(spark, folder)
    assert table.count() == want.count() == table.distinct().count()
