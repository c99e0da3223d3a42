"""Reports on the dispatcher's own log, against reference SQL, replays and laws."""

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from oracle import assert_same
from voltgrid.operators import incidents
from voltgrid.plans import pricing_jobs, report_jobs, report_sql
from voltgrid.sources import bus, sinks
from voltgrid.sources.tables import read_table

PAIRS = {
    "emergency_incidents": (report_jobs.emergency_incidents_job, report_sql.EMERGENCY_INCIDENTS_SQL),
    "dispatch_log_audit": (report_jobs.dispatch_log_audit_job, report_sql.DISPATCH_LOG_AUDIT_SQL),
    "saturation_report": (report_jobs.saturation_report_job, report_sql.SATURATION_REPORT_SQL),
    "command_compliance": (report_jobs.command_compliance_job, report_sql.COMMAND_COMPLIANCE_SQL),
    "station_herding_by_group": (report_jobs.station_herding_by_group_job, report_sql.STATION_HERDING_BY_GROUP_SQL),
}


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_equals_reference_sql(spark, folder, name):
    job, sql = PAIRS[name]
    assert_same(job(spark, folder), sql, folder, tol=1e-9)


def test_published_commands_can_be_read_back(spark, folder, tmp_path):
    commands = read_table(spark, folder, "commands").distinct()
    assert report_jobs.command_topic_publish_job(spark, folder).count() == commands.count()
    sinks.write_capture(sinks.command_records(commands), bus.COMMAND_TOPIC, str(tmp_path))
    columns = [c for c in commands.columns if c != "zone_id"]
    back = pricing_jobs.ingest_command_topic_job(spark, str(tmp_path)).select(*columns)
    want = commands.select(*columns)
    assert back.count() == want.count()
    assert want.exceptAll(back).count() == 0


def test_history_keeps_the_latest_prices(spark, folder):
    rows = defaultdict(list)
    for r in pricing_jobs.network_price_job(spark, folder).collect():
        if r.zone_id is not None and r.headline_price is not None:
            rows[r.zone_id].append((r.tick, r.headline_price, r.active_chargers or 0))
    want = {(z, t, f"{t % 96 // 4:02d}:{t % 4 * 15:02d}", p, a, k) for z, own in rows.items() for k, (t, p, a) in enumerate(sorted(own, reverse=True)[:120], 1)}
    assert {tuple(r) for r in pricing_jobs.network_price_history_job(spark, folder).collect()} == want


def test_profile_grows_by_one_observation_a_tick(spark, folder):
    profile = pricing_jobs.hourly_profile_as_of_tick_job(spark, folder).cache()
    per_tick = profile.groupBy("station_id", "tick").agg(F.sum("total_count").alias("n"), F.count("*").alias("hours"))
    assert per_tick.filter("n <> tick + 1 or hours <> 24").count() == 0
    last = {(r.station_id, r.hour): r.peak_count for r in profile.filter("tick = 191").collect()}
    peaks = defaultdict(int)
    for r in pricing_jobs.pricing_series_job(spark, folder).filter("price_state = 'peak'").collect():
        peaks[r.station_id, r.tick % 96 // 4] += 1
    assert last == {k: peaks[k] for k in last}


def test_regret_counts_every_priced_start(spark, folder):
    rows = report_jobs.price_regret_by_group_job(spark, folder).collect()
    starts = read_table(spark, folder, "commands").filter("action = 'START_CHARGING' and charging_price is not null").distinct()
    assert sum(r.priced_starts + r.unpriced_starts for r in rows) == starts.count()
    assert all(r.cheapest_eur <= r.paid_eur * 1.5 for r in rows)


def test_cars_that_share_two_stations_are_one_pair(spark):
    """Made-up starts in one tick: a and b share two stations, b and c a third, d is alone."""
    visits = {"a": "xy", "b": "xyz", "c": "z", "d": "w"}
    rows = [(car, 1, "ai", "START_CHARGING", "2026-03-02 08:00:00", station, 60.0) for car, stations in visits.items() for station in stations]
    commands = spark.createDataFrame(rows, "car_id string, zone_id long, car_group string, action string, ts string, station_id string, charging_price double")
    stations = spark.createDataFrame([("x", 40.0), ("y", 0.0)], "station_id string, base_price double")
    got = incidents.station_herding_by_group(commands.withColumn("ts", F.col("ts").cast("timestamp")), stations).collect()
    assert [tuple(r) for r in got] == [(1, "ai", 6, 2, 2 / 6, 1.5)]
