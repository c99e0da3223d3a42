"""Strict records, ranks of tables with further columns, salted merges, versions under a URI."""

import json

from pyspark.sql import functions as F

from voltgrid.operators.keyed import rank_within
from voltgrid.operators.telemetry import vehicle_state_upsert
from voltgrid.sources import bus
from voltgrid.sources.tables import read_table
from voltgrid.sources.versioned import VersionedTable


def test_records_with_odd_numbers_or_trailing_text_are_bad(spark):
    good = json.dumps({"id": "h_car_1", "current_soc": 0.5})
    # Deliberately damaged records, made up for the test.
    values = [good, f" {good}\n", good.replace("0.5", '"NaN"'), good.replace("0.5", "NaN"), good + " xyz", good + good, good + "," + good, "[" + good + "]", "", None]
    rows = [(bus.TELEMETRY_TOPIC, 0, i, None, None, v) for i, v in enumerate(values)]
    table = spark.createDataFrame(rows, "topic string, kpartition int, koffset long, kts timestamp, kkey string, value string")
    assert sorted(r.koffset for r in bus.good_records(table, bus.TELEMETRY_TOPIC).collect()) == [0, 1]
    health = bus.topic_health(table).first()
    assert (health.n_records, health.n_bad) == (10, 7)


def test_ranks_with_an_extra_column(spark):
    n = 400_000
    table = spark.range(n).select((F.col("id") % 3).alias("g"), F.xxhash64("id").alias("k"), F.rand(1).alias("extra"))
    got = rank_within(table, "g", ["k"]).groupBy("g").agg(F.count("*").alias("n"), F.countDistinct("rank").alias("d"), F.max("rank").alias("top")).collect()
    assert sum(r.n for r in got) == n and all(r.n == r.d == r.top for r in got)


def test_a_hot_car_is_folded_in_parts(spark, small_dir):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        merged = vehicle_state_upsert(read_table(spark, small_dir, "vehicle_state"), read_table(spark, small_dir, "telemetry"))
        plan = merged._jdf.queryExecution().optimizedPlan().toString(), merged._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    exchanges = [line for line in plan[1].splitlines() if "Exchange hashpartitioning(car_id" in line]
    assert any("_salt" in line for line in exchanges) and any("_salt" not in line for line in exchanges)


def test_versions_under_a_uri(spark, tmp_path):
    root = tmp_path.as_uri()
    table = VersionedTable(spark, root, "cars")
    assert table.versions() == [] and table.read() is None
    for version in (0, 1, 1):
        table.write(spark.range(version + 1), version, tick=version)
    again = VersionedTable(spark.newSession(), root, "cars")
    assert again.versions() == [0, 1] and again.latest(before=1) == 0 and again.read().count() == 2
