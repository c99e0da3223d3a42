"""Live bills equal the batch price lookup, whatever order the rows arrive in."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from voltgrid.plans import pricing_jobs, stream_jobs
from voltgrid.streaming.billing_stream import live_billing_stream


def _bills(df):
    return {(r.car_id, r.day): (r.starts, r.charged_eur, r.live_eur, r.unpriced_starts) for r in df.collect()}


def _by_lookup(spark, folder):
    starts = pricing_jobs.live_price_lookup_job(spark, folder)
    cost = lambda price: F.sum(F.coalesce(price, F.lit(0.0)) * 2.75 / 1000)
    bills = _bills(starts.groupBy("car_id", F.to_date("ts").alias("day")).agg(
        F.count("*").alias("starts"), cost("charging_price").alias("charged_eur"), cost("live_price").alias("live_eur"),
        F.count_if(F.col("source") != "live").alias("unpriced_starts")))
    return {k: pytest.approx(v) for k, v in bills.items()}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_bills_equal_the_batch_lookup(spark, data_root, name):
    folder = os.path.join(data_root, name)
    assert _bills(stream_jobs.live_billing_stream_job(spark, folder)) == _by_lookup(spark, folder)


def test_late_and_repeated_rows_in_later_batches_and_runs(spark, data_root, tmp_path):
    """Rows arrive shuffled over three files, a tenth of them again in each, and the last file only after a restart."""
    source, folder = os.path.join(data_root, "sf0.001"), str(tmp_path / "data")
    late = []
    for name in ("stations", "commands", "bus_messages"):
        df = pd.read_parquet(f"{source}/{name}.parquet")
        path = f"{folder}/{name}.parquet"
        os.makedirs(path)
        if name == "stations":
            df.to_parquet(f"{path}/all.parquet", index=False)
            continue
        mixed = df.sample(frac=1, random_state=5)
        for i in range(3):
            part = pd.concat([mixed.iloc[i::3], mixed.iloc[::10]])
            if i < 2:
                part.to_parquet(f"{path}/part-{i}.parquet", index=False)
            else:
                late.append((part, f"{path}/part-{i}.parquet"))
    work = str(tmp_path / "run")
    assert _bills(live_billing_stream(spark, folder, work, max_files=1)) == _by_lookup(spark, folder)
    for part, path in late:
        part.to_parquet(path, index=False)
    want = _by_lookup(spark, source)
    assert _bills(live_billing_stream(spark, folder, work, max_files=1)) == want
    assert _bills(live_billing_stream(spark, folder, work, max_files=1)) == want
