"""Price and status messages carry profiles and agent statistics that agree with the batch reports."""

import json
import os
from collections import Counter

import pytest
from voltgrid.plans import dispatch_jobs, pricing_jobs


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_price_messages_carry_the_hourly_profiles(spark, folder):
    messages = {(r.zone_id, r.tick): json.loads(r.value) for r in dispatch_jobs.price_message_build_job(spark, folder).collect()}
    seen, peaks = Counter(), Counter()
    series = pricing_jobs.pricing_series_job(spark, folder).orderBy("tick").collect()
    for r in series:
        hour = str(r.tick % 96 // 4)
        for key in (r.station_id, r.zone_id):
            seen[key, hour] += 1
            peaks[key, hour] += r.price_state == "peak"
        own = messages[r.zone_id, r.tick]["stations"][r.station_id]
        assert own["current_price"] == r.current_price
        assert own["hourly_profile"][hour] == {"peak_count": peaks[r.station_id, hour], "total_count": seen[r.station_id, hour]}
        assert len(own["hourly_profile"]) == 24
    last = series[-1].tick
    for (zone, tick), message in messages.items():
        if tick == last:
            assert all(c == {"peak_count": peaks[zone, h], "total_count": seen[zone, h]} for h, c in message["hourly_profile"].items())
