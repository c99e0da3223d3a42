"""The pooled routing policy against plain sweeps over the same transitions."""

import os

import pandas as pd
import pytest

from voltgrid.operators import policy

LOG = "car_id string, step long, state_id int, action int, reward double, next_state_id int"


def test_a_state_that_returns_to_itself(spark):
    rows = [("a", 1, 5, 2, 3.0, 5), ("a", 1, 5, 2, 3.0, 5), ("b", 1, 8, 0, -1.0, 9)]
    got = {r.state_id: r for r in policy.pooled_policy(spark.createDataFrame(rows, LOG)).collect()}
    assert (got[5].updates, got[5].is_best) == (1, True) and got[5].q == pytest.approx(20, abs=1e-5)
    assert (got[8].q, got[8].is_best) == (-1.0, False)
    assert policy.pooled_policy(spark.createDataFrame([], LOG)).count() == 0
