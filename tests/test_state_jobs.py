"""State steps write idempotent versions and readers see only committed ones."""

import os

from voltgrid.plans import state_jobs
from voltgrid.sources.tables import read_table


def test_versions_are_idempotent_and_ordered(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    store = state_jobs.StateStore(spark, folder, str(tmp_path))
    state_jobs.advance_clock(store, 40, 1)
    first = sorted(map(tuple, store.table("reservations").collect()))
    state_jobs.advance_clock(store, 40, 1)
    assert sorted(map(tuple, store.table("reservations").collect())) == first
    assert all(r[1] != 39 for r in first)
    state_jobs.advance_clock(store, 0, 2)
    assert store.table("reservations").count() == 0 and store.table("plans").count() == 0
    assert state_jobs.versions(store, "reservations") == [1, 2]
    # A step for version 2 reads version 1, so rerunning it gives the same table.
    assert store.table("reservations", before=2).count() == len(first)


def test_replay_learning_twice_gives_the_same_table(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    store = state_jobs.StateStore(spark, folder, str(tmp_path))
    log = read_table(spark, folder, "transitions")
    state_jobs.replay_learning(store, log, 1)
    once = sorted(map(tuple, store.table("q_table").collect()))
    state_jobs.replay_learning(store, log, 1)
    assert sorted(map(tuple, store.table("q_table").collect())) == once


def test_apply_tick_commands_writes_whole_vehicle_table(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    store = state_jobs.StateStore(spark, folder, str(tmp_path))
    state_jobs.apply_tick_commands(store, read_table(spark, folder, "commands"), 40, 1)
    new = store.table("vehicles")
    old = read_table(spark, folder, "vehicle_state")
    assert new.columns == old.columns and new.count() == old.count()
