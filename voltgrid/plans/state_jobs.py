"""Steps that advance the persisted fleet state as numbered table versions.

Each step reads the latest committed version of the tables it needs (or the
initial tables of the data folder), computes the next state with the
operators, and writes it as an explicit version number. Rerunning a step with
the same version rewrites the same rows, so a retried step is harmless, and
readers only ever see committed versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltgrid.config import DEFAULT, FleetConfig
from voltgrid.operators import board, policy, rules, telemetry
from voltgrid.sources.tables import read_table
from voltgrid.sources.versioned import VersionedTable

INITIAL = {"vehicles": "vehicle_state", "plans": "plans", "reservations": "reservations", "q_table": "q_table"}


class StateStore:
    """Latest committed versions of the state tables, falling back to the initial data."""

    def __init__(self, spark: SparkSession, data_dir: str, root: str):
        self.spark, self.data_dir, self.root = spark, data_dir, root

    def table(self, name: str, before: int | None = None) -> DataFrame:
        versioned = VersionedTable(self.spark, self.root, name)
        v = versioned.latest(before=before)
        if v is None:
            return read_table(self.spark, self.data_dir, INITIAL[name])
        return versioned.read(v)

    def commit(self, name: str, df: DataFrame, version: int, **info) -> None:
        VersionedTable(self.spark, self.root, name).write(df, version, **info)


def advance_clock(store: StateStore, slot: int, version: int) -> None:
    """Drop the slot just passed from the board; at midnight clear board and plans."""
    res = board.expire(store.table("reservations", version).select(*board.BOARD_COLUMNS), slot)
    plans = board.expire_plans(store.table("plans", version), slot)
    store.commit("reservations", res, version, slot=slot)
    store.commit("plans", plans, version, slot=slot)


def release_due(store: StateStore, slot: int, version: int, cfg: FleetConfig = DEFAULT) -> None:
    """Remove the board entries of cars whose plans must be redone."""
    plans = store.table("plans", version)
    due = rules.replan_due(store.table("vehicles", version), plans, slot, cfg)
    res = board.release(store.table("reservations", version).select(*board.BOARD_COLUMNS), plans, due)
    store.commit("reservations", res, version, slot=slot)


def book_plans(store: StateStore, new_plans: DataFrame, version: int) -> None:
    """Insert new plans into the board and upsert them into the plan table, keyed by car."""
    res = board.book(store.table("reservations", version), new_plans)
    kept = store.table("plans", version).join(new_plans.select("car_id"), "car_id", "left_anti")
    plans = kept.unionByName(new_plans.select(*kept.columns))
    store.commit("reservations", res, version)
    store.commit("plans", plans, version)


def apply_tick_commands(store: StateStore, commands: DataFrame, tick: int, version: int,
                        cfg: FleetConfig = DEFAULT) -> None:
    """Apply a tick's starts and stops to the vehicle table and write it as a version."""
    vehicles = store.table("vehicles", version)
    changed = rules.apply_charge(vehicles, commands.distinct(), tick, cfg)
    keep = [c for c in vehicles.columns if c not in changed.columns or c == "car_id"]
    store.commit("vehicles", vehicles.select(*keep).join(changed, "car_id").select(*vehicles.columns), version,
                 tick=tick)


def merge_telemetry(store: StateStore, reports: DataFrame, version: int) -> None:
    """Merge a batch of telemetry into the vehicle table as a new version."""
    store.commit("vehicles", telemetry.vehicle_state_upsert(store.table("vehicles", version), reports), version)


def replay_learning(store: StateStore, transitions: DataFrame, version: int, cfg: FleetConfig = DEFAULT) -> None:
    """Fold a transition log into the Q-table and write it as a new version.

    The log is applied to the version before ``version``, so replaying the same
    log for the same version neither loses nor repeats updates.
    """
    store.commit("q_table", policy.q_learning_replay(store.table("q_table", version), transitions, cfg), version)


def versions(store: StateStore, name: str) -> list[int]:
    return VersionedTable(store.spark, store.root, name).versions()
