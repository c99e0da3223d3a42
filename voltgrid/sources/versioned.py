"""Tables kept as numbered versions with commit markers.

A writer writes version ``v`` into its own folder, then writes a small commit
marker. Readers only see committed versions, so a job that dies mid-write
leaves the previous version in place, and rerunning the same version
overwrites its folder with the same rows (idempotent retries). Tables and
markers lie on whatever file system the root names, so a session on another
machine finds them.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession

from voltgrid.session import file_system


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str, name: str):
        self.spark, self.root, self.name = spark, root, name

    @property
    def folder(self) -> str:
        return os.path.join(self.root, self.name)

    def _markers(self) -> str:
        return os.path.join(self.folder, "_commits")

    def versions(self) -> list[int]:
        files, markers = file_system(self.spark, self._markers())
        if not files.exists(markers):
            return []
        names = [f.getPath().getName() for f in files.listStatus(markers)]
        return sorted(int(name.removesuffix(".json")) for name in names if name.endswith(".json"))

    def latest(self, before: int | None = None) -> int | None:
        done = [v for v in self.versions() if before is None or v < before]
        return done[-1] if done else None

    def path(self, version: int) -> str:
        return os.path.join(self.folder, f"version={version}")

    def write(self, df: DataFrame, version: int, **info) -> None:
        df.write.mode("overwrite").parquet(self.path(version))
        files, marker = file_system(self.spark, os.path.join(self._markers(), f"{version}.json"))
        out = files.create(marker, True)
        out.write(bytearray(json.dumps({"version": version, **info}), "utf-8"))
        out.close()

    def read(self, version: int | None = None) -> DataFrame | None:
        v = self.latest() if version is None else version
        return None if v is None else self.spark.read.parquet(self.path(v))


def write_next_version(spark: SparkSession, root: str, name: str, df: DataFrame, **info) -> int:
    """Write ``df`` as the next version of table ``name`` under ``root``; returns the version."""
    table = VersionedTable(spark, root, name)
    last = table.latest()
    version = 0 if last is None else last + 1
    table.write(df, version, **info)
    return version
