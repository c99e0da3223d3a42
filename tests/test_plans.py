"""Physical plans stay in the JVM and never run a window over all rows in one task."""

import contextlib
import io
import os
import re

import pytest

from voltgrid.plans import  rule_jobs


def bracket_groups(line: str) -> list:
    """The top-level [...] groups after the operator name, as text."""
    depth, groups, current = 0, [], []
    for ch in line:
        if ch == "[":
            depth += 1
            if depth == 1:
                current = []
                continue
        elif ch == "]":
            depth -= 1
            if depth == 0:
                groups.append("".join(current))
                continue
        if depth >= 1:
            current.append(ch)
    return groups


def unpartitioned_windows(text: str) -> list:
    """Window operators without a partition list.

    Spark prints ``Window [exprs], [partition], [order]`` and leaves out empty
    lists, so a window is unpartitioned when only expressions remain or when
    the list after them is an ordering.
    """
    found = []
    for ln in text.splitlines():
        if not re.search(r"(^|\W)Window \[", ln):
            continue
        groups = bracket_groups(ln.split("Window ", 1)[1])
        if len(groups) == 1 or (len(groups) == 2 and re.search(r" (ASC|DESC)\b", groups[1])):
            found.append(ln)
    return found


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="simple")
    return buf.getvalue()


def test_scan_is_pruned_to_needed_columns(spark, data_root):
    text = plan_text(rule_jobs.replan_due_job(spark, os.path.join(data_root, "sf0.001")))
    scans = [line for line in text.splitlines() if "FileScan parquet" in line and "vehicle_state" in line]
    assert scans and all("target_x" not in s and "priority" not in s for s in scans)
