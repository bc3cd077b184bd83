"""Ordered steps split by time slice equal a plain per-visit ordering.

Rows are made up for the test: visits that cross many hour slices, share
timestamps, repeat rows and sit alone in a slice.
"""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from clickreef.operators.sequences import consecutive_pairs, first_steps, rows_before_first


def _rows(seed: int = 3):
    rng = random.Random(seed)
    rows = []
    eid = 0
    start = dt.datetime(2025, 3, 30, 22, 0)
    for visit in ("long", "short", "ties", "single"):
        n = {"long": 400, "short": 3, "ties": 40, "single": 1}[visit]
        t = start
        for _ in range(n):
            eid += 1
            if visit == "ties":
                t = start + dt.timedelta(hours=rng.choice([0, 0, 1, 5]))
            else:
                t = t + dt.timedelta(minutes=rng.choice([1, 7, 55, 130, 600]))
            rows.append((visit, t, eid, rng.choice("ABCDE")))
            if rng.random() < 0.1:
                rows.append((visit, t, eid, rows[-1][3]))  # an exact repeat
    return rows


def _expected_pairs(rows):
    out = []
    by_visit = {}
    for v, t, e, x in rows:
        by_visit.setdefault(v, []).append((t, e, x))
    for steps in by_visit.values():
        steps.sort()
        out += [(a[2], b[2]) for a, b in zip(steps, steps[1:])]
    return sorted(out)


def test_pairs_across_slices_equal_plain_order(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "visit_id string, event_time timestamp_ntz, event_id bigint, x string")
    for hours in (1, 3, 24):
        got = consecutive_pairs(df, "visit_id", ["x"], slice_hours=hours).collect()
        assert sorted((r["first"]["x"], r["second"]["x"]) for r in got) == _expected_pairs(rows)


def test_first_steps_across_slices_equal_plain_order(spark):
    rows = _rows(seed=11)
    df = spark.createDataFrame(rows, "visit_id string, event_time timestamp_ntz, event_id bigint, x string")
    want = {}
    for v, t, e, x in sorted(rows, key=lambda r: (r[0], r[1], r[2], r[3])):
        want.setdefault(v, []).append(x)
    got = {r["visit_id"]: r["steps"] for r in first_steps(df, "visit_id", "x", 5).collect()}
    assert got == {v: xs[:5] for v, xs in want.items()}


def test_rows_before_first_match_in_any_slice(spark):
    """Visits made up for the test: a match some hours in, at the start, at a shared moment, or never."""
    start = dt.datetime(2025, 1, 1, 0, 50)
    rows = [(v, start + dt.timedelta(minutes=7 * i), i, v in "abc" and i in match) for v, match in
            {"a": (40, 55), "b": (0,), "c": (8,), "d": ()}.items() for i in range(60)]
    rows.append(("c", start + dt.timedelta(minutes=56), 5, False))
    events = spark.createDataFrame(rows, "visit_id string, event_time timestamp_ntz, event_id bigint, hit boolean")
    got = rows_before_first(events, events, F.col("hit")).groupBy("visit_id").count().collect()
    assert {tuple(r) for r in got} == {("a", 40), ("c", 9), ("d", 60)}
