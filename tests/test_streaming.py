"""Streaming, ingestion and incremental jobs agree with their batch definitions.

The event stream is the small table copy with NULLs, repeats and replays, split
by arrival time into four files and read one file per micro-batch.
"""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timedelta

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clickreef.model import EVENT_COLUMNS
from clickreef.operators import visits
from clickreef.operators.enrich import enriched_events
from clickreef.plans import incremental
from clickreef.sources.tables import load_clickstream
from tests.conftest import  rows_of_spark

PARTS = 4


def _split_by_arrival(src: str, dst: str, parts: int = PARTS) -> list[str]:
    table = pq.read_table(src)
    table = table.take(pc.sort_indices(table, sort_keys=[("received_time", "ascending")]))
    n = table.num_rows
    paths = []
    for i in range(parts):
        lo, hi = i * n // parts, (i + 1) * n // parts
        path = os.path.join(dst, f"events-{i}.parquet")
        pq.write_table(table.slice(lo, hi - lo), path)
        paths.append(path)
    return paths


@pytest.fixture(scope="module")
def stream_source(odd):
    folder = tempfile.mkdtemp(prefix="clickreef-stream-src-")
    _split_by_arrival(os.path.join(odd, "site_events.parquet"), folder)
    return folder


@pytest.fixture(scope="module")
def cs(spark, odd):
    return load_clickstream(spark, odd)


def _same(a, b):
    assert sorted(rows_of_spark(a), key=repr) == sorted(rows_of_spark(b), key=repr)


def _first_arrivals(cs):
    return cs.events.dropDuplicates(["event_id"])


def test_ingest_restart_stores_each_valid_row_as_often_as_it_occurs(spark, cs, odd):
    src = tempfile.mkdtemp(prefix="clickreef-ingest-src-")
    staging = tempfile.mkdtemp(prefix="clickreef-ingest-all-")
    paths = _split_by_arrival(os.path.join(odd, "site_events.parquet"), staging)
    out = tempfile.mkdtemp(prefix="clickreef-ingest-out-")
    for i, p in enumerate(paths):
        pq.write_table(pq.read_table(p), os.path.join(src, f"site_events-{i}.parquet"))
        if i in (0, 3):
            # Two runs on the same checkpoints, as after a stop.
            incremental.run_ingest(spark, cs, src, out, file_name="site_events-*.parquet")
    stored = spark.read.parquet(os.path.join(out, "events")).select(*EVENT_COLUMNS)
    checked = incremental.validate_events(cs.events, cs.event_types, cs.pages)
    want = checked.filter(F.col("reason").isNull()).select(*EVENT_COLUMNS)
    _same(stored, want)
    quarantined = spark.read.parquet(os.path.join(out, "quarantine"))
    assert quarantined.filter(F.col("reason").isNull()).count() == 0
    assert quarantined.count() + stored.count() == cs.events.count()


def test_upsert_tracks_rows_received_so_far(spark, cs):
    root = tempfile.mkdtemp(prefix="clickreef-upsert-")
    days = incremental.received_days(cs.events)
    store = incremental.VisitSummaryStore(spark, cs, root)

    def received_until(day):
        edge = F.lit((day + timedelta(days=1)).isoformat()).cast("timestamp_ntz")
        return cs.events.filter(F.col("received_time") < edge)

    store.apply_backlog(cs.events, days[:120])
    _same(store.table(), visits.visit_summary_corrected(cs, received_until(days[119])))
    assert store.apply(days[120], incremental.batch_of(cs.events, days[120]))
    _same(store.table(), visits.visit_summary_corrected(cs, received_until(days[120])))
    before = rows_of_spark(store.table())
    assert not store.apply(days[120], incremental.batch_of(cs.events, days[120]))
    assert sorted(before, key=repr) == sorted(rows_of_spark(store.table()), key=repr)
    store.compact()
    assert sorted(before, key=repr) == sorted(rows_of_spark(store.table()), key=repr)
    final = incremental.run_upsert(spark, cs, root)
    _same(final, visits.visit_summary_corrected(cs))


def test_upsert_keeps_a_day_applied_after_later_days_were_compacted(spark, cs):
    store = incremental.VisitSummaryStore(spark, cs, tempfile.mkdtemp(prefix="clickreef-upsert-"))
    days = incremental.received_days(cs.events)[:4]
    until = F.lit((days[-1] + timedelta(days=1)).isoformat()).cast("timestamp_ntz")
    want = visits.visit_summary_corrected(cs, cs.events.filter(F.col("received_time") < until))
    store.apply_backlog(cs.events, [days[0], *days[2:]])
    store.compact()
    assert store.apply(days[1], incremental.batch_of(cs.events, days[1]))
    _same(store.table(), want)
    store.compact()
    _same(store.table(), want)


@pytest.fixture(scope="module")
def folder_table(sf0001):
    """The small tables with the events split into several files in a folder of the table's name."""
    folder = tempfile.mkdtemp(prefix="clickreef-folder-table-")
    for table in ("event_types", "page_hierarchy", "shop_users", "campaigns"):
        os.symlink(os.path.join(sf0001, f"{table}.parquet"), os.path.join(folder, f"{table}.parquet"))
    os.mkdir(os.path.join(folder, "site_events.parquet"))
    _split_by_arrival(os.path.join(sf0001, "site_events.parquet"), os.path.join(folder, "site_events.parquet"))
    return folder
