"""Which pages visitors reach from one another, and over how many clicks."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickreef.functions.text import is_blank
from clickreef.model import Clickstream
from clickreef.operators.cleaning import ACTION_KEY, deduplicate_events
from clickreef.operators.lookups import with_event_names, with_pages
from clickreef.operators.sequences import time_slice
from clickreef.session import checkpointed


def page_views(cs: Clickstream) -> DataFrame:
    """The page views of visits, without copies.

    Copies agree in type, page and visit, so only page views are compared, without the columns that no trip needs.
    """
    named = with_event_names(cs.events, cs.event_types, "inner").where(F.col("event_name") == cs.vocabulary.page_view)
    views = with_pages(named.where(~is_blank("visit_id")), cs.pages, "inner", columns=["page_name"])
    return deduplicate_events(views.select("event_id", *ACTION_KEY))


def numbered_views(views: DataFrame, slice_hours: int = 24) -> DataFrame:
    """``visit_id``, ``slice``, ``page_id`` and ``place`` in the visit; directly repeated views of a page count once.

    Views are put in order within time slices, so a visit of any length is spread over tasks.
    """
    views = views.select("visit_id", "page_id", time_slice("event_time", slice_hours).alias("slice"), F.struct("event_time", "event_id").alias("key"))
    ends = views.groupBy("visit_id", "slice").agg(F.max_by("page_id", "key").alias("end"))
    across = Window.partitionBy("visit_id").orderBy("slice")
    before = ends.select("visit_id", "slice", F.lag("end").over(across).alias("before"))
    inside = Window.partitionBy("visit_id", "slice").orderBy("key")
    seen = views.join(before, ["visit_id", "slice"]).withColumn("previous", F.coalesce(F.lag("page_id").over(inside), "before"))
    changed = seen.where("previous is null or previous <> page_id").select("visit_id", "slice", "page_id", F.row_number().over(inside).alias("nth"))
    sizes = changed.groupBy("visit_id", "slice").agg(F.count(F.lit(1)).alias("size"))
    earlier = F.coalesce(F.sum("size").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = sizes.select("visit_id", "slice", earlier.alias("offset"))
    return changed.join(offsets, ["visit_id", "slice"]).select("visit_id", "slice", "page_id", (F.col("nth") + F.col("offset")).alias("place"))


def trips(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every trip that ends in a slice. The pages seen so far are held in the order of their latest views."""
    current, latest = None, {}
    for batch in batches:
        found = []
        for visit, part, place, page, earlier in zip(*(c.to_pylist() for c in batch.columns)):
            if (visit, part) != current:
                current, latest = (visit, part), {}
            if not earlier:
                for other in reversed(latest):
                    if other == page:
                        break
                    found.append((visit, other, page, place - latest[other]))
            latest.pop(page, None)
            latest[page] = place
        columns = list(zip(*found)) or [()] * 4
        kinds = [pa.string(), pa.int32(), pa.int32(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["visit_id", "from_page_id", "to_page_id", "clicks"])


def navigation_detours(cs: Clickstream) -> DataFrame:
    """Per ordered pair of pages, the trips from one to the other within a visit, and their clicks.

    A trip leads from a view of a page to the next view of another one, with neither of them in between. Each time
    slice of a visit starts with the latest earlier view of every page, so slices are worked on by themselves.
    """
    numbered = checkpointed(numbered_views(page_views(cs)))
    last = numbered.groupBy("visit_id", F.col("slice").alias("old"), "page_id").agg(F.max("place").alias("place"))
    carried = numbered.select("visit_id", "slice").distinct().join(last, "visit_id").where("old < slice")
    carried = carried.groupBy("visit_id", "slice", "page_id").agg(F.max("place").alias("place"))
    columns = ["visit_id", "slice", "place", "page_id"]
    stream = numbered.select(*columns, F.lit(False).alias("earlier")).union(carried.select(*columns, F.lit(True)))
    found = stream.repartition("visit_id", "slice").sortWithinPartitions("visit_id", "slice", "place").mapInArrow(
        trips, "visit_id string, from_page_id int, to_page_id int, clicks bigint"
    )
    pair = ["from_page_id", "to_page_id"]
    per_visit = found.groupBy("visit_id", *pair).agg(F.count(F.lit(1)).alias("trips"), F.count_if(F.col("clicks") == 1).alias("direct"), F.sum("clicks").alias("clicks"))
    return per_visit.groupBy(*pair).agg(
        F.count(F.lit(1)).alias("visits"), F.sum("trips").alias("trips"), F.sum("direct").alias("direct_trips"), (F.sum("clicks") / F.sum("trips")).alias("avg_clicks")
    )
