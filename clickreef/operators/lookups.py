"""Decode events with the fixed-size lookups.

``event_types`` and ``page_hierarchy`` are configuration-sized tables (one row
per event type or site page). The joins carry no broadcast hint: Spark checks
the measured size of each side (``spark.sql.autoBroadcastJoinThreshold``, and
again at run time with adaptive execution), broadcasts the lookup because it
is tiny, and would fall back to a shuffle join if one ever grew past the
threshold. Either way the fact table is never shuffled just to decode it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_event_names(events: DataFrame, event_types: DataFrame, how: str = "left") -> DataFrame:
    """Add ``event_name`` by event type code; ``how='inner'`` drops unknown codes."""
    types = event_types.select("event_type", "event_name")
    return events.join(types, "event_type", how)


def with_pages(events: DataFrame, pages: DataFrame, how: str = "left", columns=None) -> DataFrame:
    """Add page attributes by ``page_id``; ``how='inner'`` drops NULL and unknown pages."""
    cols = columns or ["page_name", "product_category", "product_id"]
    return events.join(pages.select("page_id", *cols), "page_id", how)


def section_of(page_name, product_category) -> "F.Column":
    """A page's site section: its product category, else the page name."""
    return F.coalesce(F.col(product_category), F.col(page_name))
