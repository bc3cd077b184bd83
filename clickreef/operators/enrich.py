"""The wide event table: every event decoded with type, page, user and campaign.

All joins are left joins so no event is lost. Every join is left to Spark's
size check: the lookups are broadcast because they are tiny, and
``shop_users`` is broadcast only while its measured size allows; otherwise it
is a sort-merge join in which adaptive execution splits a hot cookie's
partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickreef.functions.text import day_first_date
from clickreef.model import EVENT_COLUMNS, Clickstream
from clickreef.operators.lookups import with_event_names, with_pages

ENRICHED_EXTRA = [
    "event_name",
    "page_name",
    "product_category",
    "product_id",
    "start_date",
    "user_id",
    "campaign_id",
    "campaign_name",
    "end_date",
]


def enriched_events(cs: Clickstream, dated: bool = False, events: DataFrame | None = None) -> DataFrame:
    """Join each event to its type, page, every user row of its cookie and campaign rows.

    In the classic table (``dated=False``) a campaign row joins on the page's product
    alone, whatever the date. ``dated=True`` also requires the event's date to
    lie between the campaign's start and end dates, both included.
    ``start_date`` is the user row's exported start date read as a day-first date.
    """
    src = events if events is not None else cs.events
    users = cs.users.select(
        F.col("cookie_id").alias("_user_cookie"),
        day_first_date("start_date").alias("start_date"),
        "user_id",
    )
    # Many users mean a shuffle of all events, so the names are added after it.
    with_users = src.join(users, src["cookie_id"] == users["_user_cookie"], "left")
    decoded = with_pages(with_event_names(with_users, cs.event_types), cs.pages)
    camp = cs.campaigns.select(
        F.col("products").alias("_camp_product"),
        "campaign_id",
        "campaign_name",
        F.col("start_date").alias("_camp_start"),
        "end_date",
    )
    cond = decoded["product_id"] == camp["_camp_product"]
    if dated:
        day = F.to_date(decoded["event_time"])
        cond = cond & (day >= camp["_camp_start"]) & (day <= camp["end_date"])
    joined = decoded.join(camp, cond, "left")
    return joined.select(*EVENT_COLUMNS, *ENRICHED_EXTRA)
