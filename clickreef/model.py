"""Schemas, the input bundle and the shop vocabulary.

Every input has an explicit schema so that reads never infer types, and the
operators take a :class:`Clickstream` bundle instead of loose DataFrames.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import types as T

SITE_EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("visit_id", T.StringType()),
        T.StructField("cookie_id", T.StringType()),
        T.StructField("page_id", T.IntegerType()),
        T.StructField("event_type", T.IntegerType()),
        T.StructField("event_label", T.StringType()),
        T.StructField("event_time", T.TimestampNTZType()),
        T.StructField("received_time", T.TimestampNTZType()),
        T.StructField("page_url", T.StringType()),
    ]
)

SHOP_USERS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("cookie_id", T.StringType()),
        T.StructField("start_date", T.StringType()),
        T.StructField("age_band", T.StringType()),
        T.StructField("country_code", T.StringType()),
    ]
)

EVENT_TYPES_SCHEMA = T.StructType(
    [
        T.StructField("event_type", T.IntegerType()),
        T.StructField("event_name", T.StringType()),
    ]
)

PAGE_HIERARCHY_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.IntegerType()),
        T.StructField("page_name", T.StringType()),
        T.StructField("product_category", T.StringType()),
        T.StructField("product_id", T.IntegerType()),
    ]
)

CAMPAIGNS_SCHEMA = T.StructType(
    [
        T.StructField("campaign_id", T.IntegerType()),
        T.StructField("products", T.IntegerType()),
        T.StructField("campaign_name", T.StringType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
    ]
)

LOOKUP_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

EVENT_COLUMNS = [f.name for f in SITE_EVENTS_SCHEMA.fields]

# Visit summary layout shared by the batch, incremental and streaming builders.
VISIT_SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("visit_id", T.StringType()),
        T.StructField("visit_start_time", T.TimestampNTZType()),
        T.StructField("page_views", T.LongType()),
        T.StructField("cart_adds", T.LongType()),
        T.StructField("purchase", T.LongType()),
        T.StructField("impressions", T.LongType()),
        T.StructField("click", T.LongType()),
        T.StructField("campaign", T.StringType()),
        T.StructField("cart_products", T.StringType()),
    ]
)

FUNNEL_COUNTS = ["page_views", "cart_adds", "cart_add_not_purchase", "cart_add_purchase"]


@dataclass(frozen=True)
class Vocabulary:
    """Canonical event names and the fixed pages the reports refer to."""

    page_view: str = "Page View"
    add_to_cart: str = "Add to Cart"
    purchase: str = "Purchase"
    ad_impression: str = "Ad Impression"
    ad_click: str = "Ad Click"
    checkout_page: int = 12


DEFAULT_VOCABULARY = Vocabulary()


@dataclass(frozen=True)
class Clickstream:
    """The five inputs of every clickstream job.

    ``events`` and ``users`` grow with traffic. ``event_types``, ``pages``
    and ``campaigns`` are fixed-size lookups (a handful of rows each); joins
    to them carry no hint, so Spark's size check decides: it broadcasts a side
    measured under ``spark.sql.autoBroadcastJoinThreshold`` and shuffles any
    larger one.
    """

    events: DataFrame
    users: DataFrame
    event_types: DataFrame
    pages: DataFrame
    campaigns: DataFrame
    vocabulary: Vocabulary = DEFAULT_VOCABULARY

    def with_events(self, events: DataFrame) -> "Clickstream":
        return Clickstream(
            events, self.users, self.event_types, self.pages, self.campaigns, self.vocabulary
        )

    def with_lookups(
        self, event_types: DataFrame, pages: DataFrame, campaigns: DataFrame
    ) -> "Clickstream":
        return Clickstream(
            self.events, self.users, event_types, pages, campaigns, self.vocabulary
        )
