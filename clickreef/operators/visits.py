"""Visit summaries: one row per visit with its counts, campaign and cart.

Both builders pre-aggregate events per (visit, cookie) *before* reaching
``shop_users``: the join to users then sees one row per visit and cookie
instead of one per event, and a crawler visit with millions of events is a
single row by the time it is shuffled to the join.

The cart list keeps (event_time, event_id, page_name) structs so that it can
be merged across partial aggregates and sorted once at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickreef.model import Clickstream, Vocabulary
from clickreef.operators.campaigns import attach_campaign
from clickreef.operators.lookups import with_event_names, with_pages

CART_ITEM = "struct<event_time:timestamp_ntz,event_id:bigint,page_name:string>"


def _name_is(name: str) -> Column:
    return F.col("event_name") == name


def cart_item(v: Vocabulary) -> Column:
    """A cart entry for Add to Cart rows on product pages, NULL otherwise."""
    return F.when(
        _name_is(v.add_to_cart) & F.col("product_id").isNotNull(),
        F.struct("event_time", "event_id", "page_name"),
    )


def render_cart(items: Column) -> Column:
    """Sort cart structs by (event_time, event_id) and join their page names by ', '.

    NULL when the cart is empty; no length cap.
    """
    ordered = F.array_sort(items)
    return F.when(
        F.size(ordered) > 0, F.array_join(F.transform(ordered, lambda x: x["page_name"]), ", ")
    )


def _partials(joined: DataFrame, v: Vocabulary, views: Column, keys: list[str]) -> DataFrame:
    """Per ``keys``: start, the five counts and the cart entries, as two partial row sets.

    Counts come from a hash aggregation over every row; cart entries from a
    separate aggregation over Add to Cart rows only, so the object aggregate
    that collects lists never sees the other rows. :func:`_combine` merges both.
    """
    counts = joined.groupBy(*keys).agg(
        F.min("event_time").alias("visit_start_time"),
        F.count_if(views).alias("page_views"),
        F.count_if(_name_is(v.add_to_cart)).alias("cart_adds"),
        F.count_if(_name_is(v.purchase)).alias("purchase"),
        F.count_if(_name_is(v.ad_impression)).alias("impressions"),
        F.count_if(_name_is(v.ad_click)).alias("click"),
    )
    item = cart_item(v)
    carts = joined.filter(item.isNotNull()).groupBy(*keys).agg(F.collect_list(item).alias("cart"))
    return counts.unionByName(carts, allowMissingColumns=True)


def _combine(partials: DataFrame, keys: list[str], extra=()) -> DataFrame:
    return partials.groupBy(*keys).agg(
        *extra,
        F.min("visit_start_time").alias("visit_start_time"),
        *[
            F.sum(c).cast("bigint").alias(c)
            for c in ["page_views", "cart_adds", "purchase", "impressions", "click"]
        ],
        F.flatten(F.collect_list("cart")).alias("cart"),
    )


def _finish(visits: DataFrame, cs: Clickstream, inclusive: bool) -> DataFrame:
    labelled = attach_campaign(visits, "visit_start_time", cs.campaigns, inclusive=inclusive)
    return labelled.select(
        "user_id",
        "visit_id",
        "visit_start_time",
        "page_views",
        "cart_adds",
        "purchase",
        "impressions",
        "click",
        F.col("campaign_name").alias("campaign"),
        render_cart(F.col("cart")).alias("cart_products"),
    )


def visit_summary(cs: Clickstream) -> DataFrame:
    """One row per (visit, user) by the classic report definition.

    Inner joins to event types, every ``shop_users`` row of the cookie and
    pages: unknown cookies, pages and types drop out, a cookie shared by two
    users gives two rows, and a repeated user row counts its events twice.
    ``page_views`` counts joined rows of every type, and the campaign window
    is strict at both ends.
    """
    v = cs.vocabulary
    events = cs.events.select("event_id", "visit_id", "cookie_id", "page_id", "event_type", "event_time")
    joined = with_pages(with_event_names(events, cs.event_types, "inner"), cs.pages, "inner")
    partials = _partials(joined, v, F.lit(True), ["visit_id", "cookie_id"])
    users = cs.users.select("cookie_id", "user_id")
    per_user = _combine(partials.join(users, "cookie_id", "inner"), ["visit_id", "user_id"])
    return _finish(per_user, cs, inclusive=False)


def visit_state(cs: Clickstream, events: DataFrame | None = None, by=()) -> DataFrame:
    """Mergeable per-visit state of the corrected summary, before rendering.

    Columns: ``by`` keys, ``visit_id``, ``user_id`` (lowest so far),
    ``visit_start_time``, the five counts and ``cart`` (unsorted (time, id,
    page) entries). States of the same visit merge with
    :func:`merge_visit_states`. ``by`` adds grouping columns of ``events``,
    e.g. an arrival day, to build many independent partial states at once.
    """
    v = cs.vocabulary
    src = events if events is not None else cs.events
    keys = [*by, "visit_id"]
    events = src.select(
        *by, "event_id", "visit_id", "cookie_id", "page_id", "event_type", "event_time"
    ).filter(F.col("visit_id").isNotNull())
    joined = with_pages(with_event_names(events, cs.event_types), cs.pages)
    partials = _partials(joined, v, _name_is(v.page_view), [*keys, "cookie_id"])
    users = lowest_user_per_cookie(cs.users)
    return _combine(
        partials.join(users, "cookie_id", "left"),
        keys,
        extra=[F.min("user_id").alias("user_id")],
    )


VISIT_COUNTS = ["page_views", "cart_adds", "purchase", "impressions", "click"]


STATE_COLUMNS = ["visit_id", "user_id", "visit_start_time", *VISIT_COUNTS, "cart"]


def merge_visit_states(*states: DataFrame) -> DataFrame:
    """Combine visit states by ``visit_id``: sums, minimums and concatenated carts."""
    union = states[0].select(*STATE_COLUMNS)
    for s in states[1:]:
        union = union.unionByName(s.select(*STATE_COLUMNS))
    return _combine(union, ["visit_id"], extra=[F.min("user_id").alias("user_id")]).select(
        *STATE_COLUMNS
    )


def render_visit_state(state: DataFrame, cs: Clickstream) -> DataFrame:
    """Visit summary rows from visit state: inclusive campaign days, rendered cart."""
    return _finish(state, cs, inclusive=True)


def visit_summary_corrected(cs: Clickstream, events: DataFrame | None = None) -> DataFrame:
    """One row per non-NULL visit with its lowest user, keeping unknown cookies.

    Every event row counts once; ``page_views`` counts Page View rows only; the
    campaign is the lowest one whose days include the start date.
    """
    return render_visit_state(visit_state(cs, events), cs)


def lowest_user_per_cookie(users: DataFrame) -> DataFrame:
    """``cookie_id`` -> lowest ``user_id``; one row per cookie."""
    return users.groupBy("cookie_id").agg(F.min("user_id").alias("user_id"))
