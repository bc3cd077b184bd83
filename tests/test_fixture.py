"""Hand-built edge cases with values worked out by hand.

All rows here are made up for the test. Visits:

* v1 (cookie c1, user 1), 2024-01-03 10:00: views and adds Salmon then
  Kingfish, then purchases.
* v2 (cookie c2, user 1), 2024-01-08 09:00 -- the last day of campaign A:
  views Salmon and adds it twice, never purchases.
* v3 (cookie c3, shared by users 2 and 3), 2024-01-09 00:00:00 exactly -- the
  first instant of campaign B: views and adds Caviar, purchases.
* v4 (cookie c9, in no user row), 2024-01-05 12:00: views and adds Salmon.
"""

from __future__ import annotations

import datetime as dt

import pytest

from clickreef.model import (
    CAMPAIGNS_SCHEMA,
    EVENT_TYPES_SCHEMA,
    PAGE_HIERARCHY_SCHEMA,
    SHOP_USERS_SCHEMA,
    SITE_EVENTS_SCHEMA,
    Clickstream,
)
from clickreef.operators import funnel, markov, reports, visits


def _events():
    rows = []
    specs = [
        ("v1", "c1", dt.datetime(2024, 1, 3, 10), [(3, 1), (3, 2), (4, 1), (4, 2), (13, 3)]),
        ("v2", "c2", dt.datetime(2024, 1, 8, 9), [(3, 1), (3, 2), (3, 2)]),
        ("v3", "c3", dt.datetime(2024, 1, 9, 0), [(6, 1), (6, 2), (13, 3)]),
        ("v4", "c9", dt.datetime(2024, 1, 5, 12), [(3, 1), (3, 2)]),
    ]
    eid = 0
    for visit, cookie, start, steps in specs:
        for i, (page, etype) in enumerate(steps):
            eid += 1
            t = start + dt.timedelta(minutes=i)
            rows.append((eid, visit, cookie, page, etype, None, t, t + dt.timedelta(seconds=2), "https://shop.test/"))
    return rows


@pytest.fixture(scope="module")
def cs(spark):
    pages = [
        (1, "Home", None, None),
        (3, "Salmon", "Fish", 1),
        (4, "Kingfish", "Fish", 2),
        (6, "Caviar", "Luxury", 4),
        (12, "Checkout", None, None),
        (13, "Confirmation", None, None),
    ]
    types = [(1, "Page View"), (2, "Add to Cart"), (3, "Purchase"), (4, "Ad Impression"), (5, "Ad Click")]
    campaigns = [
        (1, 1, "Camp A", dt.date(2024, 1, 1), dt.date(2024, 1, 8)),
        (1, 2, "Camp A", dt.date(2024, 1, 1), dt.date(2024, 1, 8)),
        (2, 4, "Camp B", dt.date(2024, 1, 9), dt.date(2024, 1, 16)),
    ]
    users = [(1, "c1", "01-01-2024", None, None), (1, "c2", "01-01-2024", None, None),
             (2, "c3", "01-01-2024", None, None), (3, "c3", "01-01-2024", None, None)]
    return Clickstream(
        events=spark.createDataFrame(_events(), SITE_EVENTS_SCHEMA),
        users=spark.createDataFrame(users, SHOP_USERS_SCHEMA),
        event_types=spark.createDataFrame(types, EVENT_TYPES_SCHEMA),
        pages=spark.createDataFrame(pages, PAGE_HIERARCHY_SCHEMA),
        campaigns=spark.createDataFrame(campaigns, CAMPAIGNS_SCHEMA),
    )


def _by(df, key):
    return {r[key]: tuple(r)[1:] for r in df.collect()}


def test_product_funnel_counts_exactly_one_add_classic(cs):
    got = _by(funnel.product_funnel(cs), "page_name")
    assert got == {"Salmon": (3, 4, 1, 1), "Kingfish": (1, 1, 0, 1), "Caviar": (1, 1, 0, 1)}


def test_product_funnel_corrected_counts_repeated_adds(cs):
    got = _by(funnel.product_funnel(cs, corrected=True), "page_name")
    assert got["Salmon"] == (3, 4, 2, 1)


def test_category_funnel_sums_the_product_rows(cs):
    got = _by(funnel.category_funnel(cs), "product_category")
    assert got == {"Fish": (4, 5, 1, 2), "Luxury": (1, 1, 0, 1)}


def test_visit_summary_classic(cs):
    rows = {(r["visit_id"], r["user_id"]): r for r in visits.visit_summary(cs).collect()}
    assert set(rows) == {("v1", 1), ("v2", 1), ("v3", 2), ("v3", 3)}
    v1 = rows[("v1", 1)]
    assert (v1["page_views"], v1["cart_adds"], v1["purchase"], v1["campaign"]) == (5, 2, 1, "Camp A")
    assert v1["cart_products"] == "Salmon, Kingfish"
    # Strict bounds: the last day of A and the first instant of B fall outside.
    assert rows[("v2", 1)]["campaign"] is None
    assert rows[("v3", 2)]["campaign"] is None
    assert rows[("v2", 1)]["cart_products"] == "Salmon, Salmon"


def test_visit_summary_corrected(cs):
    rows = {r["visit_id"]: r for r in visits.visit_summary_corrected(cs).collect()}
    assert set(rows) == {"v1", "v2", "v3", "v4"}
    assert rows["v1"]["page_views"] == 2
    assert rows["v2"]["campaign"] == "Camp A"
    assert rows["v3"]["campaign"] == "Camp B" and rows["v3"]["user_id"] == 2
    assert rows["v4"]["user_id"] is None and rows["v4"]["campaign"] == "Camp A"


def test_reports_on_the_fixture(cs):
    vs = visits.visit_summary(cs)
    assert reports.purchase_visit_rate(cs).first()[0] == 50.0
    assert reports.campaign_visit_share(vs, cs.campaigns).orderBy("campaign").collect() == [
        ("Camp A", 100), ("Camp B", 0)
    ]
    share = reports.ad_click_purchase_share(vs).first()[0]
    assert share is None
    leaders = reports.funnel_leaders(funnel.product_funnel(cs), "page_name").first()
    assert tuple(leaders) == ("Salmon", "Salmon", "Salmon", "Caviar")
    checkout = reports.checkout_abandonment(cs).first()
    assert (checkout["total_checkout"], checkout["total_purchases"], checkout["prcnt"]) == (0, 2, None)


def test_cohort_conversion_horizon_edges(spark, cs):
    from clickreef.operators import activity

    # Made-up rows: (cookie, event_time, event_type).
    specs = [
        ("d1", dt.datetime(2024, 2, 5, 12), 1),  # Monday: user 10's first event
        ("d1", dt.datetime(2024, 2, 6, 12), 3),  # exactly 24 h later: not within 1 day
        ("d2", dt.datetime(2024, 2, 7, 8), 3),  # user 11 buys in their first event
        ("d3", None, 3),  # no time: ignored
        ("d3", dt.datetime(2024, 2, 11, 23, 59), 1),  # Sunday night, same cohort week
        ("d3", dt.datetime(2024, 3, 12, 23, 58), 3),  # 29 days 23:59 later
        ("d4", dt.datetime(2024, 2, 6, 9), 1),  # shared by users 13 and 14
        ("d4", dt.datetime(2024, 3, 30, 9), 3),  # 53 days later: no horizon
    ]
    events = [
        (100 + i, f"w{i}", cookie, 1, etype, None, t, t, "https://shop.test/")
        for i, (cookie, t, etype) in enumerate(specs)
    ]
    users = [(10, "d1", None, None, None), (11, "d2", None, None, None), (12, "d3", None, None, None),
             (13, "d4", None, None, None), (14, "d4", None, None, None), (14, "d4", None, None, None)]
    small = Clickstream(
        events=spark.createDataFrame(events, SITE_EVENTS_SCHEMA),
        users=spark.createDataFrame(users, SHOP_USERS_SCHEMA),
        event_types=cs.event_types,
        pages=cs.pages,
        campaigns=cs.campaigns,
    )
    got = [tuple(r) for r in activity.cohort_conversion(small).collect()]
    assert got == [(dt.date(2024, 2, 5), 5, 1, 2, 3, 20.0, 40.0, 60.0)]


def test_cohort_conversion_on_the_fixture(cs):
    from clickreef.operators import activity

    got = sorted(tuple(r) for r in activity.cohort_conversion(cs).collect())
    assert got == [
        (dt.date(2024, 1, 1), 1, 1, 1, 1, 100.0, 100.0, 100.0),
        (dt.date(2024, 1, 8), 2, 2, 2, 2, 100.0, 100.0, 100.0),
    ]


def test_campaign_weekday_lift_matches_weekdays(spark, cs):
    # Two made-up visits outside every campaign, both on a Wednesday and on
    # Salmon (product 1): one only views, one adds and purchases.
    extra = []
    for eid, (visit, start, steps) in enumerate(
        [
            ("w1", dt.datetime(2024, 1, 17, 10), [(3, 1)]),
            ("w2", dt.datetime(2024, 1, 24, 10), [(3, 1), (3, 2), (13, 3)]),
        ]
    ):
        for i, (page, etype) in enumerate(steps):
            t = start + dt.timedelta(minutes=i)
            extra.append((500 + 10 * eid + i, visit, "c7", page, etype, None, t, t, "https://shop.test/"))
    events = cs.events.unionByName(spark.createDataFrame(extra, SITE_EVENTS_SCHEMA))
    got = {
        (r["campaign_id"], r["product_id"]): tuple(r)[3:]
        for r in funnel.campaign_weekday_lift(cs.with_events(events)).collect()
    }
    # Campaign A, Salmon: v1 (Wednesday, carted, bought), v2 (Monday) and v4
    # (Friday) carted without buying. Only Wednesday has a baseline: 1 of 2
    # visits carted and bought there, so 50% expected against 100% observed.
    assert got[(1, 1)] == (3, 3, 1, 1, 100.0, 33.33, 50.0, 50.0, 50.0, 50.0)
    # Kingfish and Caviar have no visits outside the campaigns.
    assert got[(1, 2)] == (1, 1, 1, 0, 100.0, 100.0, None, None, None, None)
    assert got[(2, 4)] == (1, 1, 1, 0, 100.0, 100.0, None, None, None, None)


def test_late_event_impact_counts_changed_report_rows(spark, cs):
    from clickreef.operators import quality

    # A made-up ad click on the Home page of visit v1, received three days late.
    t = dt.datetime(2024, 1, 3, 10, 30)
    late = (900, "v1", "c1", 1, 5, None, t, t + dt.timedelta(days=3), "https://shop.test/")
    events = cs.events.unionByName(spark.createDataFrame([late], SITE_EVENTS_SCHEMA))
    got = {
        (r["report"], r["late_after_days"]): tuple(r)[2:]
        for r in quality.late_event_impact(cs.with_events(events)).collect()
    }
    for days in (1, 2):
        assert got[("visit_summary_corrected", days)] == (4, 1, 1, 1)
        assert got[("daily_traffic", days)] == (4, 1, 1, 1)
        assert got[("product_funnel_corrected", days)] == (3, 0, 1, 1)


def test_cart_pair_lift_on_the_fixture(cs):
    from clickreef.operators import journeys

    # v1 carts Salmon (1) and Kingfish (2); v2 and v4 cart Salmon; v3 carts
    # Caviar (4): four carting visits, one pair.
    rows = [tuple(r) for r in journeys.cart_pair_lift(cs).collect()]
    assert len(rows) == 1
    *counts, lift = rows[0]
    assert counts == [1, 2, 1, 3, 1, 4, 25.0, 33.33, 100.0]
    assert lift == pytest.approx(4 / 3)


def test_returning_visitor_share_on_the_fixture(cs):
    from clickreef.operators import activity

    got = sorted(tuple(r) for r in activity.returning_visitor_share(cs).collect())
    assert got == [
        # v1: user 1's first visit, bought.
        (dt.date(2024, 1, 1), 1, 0, 0.0, 100.0, None),
        # v2: user 1 again a week later, no purchase; v3: user 2 (lowest of
        # the shared cookie) for the first time, bought. v4 reaches no user.
        (dt.date(2024, 1, 8), 2, 1, 50.0, 100.0, 0.0),
    ]


def test_product_view_depth_on_the_fixture(spark, cs):
    from clickreef.operators import journeys

    # A made-up visit that views only the Home page and purchases: depth 0.
    t = dt.datetime(2024, 1, 20, 9)
    extra = [
        (700, "z1", "c1", 1, 1, None, t, t, "https://shop.test/"),
        (701, "z1", "c1", 13, 3, None, t, t, "https://shop.test/"),
    ]
    events = cs.events.unionByName(spark.createDataFrame(extra, SITE_EVENTS_SCHEMA))
    got = sorted(tuple(r) for r in journeys.product_view_depth(cs.with_events(events)).collect())
    # v1 views Salmon and Kingfish and buys; v2, v3 and v4 view one product
    # page each, and only v3 buys.
    assert got == [(0, 1, 1, 100.0), (1, 3, 1, 33.33), (2, 1, 1, 100.0)]


def _with(cs, events=None, campaigns=None):
    spark = cs.events.sparkSession
    return Clickstream(
        events=cs.events.union(spark.createDataFrame(events, SITE_EVENTS_SCHEMA)) if events else cs.events,
        users=cs.users, event_types=cs.event_types, pages=cs.pages,
        campaigns=cs.campaigns.union(spark.createDataFrame(campaigns, CAMPAIGNS_SCHEMA)) if campaigns else cs.campaigns,
    )


def test_lift_counts_a_visit_for_every_campaign_of_its_day(cs):
    both = _with(cs, campaigns=[(3, 1, "Camp C", dt.date(2024, 1, 8), dt.date(2024, 1, 8))])
    for lift in (funnel.campaign_product_lift, funnel.campaign_weekday_lift):
        got = {(r["campaign_id"], r["product_id"]): r["visits"] for r in lift(both).collect()}
        assert got == {(1, 1): 3, (1, 2): 1, (2, 4): 1, (3, 1): 1}


def test_a_purchase_on_an_unknown_page_ends_the_steps(cs):
    t = dt.datetime(2024, 2, 1, 9)
    rows = [(100 + i, "v5", "c5", page, kind, None, t + dt.timedelta(minutes=i), t, "u") for i, (page, kind) in enumerate([(1, 1), (404, 3), (12, 1)])]
    moves = {(r["from_page"], r["to_page"]): r["moves"] for r in markov.page_moves(_with(cs, rows)).collect()}
    assert moves[(1, markov.BUY)] == 1 and not any(12 in pages for pages in moves)
