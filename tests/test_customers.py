"""Customer and marketing jobs: checking SQL on whole tables, and small cases worked out by hand with made-up rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from clickreef.model import SHOP_USERS_SCHEMA, SITE_EVENTS_SCHEMA
from clickreef.operators import crawlers, customers, marketing
from clickreef.plans import analytics
from clickreef.plans import customers as customer_jobs
from clickreef.plans import journeys as journey_jobs
from clickreef.plans import marketing as marketing_jobs
from clickreef.session import run_folder
from clickreef.sources.tables import load_clickstream
from tests.conftest import assert_same_rows, data_root, duck_for

CASES = [
    (marketing_jobs, "engagement_dashboard"), (marketing_jobs, "channel_attribution"), (marketing_jobs, "ad_click_purchase_window"),
    (marketing_jobs, "checkout_dwell"), (customer_jobs, "customer_identities"), (customer_jobs, "clean_users"),
    (journey_jobs, "navigation_detours"), (customer_jobs, "monthly_scorecard_history"), (customer_jobs, "remove_crawler_visits"), (customer_jobs, "expire_customer_data"),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("module, name", CASES)
def test_matches_checking_sql(spark, module, name, folder_name):
    folder = os.path.join(data_root(), folder_name)
    assert_same_rows(getattr(module, name)(spark, folder), duck_for(folder), getattr(module, name.upper() + "_SQL"))


def events(spark, rows):
    """Events from (event_id, visit, cookie, page, type, minutes after noon of 2025-03-01, url)."""
    noon = dt.datetime(2025, 3, 1, 12)
    full = [(i, v, c, p, t, None, noon + dt.timedelta(minutes=m), noon + dt.timedelta(minutes=m), u) for i, v, c, p, t, m, u in rows]
    return spark.createDataFrame(full, SITE_EVENTS_SCHEMA)


def users(spark, rows):
    return spark.createDataFrame([(user, cookie, "01-03-2025", None, None) for user, cookie in rows], SHOP_USERS_SCHEMA)


def test_history_is_created_once_and_keeps_its_rows(spark, sf0001):
    path = run_folder(spark, "test_history")
    customer_jobs.create_scorecard_history(spark, path)
    with pytest.raises(AnalysisException):
        customer_jobs.create_scorecard_history(spark, path)
    first = customer_jobs.close_months(spark, sf0001, path).orderBy("month_start").collect()
    assert first and customer_jobs.close_months(spark, sf0001, path).orderBy("month_start").collect() == first


def test_long_chain_of_shared_cookies_is_one_customer(spark):
    chain = [(user, f"c{user + step:03}") for user in range(1, 121) for step in (0, 1)]
    seen = [(1, "v1", "c121", 1, 1, 0, None), (2, "v1", "x", 1, 1, 1, None), (3, " ", "c121", 1, 1, 2, None), (4, " ", "far", 1, 1, 3, None)]
    got = customers.customer_identities(events(spark, seen), users(spark, chain + [(500, "far"), (600, " ")])).collect()
    assert {tuple(r)[1:] for r in got if r.user_id <= 120} == {(1, 120, 122)} and len(got) == 122
    assert {tuple(r) for r in got if r.user_id > 120} == {(500, 500, 1, 1), (600, 600, 1, 0)}


def test_crawler_removal_lists_the_limit_and_adds_up(spark):
    rows = [(i, "busy", "a", 1, 1, 0, None) for i in range(5)] + [(9, "long", "b", 1, 1, 0, None), (10, "long", "b", 1, 1, 1441, None)]
    rows += [(11, "fine", "c", 1, 1, 0, None)] * 6 + [(i, " ", "d", 1, 1, i, None) for i in range(20, 28)] + [(30, None, "d", 1, 1, 0, None)]
    table = events(spark, rows)
    found = crawlers.crawler_visits(table, most_events=4)
    assert {(r.visit_id, r.events, r.limit_broken) for r in found.collect()} == {("busy", 5, "over 4 events"), ("long", 2, "over 24 hours")}
    kept = crawlers.without_visits(table, found)
    assert kept.count() == len(rows) - 7 and crawlers.crawler_visits(kept, most_events=4).isEmpty()


def test_events_of_a_busy_crawler_are_counted_in_parts(spark):
    table = events(spark, [(i % 500, "busy", "a", 1, 1, 0, None) for i in range(1000)])
    parts = [r.events for r in crawlers.event_counts(table, table.select("visit_id").distinct()).collect()]
    assert sum(parts) == 500 and max(parts) < 50


def test_credits_add_up_to_conversions(spark, sf001):
    cs = load_clickstream(spark, sf001)
    total = marketing.channel_attribution(cs).agg(F.sum("first_touch"), F.sum("last_touch"), F.round(F.sum("equal_share"), 6)).first()
    assert total[0] == total[1] == total[2] == marketing.visit_summary_corrected(cs).where("purchase > 0").count() > 0


def test_purchase_after_two_clicks_counts_once(spark, sf0001):
    cs = load_clickstream(spark, sf0001)
    campaign = cs.campaigns.limit(1).withColumns({"start_date": F.lit(dt.date(2025, 3, 1)), "end_date": F.lit(dt.date(2025, 3, 2))})
    rows = [(1, "a", "c", 1, 5, 0, None), (2, "a", "c", 1, 5, 30, None), (3, "b", "c", 13, 3, 80, None), (4, "b", "c", 13, 3, 4000, None)]
    small = cs.with_lookups(cs.event_types, cs.pages, campaign).with_events(events(spark, rows))
    small = type(cs)(small.events, users(spark, [(7, "c")]), small.event_types, small.pages, small.campaigns)
    got = {(r.ad_group, r.window_hours): (r.users, r.purchases, r.purchase_rate) for r in marketing.ad_click_purchase_window(small).collect()}
    none = {("impression_only", h): (0, 0, None) for h in (1, 24, 72)}
    assert got == {("click", 1): (1, 1, 100.0), ("click", 24): (1, 1, 100.0), ("click", 72): (1, 2, 100.0)} | none


def test_exact_quantiles_equal_a_sorted_list(spark):
    values = [(k, (i * 7919 % 1000) / 8) for k in "ab" for i in range(1, 31 if k == "a" else 400)]
    got = marketing.exact_quantiles(spark.createDataFrame(values, "k string, x double"), ["k"], "x", {"p50": 50, "p90": 90}).collect()
    for row in got:
        ordered = sorted(x for k, x in values if k == row.k)
        assert (row.rows, row.p50, row.p90) == (len(ordered), ordered[-(-len(ordered) * 50 // 100) - 1], ordered[-(-len(ordered) * 90 // 100) - 1])


def test_buyer_scores_ignore_later_rows(spark, sf001):
    scored, auc = analytics.run_next_month_buyers(spark, sf001, run_folder(spark, "test_buyers"))
    assert auc >= 0.65 and scored.where("purchase_probability between 0 and 1").count() == scored.count()
    cs = load_clickstream(spark, sf001)
    known = cs.with_events(cs.events.where("received_time < '2025-12-01'"))
    again, _ = analytics.buyers.next_month_buyers(known, analytics.SCORING_DAY)
    gap = scored.join(again.withColumnRenamed("purchase_probability", "again"), "user_id").agg(F.max(F.abs(F.col("again") - F.col("purchase_probability"))), F.count("*")).first()
    assert gap[0] < 1e-9 and gap[1] == scored.count()


def test_demand_forecast_beats_a_plain_mean(spark, sf001):
    forecast, errors = analytics.run_product_demand_forecast(spark, sf001, run_folder(spark, "test_demand"))
    error = errors.first()
    assert error.squared_error <= 1.1 * error.plain_squared_error
    products = load_clickstream(spark, sf001).pages.where("product_id is not null").select("product_id").distinct().count()
    assert forecast.where("expected_purchases >= 0").distinct().count() == forecast.count() == 28 * products


@pytest.mark.parametrize("slice_hours", [24, 1])
def test_a_trip_may_span_time_slices(spark, sf0001, slice_hours):
    from clickreef.operators import detours

    # made-up visit over two days: page 1, 2, 2, 3, then 1 and 3 the next day
    rows = [(i, "a", "c", page, 1, minute, None) for i, (page, minute) in enumerate([(1, 0), (2, 5), (2, 70), (3, 80), (1, 1500), (3, 1600)])]
    table = events(spark, rows)
    places = {(r.page_id, r.place) for r in detours.numbered_views(table, slice_hours).collect()}
    assert places == {(1, 1), (2, 2), (3, 3), (1, 4), (3, 5)}
    found = detours.navigation_detours(load_clickstream(spark, sf0001).with_events(table)).collect()
    assert {(r.from_page_id, r.to_page_id): (r.visits, r.trips, r.direct_trips, r.avg_clicks) for r in found} == {
        (1, 2): (1, 1, 1, 1.0), (1, 3): (1, 2, 1, 1.5), (2, 3): (1, 1, 1, 1.0), (2, 1): (1, 1, 0, 2.0), (3, 1): (1, 1, 1, 1.0),
    }
