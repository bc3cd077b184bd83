"""Every job with a checking SQL statement matches DuckDB on the same tables.

Runs on the sf0.01 tables and on the small table copy with NULLs, repeated
rows and repeated keys.
"""

from __future__ import annotations

import pytest

from clickreef.plans import funnels, tables, traffic, visits
from tests.conftest import assert_same_rows, duck_for

CASES = {
    "product_funnel": (funnels.product_funnel, funnels.PRODUCT_FUNNEL_SQL),
    "product_funnel_corrected": (funnels.product_funnel_corrected, funnels.PRODUCT_FUNNEL_CORRECTED_SQL),
    "category_funnel": (funnels.category_funnel, funnels.CATEGORY_FUNNEL_SQL),
    "category_funnel_corrected": (funnels.category_funnel_corrected, funnels.CATEGORY_FUNNEL_CORRECTED_SQL),
    "funnel_leaders_product": (funnels.funnel_leaders_product, funnels.FUNNEL_LEADERS_PRODUCT_SQL),
    "funnel_leaders_product_corrected": (
        funnels.funnel_leaders_product_corrected,
        funnels.FUNNEL_LEADERS_PRODUCT_CORRECTED_SQL,
    ),
    "funnel_leaders_category": (funnels.funnel_leaders_category, funnels.FUNNEL_LEADERS_CATEGORY_SQL),
    "funnel_leaders_category_corrected": (
        funnels.funnel_leaders_category_corrected,
        funnels.FUNNEL_LEADERS_CATEGORY_CORRECTED_SQL,
    ),
    "most_abandoned_product": (funnels.most_abandoned_product, funnels.MOST_ABANDONED_PRODUCT_SQL),
    "most_abandoned_category": (funnels.most_abandoned_category, funnels.MOST_ABANDONED_CATEGORY_SQL),
    "view_to_purchase_product": (funnels.view_to_purchase_product, funnels.VIEW_TO_PURCHASE_PRODUCT_SQL),
    "view_to_purchase_category": (funnels.view_to_purchase_category, funnels.VIEW_TO_PURCHASE_CATEGORY_SQL),
    "avg_view_to_cart_product": (funnels.avg_view_to_cart_product, funnels.AVG_VIEW_TO_CART_PRODUCT_SQL),
    "avg_view_to_cart_category": (funnels.avg_view_to_cart_category, funnels.AVG_VIEW_TO_CART_CATEGORY_SQL),
    "avg_cart_to_purchase_product": (
        funnels.avg_cart_to_purchase_product,
        funnels.AVG_CART_TO_PURCHASE_PRODUCT_SQL,
    ),
    "avg_cart_to_purchase_category": (
        funnels.avg_cart_to_purchase_category,
        funnels.AVG_CART_TO_PURCHASE_CATEGORY_SQL,
    ),
    "category_engagement": (funnels.category_engagement, funnels.CATEGORY_ENGAGEMENT_SQL),
    "visit_product_purchase_flags": (
        funnels.visit_product_purchase_flags,
        funnels.VISIT_PRODUCT_PURCHASE_FLAGS_SQL,
    ),
    "top_products_by_purchase_corrected": (
        funnels.top_products_by_purchase_corrected,
        funnels.TOP_PRODUCTS_BY_PURCHASE_CORRECTED_SQL,
    ),
    "product_funnel_by_campaign": (funnels.product_funnel_by_campaign, funnels.PRODUCT_FUNNEL_BY_CAMPAIGN_SQL),
    "campaign_product_lift": (funnels.campaign_product_lift, funnels.CAMPAIGN_PRODUCT_LIFT_SQL),
    "campaign_weekday_lift": (funnels.campaign_weekday_lift, funnels.CAMPAIGN_WEEKDAY_LIFT_SQL),
    "visit_summary": (visits.visit_summary, visits.VISIT_SUMMARY_SQL),
    "visit_summary_corrected": (visits.visit_summary_corrected, visits.VISIT_SUMMARY_CORRECTED_SQL),
    "campaign_user_impressions": (visits.campaign_user_impressions, visits.CAMPAIGN_USER_IMPRESSIONS_SQL),
    "ad_click_purchase_share": (visits.ad_click_purchase_share, visits.AD_CLICK_PURCHASE_SHARE_SQL),
    "ad_click_purchase_share_corrected": (
        visits.ad_click_purchase_share_corrected,
        visits.AD_CLICK_PURCHASE_SHARE_CORRECTED_SQL,
    ),
    "purchase_ad_exposure_mix": (visits.purchase_ad_exposure_mix, visits.PURCHASE_AD_EXPOSURE_MIX_SQL),
    "purchase_ad_exposure_mix_corrected": (
        visits.purchase_ad_exposure_mix_corrected,
        visits.PURCHASE_AD_EXPOSURE_MIX_CORRECTED_SQL,
    ),
    "campaign_visit_share": (visits.campaign_visit_share, visits.CAMPAIGN_VISIT_SHARE_SQL),
    "campaign_visits_by_name": (visits.campaign_visits_by_name, visits.CAMPAIGN_VISITS_BY_NAME_SQL),
    "campaign_performance": (visits.campaign_performance, visits.CAMPAIGN_PERFORMANCE_SQL),
    "user_count": (traffic.user_count, traffic.USER_COUNT_SQL),
    "avg_cookies_per_user": (traffic.avg_cookies_per_user, traffic.AVG_COOKIES_PER_USER_SQL),
    "avg_cookies_per_user_corrected": (
        traffic.avg_cookies_per_user_corrected,
        traffic.AVG_COOKIES_PER_USER_CORRECTED_SQL,
    ),
    "monthly_visits": (traffic.monthly_visits, traffic.MONTHLY_VISITS_SQL),
    "monthly_visits_corrected": (traffic.monthly_visits_corrected, traffic.MONTHLY_VISITS_CORRECTED_SQL),
    "event_type_counts": (traffic.event_type_counts, traffic.EVENT_TYPE_COUNTS_SQL),
    "purchase_visit_rate": (traffic.purchase_visit_rate, traffic.PURCHASE_VISIT_RATE_SQL),
    "checkout_abandonment": (traffic.checkout_abandonment, traffic.CHECKOUT_ABANDONMENT_SQL),
    "checkout_abandonment_corrected": (
        traffic.checkout_abandonment_corrected,
        traffic.CHECKOUT_ABANDONMENT_CORRECTED_SQL,
    ),
    "top_pages": (traffic.top_pages, traffic.TOP_PAGES_SQL),
    "top_pages_corrected": (traffic.top_pages_corrected, traffic.TOP_PAGES_CORRECTED_SQL),
    "top_products_by_purchase": (traffic.top_products_by_purchase, traffic.TOP_PRODUCTS_BY_PURCHASE_SQL),
    "table_row_counts": (tables.table_row_counts, tables.TABLE_ROW_COUNTS_SQL),
    "csv_ingest_event_types": (tables.csv_ingest_event_types, tables.CSV_INGEST_EVENT_TYPES_SQL),
    "csv_ingest_pages": (tables.csv_ingest_pages, tables.CSV_INGEST_PAGES_SQL),
    "csv_ingest_campaigns": (tables.csv_ingest_campaigns, tables.CSV_INGEST_CAMPAIGNS_SQL),
    "retype_users": (tables.retype_users, tables.RETYPE_USERS_SQL),
    "enriched_events": (tables.enriched_events, tables.ENRICHED_EVENTS_SQL),
    "enriched_events_corrected": (tables.enriched_events_corrected, tables.ENRICHED_EVENTS_CORRECTED_SQL),
}


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_checking_sql(spark, name, folder_name):
    import os

    from tests.conftest import data_root

    folder = os.path.join(data_root(), folder_name)
    job, sql = CASES[name]
    assert_same_rows(job(spark, folder), duck_for(folder), sql)


def _more_cases():
    from clickreef.plans import activity, cleaning, journeys

    return {
        "handle_missing_values": (cleaning.handle_missing_values, cleaning.HANDLE_MISSING_VALUES_SQL),
        "standardize_event_names": (cleaning.standardize_event_names, cleaning.STANDARDIZE_EVENT_NAMES_SQL),
        "deduplicate_events": (cleaning.deduplicate_events, cleaning.DEDUPLICATE_EVENTS_SQL),
        "clean_events": (cleaning.clean_events, cleaning.CLEAN_EVENTS_SQL),
        "daily_traffic": (activity.daily_traffic, activity.DAILY_TRAFFIC_SQL),
        "visit_durations": (activity.visit_durations, activity.VISIT_DURATIONS_SQL),
        "time_to_purchase": (activity.time_to_purchase, activity.TIME_TO_PURCHASE_SQL),
        "peak_activity": (activity.peak_activity, activity.PEAK_ACTIVITY_SQL),
        "late_arrival_report": (activity.late_arrival_report, activity.LATE_ARRIVAL_REPORT_SQL),
        "late_event_impact": (activity.late_event_impact, activity.LATE_EVENT_IMPACT_SQL),
        "user_activity_summary": (activity.user_activity_summary, activity.USER_ACTIVITY_SUMMARY_SQL),
        "weekly_cohort_retention": (activity.weekly_cohort_retention, activity.WEEKLY_COHORT_RETENTION_SQL),
        "cohort_conversion": (activity.cohort_conversion, activity.COHORT_CONVERSION_SQL),
        "returning_visitor_share": (activity.returning_visitor_share, activity.RETURNING_VISITOR_SHARE_SQL),
        "user_segment_profile": (activity.user_segment_profile, activity.USER_SEGMENT_PROFILE_SQL),
        "multi_user_visits": (activity.multi_user_visits, activity.MULTI_USER_VISITS_SQL),
        "orphan_event_report": (activity.orphan_event_report, activity.ORPHAN_EVENT_REPORT_SQL),
        "event_campaign_attribution": (
            activity.event_campaign_attribution,
            activity.EVENT_CAMPAIGN_ATTRIBUTION_SQL,
        ),
        "common_event_sequences": (journeys.common_event_sequences, journeys.COMMON_EVENT_SEQUENCES_SQL),
        "top_navigation_paths": (journeys.top_navigation_paths, journeys.TOP_NAVIGATION_PATHS_SQL),
        "section_flow": (journeys.section_flow, journeys.SECTION_FLOW_SQL),
        "page_drop_off": (journeys.page_drop_off, journeys.PAGE_DROP_OFF_SQL),
        "product_pairs_in_cart": (journeys.product_pairs_in_cart, journeys.PRODUCT_PAIRS_IN_CART_SQL),
        "cart_pair_lift": (journeys.cart_pair_lift, journeys.CART_PAIR_LIFT_SQL),
        "product_view_depth": (journeys.product_view_depth, journeys.PRODUCT_VIEW_DEPTH_SQL),
    }


MORE_CASES = _more_cases()


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(MORE_CASES))
def test_more_matches_checking_sql(spark, name, folder_name):
    import os

    from tests.conftest import data_root

    folder = os.path.join(data_root(), folder_name)
    job, sql = MORE_CASES[name]
    assert_same_rows(job(spark, folder), duck_for(folder), sql)
