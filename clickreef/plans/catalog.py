"""Every job by name, for the command line and for callers that pick jobs by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from clickreef.plans import (
    activity,
    analytics,
    cleaning,
    customers,
    funnels,
    incremental,
    journeys,
    marketing,
    streams,
    tables,
    traffic,
    visits,
)

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "csv_ingest_event_types": tables.csv_ingest_event_types,
    "csv_ingest_pages": tables.csv_ingest_pages,
    "csv_ingest_campaigns": tables.csv_ingest_campaigns,
    "retype_users": tables.retype_users,
    "table_row_counts": tables.table_row_counts,
    "enriched_events": tables.enriched_events,
    "enriched_events_corrected": tables.enriched_events_corrected,
    "build_clickstream_tables": tables.build_clickstream_tables,
    "product_funnel": funnels.product_funnel,
    "product_funnel_corrected": funnels.product_funnel_corrected,
    "category_funnel": funnels.category_funnel,
    "category_funnel_corrected": funnels.category_funnel_corrected,
    "visit_product_purchase_flags": funnels.visit_product_purchase_flags,
    "product_funnel_by_campaign": funnels.product_funnel_by_campaign,
    "category_engagement": funnels.category_engagement,
    "funnel_leaders_product": funnels.funnel_leaders_product,
    "funnel_leaders_product_corrected": funnels.funnel_leaders_product_corrected,
    "funnel_leaders_category": funnels.funnel_leaders_category,
    "funnel_leaders_category_corrected": funnels.funnel_leaders_category_corrected,
    "most_abandoned_product": funnels.most_abandoned_product,
    "most_abandoned_category": funnels.most_abandoned_category,
    "view_to_purchase_product": funnels.view_to_purchase_product,
    "view_to_purchase_category": funnels.view_to_purchase_category,
    "avg_view_to_cart_product": funnels.avg_view_to_cart_product,
    "avg_view_to_cart_category": funnels.avg_view_to_cart_category,
    "avg_cart_to_purchase_product": funnels.avg_cart_to_purchase_product,
    "avg_cart_to_purchase_category": funnels.avg_cart_to_purchase_category,
    "top_products_by_purchase_corrected": funnels.top_products_by_purchase_corrected,
    "campaign_product_lift": funnels.campaign_product_lift,
    "campaign_weekday_lift": funnels.campaign_weekday_lift,
    "visit_summary": visits.visit_summary,
    "visit_summary_corrected": visits.visit_summary_corrected,
    "campaign_user_impressions": visits.campaign_user_impressions,
    "ad_click_purchase_share": visits.ad_click_purchase_share,
    "ad_click_purchase_share_corrected": visits.ad_click_purchase_share_corrected,
    "purchase_ad_exposure_mix": visits.purchase_ad_exposure_mix,
    "purchase_ad_exposure_mix_corrected": visits.purchase_ad_exposure_mix_corrected,
    "campaign_visit_share": visits.campaign_visit_share,
    "campaign_visits_by_name": visits.campaign_visits_by_name,
    "campaign_performance": visits.campaign_performance,
    "user_count": traffic.user_count,
    "avg_cookies_per_user": traffic.avg_cookies_per_user,
    "avg_cookies_per_user_corrected": traffic.avg_cookies_per_user_corrected,
    "monthly_visits": traffic.monthly_visits,
    "monthly_visits_corrected": traffic.monthly_visits_corrected,
    "event_type_counts": traffic.event_type_counts,
    "purchase_visit_rate": traffic.purchase_visit_rate,
    "checkout_abandonment": traffic.checkout_abandonment,
    "checkout_abandonment_corrected": traffic.checkout_abandonment_corrected,
    "top_pages": traffic.top_pages,
    "top_pages_corrected": traffic.top_pages_corrected,
    "top_products_by_purchase": traffic.top_products_by_purchase,
    "handle_missing_values": cleaning.handle_missing_values,
    "standardize_event_names": cleaning.standardize_event_names,
    "deduplicate_events": cleaning.deduplicate_events,
    "clean_events": cleaning.clean_events,
    "multi_user_visits": activity.multi_user_visits,
    "orphan_event_report": activity.orphan_event_report,
    "late_arrival_report": activity.late_arrival_report,
    "late_event_impact": activity.late_event_impact,
    "daily_traffic": activity.daily_traffic,
    "visit_durations": activity.visit_durations,
    "time_to_purchase": activity.time_to_purchase,
    "peak_activity": activity.peak_activity,
    "user_activity_summary": activity.user_activity_summary,
    "weekly_cohort_retention": activity.weekly_cohort_retention,
    "cohort_conversion": activity.cohort_conversion,
    "returning_visitor_share": activity.returning_visitor_share,
    "user_segment_profile": activity.user_segment_profile,
    "event_campaign_attribution": activity.event_campaign_attribution,
    "approx_daily_visitors": activity.approx_daily_visitors,
    "approx_distinct_cookies_by_page": activity.approx_distinct_cookies_by_page,
    "approx_visit_length_quantiles": activity.approx_visit_length_quantiles,
    "common_event_sequences": journeys.common_event_sequences,
    "top_navigation_paths": journeys.top_navigation_paths,
    "page_drop_off": journeys.page_drop_off,
    "section_flow": journeys.section_flow,
    "product_pairs_in_cart": journeys.product_pairs_in_cart,
    "cart_pair_lift": journeys.cart_pair_lift,
    "product_view_depth": journeys.product_view_depth,
    "navigation_detours": journeys.navigation_detours,
    "engagement_dashboard": marketing.engagement_dashboard,
    "channel_attribution": marketing.channel_attribution,
    "ad_click_purchase_window": marketing.ad_click_purchase_window,
    "checkout_dwell": marketing.checkout_dwell,
    "customer_identities": customers.customer_identities,
    "clean_users": customers.clean_users,
    "monthly_scorecard_history": customers.monthly_scorecard_history,
    "remove_crawler_visits": customers.remove_crawler_visits,
    "expire_customer_data": customers.expire_customer_data,
    "next_month_buyers": analytics.next_month_buyers,
    "product_demand_forecast": analytics.product_demand_forecast,
    "ingest_site_events": incremental.ingest_site_events,
    "visit_summary_upsert": incremental.visit_summary_upsert,
    "stream_enriched_events": streams.stream_enriched_events,
    "stream_dedupe_events": streams.stream_dedupe_events,
    "stream_hourly_event_counts": streams.stream_hourly_event_counts,
    "stream_visit_summary": streams.stream_visit_summary,
    "stream_product_funnel": streams.stream_product_funnel,
    "stream_campaign_visit_counts": streams.stream_campaign_visit_counts,
    "stream_cart_reminders": streams.stream_cart_reminders,
    "digital_analysis_reports": analytics.digital_analysis_reports,
    "page_conversion_probability": analytics.page_conversion_probability,
    "visit_purchase_propensity": analytics.visit_purchase_propensity,
    "user_engagement_clusters": analytics.user_engagement_clusters,
}
