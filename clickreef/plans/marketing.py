"""Jobs on what brings customers to buy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickreef.operators import marketing
from clickreef.plans.visits import VISIT_SUMMARY_CORRECTED_SQL
from clickreef.sources.tables import load_clickstream


def engagement_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    return marketing.engagement_dashboard(load_clickstream(spark, folder))


def channel_attribution(spark: SparkSession, folder: str) -> DataFrame:
    return marketing.channel_attribution(load_clickstream(spark, folder))


def ad_click_purchase_window(spark: SparkSession, folder: str) -> DataFrame:
    return marketing.ad_click_purchase_window(load_clickstream(spark, folder))


def checkout_dwell(spark: SparkSession, folder: str) -> DataFrame:
    return marketing.checkout_dwell(load_clickstream(spark, folder))


# ----------------------------------------------------------- checking SQL

ENGAGEMENT_DASHBOARD_SQL = f"""
WITH v AS ({VISIT_SUMMARY_CORRECTED_SQL}),
t AS (
  SELECT DISTINCT e.visit_id, p.product_category FROM site_events e LEFT JOIN page_hierarchy p ON e.page_id = p.page_id
), j AS (
  SELECT v.*, CAST(date_trunc('month', v.visit_start_time) AS DATE) AS month, t.product_category FROM v JOIN t ON v.visit_id = t.visit_id
)
SELECT grouping(month) = 1 AS all_months, grouping(campaign) = 1 AS all_campaigns, grouping(product_category) = 1 AS all_categories,
       month, campaign, product_category, count(DISTINCT visit_id) AS visits, count(DISTINCT user_id) AS users,
       count(DISTINCT visit_id) FILTER (WHERE cart_adds > 0) AS cart_visits,
       count(DISTINCT visit_id) FILTER (WHERE purchase > 0) AS purchasing_visits
FROM j GROUP BY CUBE (month, campaign, product_category)
HAVING count(*) > 0
"""

CHANNEL_ATTRIBUTION_SQL = f"""
WITH s AS (
  SELECT DISTINCT ON (visit_id) visit_id,
         coalesce(nullif(lower(regexp_extract(page_url, '[?&]utm_source=([^&#]*)', 1)), ''), 'direct') AS source
  FROM site_events WHERE visit_id IS NOT NULL ORDER BY visit_id, event_time, event_id
), v AS (SELECT v.*, s.source FROM ({VISIT_SUMMARY_CORRECTED_SQL}) v JOIN s ON v.visit_id = s.visit_id),
touches AS (
  SELECT c.visit_id AS conversion, t.visit_id, t.visit_start_time, t.source
  FROM v c JOIN v t ON c.visit_id = t.visit_id
    OR (c.user_id = t.user_id AND t.visit_start_time < c.visit_start_time AND t.visit_start_time >= c.visit_start_time - INTERVAL 30 DAY)
  WHERE c.purchase > 0
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY conversion ORDER BY visit_start_time, visit_id) AS place,
         count(*) OVER (PARTITION BY conversion) AS n FROM touches
), credit AS (
  SELECT source, count(*) FILTER (WHERE place = 1) AS first_touch, count(*) FILTER (WHERE conversion = visit_id) AS last_touch,
         sum(1.0::DOUBLE / n) AS equal_share
  FROM ranked GROUP BY source
)
SELECT a.source, a.visits, coalesce(first_touch, 0) AS first_touch, coalesce(last_touch, 0) AS last_touch, coalesce(equal_share, 0) AS equal_share
FROM (SELECT source, count(*) AS visits FROM v GROUP BY source) a LEFT JOIN credit USING (source)
"""

AD_CLICK_PURCHASE_WINDOW_SQL = """
WITH u AS (SELECT cookie_id, min(user_id) AS user_id FROM shop_users GROUP BY cookie_id),
d AS (
  SELECT DISTINCT ON (visit_id, cookie_id, page_id, event_type, event_time) *
  FROM site_events ORDER BY visit_id, cookie_id, page_id, event_type, event_time, event_id
), e AS (
  SELECT row_number() OVER () AS n, u.user_id, t.event_name, d.event_time
  FROM d JOIN event_types t ON d.event_type = t.event_type JOIN u ON d.cookie_id = u.cookie_id
), ads AS (
  SELECT DISTINCT c.campaign_id, e.user_id, e.event_name, e.event_time
  FROM e JOIN campaigns c ON CAST(e.event_time AS DATE) BETWEEN c.start_date AND c.end_date
  WHERE e.event_name IN ('Ad Click', 'Ad Impression')
), g AS (
  SELECT campaign_id, user_id, CASE WHEN bool_or(event_name = 'Ad Click') THEN 'click' ELSE 'impression_only' END AS ad_group
  FROM ads GROUP BY ALL
), w AS (SELECT unnest([1, 24, 72]) AS window_hours),
hits AS (
  SELECT DISTINCT g.campaign_id, g.ad_group, w.window_hours, g.user_id, p.n
  FROM g JOIN ads a ON a.campaign_id = g.campaign_id AND a.user_id = g.user_id
    AND a.event_name = CASE g.ad_group WHEN 'click' THEN 'Ad Click' ELSE 'Ad Impression' END
  JOIN e p ON p.user_id = g.user_id AND p.event_name = 'Purchase' AND p.event_time >= a.event_time
  JOIN w ON p.event_time <= a.event_time + to_hours(w.window_hours)
), counts AS (
  SELECT campaign_id, ad_group, window_hours, count(*) AS purchases, count(DISTINCT user_id) AS purchasing_users FROM hits GROUP BY ALL
), every AS (
  SELECT DISTINCT c.campaign_id, k.ad_group, w.window_hours FROM campaigns c, (SELECT unnest(['click', 'impression_only']) AS ad_group) k, w
), sizes AS (SELECT campaign_id, ad_group, count(*) AS users FROM g GROUP BY ALL)
SELECT campaign_id, ad_group, window_hours, coalesce(users, 0) AS users, coalesce(purchases, 0) AS purchases,
       coalesce(purchasing_users, 0) AS purchasing_users,
       CAST(round(CAST(100 * coalesce(purchasing_users, 0) AS DECIMAL(20, 6)) / nullif(users, 0), 2) AS DOUBLE) AS purchase_rate
FROM every LEFT JOIN sizes USING (campaign_id, ad_group) LEFT JOIN counts USING (campaign_id, ad_group, window_hours)
"""

CHECKOUT_DWELL_SQL = """
WITH e AS (
  SELECT e.visit_id, e.page_id, e.event_time, t.event_name, p.product_category
  FROM site_events e JOIN event_types t ON e.event_type = t.event_type LEFT JOIN page_hierarchy p ON e.page_id = p.page_id
  WHERE e.visit_id IS NOT NULL
), c AS (SELECT visit_id, min(event_time) AS carted FROM e WHERE event_name = 'Add to Cart' GROUP BY visit_id),
d AS (
  SELECT c.visit_id, carted, bool_or(event_name = 'Purchase') AS buys,
         min(event_time) FILTER (WHERE event_name = 'Purchase' AND event_time >= carted) AS bought,
         max(event_time) FILTER (WHERE event_name = 'Page View' AND page_id = 12 AND event_time >= carted) AS looked
  FROM c JOIN e ON e.visit_id = c.visit_id GROUP BY ALL
), o AS (
  SELECT visit_id, CASE WHEN buys THEN 'purchase' ELSE 'no_purchase' END AS outcome,
         date_diff('microsecond', carted, CASE WHEN buys THEN bought ELSE looked END) / 1e6 AS dwell FROM d
)
SELECT k.product_category, o.outcome, count(*) AS visits, quantile_disc(dwell, 0.5) AS median_seconds, quantile_disc(dwell, 0.9) AS p90_seconds
FROM o JOIN (SELECT DISTINCT visit_id, product_category FROM e WHERE event_name = 'Add to Cart' AND product_category IS NOT NULL) k USING (visit_id)
WHERE dwell IS NOT NULL GROUP BY ALL
"""
