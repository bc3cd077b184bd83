"""Visit-summary jobs and the campaign and ad reports built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickreef.model import VISIT_SUMMARY_SCHEMA
from clickreef.operators import reports, visits
from clickreef.session import run_folder
from clickreef.sources import sinks
from clickreef.sources.tables import load_clickstream

# Campaign names as an analyst might type them: case and trailing spaces vary.
REQUESTED_CAMPAIGN_NAMES = [
    "two for one - catch of the week",
    "NEW YEAR NET 20% ",
    "Spring Sale",
]


def visit_summary(spark: SparkSession, folder: str) -> DataFrame:
    return visits.visit_summary(load_clickstream(spark, folder))


def store_visit_summary(spark: SparkSession, folder: str, path: str) -> DataFrame:
    """Write the corrected visit summary to ``path``, in place of the one stored there."""
    sinks.replace_table(visits.visit_summary_corrected(load_clickstream(spark, folder)), path, VISIT_SUMMARY_SCHEMA)
    return spark.read.parquet(path)


def visit_summary_corrected(spark: SparkSession, folder: str) -> DataFrame:
    return store_visit_summary(spark, folder, run_folder(spark, "visit_summary_corrected"))


def campaign_user_impressions(spark: SparkSession, folder: str) -> DataFrame:
    return reports.campaign_user_impressions(visit_summary(spark, folder))


def ad_click_purchase_share(spark: SparkSession, folder: str) -> DataFrame:
    return reports.ad_click_purchase_share(visit_summary(spark, folder))


def ad_click_purchase_share_corrected(spark: SparkSession, folder: str) -> DataFrame:
    return reports.ad_click_purchase_share(visit_summary(spark, folder), corrected=True)


def purchase_ad_exposure_mix(spark: SparkSession, folder: str) -> DataFrame:
    return reports.purchase_ad_exposure_mix(visit_summary(spark, folder))


def purchase_ad_exposure_mix_corrected(spark: SparkSession, folder: str) -> DataFrame:
    return reports.purchase_ad_exposure_mix(visit_summary(spark, folder), corrected=True)


def campaign_visit_share(spark: SparkSession, folder: str) -> DataFrame:
    cs = load_clickstream(spark, folder)
    return reports.campaign_visit_share(visits.visit_summary(cs), cs.campaigns)


def campaign_visits_by_name(spark: SparkSession, folder: str) -> DataFrame:
    cs = load_clickstream(spark, folder)
    return reports.campaign_visits_by_name(
        visits.visit_summary(cs), cs.campaigns, REQUESTED_CAMPAIGN_NAMES
    )


def campaign_performance(spark: SparkSession, folder: str) -> DataFrame:
    return reports.campaign_performance(visits.visit_summary_corrected(load_clickstream(spark, folder)))


# ----------------------------------------------------------- checking SQL

_CAMPAIGN_WINDOWS = "SELECT DISTINCT campaign_id, campaign_name, start_date, end_date FROM campaigns"

VISIT_SUMMARY_SQL = f"""
WITH j AS (
  SELECT e.event_id, e.visit_id, e.event_time, t.event_name, p.page_name, p.product_id, u.user_id
  FROM site_events e
  JOIN event_types t ON e.event_type = t.event_type
  JOIN shop_users u ON u.cookie_id = e.cookie_id
  JOIN page_hierarchy p ON e.page_id = p.page_id
), v AS (
  SELECT visit_id, user_id, min(event_time) AS visit_start_time,
         CAST(count(*) AS BIGINT) AS page_views,
         CAST(count(*) FILTER (WHERE event_name = 'Add to Cart') AS BIGINT) AS cart_adds,
         CAST(count(*) FILTER (WHERE event_name = 'Purchase') AS BIGINT) AS purchase,
         CAST(count(*) FILTER (WHERE event_name = 'Ad Impression') AS BIGINT) AS impressions,
         CAST(count(*) FILTER (WHERE event_name = 'Ad Click') AS BIGINT) AS click,
         string_agg(CASE WHEN product_id IS NOT NULL AND event_name = 'Add to Cart' THEN page_name END,
                    ', ' ORDER BY event_time, event_id) AS cart_products
  FROM j GROUP BY visit_id, user_id
), w AS ({_CAMPAIGN_WINDOWS})
SELECT v.user_id, v.visit_id, v.visit_start_time, v.page_views, v.cart_adds, v.purchase,
       v.impressions, v.click,
       (SELECT w.campaign_name FROM w
         WHERE v.visit_start_time > CAST(w.start_date AS TIMESTAMP)
           AND v.visit_start_time < CAST(w.end_date AS TIMESTAMP)
         ORDER BY w.campaign_id LIMIT 1) AS campaign,
       v.cart_products
FROM v
"""

VISIT_SUMMARY_CORRECTED_SQL = f"""
WITH ev AS (
  SELECT e.event_id, e.visit_id, e.cookie_id, e.event_time, t.event_name, p.page_name, p.product_id
  FROM site_events e
  LEFT JOIN event_types t ON e.event_type = t.event_type
  LEFT JOIN page_hierarchy p ON e.page_id = p.page_id
  WHERE e.visit_id IS NOT NULL
), u AS (
  SELECT cookie_id, min(user_id) AS user_id FROM shop_users GROUP BY cookie_id
), vu AS (
  SELECT ev.visit_id, min(u.user_id) AS user_id
  FROM ev JOIN u ON ev.cookie_id = u.cookie_id GROUP BY ev.visit_id
), v AS (
  SELECT visit_id, min(event_time) AS visit_start_time,
         CAST(count(*) FILTER (WHERE event_name = 'Page View') AS BIGINT) AS page_views,
         CAST(count(*) FILTER (WHERE event_name = 'Add to Cart') AS BIGINT) AS cart_adds,
         CAST(count(*) FILTER (WHERE event_name = 'Purchase') AS BIGINT) AS purchase,
         CAST(count(*) FILTER (WHERE event_name = 'Ad Impression') AS BIGINT) AS impressions,
         CAST(count(*) FILTER (WHERE event_name = 'Ad Click') AS BIGINT) AS click,
         string_agg(CASE WHEN product_id IS NOT NULL AND event_name = 'Add to Cart' THEN page_name END,
                    ', ' ORDER BY event_time, event_id) AS cart_products
  FROM ev GROUP BY visit_id
), w AS ({_CAMPAIGN_WINDOWS})
SELECT vu.user_id, v.visit_id, v.visit_start_time, v.page_views, v.cart_adds, v.purchase,
       v.impressions, v.click,
       (SELECT w.campaign_name FROM w
         WHERE CAST(v.visit_start_time AS DATE) BETWEEN w.start_date AND w.end_date
         ORDER BY w.campaign_id LIMIT 1) AS campaign,
       v.cart_products
FROM v LEFT JOIN vu ON v.visit_id = vu.visit_id
"""

CAMPAIGN_USER_IMPRESSIONS_SQL = f"""
WITH vs AS ({VISIT_SUMMARY_SQL})
SELECT campaign, user_id,
       CAST(count(*) FILTER (WHERE impressions > 0) AS BIGINT) AS impressions_count,
       CAST(count(*) FILTER (WHERE impressions = 0) AS BIGINT) AS no_impressions_count
FROM vs GROUP BY campaign, user_id
"""

AD_CLICK_PURCHASE_SHARE_SQL = f"""
WITH vs AS ({VISIT_SUMMARY_SQL}), c AS (
  SELECT count(*) FILTER (WHERE impressions = 1 AND purchase = 1 AND click = 1) AS n,
         count(*) FILTER (WHERE impressions = 1 AND purchase = 1) AS d
  FROM vs)
SELECT CAST(CASE WHEN d = 0 THEN NULL ELSE (100 * n) // d END AS BIGINT)
       AS purchase_percentage_on_clicking_impressions FROM c
"""

AD_CLICK_PURCHASE_SHARE_CORRECTED_SQL = f"""
WITH vs AS ({VISIT_SUMMARY_SQL}), c AS (
  SELECT count(*) FILTER (WHERE impressions > 0 AND purchase > 0 AND click > 0) AS n,
         count(*) FILTER (WHERE impressions > 0 AND purchase > 0) AS d
  FROM vs)
SELECT CASE WHEN d = 0 THEN NULL ELSE ((20000 * n + d) // (2 * d)) / 100.0 END
       AS purchase_percentage_on_clicking_impressions FROM c
"""


def _mix_sql(corrected: bool) -> str:
    one = "> 0" if corrected else "= 1"
    if corrected:
        rate = "CASE WHEN t = 0 THEN NULL ELSE ((20000 * {x} + t) // (2 * t)) / 100.0 END"
    else:
        rate = "CAST(CASE WHEN t = 0 THEN NULL ELSE (100 * {x}) // t END AS BIGINT)"
    return f"""
WITH vs AS ({VISIT_SUMMARY_SQL}), c AS (
  SELECT count(*) FILTER (WHERE purchase {one}) AS t,
         count(*) FILTER (WHERE purchase {one} AND impressions {one} AND click {one}) AS a,
         count(*) FILTER (WHERE purchase {one} AND impressions {one} AND click = 0) AS b,
         count(*) FILTER (WHERE purchase {one} AND impressions = 0 AND click {one}) AS c
  FROM vs)
SELECT {rate.format(x='a')} AS rate_of_impressions_and_click,
       {rate.format(x='b')} AS rate_of_impressions_but_notclick,
       {rate.format(x='c')} AS rate_of_notimpressions_but_click
FROM c
"""


PURCHASE_AD_EXPOSURE_MIX_SQL = _mix_sql(False)
PURCHASE_AD_EXPOSURE_MIX_CORRECTED_SQL = _mix_sql(True)

CAMPAIGN_VISIT_SHARE_SQL = f"""
WITH vs AS ({VISIT_SUMMARY_SQL}),
names AS (SELECT DISTINCT campaign_name AS campaign FROM campaigns),
counts AS (SELECT campaign, count(*) AS n FROM vs WHERE campaign IS NOT NULL GROUP BY campaign),
total AS (SELECT count(campaign) AS t FROM vs)
SELECT names.campaign,
       CAST(CASE WHEN t = 0 THEN NULL ELSE (100 * coalesce(n, 0)) // t END AS BIGINT) AS percentage
FROM names LEFT JOIN counts ON names.campaign = counts.campaign, total
"""

CAMPAIGN_VISITS_BY_NAME_SQL = f"""
WITH vs AS ({VISIT_SUMMARY_SQL}),
req(requested) AS (VALUES ('two for one - catch of the week'), ('NEW YEAR NET 20% '), ('Spring Sale')),
names AS (SELECT DISTINCT campaign_name AS campaign FROM campaigns)
SELECT r.requested, n.campaign,
       CAST((SELECT count(*) FROM vs WHERE vs.campaign = n.campaign) AS BIGINT) AS visits
FROM req r LEFT JOIN names n
  ON lower(rtrim(r.requested)) = lower(rtrim(n.campaign))
"""

CAMPAIGN_PERFORMANCE_SQL = f"""
WITH vs AS ({VISIT_SUMMARY_CORRECTED_SQL}), c AS (
  SELECT campaign, count(*) AS visits,
         count(*) FILTER (WHERE impressions > 0) AS i,
         count(*) FILTER (WHERE click > 0) AS k,
         count(*) FILTER (WHERE purchase > 0) AS p
  FROM vs WHERE campaign IS NOT NULL GROUP BY campaign
), r AS (
  SELECT campaign, CAST(visits AS BIGINT) AS visits,
         ((20000 * i + visits) // (2 * visits)) / 100.0 AS impression_rate,
         ((20000 * k + visits) // (2 * visits)) / 100.0 AS click_rate,
         ((20000 * p + visits) // (2 * visits)) / 100.0 AS conversion_rate
  FROM c
)
SELECT *, CAST(dense_rank() OVER (ORDER BY conversion_rate DESC) AS INTEGER) AS rank FROM r
"""
