"""User and traffic report jobs: users, cookies, months, event types, checkout, pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickreef.operators import reports
from clickreef.sources.tables import load_clickstream, read_table


def user_count(spark: SparkSession, folder: str) -> DataFrame:
    return reports.user_count(read_table(spark, folder, "shop_users"))


def avg_cookies_per_user(spark: SparkSession, folder: str) -> DataFrame:
    return reports.avg_cookies_per_user(read_table(spark, folder, "shop_users"))


def avg_cookies_per_user_corrected(spark: SparkSession, folder: str) -> DataFrame:
    return reports.avg_cookies_per_user(read_table(spark, folder, "shop_users"), corrected=True)


def monthly_visits(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_visits(read_table(spark, folder, "site_events"))


def monthly_visits_corrected(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_visits(read_table(spark, folder, "site_events"), corrected=True)


def event_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.event_type_counts(load_clickstream(spark, folder))


def purchase_visit_rate(spark: SparkSession, folder: str) -> DataFrame:
    return reports.purchase_visit_rate(load_clickstream(spark, folder))


def checkout_abandonment(spark: SparkSession, folder: str) -> DataFrame:
    return reports.checkout_abandonment(load_clickstream(spark, folder))


def checkout_abandonment_corrected(spark: SparkSession, folder: str) -> DataFrame:
    return reports.checkout_abandonment(load_clickstream(spark, folder), corrected=True)


def top_pages(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_pages(load_clickstream(spark, folder))


def top_pages_corrected(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_pages(load_clickstream(spark, folder), corrected=True)


def top_products_by_purchase(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_products_by_purchase(load_clickstream(spark, folder))


# ----------------------------------------------------------- checking SQL

USER_COUNT_SQL = "SELECT CAST(count(DISTINCT user_id) AS BIGINT) AS total_users FROM shop_users"

_COOKIES = """
WITH c AS (SELECT user_id, count(DISTINCT cookie_id) AS c FROM shop_users
           WHERE user_id IS NOT NULL GROUP BY user_id),
s AS (SELECT sum(c) AS s, count(*) AS n FROM c)
"""

AVG_COOKIES_PER_USER_SQL = _COOKIES + (
    "SELECT CAST(CASE WHEN n = 0 THEN NULL ELSE s // n END AS DOUBLE) AS avg_cookies FROM s"
)
AVG_COOKIES_PER_USER_CORRECTED_SQL = _COOKIES + (
    "SELECT CASE WHEN n = 0 THEN NULL ELSE ((200 * s + n) // (2 * n)) / 100.0 END AS avg_cookies FROM s"
)

MONTHLY_VISITS_SQL = """
SELECT CAST(month(event_time) AS INTEGER) AS month_number, strftime(event_time, '%B') AS months,
       CAST(count(DISTINCT visit_id) AS BIGINT) AS visits
FROM site_events WHERE event_time IS NOT NULL
GROUP BY 1, 2 ORDER BY 1
"""

MONTHLY_VISITS_CORRECTED_SQL = """
SELECT CAST(year(event_time) AS INTEGER) AS year, CAST(month(event_time) AS INTEGER) AS month_number,
       strftime(event_time, '%B') AS months, CAST(count(DISTINCT visit_id) AS BIGINT) AS visits
FROM site_events WHERE event_time IS NOT NULL
GROUP BY 1, 2, 3 ORDER BY 1, 2
"""

EVENT_TYPE_COUNTS_SQL = """
SELECT t.event_type, t.event_name, CAST(count(*) AS BIGINT) AS counts
FROM site_events e JOIN event_types t ON e.event_type = t.event_type
GROUP BY 1, 2 ORDER BY 1
"""

PURCHASE_VISIT_RATE_SQL = """
WITH v AS (
  SELECT e.visit_id, bool_or(coalesce(t.event_name = 'Purchase', false)) AS bought
  FROM site_events e LEFT JOIN event_types t ON e.event_type = t.event_type
  WHERE e.visit_id IS NOT NULL GROUP BY e.visit_id
), c AS (SELECT count(*) FILTER (WHERE bought) AS n, count(*) AS d FROM v)
SELECT CASE WHEN d = 0 THEN NULL ELSE ((20000 * n + d) // (2 * d)) / 100.0 END AS purchase_prcnt FROM c
"""

CHECKOUT_ABANDONMENT_SQL = """
WITH c AS (
  SELECT count(*) FILTER (WHERE e.page_id = 12 AND t.event_name <> 'Purchase') AS total_checkout,
         count(*) FILTER (WHERE t.event_name = 'Purchase') AS total_purchases
  FROM site_events e JOIN event_types t ON e.event_type = t.event_type
)
SELECT CAST(total_checkout AS BIGINT) AS total_checkout, CAST(total_purchases AS BIGINT) AS total_purchases,
       CASE WHEN total_checkout = 0 THEN NULL
            ELSE (10000 - (20000 * total_purchases + total_checkout) // (2 * total_checkout)) / 100.0
       END AS prcnt
FROM c
"""

CHECKOUT_ABANDONMENT_CORRECTED_SQL = """
WITH v AS (
  SELECT e.visit_id,
         bool_or(coalesce(t.event_name = 'Page View' AND e.page_id = 12, false)) AS viewed,
         bool_or(coalesce(t.event_name = 'Purchase', false)) AS bought
  FROM site_events e LEFT JOIN event_types t ON e.event_type = t.event_type
  WHERE e.visit_id IS NOT NULL GROUP BY e.visit_id
), c AS (
  SELECT count(*) FILTER (WHERE viewed) AS total_checkout,
         count(*) FILTER (WHERE viewed AND bought) AS total_purchases FROM v
)
SELECT CAST(total_checkout AS BIGINT) AS total_checkout, CAST(total_purchases AS BIGINT) AS total_purchases,
       CASE WHEN total_checkout = 0 THEN NULL
            ELSE ((20000 * (total_checkout - total_purchases) + total_checkout) // (2 * total_checkout)) / 100.0
       END AS prcnt
FROM c
"""

TOP_PAGES_SQL = """
SELECT p.page_name, CAST(count(e.visit_id) AS BIGINT) AS visits
FROM site_events e JOIN page_hierarchy p ON e.page_id = p.page_id
GROUP BY p.page_name ORDER BY visits DESC, p.page_name ASC LIMIT 3
"""

TOP_PAGES_CORRECTED_SQL = """
SELECT p.page_name, CAST(count(e.visit_id) AS BIGINT) AS visits
FROM site_events e JOIN page_hierarchy p ON e.page_id = p.page_id
JOIN event_types t ON e.event_type = t.event_type
WHERE t.event_name = 'Page View'
GROUP BY p.page_name ORDER BY visits DESC, p.page_name ASC LIMIT 3
"""

TOP_PRODUCTS_BY_PURCHASE_SQL = """
SELECT p.product_id, CAST(count(e.visit_id) AS BIGINT) AS purchase_count
FROM site_events e JOIN page_hierarchy p ON e.page_id = p.page_id
WHERE e.event_type = 3
GROUP BY p.product_id ORDER BY purchase_count DESC, p.product_id ASC NULLS FIRST LIMIT 3
"""
