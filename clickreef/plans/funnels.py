"""Funnel jobs: product and category funnels and the reports built on them.

Each job takes a SparkSession and the folder holding the clickstream tables and
returns a DataFrame; the corrected funnels are stored first. The ``*_SQL`` constants state the same results in
plain SQL over tables registered under their names; the test suite runs them
in DuckDB to check the Spark plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickreef.operators import funnel, reports
from clickreef.session import run_folder
from clickreef.sources import sinks
from clickreef.sources.tables import load_clickstream


def _cs(spark: SparkSession, folder: str):
    return load_clickstream(spark, folder)


def product_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return funnel.product_funnel(_cs(spark, folder))


def store_funnel(corrected_funnel: DataFrame, path: str) -> DataFrame:
    """Write a funnel to ``path``, in place of the one stored there."""
    sinks.replace_table(corrected_funnel, path)
    return corrected_funnel.sparkSession.read.parquet(path)


def product_funnel_corrected(spark: SparkSession, folder: str) -> DataFrame:
    return store_funnel(funnel.product_funnel(_cs(spark, folder), corrected=True), run_folder(spark, "product_funnel"))


def category_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return funnel.category_funnel(_cs(spark, folder))


def category_funnel_corrected(spark: SparkSession, folder: str) -> DataFrame:
    return store_funnel(funnel.category_funnel(_cs(spark, folder), corrected=True), run_folder(spark, "category_funnel"))


def visit_product_purchase_flags(spark: SparkSession, folder: str) -> DataFrame:
    return funnel.visit_product_purchase_flags(_cs(spark, folder))


def top_products_by_purchase_corrected(spark: SparkSession, folder: str) -> DataFrame:
    return funnel.top_products_bought(_cs(spark, folder))


def product_funnel_by_campaign(spark: SparkSession, folder: str) -> DataFrame:
    return funnel.product_funnel_by_campaign(_cs(spark, folder))


def category_engagement(spark: SparkSession, folder: str) -> DataFrame:
    return reports.category_engagement(_cs(spark, folder))


def _level(spark, folder, level: str):
    cs = _cs(spark, folder)
    if level == "product":
        return funnel.product_funnel(cs), "page_name"
    return funnel.category_funnel(cs), "product_category"


def funnel_leaders_product(spark: SparkSession, folder: str) -> DataFrame:
    return reports.funnel_leaders(*_level(spark, folder, "product"))


def funnel_leaders_product_corrected(spark: SparkSession, folder: str) -> DataFrame:
    return reports.funnel_leaders(*_level(spark, folder, "product"), corrected=True)


def funnel_leaders_category(spark: SparkSession, folder: str) -> DataFrame:
    return reports.funnel_leaders(*_level(spark, folder, "category"))


def funnel_leaders_category_corrected(spark: SparkSession, folder: str) -> DataFrame:
    return reports.funnel_leaders(*_level(spark, folder, "category"), corrected=True)


def most_abandoned_product(spark: SparkSession, folder: str) -> DataFrame:
    return reports.most_abandoned(*_level(spark, folder, "product"))


def most_abandoned_category(spark: SparkSession, folder: str) -> DataFrame:
    return reports.most_abandoned(*_level(spark, folder, "category"))


def view_to_purchase_product(spark: SparkSession, folder: str) -> DataFrame:
    return reports.view_to_purchase(*_level(spark, folder, "product"))


def view_to_purchase_category(spark: SparkSession, folder: str) -> DataFrame:
    return reports.view_to_purchase(*_level(spark, folder, "category"))


def avg_view_to_cart_product(spark: SparkSession, folder: str) -> DataFrame:
    return reports.avg_view_to_cart(_level(spark, folder, "product")[0])


def avg_view_to_cart_category(spark: SparkSession, folder: str) -> DataFrame:
    return reports.avg_view_to_cart(_level(spark, folder, "category")[0])


def avg_cart_to_purchase_product(spark: SparkSession, folder: str) -> DataFrame:
    return reports.avg_cart_to_purchase(_level(spark, folder, "product")[0])


def avg_cart_to_purchase_category(spark: SparkSession, folder: str) -> DataFrame:
    return reports.avg_cart_to_purchase(_level(spark, folder, "category")[0])


# ----------------------------------------------------------- checking SQL

def _funnel_sql(keys: list[str], corrected: bool) -> str:
    key_list = ", ".join(f"p.{k}" for k in keys)
    out_key = keys[0]
    cond = "a >= 1" if corrected else "a = 1"
    return f"""
WITH step1 AS (
  SELECT e.visit_id, {key_list},
         count(*) FILTER (WHERE t.event_name = 'Page View') AS v,
         count(*) FILTER (WHERE t.event_name = 'Add to Cart') AS a
  FROM site_events e
  JOIN page_hierarchy p ON e.page_id = p.page_id
  JOIN event_types t ON e.event_type = t.event_type
  WHERE p.product_id IS NOT NULL
  GROUP BY e.visit_id, {key_list}
), buyers AS (
  SELECT DISTINCT e.visit_id
  FROM site_events e JOIN event_types t ON e.event_type = t.event_type
  WHERE t.event_name = 'Purchase' AND e.visit_id IS NOT NULL
)
SELECT s.{out_key},
       CAST(sum(v) AS BIGINT) AS page_views,
       CAST(sum(a) AS BIGINT) AS cart_adds,
       CAST(count(*) FILTER (WHERE {cond} AND b.visit_id IS NULL) AS BIGINT) AS cart_add_not_purchase,
       CAST(count(*) FILTER (WHERE {cond} AND b.visit_id IS NOT NULL) AS BIGINT) AS cart_add_purchase
FROM step1 s LEFT JOIN buyers b ON s.visit_id = b.visit_id
GROUP BY s.{out_key}
"""


PRODUCT_FUNNEL_SQL = _funnel_sql(["page_name"], corrected=False)
PRODUCT_FUNNEL_CORRECTED_SQL = _funnel_sql(["page_name"], corrected=True)
CATEGORY_FUNNEL_SQL = _funnel_sql(["product_category", "page_name"], corrected=False)
CATEGORY_FUNNEL_CORRECTED_SQL = _funnel_sql(["product_category", "page_name"], corrected=True)


def _leaders_sql(funnel_sql: str, label: str, not_purchased: str) -> str:
    def pick(m: str) -> str:
        return f"(SELECT {label} FROM f ORDER BY {m} DESC, {label} ASC NULLS FIRST LIMIT 1)"

    return f"""
WITH f AS ({funnel_sql})
SELECT {pick('page_views')} AS most_viewed,
       {pick('cart_adds')} AS most_cart_adds,
       {pick(not_purchased)} AS most_cart_adds_not_purchased,
       {pick('cart_add_purchase')} AS most_purchased
"""


FUNNEL_LEADERS_PRODUCT_SQL = _leaders_sql(PRODUCT_FUNNEL_SQL, "page_name", "cart_adds")
FUNNEL_LEADERS_PRODUCT_CORRECTED_SQL = _leaders_sql(
    PRODUCT_FUNNEL_SQL, "page_name", "cart_add_not_purchase"
)
FUNNEL_LEADERS_CATEGORY_SQL = _leaders_sql(CATEGORY_FUNNEL_SQL, "product_category", "cart_adds")
FUNNEL_LEADERS_CATEGORY_CORRECTED_SQL = _leaders_sql(
    CATEGORY_FUNNEL_SQL, "product_category", "cart_add_not_purchase"
)


def _most_abandoned_sql(funnel_sql: str, label: str) -> str:
    return f"""
WITH f AS ({funnel_sql})
SELECT {label} AS most_abandoned FROM f
ORDER BY cart_add_not_purchase DESC, {label} ASC NULLS FIRST LIMIT 1
"""


MOST_ABANDONED_PRODUCT_SQL = _most_abandoned_sql(PRODUCT_FUNNEL_SQL, "page_name")
MOST_ABANDONED_CATEGORY_SQL = _most_abandoned_sql(CATEGORY_FUNNEL_SQL, "product_category")

# Percentages are computed in integers, rounding halves away from zero, so the
# check does not depend on floating-point division.
_PCT = "CASE WHEN {d} = 0 THEN NULL ELSE ((20000 * {n} + {d}) // (2 * {d})) / 100.0 END"


def _view_to_purchase_sql(funnel_sql: str, label: str) -> str:
    pct = _PCT.format(n="cart_add_purchase", d="page_views")
    return f"""
WITH f AS ({funnel_sql})
SELECT {label} AS product, {pct} AS view_purchase_prcnt FROM f
"""


VIEW_TO_PURCHASE_PRODUCT_SQL = _view_to_purchase_sql(PRODUCT_FUNNEL_SQL, "page_name")
VIEW_TO_PURCHASE_CATEGORY_SQL = _view_to_purchase_sql(CATEGORY_FUNNEL_SQL, "product_category")


def _avg_ratio_sql(funnel_sql: str, n: str, d: str, name: str) -> str:
    return f"""
WITH f AS ({funnel_sql})
SELECT round(avg(CAST({n} AS DECIMAL(38,10)) * 100 / {d}), 2)::DOUBLE AS {name}
FROM f WHERE {d} > 0
"""


AVG_VIEW_TO_CART_PRODUCT_SQL = _avg_ratio_sql(PRODUCT_FUNNEL_SQL, "cart_adds", "page_views", "avg_rate_viewtocart")
AVG_VIEW_TO_CART_CATEGORY_SQL = _avg_ratio_sql(CATEGORY_FUNNEL_SQL, "cart_adds", "page_views", "avg_rate_viewtocart")
AVG_CART_TO_PURCHASE_PRODUCT_SQL = _avg_ratio_sql(
    PRODUCT_FUNNEL_SQL, "cart_add_purchase", "cart_adds", "avg_rate_carttopurchase"
)
AVG_CART_TO_PURCHASE_CATEGORY_SQL = _avg_ratio_sql(
    CATEGORY_FUNNEL_SQL, "cart_add_purchase", "cart_adds", "avg_rate_carttopurchase"
)

CATEGORY_ENGAGEMENT_SQL = """
SELECT p.product_category,
       CAST(count(*) FILTER (WHERE t.event_name = 'Page View') AS BIGINT) AS views,
       CAST(count(*) FILTER (WHERE t.event_name = 'Add to Cart') AS BIGINT) AS cart_adds
FROM site_events e
JOIN event_types t ON e.event_type = t.event_type
JOIN page_hierarchy p ON e.page_id = p.page_id
WHERE p.product_category IS NOT NULL
GROUP BY p.product_category
"""

VISIT_PRODUCT_PURCHASE_FLAGS_SQL = """
WITH buyers AS (
  SELECT DISTINCT e.visit_id
  FROM site_events e JOIN event_types t ON e.event_type = t.event_type
  WHERE t.event_name = 'Purchase' AND e.visit_id IS NOT NULL
)
SELECT e.visit_id, p.product_id,
       CAST(count(*) FILTER (WHERE t.event_name = 'Page View') AS BIGINT) AS views,
       CAST(count(*) FILTER (WHERE t.event_name = 'Add to Cart') AS BIGINT) AS adds,
       bool_or(b.visit_id IS NOT NULL) AS purchased
FROM site_events e
JOIN page_hierarchy p ON e.page_id = p.page_id
LEFT JOIN event_types t ON e.event_type = t.event_type
LEFT JOIN buyers b ON e.visit_id = b.visit_id
WHERE e.visit_id IS NOT NULL AND p.product_id IS NOT NULL
GROUP BY e.visit_id, p.product_id
"""

TOP_PRODUCTS_BY_PURCHASE_CORRECTED_SQL = f"""
WITH flags AS ({VISIT_PRODUCT_PURCHASE_FLAGS_SQL})
SELECT product_id, CAST(count(*) AS BIGINT) AS purchase_count
FROM flags WHERE adds > 0 AND purchased
GROUP BY product_id ORDER BY purchase_count DESC, product_id ASC LIMIT 3
"""

PRODUCT_FUNNEL_BY_CAMPAIGN_SQL = """
WITH starts AS (
  SELECT visit_id, min(event_time) AS visit_start
  FROM site_events WHERE visit_id IS NOT NULL GROUP BY visit_id
), windows AS (
  SELECT DISTINCT campaign_id, campaign_name, start_date, end_date FROM campaigns
), attributed AS (
  SELECT s.visit_id, arg_min(w.campaign_name, w.campaign_id) AS campaign
  FROM starts s LEFT JOIN windows w
    ON CAST(s.visit_start AS DATE) BETWEEN w.start_date AND w.end_date
  GROUP BY s.visit_id
), step1 AS (
  SELECT e.visit_id, p.page_name,
         count(*) FILTER (WHERE t.event_name = 'Page View') AS v,
         count(*) FILTER (WHERE t.event_name = 'Add to Cart') AS a
  FROM site_events e
  JOIN page_hierarchy p ON e.page_id = p.page_id
  JOIN event_types t ON e.event_type = t.event_type
  WHERE p.product_id IS NOT NULL AND e.visit_id IS NOT NULL
  GROUP BY e.visit_id, p.page_name
), buyers AS (
  SELECT DISTINCT e.visit_id
  FROM site_events e JOIN event_types t ON e.event_type = t.event_type
  WHERE t.event_name = 'Purchase' AND e.visit_id IS NOT NULL
)
SELECT a.campaign, s.page_name,
       CAST(sum(v) AS BIGINT) AS page_views,
       CAST(sum(s.a) AS BIGINT) AS cart_adds,
       CAST(count(*) FILTER (WHERE s.a >= 1 AND b.visit_id IS NULL) AS BIGINT) AS cart_add_not_purchase,
       CAST(count(*) FILTER (WHERE s.a >= 1 AND b.visit_id IS NOT NULL) AS BIGINT) AS cart_add_purchase
FROM step1 s
JOIN attributed a ON s.visit_id = a.visit_id
LEFT JOIN buyers b ON s.visit_id = b.visit_id
GROUP BY a.campaign, s.page_name
"""


def campaign_product_lift(spark: SparkSession, folder: str) -> DataFrame:
    return funnel.campaign_product_lift(_cs(spark, folder))


def campaign_weekday_lift(spark: SparkSession, folder: str) -> DataFrame:
    return funnel.campaign_weekday_lift(_cs(spark, folder))


CAMPAIGN_PRODUCT_LIFT_SQL = """
WITH starts AS (
  SELECT visit_id, min(event_time) AS visit_start FROM site_events WHERE visit_id IS NOT NULL GROUP BY visit_id
), windows AS (
  SELECT DISTINCT campaign_id, campaign_name, start_date, end_date FROM campaigns
), attributed AS (
  SELECT DISTINCT s.visit_id, w.campaign_id
  FROM starts s LEFT JOIN windows w ON CAST(s.visit_start AS DATE) BETWEEN w.start_date AND w.end_date
), buyers AS (
  SELECT DISTINCT e.visit_id FROM site_events e JOIN event_types t ON e.event_type = t.event_type
  WHERE t.event_name = 'Purchase' AND e.visit_id IS NOT NULL
), grain AS (
  SELECT e.visit_id, p.product_id,
         count(*) FILTER (WHERE t.event_name = 'Add to Cart') AS a
  FROM site_events e
  JOIN page_hierarchy p ON e.page_id = p.page_id
  LEFT JOIN event_types t ON e.event_type = t.event_type
  WHERE e.visit_id IS NOT NULL AND p.product_id IS NOT NULL
  GROUP BY e.visit_id, p.product_id
), sides AS (
  SELECT a.campaign_id, g.product_id, count(*) AS visits,
         count(*) FILTER (WHERE g.a > 0) AS carted,
         count(*) FILTER (WHERE g.a > 0 AND b.visit_id IS NOT NULL) AS bought
  FROM grain g JOIN attributed a ON g.visit_id = a.visit_id
  LEFT JOIN buyers b ON g.visit_id = b.visit_id
  GROUP BY a.campaign_id, g.product_id
), promoted AS (SELECT DISTINCT campaign_id, campaign_name, products AS product_id FROM campaigns),
j AS (
  SELECT pr.campaign_id, pr.campaign_name, pr.product_id,
         coalesce(i.visits, 0) AS visits, coalesce(i.carted, 0) AS carted, coalesce(i.bought, 0) AS bought,
         coalesce(o.visits, 0) AS out_visits, coalesce(o.carted, 0) AS out_carted, coalesce(o.bought, 0) AS out_bought
  FROM promoted pr
  LEFT JOIN sides i ON i.campaign_id = pr.campaign_id AND i.product_id = pr.product_id
  LEFT JOIN sides o ON o.campaign_id IS NULL AND o.product_id = pr.product_id
)
SELECT campaign_id, campaign_name, product_id,
       CAST(visits AS BIGINT) AS visits, CAST(carted AS BIGINT) AS carted, CAST(bought AS BIGINT) AS bought,
       CAST(out_visits AS BIGINT) AS out_visits, CAST(out_carted AS BIGINT) AS out_carted,
       CAST(out_bought AS BIGINT) AS out_bought,
       CASE WHEN visits = 0 THEN NULL ELSE ((20000 * carted + visits) // (2 * visits)) / 100.0 END AS cart_rate,
       CASE WHEN out_visits = 0 THEN NULL ELSE ((20000 * out_carted + out_visits) // (2 * out_visits)) / 100.0 END AS out_cart_rate,
       CASE WHEN visits = 0 THEN NULL ELSE ((20000 * bought + visits) // (2 * visits)) / 100.0 END AS buy_rate,
       CASE WHEN out_visits = 0 THEN NULL ELSE ((20000 * out_bought + out_visits) // (2 * out_visits)) / 100.0 END AS out_buy_rate
FROM j
"""

CAMPAIGN_WEEKDAY_LIFT_SQL = """
WITH starts AS (
  SELECT visit_id, min(event_time) AS visit_start FROM site_events WHERE visit_id IS NOT NULL GROUP BY visit_id
), windows AS (
  SELECT DISTINCT campaign_id, start_date, end_date FROM campaigns
), attributed AS (
  SELECT DISTINCT s.visit_id, isodow(s.visit_start) AS weekday, w.campaign_id
  FROM starts s LEFT JOIN windows w ON CAST(s.visit_start AS DATE) BETWEEN w.start_date AND w.end_date
), buyers AS (
  SELECT DISTINCT e.visit_id FROM site_events e JOIN event_types t ON e.event_type = t.event_type
  WHERE t.event_name = 'Purchase' AND e.visit_id IS NOT NULL
), grain AS (
  SELECT e.visit_id, p.product_id,
         count(*) FILTER (WHERE t.event_name = 'Add to Cart') AS a
  FROM site_events e
  JOIN page_hierarchy p ON e.page_id = p.page_id
  LEFT JOIN event_types t ON e.event_type = t.event_type
  WHERE e.visit_id IS NOT NULL AND p.product_id IS NOT NULL
  GROUP BY e.visit_id, p.product_id
), sides AS (
  SELECT a.campaign_id, g.product_id, a.weekday, count(*) AS visits,
         count(*) FILTER (WHERE g.a > 0) AS carted,
         count(*) FILTER (WHERE g.a > 0 AND b.visit_id IS NOT NULL) AS bought
  FROM grain g JOIN attributed a ON g.visit_id = a.visit_id
  LEFT JOIN buyers b ON g.visit_id = b.visit_id
  GROUP BY a.campaign_id, g.product_id, a.weekday
), per_campaign AS (
  SELECT i.campaign_id, i.product_id,
         sum(i.visits) AS visits, sum(i.carted) AS carted, sum(i.bought) AS bought,
         sum(i.visits) FILTER (WHERE o.visits > 0) AS matched_visits,
         sum(i.carted) FILTER (WHERE o.visits > 0) AS m_carted,
         sum(i.bought) FILTER (WHERE o.visits > 0) AS m_bought,
         sum(CAST(i.visits AS DOUBLE) * o.carted / o.visits) FILTER (WHERE o.visits > 0) AS exp_carted,
         sum(CAST(i.visits AS DOUBLE) * o.bought / o.visits) FILTER (WHERE o.visits > 0) AS exp_bought
  FROM sides i LEFT JOIN sides o
    ON o.campaign_id IS NULL AND o.product_id = i.product_id AND o.weekday = i.weekday
  WHERE i.campaign_id IS NOT NULL
  GROUP BY i.campaign_id, i.product_id
), promoted AS (SELECT DISTINCT campaign_id, campaign_name, products AS product_id FROM campaigns),
j AS (
  SELECT pr.campaign_id, pr.campaign_name, pr.product_id,
         coalesce(c.visits, 0) AS visits, coalesce(c.carted, 0) AS carted, coalesce(c.bought, 0) AS bought,
         coalesce(c.matched_visits, 0) AS matched_visits, c.m_carted, c.m_bought, c.exp_carted, c.exp_bought
  FROM promoted pr LEFT JOIN per_campaign c ON c.campaign_id = pr.campaign_id AND c.product_id = pr.product_id
)
SELECT campaign_id, campaign_name, product_id,
       CAST(visits AS BIGINT) AS visits, CAST(carted AS BIGINT) AS carted, CAST(bought AS BIGINT) AS bought,
       CAST(matched_visits AS BIGINT) AS matched_visits,
       CASE WHEN visits = 0 THEN NULL ELSE ((20000 * carted + visits) // (2 * visits)) / 100.0 END AS cart_rate,
       CASE WHEN visits = 0 THEN NULL ELSE ((20000 * bought + visits) // (2 * visits)) / 100.0 END AS buy_rate,
       CASE WHEN matched_visits > 0 THEN 100.0 * exp_carted / matched_visits END AS expected_cart_rate,
       CASE WHEN matched_visits > 0 THEN 100.0 * exp_bought / matched_visits END AS expected_buy_rate,
       CASE WHEN matched_visits > 0
            THEN 100.0 * m_carted / matched_visits - 100.0 * exp_carted / matched_visits END AS cart_lift,
       CASE WHEN matched_visits > 0
            THEN 100.0 * m_bought / matched_visits - 100.0 * exp_bought / matched_visits END AS buy_lift
FROM j
"""
