"""Navigation jobs: event sequences, paths, drop-off, section flow and cart pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickreef.operators import detours, journeys
from clickreef.sources.tables import load_clickstream


def common_event_sequences(spark: SparkSession, folder: str) -> DataFrame:
    return journeys.common_event_sequences(load_clickstream(spark, folder))


def top_navigation_paths(spark: SparkSession, folder: str) -> DataFrame:
    return journeys.top_navigation_paths(load_clickstream(spark, folder))


def page_drop_off(spark: SparkSession, folder: str) -> DataFrame:
    return journeys.page_drop_off(load_clickstream(spark, folder))


def section_flow(spark: SparkSession, folder: str) -> DataFrame:
    return journeys.section_flow(load_clickstream(spark, folder))


def product_pairs_in_cart(spark: SparkSession, folder: str) -> DataFrame:
    return journeys.product_pairs_in_cart(load_clickstream(spark, folder))


def cart_pair_lift(spark: SparkSession, folder: str) -> DataFrame:
    return journeys.cart_pair_lift(load_clickstream(spark, folder))


def product_view_depth(spark: SparkSession, folder: str) -> DataFrame:
    return journeys.product_view_depth(load_clickstream(spark, folder))


def navigation_detours(spark: SparkSession, folder: str) -> DataFrame:
    return detours.navigation_detours(load_clickstream(spark, folder))


# ----------------------------------------------------------- checking SQL

COMMON_EVENT_SEQUENCES_SQL = """
WITH e AS (
  SELECT e.visit_id, e.event_time, e.event_id, t.event_name
  FROM site_events e JOIN event_types t ON e.event_type = t.event_type
  WHERE e.visit_id IS NOT NULL
), p AS (
  SELECT event_name || ' > ' || lead(event_name) OVER (PARTITION BY visit_id ORDER BY event_time, event_id) AS sequence
  FROM e
)
SELECT sequence, CAST(count(*) AS BIGINT) AS occurrences FROM p WHERE sequence IS NOT NULL
GROUP BY sequence ORDER BY occurrences DESC, sequence ASC LIMIT 10
"""

_PAGE_VIEWS = """
SELECT e.visit_id, e.event_time, e.event_id, p.page_name, coalesce(p.product_category, p.page_name) AS section
FROM site_events e
JOIN event_types t ON e.event_type = t.event_type
JOIN page_hierarchy p ON e.page_id = p.page_id
WHERE e.visit_id IS NOT NULL AND t.event_name = 'Page View'
"""

TOP_NAVIGATION_PATHS_SQL = f"""
WITH pv AS ({_PAGE_VIEWS}), r AS (
  SELECT *, row_number() OVER (PARTITION BY visit_id ORDER BY event_time, event_id) AS rn FROM pv
), paths AS (
  SELECT visit_id, string_agg(page_name, ' > ' ORDER BY rn) AS path FROM r WHERE rn <= 5 GROUP BY visit_id
)
SELECT path, CAST(count(*) AS BIGINT) AS visits FROM paths
GROUP BY path ORDER BY visits DESC, path ASC LIMIT 10
"""

SECTION_FLOW_SQL = f"""
WITH pv AS ({_PAGE_VIEWS}), m AS (
  SELECT section AS from_section,
         lead(section) OVER (PARTITION BY visit_id ORDER BY event_time, event_id) AS to_section
  FROM pv
)
SELECT from_section, to_section, CAST(count(*) AS BIGINT) AS transitions
FROM m WHERE to_section IS NOT NULL AND from_section <> to_section
GROUP BY 1, 2
"""

PAGE_DROP_OFF_SQL = """
WITH e AS (
  SELECT e.visit_id, e.event_time, e.event_id, p.page_name, t.event_name
  FROM site_events e
  LEFT JOIN page_hierarchy p ON e.page_id = p.page_id
  LEFT JOIN event_types t ON e.event_type = t.event_type
  WHERE e.visit_id IS NOT NULL
), v AS (
  SELECT visit_id, bool_or(coalesce(event_name = 'Purchase', false)) AS bought,
         arg_max(page_name, (event_time, event_id)) FILTER (WHERE page_name IS NOT NULL) AS exit_page
  FROM e GROUP BY visit_id
), r AS (SELECT DISTINCT visit_id, page_name FROM e WHERE page_name IS NOT NULL),
c AS (
  SELECT r.page_name, count(*) AS visits,
         count(*) FILTER (WHERE NOT v.bought AND v.exit_page = r.page_name) AS drop_offs
  FROM r JOIN v ON r.visit_id = v.visit_id GROUP BY r.page_name
)
SELECT page_name, CAST(visits AS BIGINT) AS visits, CAST(drop_offs AS BIGINT) AS drop_offs,
       ((20000 * drop_offs + visits) // (2 * visits)) / 100.0 AS drop_off_rate
FROM c
"""

PRODUCT_VIEW_DEPTH_SQL = """
WITH v AS (
  SELECT e.visit_id,
         count(DISTINCT CASE WHEN t.event_name = 'Page View' AND p.product_id IS NOT NULL THEN e.page_id END) AS depth,
         coalesce(bool_or(t.event_name = 'Purchase'), false) AS bought
  FROM site_events e
  LEFT JOIN event_types t ON e.event_type = t.event_type
  LEFT JOIN page_hierarchy p ON e.page_id = p.page_id
  WHERE e.visit_id IS NOT NULL
  GROUP BY e.visit_id
), d AS (SELECT depth, count(*) AS n, count(*) FILTER (WHERE bought) AS b FROM v GROUP BY depth)
SELECT CAST(depth AS INTEGER) AS depth, CAST(n AS BIGINT) AS visits, CAST(b AS BIGINT) AS purchasing_visits,
       ((20000 * b + n) // (2 * n)) / 100.0 AS purchase_rate
FROM d
"""

CART_PAIR_LIFT_SQL = """
WITH c AS (
  SELECT DISTINCT e.visit_id, p.product_id
  FROM site_events e
  JOIN event_types t ON e.event_type = t.event_type
  JOIN page_hierarchy p ON e.page_id = p.page_id
  WHERE e.visit_id IS NOT NULL AND t.event_name = 'Add to Cart' AND p.product_id IS NOT NULL
), s AS (SELECT product_id, count(*) AS n FROM c GROUP BY product_id),
t AS (SELECT count(DISTINCT visit_id) AS n FROM c),
p AS (
  SELECT a.product_id AS product_a, z.product_id AS product_b, count(*) AS visits
  FROM c a JOIN c z ON a.visit_id = z.visit_id AND a.product_id < z.product_id
  GROUP BY 1, 2
)
SELECT p.product_a, p.product_b, CAST(p.visits AS BIGINT) AS visits,
       CAST(sa.n AS BIGINT) AS visits_a, CAST(sb.n AS BIGINT) AS visits_b, CAST(t.n AS BIGINT) AS carting_visits,
       ((20000 * p.visits + t.n) // (2 * t.n)) / 100.0 AS support,
       ((20000 * p.visits + sa.n) // (2 * sa.n)) / 100.0 AS confidence_a_to_b,
       ((20000 * p.visits + sb.n) // (2 * sb.n)) / 100.0 AS confidence_b_to_a,
       CAST(p.visits AS DOUBLE) * t.n / (sa.n * sb.n) AS lift
FROM p JOIN s sa ON sa.product_id = p.product_a JOIN s sb ON sb.product_id = p.product_b CROSS JOIN t
"""

PRODUCT_PAIRS_IN_CART_SQL = """
WITH e AS (
  SELECT e.visit_id, p.product_id, t.event_name
  FROM site_events e
  JOIN event_types t ON e.event_type = t.event_type
  LEFT JOIN page_hierarchy p ON e.page_id = p.page_id
  WHERE e.visit_id IS NOT NULL
), c AS (
  SELECT DISTINCT visit_id, product_id FROM e WHERE event_name = 'Add to Cart' AND product_id IS NOT NULL
), b AS (SELECT DISTINCT visit_id FROM e WHERE event_name = 'Purchase')
SELECT a.product_id AS product_a, z.product_id AS product_b,
       CAST(count(*) AS BIGINT) AS visits,
       CAST(count(b.visit_id) AS BIGINT) AS bought_visits
FROM c a JOIN c z ON a.visit_id = z.visit_id AND a.product_id < z.product_id
LEFT JOIN b ON a.visit_id = b.visit_id
GROUP BY 1, 2
"""

NAVIGATION_DETOURS_SQL = """
WITH d AS (
  SELECT DISTINCT ON (visit_id, cookie_id, page_id, event_type, event_time) *
  FROM site_events ORDER BY visit_id, cookie_id, page_id, event_type, event_time, event_id
), v AS (
  SELECT d.visit_id, d.page_id, d.event_time, d.event_id, lag(d.page_id) OVER (PARTITION BY d.visit_id ORDER BY d.event_time, d.event_id) AS previous
  FROM d JOIN event_types t ON d.event_type = t.event_type JOIN page_hierarchy p ON d.page_id = p.page_id
  WHERE t.event_name = 'Page View' AND regexp_matches(d.visit_id, '[^\\s\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]')
), n AS (
  SELECT visit_id, page_id, row_number() OVER (PARTITION BY visit_id ORDER BY event_time, event_id) AS place
  FROM v WHERE previous IS DISTINCT FROM page_id
), s AS (SELECT *, lead(place) OVER (PARTITION BY visit_id, page_id ORDER BY place) AS again FROM n),
trips AS (
  SELECT a.visit_id, a.page_id AS from_page_id, b.page_id AS to_page_id, min(b.place) - a.place AS clicks
  FROM s a JOIN s b ON a.visit_id = b.visit_id AND b.place > a.place AND b.page_id <> a.page_id AND (a.again IS NULL OR b.place < a.again)
  GROUP BY a.visit_id, a.page_id, a.place, b.page_id
)
SELECT from_page_id, to_page_id, count(DISTINCT visit_id) AS visits, count(*) AS trips, count(*) FILTER (WHERE clicks = 1) AS direct_trips, avg(clicks) AS avg_clicks
FROM trips GROUP BY ALL
"""
