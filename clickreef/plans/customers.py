"""Jobs on customers: linked accounts, clean user rows, month-end figures, crawler removal and data retention."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickreef.operators import crawlers, customers, history
from clickreef.session import run_folder
from clickreef.sources import sinks
from clickreef.sources.tables import load_clickstream, read_table

RETENTION_LIMIT = dt.datetime(2025, 7, 24)


def customer_identities(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_identities(read_table(spark, folder, "site_events"), read_table(spark, folder, "shop_users"))


def run_clean_users(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Write the clean user table and the values in conflict under ``out``; return the stored user table."""
    clean, conflicts = customers.clean_users(read_table(spark, folder, "shop_users"))
    sinks.create_table(clean, os.path.join(out, "users"))
    sinks.create_table(conflicts, os.path.join(out, "conflicts"))
    return spark.read.parquet(os.path.join(out, "users"))


def clean_users(spark: SparkSession, folder: str) -> DataFrame:
    return run_clean_users(spark, folder, run_folder(spark, "clean_users"))


def create_scorecard_history(spark: SparkSession, path: str) -> None:
    """Create the empty history table; fails if there is one."""
    sinks.create_table(spark.createDataFrame([], history.SCORECARD_SCHEMA), path)


def close_months(spark: SparkSession, folder: str, path: str) -> DataFrame:
    """Append each month closed since the last run to the history at ``path``, and return the whole history.

    Stored rows are never written again, so a rerun adds nothing and later arrivals change nothing.
    All new months are appended in one write, which either takes effect as a whole or not at all.
    """
    stored = spark.read.schema(history.SCORECARD_SCHEMA).parquet(path)
    new = history.monthly_scorecards(load_clickstream(spark, folder), stored=stored)
    sinks.append_rows(new.coalesce(1), path, history.SCORECARD_SCHEMA.names)
    return spark.read.schema(history.SCORECARD_SCHEMA).parquet(path)


def monthly_scorecard_history(spark: SparkSession, folder: str) -> DataFrame:
    path = run_folder(spark, "monthly_scorecard_history")
    create_scorecard_history(spark, path)
    return close_months(spark, folder, path)


def run_remove_crawlers(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Write the removed visits and the events that stay under ``out``; return the stored events.

    The list of removed visits is stored first: Spark then knows how small it is and filters the events where they lie.
    """
    events = read_table(spark, folder, "site_events")
    removed, kept = os.path.join(out, "removed_visits"), os.path.join(out, "site_events")
    sinks.create_table(crawlers.crawler_visits(events), removed)
    sinks.create_table(crawlers.without_visits(events, spark.read.parquet(removed)), kept)
    return spark.read.parquet(kept)


def remove_crawler_visits(spark: SparkSession, folder: str) -> DataFrame:
    return run_remove_crawlers(spark, folder, run_folder(spark, "remove_crawler_visits"))


def run_retention(events_path: str, users_path: str, limit: dt.datetime, spark: SparkSession, work: str) -> DataFrame:
    """Expire inactive customers in the stored event and user tables, and check that none is left.

    Both results are written to ``work`` before they replace the stored tables, which they are read from.
    A run that stops in between can be repeated with the same limit.
    """
    bound = F.lit(limit).cast("timestamp_ntz")
    results = customers.expire_customer_data(spark.read.parquet(events_path), spark.read.parquet(users_path), bound)
    for name, result in zip(("events", "users", "cookies"), results):
        sinks.create_table(result, os.path.join(work, name))
    expired = spark.read.parquet(os.path.join(work, "cookies"))
    sinks.replace_table(spark.read.parquet(os.path.join(work, "events")), events_path)
    sinks.replace_table(spark.read.parquet(os.path.join(work, "users")), users_path)
    events, users = spark.read.parquet(events_path), spark.read.parquet(users_path)
    _, standing, left = customers.expire_customer_data(events, users, bound)
    if not left.isEmpty() or not events.join(expired, "cookie_id", "left_semi").isEmpty() or standing.count() != users.count():
        raise RuntimeError("expired customers are still in the stored tables")
    return events


def expire_customer_data(spark: SparkSession, folder: str) -> DataFrame:
    """Run the retention job on a stored copy of the tables, so that the input folder stays as it is."""
    store = run_folder(spark, "expire_customer_data")
    paths = [os.path.join(store, name) for name in ("site_events", "shop_users")]
    for name, path in zip(("site_events", "shop_users"), paths):
        sinks.create_table(read_table(spark, folder, name), path)
    return run_retention(*paths, RETENTION_LIMIT, spark, os.path.join(store, "work"))


# ----------------------------------------------------------- checking SQL

_BLANK = r"'[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*'"

CUSTOMER_IDENTITIES_SQL = f"""
WITH RECURSIVE v AS (
  SELECT DISTINCT visit_id, cookie_id FROM site_events
  WHERE NOT regexp_full_match(visit_id, {_BLANK}) AND NOT regexp_full_match(cookie_id, {_BLANK})
), u AS (SELECT DISTINCT user_id, cookie_id FROM shop_users WHERE NOT regexp_full_match(cookie_id, {_BLANK})),
many AS (SELECT visit_id, min(cookie_id) AS low FROM v GROUP BY visit_id HAVING count(*) > 1),
edges AS (
  SELECT 'u' || user_id AS a, 'c' || cookie_id AS b FROM u UNION SELECT 'c' || cookie_id, 'u' || user_id FROM u
  UNION SELECT 'c' || v.cookie_id, 'c' || low FROM v JOIN many USING (visit_id) UNION SELECT 'c' || low, 'c' || v.cookie_id FROM v JOIN many USING (visit_id)
), reach AS (
  SELECT DISTINCT user_id, 'u' || user_id AS node FROM shop_users
  UNION SELECT r.user_id, e.b FROM reach r JOIN edges e ON r.node = e.a
)
SELECT user_id, min(TRY_CAST(substr(node, 2) AS BIGINT)) FILTER (WHERE node LIKE 'u%') AS customer_id,
       count(*) FILTER (WHERE node LIKE 'u%') AS accounts, count(*) FILTER (WHERE node LIKE 'c%') AS cookies
FROM reach GROUP BY user_id
"""

CLEAN_USERS_SQL = """
WITH t AS (
  SELECT user_id, cookie_id, nullif(trim(age_band), '') AS age_band,
         CASE WHEN regexp_full_match(trim(country_code), '[A-Za-z]{2}') THEN upper(trim(country_code)) END AS country_code,
         CASE WHEN regexp_matches(trim(start_date), '^[0-9]{2}-[0-9]{2}-[0-9]{4}$')
              THEN try_strptime(trim(start_date), '%d-%m-%Y')::DATE END AS day
  FROM shop_users
), a AS (SELECT user_id, age_band AS value, count(DISTINCT cookie_id) AS n FROM t WHERE age_band IS NOT NULL GROUP BY ALL),
c AS (SELECT user_id, country_code AS value, count(DISTINCT cookie_id) AS n FROM t WHERE country_code IS NOT NULL GROUP BY ALL)
SELECT t.user_id, (SELECT value FROM a WHERE a.user_id = t.user_id ORDER BY n DESC, value LIMIT 1) AS age_band,
       (SELECT value FROM c WHERE c.user_id = t.user_id ORDER BY n DESC, value LIMIT 1) AS country_code,
       min(day) AS first_day, count(DISTINCT cookie_id) AS cookies,
       count(DISTINCT age_band) > 1 OR count(DISTINCT country_code) > 1 AS in_conflict
FROM t GROUP BY t.user_id
"""

MONTHLY_SCORECARD_HISTORY_SQL = """
WITH e AS (
  SELECT e.*, CAST(date_trunc('month', event_time) AS DATE) AS month_start, t.event_name,
         date_trunc('month', event_time) + INTERVAL 1 MONTH + INTERVAL 2 DAY AS closes
  FROM site_events e LEFT JOIN event_types t ON e.event_type = t.event_type
), k AS (SELECT * FROM e WHERE received_time < closes AND closes <= (SELECT max(received_time) FROM site_events)),
c AS (
  SELECT month_start, count(DISTINCT visit_id) AS visits,
         count(DISTINCT visit_id) FILTER (WHERE event_name = 'Add to Cart') AS cart_visits,
         count(DISTINCT visit_id) FILTER (WHERE event_name = 'Purchase') AS purchasing_visits
  FROM k GROUP BY month_start
), u AS (SELECT month_start, count(DISTINCT user_id) AS users FROM k JOIN shop_users s ON k.cookie_id = s.cookie_id GROUP BY month_start)
SELECT month_start, visits, coalesce(users, 0) AS users, cart_visits, purchasing_visits,
       CAST(round(CAST(100 * purchasing_visits AS DECIMAL(20, 6)) / nullif(visits, 0), 2) AS DOUBLE) AS purchase_rate
FROM c LEFT JOIN u USING (month_start)
"""

REMOVE_CRAWLER_VISITS_SQL = f"""
WITH crawlers AS (
  SELECT visit_id FROM site_events WHERE NOT regexp_full_match(visit_id, {_BLANK}) GROUP BY visit_id
  HAVING count(DISTINCT event_id) > 1000 OR max(event_time) - min(event_time) > INTERVAL 24 HOUR
)
SELECT * FROM site_events e WHERE NOT EXISTS (SELECT 1 FROM crawlers c WHERE c.visit_id = e.visit_id)
"""

EXPIRE_CUSTOMER_DATA_SQL = """
WITH seen AS (SELECT cookie_id, max(event_time) AS last_seen FROM site_events WHERE cookie_id IS NOT NULL GROUP BY cookie_id),
gone AS (
  SELECT user_id FROM shop_users u JOIN seen s ON u.cookie_id = s.cookie_id GROUP BY user_id HAVING max(last_seen) < TIMESTAMP '2025-07-24'
), expired AS (
  SELECT cookie_id FROM seen s
  WHERE CASE WHEN EXISTS (SELECT 1 FROM shop_users u WHERE u.cookie_id = s.cookie_id)
             THEN NOT EXISTS (SELECT 1 FROM shop_users u WHERE u.cookie_id = s.cookie_id AND u.user_id NOT IN (SELECT user_id FROM gone))
             ELSE last_seen < TIMESTAMP '2025-07-24' END
)
SELECT e.* REPLACE (
  CASE WHEN x.cookie_id IS NULL THEN e.cookie_id END AS cookie_id,
  CASE WHEN x.cookie_id IS NULL THEN e.page_url ELSE regexp_extract(e.page_url, '^[^?#]*') END AS page_url)
FROM site_events e LEFT JOIN expired x ON e.cookie_id = x.cookie_id
"""
