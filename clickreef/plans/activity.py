"""Traffic, user activity and data-quality jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickreef.operators import activity, quality
from clickreef.sources.tables import load_clickstream, read_table


def daily_traffic(spark: SparkSession, folder: str) -> DataFrame:
    return activity.daily_traffic(load_clickstream(spark, folder))


def visit_durations(spark: SparkSession, folder: str) -> DataFrame:
    return activity.visit_durations(read_table(spark, folder, "site_events"))


def time_to_purchase(spark: SparkSession, folder: str) -> DataFrame:
    return activity.time_to_purchase(load_clickstream(spark, folder))


def peak_activity(spark: SparkSession, folder: str) -> DataFrame:
    return activity.peak_activity(read_table(spark, folder, "site_events"))


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    return activity.late_arrival_report(read_table(spark, folder, "site_events"))


def user_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    return activity.user_activity_summary(load_clickstream(spark, folder))


def weekly_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return activity.weekly_cohort_retention(load_clickstream(spark, folder))


def returning_visitor_share(spark: SparkSession, folder: str) -> DataFrame:
    return activity.returning_visitor_share(load_clickstream(spark, folder))


def cohort_conversion(spark: SparkSession, folder: str) -> DataFrame:
    return activity.cohort_conversion(load_clickstream(spark, folder))


def user_segment_profile(spark: SparkSession, folder: str) -> DataFrame:
    return activity.user_segment_profile(load_clickstream(spark, folder))


def multi_user_visits(spark: SparkSession, folder: str) -> DataFrame:
    return activity.multi_user_visits(load_clickstream(spark, folder))


def orphan_event_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.orphan_event_report(load_clickstream(spark, folder))


def event_campaign_attribution(spark: SparkSession, folder: str) -> DataFrame:
    return quality.event_campaign_attribution(load_clickstream(spark, folder))


def late_event_impact(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_event_impact(load_clickstream(spark, folder))


def approx_daily_visitors(spark: SparkSession, folder: str) -> DataFrame:
    return quality.approx_daily_visitors(read_table(spark, folder, "site_events"))


def approx_distinct_cookies_by_page(spark: SparkSession, folder: str) -> DataFrame:
    return quality.approx_distinct_cookies_by_page(load_clickstream(spark, folder))


def approx_visit_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return quality.approx_visit_length_quantiles(read_table(spark, folder, "site_events"))


# ----------------------------------------------------------- checking SQL

_SECONDS = "(epoch_us({end}) - epoch_us({start})) / 1000000.0"

DAILY_TRAFFIC_SQL = """
WITH e AS (
  SELECT e.*, CAST(e.event_time AS DATE) AS d, t.event_name
  FROM site_events e LEFT JOIN event_types t ON e.event_type = t.event_type
), u AS (SELECT DISTINCT cookie_id, user_id FROM shop_users)
SELECT d AS event_date,
       CAST(count(*) AS BIGINT) AS events,
       CAST(count(DISTINCT visit_id) AS BIGINT) AS visits,
       CAST((SELECT count(DISTINCT u.user_id) FROM e e2 JOIN u ON e2.cookie_id = u.cookie_id
             WHERE e2.d = e.d) AS BIGINT) AS users,
       CAST(count(DISTINCT visit_id) FILTER (WHERE event_name = 'Purchase') AS BIGINT) AS purchasing_visits
FROM e GROUP BY d
"""

VISIT_DURATIONS_SQL = f"""
SELECT visit_id, min(event_time) AS first_event_time, max(event_time) AS last_event_time,
       {_SECONDS.format(start='min(event_time)', end='max(event_time)')} AS duration_seconds,
       CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT page_id) AS BIGINT) AS pages
FROM site_events WHERE visit_id IS NOT NULL GROUP BY visit_id
"""

TIME_TO_PURCHASE_SQL = f"""
WITH e AS (
  SELECT e.visit_id, e.event_time, t.event_name
  FROM site_events e LEFT JOIN event_types t ON e.event_type = t.event_type
  WHERE e.visit_id IS NOT NULL
), f AS (
  SELECT visit_id, min(event_time) AS visit_start,
         min(event_time) FILTER (WHERE event_name = 'Purchase') AS first_purchase_time
  FROM e GROUP BY visit_id HAVING first_purchase_time IS NOT NULL
)
SELECT f.visit_id, f.visit_start, f.first_purchase_time,
       {_SECONDS.format(start='f.visit_start', end='f.first_purchase_time')} AS seconds_to_purchase,
       CAST((SELECT count(*) FROM e WHERE e.visit_id = f.visit_id AND e.event_time < f.first_purchase_time)
            AS BIGINT) AS events_before_purchase
FROM f
"""

PEAK_ACTIVITY_SQL = """
SELECT CAST(isodow(event_time) AS INTEGER) AS weekday, CAST(hour(event_time) AS INTEGER) AS hour,
       CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT visit_id) AS BIGINT) AS visits
FROM site_events WHERE event_time IS NOT NULL GROUP BY 1, 2
"""

LATE_ARRIVAL_REPORT_SQL = f"""
SELECT CAST(event_time AS DATE) AS event_date, CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE {_SECONDS.format(start='event_time', end='received_time')} > 3600) AS BIGINT) AS late_1h,
       CAST(count(*) FILTER (WHERE {_SECONDS.format(start='event_time', end='received_time')} > 86400) AS BIGINT) AS late_1d,
       max({_SECONDS.format(start='event_time', end='received_time')}) AS max_lag_seconds
FROM site_events WHERE event_time IS NOT NULL AND received_time IS NOT NULL
GROUP BY 1
"""

USER_ACTIVITY_SUMMARY_SQL = """
WITH u AS (SELECT DISTINCT user_id, cookie_id FROM shop_users),
e AS (
  SELECT e.cookie_id, e.visit_id, e.event_time, t.event_name
  FROM site_events e LEFT JOIN event_types t ON e.event_type = t.event_type
)
SELECT u.user_id,
       CAST(count(DISTINCT u.cookie_id) AS BIGINT) AS cookies,
       CAST(count(DISTINCT e.visit_id) AS BIGINT) AS visits,
       CAST(count(e.cookie_id) AS BIGINT) AS events,
       CAST(count(DISTINCT e.visit_id) FILTER (WHERE e.event_name = 'Purchase') AS BIGINT) AS purchasing_visits,
       min(e.event_time) AS first_event_time, max(e.event_time) AS last_event_time
FROM u LEFT JOIN e ON u.cookie_id = e.cookie_id
GROUP BY u.user_id
"""

WEEKLY_COHORT_RETENTION_SQL = """
WITH u AS (SELECT DISTINCT user_id, cookie_id FROM shop_users),
a AS (
  SELECT DISTINCT u.user_id,
         CAST(e.event_time AS DATE) - CAST(isodow(e.event_time) - 1 AS INTEGER) AS week
  FROM site_events e JOIN u ON e.cookie_id = u.cookie_id
  WHERE e.event_time IS NOT NULL
), c AS (SELECT user_id, min(week) AS cohort_week FROM a GROUP BY user_id),
s AS (SELECT cohort_week, count(*) AS cohort_users FROM c GROUP BY cohort_week)
SELECT c.cohort_week, CAST((a.week - c.cohort_week) // 7 AS INTEGER) AS week_offset,
       CAST(s.cohort_users AS BIGINT) AS cohort_users,
       CAST(count(DISTINCT a.user_id) AS BIGINT) AS active_users
FROM a JOIN c ON a.user_id = c.user_id JOIN s ON s.cohort_week = c.cohort_week
GROUP BY 1, 2, 3
"""

RETURNING_VISITOR_SHARE_SQL = """
WITH lu AS (SELECT cookie_id, min(user_id) AS user_id FROM shop_users GROUP BY cookie_id),
ev AS (
  SELECT e.visit_id, e.cookie_id, e.event_time, coalesce(t.event_name = 'Purchase', false) AS is_buy
  FROM site_events e LEFT JOIN event_types t ON e.event_type = t.event_type
  WHERE e.visit_id IS NOT NULL
), v AS (
  SELECT ev.visit_id, min(lu.user_id) AS user_id, min(ev.event_time) AS start, bool_or(ev.is_buy) AS bought
  FROM ev LEFT JOIN lu ON ev.cookie_id = lu.cookie_id GROUP BY ev.visit_id
), w AS (
  SELECT *, CAST(start AS DATE) - CAST(isodow(start) - 1 AS INTEGER) AS week
  FROM v WHERE user_id IS NOT NULL AND start IS NOT NULL
), f AS (SELECT user_id, min(week) AS first_week FROM w GROUP BY user_id),
x AS (SELECT w.week, w.bought, w.week > f.first_week AS ret FROM w JOIN f ON w.user_id = f.user_id),
c AS (
  SELECT week, count(*) AS n, count(*) FILTER (WHERE ret) AS r, count(*) FILTER (WHERE NOT ret) AS f,
         count(*) FILTER (WHERE NOT ret AND bought) AS fb, count(*) FILTER (WHERE ret AND bought) AS rb
  FROM x GROUP BY week
)
SELECT week AS week_start, CAST(n AS BIGINT) AS visits, CAST(r AS BIGINT) AS returning_visits,
       ((20000 * r + n) // (2 * n)) / 100.0 AS returning_share,
       CASE WHEN f = 0 THEN NULL ELSE ((20000 * fb + f) // (2 * f)) / 100.0 END AS first_time_purchase_rate,
       CASE WHEN r = 0 THEN NULL ELSE ((20000 * rb + r) // (2 * r)) / 100.0 END AS returning_purchase_rate
FROM c
"""

COHORT_CONVERSION_SQL = """
WITH u AS (SELECT DISTINCT user_id, cookie_id FROM shop_users),
f AS (
  SELECT u.user_id, min(e.event_time) AS first_time,
         min(e.event_time) FILTER (WHERE t.event_name = 'Purchase') AS first_purchase
  FROM site_events e LEFT JOIN event_types t ON e.event_type = t.event_type
  JOIN u ON e.cookie_id = u.cookie_id
  WHERE e.event_time IS NOT NULL
  GROUP BY u.user_id
), c AS (
  SELECT CAST(first_time AS DATE) - CAST(isodow(first_time) - 1 AS INTEGER) AS cohort_week,
         count(*) AS n,
         count(*) FILTER (WHERE first_purchase < first_time + INTERVAL 1 DAY) AS p1,
         count(*) FILTER (WHERE first_purchase < first_time + INTERVAL 7 DAY) AS p7,
         count(*) FILTER (WHERE first_purchase < first_time + INTERVAL 30 DAY) AS p30
  FROM f GROUP BY 1
)
SELECT cohort_week, CAST(n AS BIGINT) AS cohort_users,
       CAST(p1 AS BIGINT) AS purchased_1d, CAST(p7 AS BIGINT) AS purchased_7d,
       CAST(p30 AS BIGINT) AS purchased_30d,
       ((20000 * p1 + n) // (2 * n)) / 100.0 AS share_1d,
       ((20000 * p7 + n) // (2 * n)) / 100.0 AS share_7d,
       ((20000 * p30 + n) // (2 * n)) / 100.0 AS share_30d
FROM c
"""

USER_SEGMENT_PROFILE_SQL = """
WITH b AS (SELECT user_id, min(age_band) AS age_band FROM shop_users GROUP BY user_id),
u AS (SELECT DISTINCT user_id, cookie_id FROM shop_users),
p AS (
  SELECT e.visit_id, bool_or(coalesce(t.event_name = 'Purchase', false)) AS bought
  FROM site_events e LEFT JOIN event_types t ON e.event_type = t.event_type
  WHERE e.visit_id IS NOT NULL GROUP BY e.visit_id
),
v AS (
  SELECT DISTINCT u.user_id, e.visit_id, p.bought
  FROM site_events e JOIN u ON e.cookie_id = u.cookie_id
  JOIN p ON e.visit_id = p.visit_id
)
SELECT b.age_band, CAST(count(DISTINCT b.user_id) AS BIGINT) AS users,
       CAST(count(DISTINCT v.visit_id) AS BIGINT) AS visits,
       CAST(count(DISTINCT v.visit_id) FILTER (WHERE v.bought) AS BIGINT) AS purchasing_visits
FROM b LEFT JOIN v ON b.user_id = v.user_id
GROUP BY b.age_band
"""

MULTI_USER_VISITS_SQL = """
WITH vc AS (SELECT DISTINCT visit_id, cookie_id FROM site_events WHERE visit_id IS NOT NULL),
u AS (SELECT DISTINCT user_id, cookie_id FROM shop_users)
SELECT vc.visit_id, CAST(count(DISTINCT u.user_id) AS BIGINT) AS users,
       list_sort(list(DISTINCT u.user_id) FILTER (WHERE u.user_id IS NOT NULL)) AS user_ids,
       CAST(count(DISTINCT vc.cookie_id) AS BIGINT) AS cookies
FROM vc LEFT JOIN u ON vc.cookie_id = u.cookie_id
GROUP BY vc.visit_id HAVING count(DISTINCT u.user_id) >= 2
"""

_BLANK = "regexp_full_match(coalesce({c}, ''), '[\\s\\x{{85}}\\x{{a0}}\\x{{2000}}-\\x{{200a}}\\x{{3000}}]*')"

ORPHAN_EVENT_REPORT_SQL = f"""
WITH f AS (
  SELECT e.visit_id,
         {_BLANK.format(c='e.visit_id')} AS missing_visit,
         {_BLANK.format(c='e.cookie_id')} AS missing_cookie,
         NOT {_BLANK.format(c='e.cookie_id')}
           AND e.cookie_id NOT IN (SELECT cookie_id FROM shop_users) AS unknown_cookie,
         e.page_id IS NULL AS missing_page,
         e.page_id IS NOT NULL AND e.page_id NOT IN (SELECT page_id FROM page_hierarchy) AS unknown_page,
         e.event_type IS NULL AS missing_type,
         e.event_type IS NOT NULL AND e.event_type NOT IN (SELECT event_type FROM event_types) AS unknown_type,
         e.event_time IS NULL AS missing_time
  FROM site_events e
), l AS (
  UNPIVOT f ON missing_visit, missing_cookie, unknown_cookie, missing_page, unknown_page,
               missing_type, unknown_type, missing_time
  INTO NAME problem VALUE hit
)
SELECT problem, CAST(count(*) FILTER (WHERE hit) AS BIGINT) AS rows,
       CAST(count(DISTINCT visit_id) FILTER (WHERE hit AND NOT {_BLANK.format(c='visit_id')}) AS BIGINT) AS visits
FROM l GROUP BY problem
"""

EVENT_CAMPAIGN_ATTRIBUTION_SQL = """
WITH w AS (SELECT DISTINCT campaign_id, campaign_name, start_date, end_date FROM campaigns),
e AS (
  SELECT e.event_id, e.event_time, p.product_id,
         (SELECT w.campaign_id FROM w WHERE CAST(e.event_time AS DATE) BETWEEN w.start_date AND w.end_date
          ORDER BY w.campaign_id LIMIT 1) AS campaign_id
  FROM site_events e LEFT JOIN page_hierarchy p ON e.page_id = p.page_id
)
SELECT e.event_id, e.event_time, e.campaign_id,
       (SELECT min(campaign_name) FROM w WHERE w.campaign_id = e.campaign_id) AS campaign_name,
       coalesce(EXISTS (SELECT 1 FROM campaigns c WHERE c.campaign_id = e.campaign_id
                          AND c.products = e.product_id), false) AS promoted
FROM e
"""


def _late_event_impact_sql() -> str:
    import re

    from clickreef.plans.funnels import PRODUCT_FUNNEL_CORRECTED_SQL
    from clickreef.plans.visits import VISIT_SUMMARY_CORRECTED_SQL

    reports = [
        ("visit_summary_corrected", "visit_id", VISIT_SUMMARY_CORRECTED_SQL),
        ("daily_traffic", "event_date", DAILY_TRAFFIC_SQL),
        ("product_funnel_corrected", "page_name", PRODUCT_FUNNEL_CORRECTED_SQL),
    ]
    lag = "(epoch_us(received_time) - epoch_us(event_time))"
    ctes = [
        f"on_time_{n} AS (SELECT * FROM site_events WHERE NOT coalesce({lag} > {n} * 86400000000, false))"
        for n in (1, 2)
    ]
    parts = []
    for i, (name, key, sql) in enumerate(reports):
        ctes.append(f"full_{i} AS ({sql.strip()})")
        parts.append(f"SELECT '{name}' AS report, CAST(count(*) AS BIGINT) AS n, 0 AS d FROM full_{i}")
        for n in (1, 2):
            on_time = re.sub(r"\bsite_events\b", f"on_time_{n}", sql.strip())
            ctes.append(f"part_{i}_{n} AS ({on_time})")
            parts.append(
                f"SELECT '{name}' AS report, CAST(count(*) AS BIGINT) AS n, {n} AS d FROM ("
                f"SELECT {key} FROM (SELECT * FROM full_{i} EXCEPT ALL SELECT * FROM part_{i}_{n}) "
                f"UNION SELECT {key} FROM (SELECT * FROM part_{i}_{n} EXCEPT ALL SELECT * FROM full_{i}))"
            )
    late = " UNION ALL ".join(
        f"SELECT {n} AS d, CAST(count(*) FILTER (WHERE {lag} > {n} * 86400000000) AS BIGINT) AS late_events, "
        f"CAST(count(DISTINCT visit_id) FILTER (WHERE {lag} > {n} * 86400000000) AS BIGINT) AS late_visits "
        "FROM site_events"
        for n in (1, 2)
    )
    return (
        "WITH " + ",\n".join(ctes) + ",\n"
        f"counts AS ({' UNION ALL '.join(parts)}),\n"
        f"late AS ({late})\n"
        "SELECT c.report, CAST(c.d AS INTEGER) AS late_after_days, r.n AS rows, c.n AS changed_rows,\n"
        "       l.late_events, l.late_visits\n"
        "FROM counts c JOIN counts r ON r.report = c.report AND r.d = 0 JOIN late l ON l.d = c.d\n"
        "WHERE c.d > 0"
    )


LATE_EVENT_IMPACT_SQL = _late_event_impact_sql()
