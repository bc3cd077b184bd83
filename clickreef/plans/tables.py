"""Load-and-build jobs: lookup ingestion, user retyping, load checks, the wide
event table and the full table build."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickreef.model import FUNNEL_COUNTS, VISIT_SUMMARY_SCHEMA, Clickstream
from clickreef.operators import enrich, funnel, visits
from clickreef.session import run_folder
from clickreef.sources import sinks
from clickreef.sources.csv_lookups import parse_lookup_file
from clickreef.sources.tables import load_clickstream, read_table
from clickreef.sources.users import retype_users as _retype_users


def csv_ingest_event_types(spark: SparkSession, folder: str) -> DataFrame:
    return parse_lookup_file(read_table(spark, folder, "lookup_files"), "event_identifier.csv")


def csv_ingest_pages(spark: SparkSession, folder: str) -> DataFrame:
    return parse_lookup_file(read_table(spark, folder, "lookup_files"), "page_hierarchy.csv")


def csv_ingest_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    return parse_lookup_file(read_table(spark, folder, "lookup_files"), "campaign_identifier.csv")


def retype_users(spark: SparkSession, folder: str) -> DataFrame:
    typed, _ = _retype_users(read_table(spark, folder, "shop_users"))
    return typed


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: its name and number of rows, repeats and NULLs included."""
    parts = [
        df.agg(F.count("*").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    names = ["campaigns", "event_types", "site_events", "page_hierarchy", "shop_users"]
    return row_counts({n: read_table(spark, folder, n) for n in names})


def store_enriched_events(spark: SparkSession, folder: str, path: str, dated: bool = False) -> DataFrame:
    """Store the wide event table at ``path``; fails if there is a table already."""
    sinks.create_table(enrich.enriched_events(load_clickstream(spark, folder), dated=dated), path)
    return spark.read.parquet(path)


def enriched_events(spark: SparkSession, folder: str) -> DataFrame:
    return store_enriched_events(spark, folder, run_folder(spark, "enriched_events"))


def enriched_events_corrected(spark: SparkSession, folder: str) -> DataFrame:
    return store_enriched_events(spark, folder, run_folder(spark, "enriched_events_corrected"), dated=True)


def build_tables(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """The whole load-and-build job, writing every table under ``out``.

    1. Parse the three raw lookup files with declared schemas.
    2. Retype user start dates; unparseable text goes to ``users_quarantine``.
    3. Record input row counts in ``table_row_counts``.
    4. Write the enriched events, both funnels and the visit summary, built on
       the parsed lookups.

    Rerunning on the same input and ``out`` succeeds and leaves the same
    tables: every table is rewritten, none is appended to. Returns the number
    of rows stored in each derived table.
    """
    raw = read_table(spark, folder, "lookup_files")
    event_types = parse_lookup_file(raw, "event_identifier.csv")
    pages = parse_lookup_file(raw, "page_hierarchy.csv")
    campaigns = parse_lookup_file(raw, "campaign_identifier.csv")
    users = read_table(spark, folder, "shop_users")
    events = read_table(spark, folder, "site_events")

    typed_users, quarantine = _retype_users(users)
    sinks.replace_table(typed_users, os.path.join(out, "users"))
    sinks.replace_table(quarantine, os.path.join(out, "users_quarantine"))
    counts = row_counts(
        {
            "campaigns": campaigns,
            "event_types": event_types,
            "site_events": events,
            "page_hierarchy": pages,
            "shop_users": users,
        }
    )
    sinks.replace_table(counts, os.path.join(out, "table_row_counts"))

    cs = Clickstream(events, users, event_types, pages, campaigns)
    derived = {
        "enriched_events": enrich.enriched_events(cs),
        "product_funnel": funnel.product_funnel(cs).select("page_name", *FUNNEL_COUNTS),
        "category_funnel": funnel.category_funnel(cs).select("product_category", *FUNNEL_COUNTS),
        "visit_summary": visits.visit_summary(cs).to(VISIT_SUMMARY_SCHEMA),
    }
    for name, df in derived.items():
        sinks.replace_table(df, os.path.join(out, name))
    return row_counts({n: spark.read.parquet(os.path.join(out, n)) for n in derived})


def build_clickstream_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Run :func:`build_tables` into a fresh folder under the shared root."""
    return build_tables(spark, folder, run_folder(spark, "build_clickstream_tables"))


# ----------------------------------------------------------- checking SQL

TABLE_ROW_COUNTS_SQL = """
SELECT 'campaigns' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM campaigns
UNION ALL SELECT 'event_types', count(*) FROM event_types
UNION ALL SELECT 'site_events', count(*) FROM site_events
UNION ALL SELECT 'page_hierarchy', count(*) FROM page_hierarchy
UNION ALL SELECT 'shop_users', count(*) FROM shop_users
"""

CSV_INGEST_EVENT_TYPES_SQL = "SELECT event_type, event_name FROM event_types"
CSV_INGEST_PAGES_SQL = "SELECT page_id, page_name, product_category, product_id FROM page_hierarchy"
CSV_INGEST_CAMPAIGNS_SQL = (
    "SELECT campaign_id, products, campaign_name, start_date, end_date FROM campaigns"
)

RETYPE_USERS_SQL = """
SELECT user_id, cookie_id,
       CASE WHEN regexp_matches(trim(start_date), '^[0-9]{2}-[0-9]{2}-[0-9]{4}$')
            THEN try_strptime(trim(start_date), '%d-%m-%Y')::DATE END AS start_date,
       age_band, country_code
FROM shop_users
"""

_ENRICHED_SELECT = """
SELECT e.event_id, e.visit_id, e.cookie_id, e.page_id, e.event_type, e.event_label, e.event_time,
       e.received_time, e.page_url, t.event_name, p.page_name, p.product_category, p.product_id,
       CASE WHEN regexp_matches(trim(u.start_date), '^[0-9]{2}-[0-9]{2}-[0-9]{4}$')
            THEN try_strptime(trim(u.start_date), '%d-%m-%Y')::DATE END AS start_date,
       u.user_id, c.campaign_id, c.campaign_name, c.end_date
FROM site_events e
LEFT JOIN event_types t ON e.event_type = t.event_type
LEFT JOIN page_hierarchy p ON e.page_id = p.page_id
LEFT JOIN shop_users u ON e.cookie_id = u.cookie_id
"""

ENRICHED_EVENTS_SQL = _ENRICHED_SELECT + "LEFT JOIN campaigns c ON c.products = p.product_id"
ENRICHED_EVENTS_CORRECTED_SQL = _ENRICHED_SELECT + (
    "LEFT JOIN campaigns c ON c.products = p.product_id"
    " AND CAST(e.event_time AS DATE) BETWEEN c.start_date AND c.end_date"
)


def _build_counts_sql() -> str:
    from clickreef.plans import funnels, visits

    parts = {
        "enriched_events": ENRICHED_EVENTS_SQL,
        "product_funnel": funnels.PRODUCT_FUNNEL_SQL,
        "category_funnel": funnels.CATEGORY_FUNNEL_SQL,
        "visit_summary": visits.VISIT_SUMMARY_SQL,
    }
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM ({sql}) t"
        for name, sql in parts.items()
    )


BUILD_CLICKSTREAM_TABLES_SQL = _build_counts_sql()
