"""Cleaning jobs: missing values, label standardisation, de-duplication, the cleaning job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from clickreef.operators import cleaning
from clickreef.session import run_folder
from clickreef.sources import sinks
from clickreef.sources.tables import read_table


def handle_missing_values(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.handle_missing_values(read_table(spark, folder, "site_events"))


def standardize_event_names(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.standardize_event_names(
        read_table(spark, folder, "site_events"), read_table(spark, folder, "event_types")
    )


def deduplicate_events(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.deduplicate_events(read_table(spark, folder, "site_events"))


def _clean(spark: SparkSession, folder: str):
    events = read_table(spark, folder, "site_events")
    cleaned, quarantine = cleaning.clean_events(
        events, read_table(spark, folder, "event_types"), read_table(spark, folder, "page_hierarchy")
    )
    return events, cleaned, quarantine


def run_clean_events(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Write the cleaned events and the quarantine under ``out``; return the counts report."""
    events, cleaned, quarantine = _clean(spark, folder)
    sinks.replace_table(quarantine, os.path.join(out, "quarantine"))
    sinks.replace_table(cleaned, os.path.join(out, "clean_events"))
    stored_q = spark.read.parquet(os.path.join(out, "quarantine"))
    stored_c = spark.read.parquet(os.path.join(out, "clean_events"))
    return cleaning.clean_report(events, stored_q, stored_c)


def clean_events(spark: SparkSession, folder: str) -> DataFrame:
    """Run the cleaning job into a fresh folder, store its counts there too, and return the cleaned table."""
    out = run_folder(spark, "clean_events")
    sinks.create_table(run_clean_events(spark, folder, out), os.path.join(out, "report"))
    return spark.read.parquet(os.path.join(out, "clean_events"))


# ----------------------------------------------------------- checking SQL

HANDLE_MISSING_VALUES_SQL = """
WITH b AS (
  SELECT event_id,
         CASE WHEN regexp_full_match(visit_id, '[\\s\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]*') THEN NULL ELSE visit_id END AS visit_id,
         CASE WHEN regexp_full_match(cookie_id, '[\\s\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]*') THEN NULL ELSE cookie_id END AS cookie_id,
         page_id, event_type,
         CASE WHEN regexp_full_match(event_label, '[\\s\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]*') THEN NULL ELSE event_label END AS event_label,
         event_time, received_time,
         CASE WHEN regexp_full_match(page_url, '[\\s\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]*') THEN NULL ELSE page_url END AS page_url
  FROM site_events
)
SELECT event_id, visit_id, cookie_id, page_id, event_type, coalesce(event_label, 'Unknown') AS event_label,
       event_time, received_time, page_url
FROM b
WHERE visit_id IS NOT NULL AND cookie_id IS NOT NULL AND page_id IS NOT NULL
  AND event_type IS NOT NULL AND event_time IS NOT NULL
"""

STANDARDIZE_EVENT_NAMES_SQL = """
SELECT e.*, t.event_name
FROM site_events e LEFT JOIN event_types t
  ON regexp_replace(lower(e.event_label), '[\\s_\\-\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]', '', 'g')
   = regexp_replace(lower(t.event_name), '[\\s_\\-]', '', 'g')
"""

DEDUPLICATE_EVENTS_SQL = """
SELECT DISTINCT ON (visit_id, cookie_id, page_id, event_type, event_time) *
FROM site_events
ORDER BY visit_id, cookie_id, page_id, event_type, event_time, event_id
"""

CLEAN_EVENTS_SQL = """
WITH b AS (
  SELECT e.* REPLACE (
           CASE WHEN regexp_full_match(e.visit_id, '[\\s\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]*') THEN NULL ELSE e.visit_id END AS visit_id,
           CASE WHEN regexp_full_match(e.cookie_id, '[\\s\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]*') THEN NULL ELSE e.cookie_id END AS cookie_id)
  FROM site_events e
), v AS (
  SELECT b.*, t.event_name FROM b
  JOIN event_types t ON b.event_type = t.event_type
  WHERE b.visit_id IS NOT NULL AND b.cookie_id IS NOT NULL AND b.event_time IS NOT NULL
    AND b.page_id IN (SELECT page_id FROM page_hierarchy)
), d AS (
  SELECT DISTINCT ON (visit_id, cookie_id, page_id, event_type, event_time) *
  FROM v ORDER BY visit_id, cookie_id, page_id, event_type, event_time, event_id
)
SELECT event_id, visit_id, cookie_id, page_id, event_type, event_name, event_time, received_time, page_url,
       CASE WHEN event_label IS NULL THEN NULL
            ELSE regexp_replace(lower(event_label), '[\\s_\\-\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]', '', 'g')
              <> regexp_replace(lower(event_name), '[\\s_\\-]', '', 'g') END AS label_mismatch
FROM d
"""
