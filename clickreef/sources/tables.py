"""Read the clickstream tables from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from clickreef.model import (
    CAMPAIGNS_SCHEMA,
    EVENT_TYPES_SCHEMA,
    LOOKUP_FILES_SCHEMA,
    PAGE_HIERARCHY_SCHEMA,
    SHOP_USERS_SCHEMA,
    SITE_EVENTS_SCHEMA,
    Clickstream,
)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "site_events": SITE_EVENTS_SCHEMA,
    "shop_users": SHOP_USERS_SCHEMA,
    "event_types": EVENT_TYPES_SCHEMA,
    "page_hierarchy": PAGE_HIERARCHY_SCHEMA,
    "campaigns": CAMPAIGNS_SCHEMA,
    "lookup_files": LOOKUP_FILES_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table with its declared schema; Parquet pushes filters and prunes columns."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


def load_clickstream(spark: SparkSession, folder: str) -> Clickstream:
    """Bundle the five clickstream inputs stored under ``folder``."""
    return Clickstream(
        events=read_table(spark, folder, "site_events"),
        users=read_table(spark, folder, "shop_users"),
        event_types=read_table(spark, folder, "event_types"),
        pages=read_table(spark, folder, "page_hierarchy"),
        campaigns=read_table(spark, folder, "campaigns"),
    )
