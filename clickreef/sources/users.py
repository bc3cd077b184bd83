"""Retype the exported user table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickreef.functions.text import day_first_date, is_blank


def retype_users(users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Convert the exported day-first ``start_date`` text to a date.

    Returns ``(typed, quarantine)``. ``typed`` keeps every row, repeats
    included, with ``start_date`` NULL where the text is not a valid day-first
    date. ``quarantine`` holds the rows whose non-blank text did not parse,
    with the raw text in ``start_date_text`` and a ``reason``.
    """
    parsed = users.withColumn("_parsed", day_first_date("start_date"))
    typed = parsed.select(
        "user_id", "cookie_id", F.col("_parsed").alias("start_date"), "age_band", "country_code"
    )
    quarantine = parsed.filter(~is_blank("start_date") & F.col("_parsed").isNull()).select(
        "user_id",
        "cookie_id",
        F.col("start_date").alias("start_date_text"),
        "age_band",
        "country_code",
        F.lit("start_date is not a dd-MM-yyyy calendar date").alias("reason"),
    )
    return typed, quarantine
