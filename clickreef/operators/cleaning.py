"""Cleaning: blank values, label normalisation, de-duplication and quarantine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickreef.functions.text import blank_to_null, label_normal_form
from clickreef.model import EVENT_COLUMNS
from clickreef.operators.spread import dealt_by, tasks_for

ACTION_KEY = ["visit_id", "cookie_id", "page_id", "event_type", "event_time"]

REQUIRED_EVENT_FIELDS = ["visit_id", "cookie_id", "page_id", "event_type", "event_time"]


def handle_missing_values(
    events: DataFrame,
    blank_columns=("visit_id", "cookie_id", "event_label", "page_url"),
    required=tuple(REQUIRED_EVENT_FIELDS),
    defaults: dict | None = None,
) -> DataFrame:
    """Blank text to NULL, drop rows missing a required field, fill defaults.

    Values that are not blank are kept exactly, untrimmed.
    """
    defaults = {"event_label": "Unknown"} if defaults is None else defaults
    cleaned = events.withColumns({c: blank_to_null(c) for c in blank_columns})
    return cleaned.dropna(subset=list(required)).fillna(defaults)


def standardize_event_names(events: DataFrame, event_types: DataFrame) -> DataFrame:
    """Add ``event_name``: the canonical name whose normal form equals the label's.

    Case, white space, underscores and hyphens in the label never matter; the
    type code is not consulted. NULL when no name matches.
    """
    names = (
        event_types.select(
            label_normal_form("event_name").alias("_label_key"), "event_name"
        ).dropDuplicates(["_label_key"])
    )
    keyed = events.withColumn("_label_key", label_normal_form("event_label"))
    return keyed.join(names, "_label_key", "left").select(*events.columns, "event_name")


def deduplicate_events(events: DataFrame, key=tuple(ACTION_KEY), table: DataFrame | None = None) -> DataFrame:
    """Keep the row with the lowest ``event_id`` per action key.

    Exact repeats and replays of one action (same visit, cookie, page, type
    and time under a new id) collapse to one row. NULL key values compare
    equal. Rows are dealt by action before they are aggregated. Text columns
    make Spark aggregate by sorting, and a sort before the shuffle would hold
    all rows of an input split to find the few copies among them. The number
    of tasks follows the rows of ``table``, the stored table that ``events``
    come from (by default ``events`` themselves).
    """
    others = [c for c in events.columns if c not in key]
    tasks = tasks_for(events if table is None else table)
    kept = dealt_by(events, tasks, *key).groupBy(*key).agg(
        F.min_by(F.struct(*others), F.col("event_id")).alias("_row")
    )
    return kept.select(*[F.col(c) if c in key else F.col("_row")[c].alias(c) for c in events.columns])


def _reason(cond: Column, text: str) -> Column:
    return F.when(cond, F.lit(text))


def clean_events(
    events: DataFrame, event_types: DataFrame, pages: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """The cleaning job. Returns ``(cleaned, quarantine)``.

    1. Blank ``visit_id`` and ``cookie_id`` become NULL.
    2. Rows missing visit, cookie or time, or with a type code or page not in
       the lookups, go to ``quarantine`` with their reasons.
    3. The rest are de-duplicated per action, keeping the lowest event id.
    4. ``event_name`` decodes the type; ``label_mismatch`` flags a tracker
       label whose normal form differs from the name's (NULL for no label).
    """
    blanked = events.withColumns({c: blank_to_null(c) for c in ("visit_id", "cookie_id")})
    types = event_types.select("event_type", "event_name")
    page_ids = pages.select("page_id", F.lit(True).alias("_known_page"))
    checked = blanked.join(types, "event_type", "left").join(page_ids, "page_id", "left")
    reasons = F.concat_ws(
        "; ",
        F.array_compact(
            F.array(
                _reason(F.col("visit_id").isNull(), "missing visit_id"),
                _reason(F.col("cookie_id").isNull(), "missing cookie_id"),
                _reason(F.col("event_time").isNull(), "missing event_time"),
                _reason(F.col("event_name").isNull(), "unknown event_type"),
                _reason(F.col("_known_page").isNull(), "unknown page_id"),
            )
        ),
    )
    flagged = checked.withColumn("reason", F.when(reasons != "", reasons))
    quarantine = flagged.filter(F.col("reason").isNotNull()).select(*EVENT_COLUMNS, "reason")
    valid = flagged.filter(F.col("reason").isNull()).select(*EVENT_COLUMNS, "event_name")
    deduped = deduplicate_events(valid, table=events)
    mismatch = F.when(
        F.col("event_label").isNotNull(),
        label_normal_form("event_label") != label_normal_form("event_name"),
    )
    cleaned = deduped.select(
        "event_id",
        "visit_id",
        "cookie_id",
        "page_id",
        "event_type",
        "event_name",
        "event_time",
        "received_time",
        "page_url",
        mismatch.alias("label_mismatch"),
    )
    return cleaned, quarantine


def clean_report(events: DataFrame, quarantine: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Rows read, quarantined, removed as copies and written by the cleaning job."""
    tagged = (
        events.select(F.lit("n").alias("_kind"))
        .unionByName(quarantine.select(F.lit("q").alias("_kind")))
        .unionByName(cleaned.select(F.lit("w").alias("_kind")))
    )
    counts = tagged.agg(
        *[F.count_if(F.col("_kind") == k).alias(k) for k in ("n", "q", "w")]
    )
    return counts.select(
        F.col("n").alias("rows_read"),
        F.col("q").alias("rows_quarantined"),
        (F.col("n") - F.col("q") - F.col("w")).alias("rows_removed_as_copies"),
        F.col("w").alias("rows_written"),
    )
