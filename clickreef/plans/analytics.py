"""Analysis jobs: page conversion chain, purchase propensity, engagement segments,
and the full numbered report script."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickreef.model import FUNNEL_COUNTS, VISIT_SUMMARY_SCHEMA
from clickreef.operators import buyers, demand, funnel, markov, models, reports, visits
from clickreef.session import run_folder
from clickreef.sources import sinks
from clickreef.sources.tables import load_clickstream

#: The day on which users are scored and purchases are forecast for the coming weeks.
SCORING_DAY = dt.date(2025, 12, 1)


def page_conversion_probability(spark: SparkSession, folder: str) -> DataFrame:
    return markov.page_conversion_probability(load_clickstream(spark, folder))


def run_purchase_propensity(spark: SparkSession, folder: str, out: str) -> tuple[DataFrame, float]:
    """Train, store the fitted model under ``out/model``, score the held-out visits
    into ``out/scores`` and write the held-out area under the ROC curve to
    ``out/metrics``."""
    scored, _ = models.visit_purchase_propensity(
        load_clickstream(spark, folder), model_path=os.path.join(out, "model")
    )
    sinks.replace_table(scored, os.path.join(out, "scores"))
    stored = spark.read.parquet(os.path.join(out, "scores"))
    auc = models.held_out_auc(stored)
    metrics = stored.agg(
        F.lit(auc).alias("area_under_roc"),
        F.count("*").alias("scored_visits"),
        F.sum("label").cast("bigint").alias("purchasing_visits"),
    )
    metrics.coalesce(1).write.mode("overwrite").json(os.path.join(out, "metrics"))
    return stored, auc


def visit_purchase_propensity(spark: SparkSession, folder: str) -> DataFrame:
    stored, _ = run_purchase_propensity(spark, folder, run_folder(spark, "visit_purchase_propensity"))
    return stored.select("visit_id", "purchase_probability")


def run_next_month_buyers(spark: SparkSession, folder: str, out: str, day: dt.date = SCORING_DAY) -> tuple[DataFrame, float]:
    """Store the fitted model, the scores and, from the 30 days after ``day``, the area under the ROC curve under ``out``."""
    cs = load_clickstream(spark, folder)
    scored, model = buyers.next_month_buyers(cs, day)
    model.write().save(os.path.join(out, "model"))
    sinks.create_table(scored, os.path.join(out, "scores"))
    stored = spark.read.parquet(os.path.join(out, "scores"))
    auc = models.held_out_auc(buyers.labelled(stored, buyers.buys_within(buyers.daily_activity(cs), day, 30)))
    spark.createDataFrame([(auc,)], "area_under_roc double").coalesce(1).write.json(os.path.join(out, "metrics"))
    return stored, auc


def next_month_buyers(spark: SparkSession, folder: str) -> DataFrame:
    return run_next_month_buyers(spark, folder, run_folder(spark, "next_month_buyers"))[0]


def run_product_demand_forecast(spark: SparkSession, folder: str, out: str, day: dt.date = SCORING_DAY) -> tuple[DataFrame, DataFrame]:
    """Store the fitted model, the forecast and, once the days have passed, its squared error and the plain forecast's under ``out``."""
    cs = load_clickstream(spark, folder)
    forecast, model = demand.product_demand_forecast(cs, day)
    model.write().save(os.path.join(out, "model"))
    sinks.create_table(forecast, os.path.join(out, "forecast"))
    stored = spark.read.parquet(os.path.join(out, "forecast"))
    errors = demand.with_actual(stored, demand.daily_purchases(cs)).agg(
        F.sum("label").alias("purchases"),
        F.sum((F.col("label") - F.col("expected_purchases")) ** 2).alias("squared_error"),
        F.sum((F.col("label") - F.col("plain")) ** 2).alias("plain_squared_error"),
    )
    sinks.create_table(errors, os.path.join(out, "errors"))
    return stored.drop("plain"), spark.read.parquet(os.path.join(out, "errors"))


def product_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return run_product_demand_forecast(spark, folder, run_folder(spark, "product_demand_forecast"))[0]


def user_engagement_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return models.user_engagement_clusters(load_clickstream(spark, folder))


def _as_rows(question: int, part: str, df: DataFrame) -> DataFrame:
    return df.select(
        F.lit(question).alias("question"),
        F.lit(part).alias("part"),
        F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("result"),
    )


def run_digital_analysis_reports(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Build the derived tables once, then answer the eighteen numbered questions.

    Returns one row per result row: ``question``, ``part`` (which statement)
    and ``result`` (the row as JSON).
    """
    cs = load_clickstream(spark, folder)
    stored = {
        "product_funnel": funnel.product_funnel(cs).select("page_name", *FUNNEL_COUNTS),
        "category_funnel": funnel.category_funnel(cs).select("product_category", *FUNNEL_COUNTS),
        "visit_summary": visits.visit_summary(cs).to(VISIT_SUMMARY_SCHEMA),
    }
    for name, df in stored.items():
        sinks.replace_table(df, os.path.join(out, name))
    pf, cf, vs = (spark.read.parquet(os.path.join(out, n)) for n in stored)
    parts = [
        (1, "total users", reports.user_count(cs.users)),
        (2, "average cookies per user", reports.avg_cookies_per_user(cs.users)),
        (3, "visits per month", reports.monthly_visits(cs.events)),
        (4, "events per event type", reports.event_type_counts(cs)),
        (5, "purchase visit rate", reports.purchase_visit_rate(cs)),
        (6, "checkout abandonment", reports.checkout_abandonment(cs)),
        (7, "top pages", reports.top_pages(cs)),
        (8, "category views and cart adds", reports.category_engagement(cs)),
        (9, "top products by purchase", reports.top_products_by_purchase(cs)),
        (10, "product leaders", reports.funnel_leaders(pf, "page_name")),
        (10, "category leaders", reports.funnel_leaders(cf, "product_category")),
        (11, "most abandoned product", reports.most_abandoned(pf, "page_name")),
        (11, "most abandoned category", reports.most_abandoned(cf, "product_category")),
        (12, "product view to purchase", reports.view_to_purchase(pf, "page_name")),
        (12, "category view to purchase", reports.view_to_purchase(cf, "product_category")),
        (13, "product average view to cart", reports.avg_view_to_cart(pf)),
        (13, "category average view to cart", reports.avg_view_to_cart(cf)),
        (14, "product average cart to purchase", reports.avg_cart_to_purchase(pf)),
        (14, "category average cart to purchase", reports.avg_cart_to_purchase(cf)),
        (15, "campaign user impressions", reports.campaign_user_impressions(vs)),
        (16, "click share of impression purchases", reports.ad_click_purchase_share(vs)),
        (17, "purchase ad exposure mix", reports.purchase_ad_exposure_mix(vs)),
        (18, "campaign visit share", reports.campaign_visit_share(vs, cs.campaigns)),
    ]
    result = _as_rows(*parts[0])
    for p in parts[1:]:
        result = result.unionByName(_as_rows(*p))
    return result


def digital_analysis_reports(spark: SparkSession, folder: str) -> DataFrame:
    return run_digital_analysis_reports(spark, folder, run_folder(spark, "digital_analysis_reports"))
