"""Queries that train, save and apply a model, and evaluate it on held-out data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from storepulse.models import (
    abuse,
    anomalies,
    categories,
    churn,
    forecast,
    recommender,
    segments,
    vocabulary,
)
from storepulse.plans.orders import build_rfm_profiles
from storepulse.queries._setup import read
from storepulse.session import create_scratch_folder

# Train/test split settings. Held-out data is excluded from training and used for evaluation.
HELD_OUT_WEEK = date(2024, 3, 7)
HELD_OUT_VERDICTS = date(2024, 3, 22)
HELD_OUT_DIGIT = "7"


def abuse_device_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the probability of coupon abuse for each device."""
    inputs = read(spark, sf_dir, "startup_logs", "event_logs", "device_reviews")
    return abuse.score_devices(*inputs, HELD_OUT_VERDICTS, create_scratch_folder(spark))


def device_churn_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the probability of churn (a week of inactivity) for each recently active device."""
    return churn.predict_churn(
        *read(spark, sf_dir, "startup_logs"),
        HELD_OUT_WEEK,
        create_scratch_folder(spark)
    )


def hourly_dau_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return forecast and actual hourly active device counts for the held-out week."""
    return forecast.forecast_week(
        *read(spark, sf_dir, "startup_logs"),
        HELD_OUT_WEEK,
        create_scratch_folder(spark)
    )


def buyer_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster buyers into five segments by recency, frequency and monetary value (RFM)."""
    return segments.segment_buyers(
        build_rfm_profiles(*read(spark, sf_dir, "order_info")),
        create_scratch_folder(spark),
    )


def product_recommendations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend ten products for each buyer."""
    inputs = read(spark, sf_dir, "order_info", "order_detail")
    return recommender.recommend_products(
        *inputs, HELD_OUT_WEEK, create_scratch_folder(spark)
    )


def product_category_fill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the most likely category for uncategorised and held-out products."""
    is_held_out = col("sku_id").endswith(HELD_OUT_DIGIT)
    return categories.fill_categories(
        *read(spark, sf_dir, "sku_info"), is_held_out, create_scratch_folder(spark)
    )


def device_anomaly_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank all device-days by anomaly score, most anomalous first."""
    return anomalies.rank_device_days(
        *read(spark, sf_dir, "startup_logs", "event_logs"), create_scratch_folder(spark)
    )


def search_word_discovery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Discover words in product titles that are missing or held out from the search dictionary."""
    is_held_out = col("word_id").cast("string").endswith(HELD_OUT_DIGIT)
    inputs = read(spark, sf_dir, "sku_titles", "search_words")
    return vocabulary.discover_words(*inputs, is_held_out, create_scratch_folder(spark))
