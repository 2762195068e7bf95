"""Queries for in-app user behaviour."""

from pyspark.sql import DataFrame, SparkSession

from storepulse.plans import behaviour, estimates
from storepulse.queries._setup import create_backlog_run, read
from storepulse.sources.datasets import Datasets
from storepulse.streaming.events import start_sessions, start_trending_items


def events_with_launch_context(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Enrich each event with the channel and app version of its device's latest launch."""
    return behaviour.with_launch_context(
        *read(spark, sf_dir, "event_logs", "startup_logs")
    )


def page_transitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute page-to-page navigation transitions."""
    return behaviour.compute_page_transitions(*read(spark, sf_dir, "event_logs"))


def page_importance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each page's PageRank (its long-run share of visits)."""
    return behaviour.compute_pagerank(*read(spark, sf_dir, "event_logs"))


def shopping_funnel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the daily conversion funnel from item click to cart to order."""
    return behaviour.compute_funnel(
        *read(spark, sf_dir, "event_logs", "order_info", "order_detail")
    )


def channel_buyer_conversion(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute first-week buyer conversion and revenue for new accounts by channel."""
    return behaviour.compute_channel_conversion(
        *read(spark, sf_dir, "startup_logs", "order_info")
    )


def coupon_order_attribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Attribute order lines to the buyer's latest coupon for the product."""
    return behaviour.attribute_coupons(
        *read(spark, sf_dir, "event_logs", "order_info", "order_detail")
    )


def approx_heavy_hitters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the devices, accounts, items and pages with a disproportionate share of traffic."""
    return estimates.find_heavy_hitters(*read(spark, sf_dir, "event_logs"))


def stream_device_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionize the event stream and return the session table."""
    warehouse, options = create_backlog_run(spark, sf_dir, "event_logs")
    start_sessions(Datasets(spark, sf_dir).stream("event_logs"), warehouse, options)
    return warehouse.sessions.read().drop("entry_log_id", "exit_log_id", "end_date")


def stream_trending_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the most clicked items in the event stream and return the rankings."""
    warehouse, options = create_backlog_run(spark, sf_dir, "event_logs")
    start_trending_items(
        Datasets(spark, sf_dir).stream("event_logs"), warehouse, options
    )
    return warehouse.trending_items.read().drop("log_date")
