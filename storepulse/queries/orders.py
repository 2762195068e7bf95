"""Queries for orders, order changes and buyers."""

from pyspark.sql import DataFrame, SparkSession

from storepulse.jobs import backfills
from storepulse.plans import changes, estimates, orders
from storepulse.queries._setup import create_backlog_run, read
from storepulse.sources.datasets import Datasets
from storepulse.sources.warehouse import Warehouse
from storepulse.streaming import orders as order_streams


def masked_order_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load orders into a typed table with recipient details masked and return its rows."""
    masked_orders = backfills.load_masked_orders(
        *read(spark, sf_dir, "order_info"), Warehouse.scratch(spark)
    )
    passthrough_columns = ("id", "user_id", "province_id", "order_status")
    return masked_orders.select(
        *passthrough_columns,
        "consignee",
        "consignee_tel",
        "total_amount",
        "create_date",
        "create_hour"
    )


def order_match_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each order and order line as matched on time, matched late or unmatched."""
    return orders.compute_match_status(
        *read(spark, sf_dir, "order_info", "order_detail")
    )


def order_total_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile each order's recorded total with the sum of its lines."""
    return orders.reconcile_totals(*read(spark, sf_dir, "order_info", "order_detail"))


def approx_order_gap_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate daily percentiles of the time between an order and its lines."""
    return estimates.estimate_order_gap_quantiles(
        *read(spark, sf_dir, "order_info", "order_detail")
    )


def hourly_order_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute hourly order counts and revenue, with running totals and a day-over-day comparison."""
    return orders.compute_hourly_revenue(*read(spark, sf_dir, "order_info"))


def buyer_value_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) scores for each buyer."""
    return orders.compute_rfm_scores(
        orders.build_rfm_profiles(*read(spark, sf_dir, "order_info"))
    )


def order_family_roots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resolve each order to the root of its parent order chain."""
    return orders.resolve_root_orders(*read(spark, sf_dir, "order_info"))


def user_level_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild the history table of user levels and return its rows."""
    return backfills.rebuild_level_history(
        *read(spark, sf_dir, "user_info", "change_feed"), Warehouse.scratch(spark)
    )


def order_user_level_as_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each new order to its buyer's attributes as of the order time."""
    return changes.join_buyers_as_of_order(
        *read(spark, sf_dir, "change_feed", "user_info")
    )


def order_status_transitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the frequency and duration of order status transitions."""
    return changes.compute_status_transitions(*read(spark, sf_dir, "change_feed"))


def order_state_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the CDC feed into the order snapshot and return the current, non-deleted orders."""
    datasets = Datasets(spark, sf_dir)
    warehouse, options = create_backlog_run(spark, sf_dir, "change_feed", "order_info")
    order_streams.start_order_states(
        datasets.stream("change_feed"), datasets.read("order_info"), warehouse, options
    )
    current_orders = warehouse.order_states.read().filter("NOT deleted")
    return current_orders.selectExpr(
        "id",
        "user_id",
        "order_status",
        "total_amount",
        "operate_time",
        "tracking_no",
        "entry_id AS last_entry_id",
    )


def stream_unmatched_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream orders and order lines and return those that timed out without a match."""
    datasets = Datasets(spark, sf_dir)
    warehouse, options = create_backlog_run(spark, sf_dir, "order_info", "order_detail")
    order_streams.start_unmatched_report(
        datasets.stream("order_info"),
        datasets.stream("order_detail"),
        warehouse,
        options,
    )
    return warehouse.unmatched.read().select("kind", "row_id", "order_id", "expired_at")


def stream_unpaid_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the CDC feed and return the orders that missed their payment deadline."""
    warehouse, options = create_backlog_run(spark, sf_dir, "change_feed")
    order_streams.start_overdue_orders(
        Datasets(spark, sf_dir).stream("change_feed"), warehouse, options
    )
    return warehouse.overdue_orders.read().drop("expire_date")


def stream_province_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate the order topic stream into daily totals per province and return them."""
    datasets = Datasets(spark, sf_dir)
    warehouse, options = create_backlog_run(spark, sf_dir, "topic_messages")
    order_streams.start_province_revenue(
        datasets.stream("topic_messages"),
        datasets.read("provinces"),
        warehouse,
        options,
    )
    return warehouse.province_revenue.read()
