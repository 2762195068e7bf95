"""Queries for coupon abuse alerting and fraud investigation."""

from pyspark.sql import DataFrame, SparkSession

from storepulse.jobs.backfills import rebuild_coupon_alerts
from storepulse.operators.bounded import materialize_with_partitions
from storepulse.plans import coupons, fraud
from storepulse.queries._setup import create_backlog_run, read, get_folder_topics
from storepulse.session import materialize
from storepulse.sources.datasets import Datasets
from storepulse.sources.warehouse import Warehouse
from storepulse.streaming.alerts import start_coupon_alerts, start_arrival_time_alerts
from storepulse.streaming.chains import start_logs_to_coupon_alerts

_ALERT_COLUMNS = ("doc_id", "mid", "uids", "item_ids", "events", "ts", "log_date")


def _load_candidate_events(spark: SparkSession, folder: str) -> DataFrame:
    return materialize(coupons.get_candidate_events(*read(spark, folder, "event_logs")))


def _load_device_account_edges(spark: SparkSession, folder: str) -> DataFrame:
    return fraud.build_device_account_edges(
        *read(spark, folder, "startup_logs", "event_logs")
    )


def coupon_alert_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the alert stream on the event topic and return the alert table."""
    warehouse, options = create_backlog_run(spark, sf_dir, "topic_messages")
    start_coupon_alerts(
        Datasets(spark, sf_dir).stream("topic_messages"), warehouse, options
    )
    return warehouse.coupon_alerts.read().select(*_ALERT_COLUMNS)


def raw_logs_to_coupon_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the log ingestion and alert streams together and return the alert table."""
    warehouse, options = create_backlog_run(spark, sf_dir, "raw_logs")
    start_logs_to_coupon_alerts(
        Datasets(spark, sf_dir).stream("raw_logs"),
        get_folder_topics(warehouse),
        warehouse,
        options,
    )
    return warehouse.coupon_alerts.read().select(
        "doc_id", "mid", "uids", "item_ids", "event_count", "ts"
    )


def wall_clock_coupon_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run processing-time alerting on the event topic and return alerts stamped with the current time."""
    warehouse, options = create_backlog_run(spark, sf_dir, "topic_messages")
    start_arrival_time_alerts(
        Datasets(spark, sf_dir).stream("topic_messages"), warehouse, options
    )
    return warehouse.instant_alerts.read().select(*_ALERT_COLUMNS, "window_end")


def coupon_alert_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill the alert table from historical events and return its rows."""
    warehouse = Warehouse.scratch(spark)
    rebuild_coupon_alerts(*read(spark, sf_dir, "event_logs"), warehouse)
    return warehouse.coupon_alerts.read().select(*_ALERT_COLUMNS)


def sliding_event_window(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate activity per device in five-minute sliding windows, merging identical adjacent windows."""
    datasets = Datasets(spark, sf_dir)
    windows = coupons.DEFAULT_RULE.windows
    events = (
        datasets.read("event_logs")
        .filter("mid IS NOT NULL")
        .select(*coupons.EVENT_COLUMNS)
    )
    window_ranges = windows.merge_equal(
        coupons.aggregate_window_activity(windows.place(events.distinct())).drop(
            "block"
        )
    )
    return materialize_with_partitions(window_ranges, datasets.partitions("event_logs"))


def coupon_alert_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every alert window with its evidence, before deduplication to one alert per minute."""
    return coupons.find_alert_windows(_load_candidate_events(spark, sf_dir))


def alert_per_minute(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the last alert window per device and minute."""
    candidate_events = coupons.get_candidate_events(*read(spark, sf_dir, "event_logs"))
    return coupons.get_last_alert_per_minute(
        coupons.find_alert_ranges(candidate_events)
    )


def coupon_window_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return windows where three or more accounts claimed coupons, even if a click suppressed the alert."""
    return coupons.evaluate_windows(*read(spark, sf_dir, "event_logs"))


def coupon_alert_episodes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge each device's consecutive alert windows into episodes."""
    return coupons.build_alert_episodes(_load_candidate_events(spark, sf_dir))


def alert_rule_backtest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backtest twelve alert rule configurations against analyst labels."""
    return coupons.backtest_rule(*read(spark, sf_dir, "event_logs", "device_reviews"))


def alerted_account_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find orders placed within a day after an alert flagged the buyer's account."""
    return fraud.find_orders_after_alerts(
        _load_candidate_events(spark, sf_dir), *read(spark, sf_dir, "order_info")
    )


def shared_phone_accounts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find delivery phone numbers shared by three or more accounts and return them masked."""
    return fraud.find_shared_phones(*read(spark, sf_dir, "order_info"))


def device_account_rings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group connected devices and accounts into fraud rings."""
    return fraud.find_fraud_rings(_load_device_account_edges(spark, sf_dir))


def abuse_risk_spread(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the graph distance from devices and accounts to a confirmed abusive device."""
    return fraud.compute_distance_to_abuse(
        _load_device_account_edges(spark, sf_dir),
        *read(spark, sf_dir, "device_reviews")
    )


def dense_coupon_cores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find dense subgraphs of devices that claim coupons with a shared pool of accounts."""
    return fraud.find_coupon_cores(*read(spark, sf_dir, "event_logs"))


def similar_coupon_devices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find device pairs that claim coupons with similar sets of accounts."""
    return fraud.find_similar_devices(*read(spark, sf_dir, "event_logs"))
