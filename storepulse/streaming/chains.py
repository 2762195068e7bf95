"""End-to-end pipelines from landing data to a warehouse table, each with a single entry point."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from storepulse.plans.changes import DATABASE
from storepulse.plans.messages import ORDER_TOPICS
from storepulse.sources.topics import EVENT, STARTUP, Topics
from storepulse.sources.users import UserSource
from storepulse.sources.warehouse import Warehouse
from storepulse.streaming.actives import start_daily_actives
from storepulse.streaming.alerts import start_coupon_alerts
from storepulse.streaming.ingest import start_change_ingest, start_log_ingest
from storepulse.streaming.runner import RunOptions
from storepulse.streaming.sales import start_sales_in_any_order


def start_logs_to_daily_actives(
    requests: DataFrame,
    topics: Topics,
    warehouse: Warehouse,
    options: RunOptions,
    archive_path: str | None = None,
) -> list[StreamingQuery]:
    """Collect raw logs, and keep the daily actives from the startup topic."""
    ingest_queries = start_log_ingest(requests, topics, archive_path, options)
    return [
        *ingest_queries,
        start_daily_actives(topics.stream(STARTUP), warehouse, options),
    ]


def start_logs_to_coupon_alerts(
    requests: DataFrame,
    topics: Topics,
    warehouse: Warehouse,
    options: RunOptions,
    archive_path: str | None = None,
) -> list[StreamingQuery]:
    """Ingest raw logs and maintain coupon alerts from the event topic."""
    ingest_queries = start_log_ingest(requests, topics, archive_path, options)
    return [
        *ingest_queries,
        start_coupon_alerts(topics.stream(EVENT), warehouse, options),
    ]


def start_changes_to_sales(
    entries: DataFrame,
    users: UserSource,
    topics: Topics,
    warehouse: Warehouse,
    options: RunOptions,
    database: str = DATABASE,
    as_of: date | None = None,
) -> list[StreamingQuery]:
    """Ingest order and order line inserts from the CDC feed, and build sales from the two order topics."""
    cdc_query = start_change_ingest(entries, topics, options, database)
    return [
        cdc_query,
        *start_sales_in_any_order(
            topics.stream(*ORDER_TOPICS), users, warehouse, options, as_of
        ),
    ]
