"""Queries for ingesting, decoding and auditing incoming data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, size

from storepulse.functions.payloads import parse_payloads
from storepulse.jobs.reports import validate_topics
from storepulse.plans import ingest, messages, quality
from storepulse.plans.changes import DATABASE
from storepulse.plans.orders import mask_orders
from storepulse.queries._setup import read, create_scratch_run, get_folder_topics
from storepulse.sources.datasets import LINE_FIELDS, ORDER_FIELDS, Datasets
from storepulse.sources.warehouse import Warehouse
from storepulse.streaming.events import start_event_load
from storepulse.streaming.ingest import (
    read_archive,
    start_change_ingest,
    start_log_ingest,
)

_LOG_TIME_COLUMNS = ("ts", "log_date", "log_hour")


def log_ingest_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Timestamp, publish and archive raw logs, and return the messages from both log topics."""
    warehouse, options = create_scratch_run(spark)
    topics = get_folder_topics(warehouse)
    start_log_ingest(
        Datasets(spark, sf_dir).stream("raw_logs"),
        topics,
        warehouse.path("archive"),
        options,
    )
    logs = messages.with_date_and_hour(
        parse_payloads(topics.read(*messages.LOG_TOPICS), {"mid": "mid"})
    )
    return logs.selectExpr(
        "message_id AS request_id",
        "topic",
        "log_date",
        "ts",
        "mid",
        "payload AS message",
    )


def daily_log_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest raw logs and return the lines of the daily text archive."""
    warehouse, options = create_scratch_run(spark)
    archive_path = warehouse.path("archive")
    start_log_ingest(
        Datasets(spark, sf_dir).stream("raw_logs"),
        get_folder_topics(warehouse),
        archive_path,
        options,
    )
    return read_archive(spark, archive_path)


def cdc_ingest_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish order and order line inserts from the CDC feed and return the messages from both topics."""
    warehouse, options = create_scratch_run(spark)
    topics = get_folder_topics(warehouse)
    start_change_ingest(Datasets(spark, sf_dir).stream("change_feed"), topics, options)
    rows = topics.read(*messages.ORDER_TOPICS).withColumn(
        "image", from_json("payload", "MAP<STRING, STRING>")
    )
    return rows.selectExpr(
        "message_id AS entry_id",
        "row_no",
        "topic",
        "broker_ts AS change_ts",
        "image['id'] AS row_id",
        "size(array_compact(map_values(image))) AS filled_fields",
        "payload AS message",
    )


def event_log_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the event topic into a typed, deduplicated table and return its rows."""
    warehouse, options = create_scratch_run(spark)
    start_event_load(
        Datasets(spark, sf_dir).stream("topic_messages"), warehouse, options
    )
    return warehouse.events.read().drop("payload_digest")


def stamp_ingest_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return parseable raw logs with their ingestion timestamp set, as they would be published."""
    log_messages = ingest.build_log_messages(*read(spark, sf_dir, "raw_logs")).filter(
        col("topic").isin(*messages.LOG_TOPICS)
    )
    return log_messages.selectExpr("message_id AS request_id", "payload AS message")


def route_logs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each request a topic, using ``logType`` when recognised and quarantining malformed requests."""
    routed = ingest.build_log_messages(
        *read(spark, sf_dir, "raw_logs"), route_by_type=True
    )
    return routed.selectExpr("message_id AS request_id", "topic")


def cdc_route_inserts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return CDC entries that insert orders or order lines, with their topic and row count."""
    inserts = ingest.filter_order_inserts(*read(spark, sf_dir, "change_feed"), DATABASE)
    return inserts.select(
        "entry_id", "topic", "change_ts", size("row_data").alias("row_count")
    ).distinct()


def cdc_flatten_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flatten order and order line inserts into one JSON message per row, as they would be published."""
    inserts = ingest.filter_order_inserts(
        *read(spark, sf_dir, "change_feed"), DATABASE
    ).dropDuplicates(["entry_id"])
    return ingest.build_row_messages(inserts).selectExpr(
        "message_id AS entry_id", "row_no", "topic", "payload AS message"
    )


def decode_startup_logs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode valid startup topic messages into typed launches."""
    launches = messages.filter_valid(
        messages.decode_launches(*read(spark, sf_dir, "topic_messages"))
    )
    return messages.with_date_and_hour(launches).select(
        "message_id", *messages.LAUNCH_FIELDS.values(), *_LOG_TIME_COLUMNS
    )


def decode_event_logs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode valid event topic messages into typed events, without deduplicating."""
    events = messages.filter_valid(
        messages.decode_events(*read(spark, sf_dir, "topic_messages"))
    )
    return messages.with_date_and_hour(events).select(
        "message_id", *messages.EVENT_FIELDS.values(), *_LOG_TIME_COLUMNS
    )


def decode_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode valid order topic messages into typed orders with recipient details masked."""
    orders = messages.filter_valid(
        messages.decode_orders(*read(spark, sf_dir, "topic_messages"))
    )
    return mask_orders(orders.select("message_id", *ORDER_FIELDS))


def decode_order_details(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode valid order line topic messages into order lines."""
    lines = messages.filter_valid(
        messages.decode_lines(*read(spark, sf_dir, "topic_messages"))
    )
    return lines.select("message_id", *LINE_FIELDS)


def topic_message_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate all topics and return the quarantined messages with their failure reasons."""
    quarantined = validate_topics(
        *read(spark, sf_dir, "topic_messages"), Warehouse.scratch(spark)
    )
    return quarantined.select("message_id", "topic", "reason", "payload")


def log_routing_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare text-based routing with the declared log type and report active devices lost to misrouting."""
    return quality.audit_routing(*read(spark, sf_dir, "raw_logs"))


def log_field_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Track schema drift in the fields and JSON types that clients send each day."""
    return quality.compute_field_drift(*read(spark, sf_dir, "raw_logs"))


def topic_lateness_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure the daily lateness of out-of-order messages in the log topics."""
    return quality.compute_lateness(*read(spark, sf_dir, "topic_messages"))


def change_feed_column_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Track schema drift in the CDC feed's columns for each source table."""
    return quality.compute_column_drift(*read(spark, sf_dir, "change_feed"))
