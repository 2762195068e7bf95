"""Convert raw app logs and CDC entries to topic messages. Supports batch and streaming input."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_replace,
    size,
    to_json,
    unix_millis,
    when,
)

from storepulse.functions.payloads import parse_payloads, with_ts
from storepulse.functions.times import date_text
from storepulse.plans.changes import (
    LINE_TABLE,
    ORDER_TABLE,
    filter_change_entries,
    explode_row_images,
)
from storepulse.sources import topics


def topic_by_text() -> Column:
    """Return the topic under the collector's routing rule: any log whose ``payload`` contains "event" is an event."""
    return when(col("payload").contains("event"), topics.EVENT).otherwise(
        topics.STARTUP
    )


def topic_by_type() -> Column:
    """Return the topic for a log's declared ``log_type``, or null for an unknown type."""
    return when(col("log_type") == "event", topics.EVENT).when(
        col("log_type") == "startup", topics.STARTUP
    )


def build_log_messages(requests: DataFrame, route_by_type: bool = False) -> DataFrame:
    """Build one message per collector request, timestamped with its receipt time and routed to a topic.

    Client clocks cannot be trusted, so the receipt time overwrites any client ``ts``. Requests that
    are not JSON objects go to the quarantine topic unchanged. With ``route_by_type``, a known
    ``logType`` determines the topic, so launch logs that happen to contain "event" are not misrouted.
    """
    logs = parse_payloads(requests, {"logType": "log_type"})
    topic = (
        coalesce(topic_by_type(), topic_by_text()) if route_by_type else topic_by_text()
    )
    timestamped_payload = with_ts(col("payload"), unix_millis("received_at"))
    # The archive needs one line per message. Line breaks in valid JSON are only whitespace, so replacing them is safe.
    single_line_payload = regexp_replace(timestamped_payload, r"[\r\n]", " ")
    return logs.select(
        col("request_id").alias("message_id"),
        lit(None).cast("int").alias("row_no"),
        col("received_at").alias("broker_ts"),
        when(col("is_object"), single_line_payload)
        .otherwise(col("payload"))
        .alias("payload"),
        when(col("is_object"), topic).otherwise(topics.QUARANTINE).alias("topic"),
    )


def format_archive_lines(messages: DataFrame) -> DataFrame:
    """Format timestamped log messages as text lines, each with its ``log_date`` partition."""
    return messages.select(
        col("payload").alias("value"),
        date_text(unix_millis("broker_ts")).alias("log_date"),
    )


def filter_order_inserts(entries: DataFrame, database: str) -> DataFrame:
    """Return the CDC entries that insert orders or order lines, each with its ``topic``."""
    inserts = filter_change_entries(
        entries, database, [ORDER_TABLE, LINE_TABLE], ["INSERT"]
    ).filter(size("row_data") > 0)
    topic = when(col("table_name") == ORDER_TABLE, topics.ORDERS).otherwise(
        topics.LINES
    )
    return inserts.withColumn("topic", topic)


def build_row_messages(inserts: DataFrame) -> DataFrame:
    """Build one message per inserted row. ``broker_ts`` holds the change time, since order lines have no timestamp."""
    return explode_row_images(inserts).select(
        col("entry_id").alias("message_id"),
        "row_no",
        col("change_ts").alias("broker_ts"),
        to_json("image").alias("payload"),
        "topic",
    )
