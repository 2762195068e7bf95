"""Decode topic messages into typed rows. Supports both batch and streaming DataFrames.

Invalid messages are not dropped. Decoding adds a ``reason`` column, null for valid messages, so
a job can process valid rows and quarantine invalid ones while parsing each message only once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, unix_millis, when

from storepulse.functions.masking import mask_order_payload
from storepulse.functions.payloads import parse_payloads
from storepulse.functions.times import (
    date_text,
    format_hour_of,
    parse_time,
    to_local_millis,
)
from storepulse.sources import topics
from storepulse.sources.datasets import LINE_FIELDS, ORDER_FIELDS

# Mappings from the app's payload field names to column names.
_LOG_FIELDS = {
    "mid": "mid",
    "uid": "uid",
    "appId": "app_id",
    "area": "area",
    "os": "os",
    "logType": "log_type",
}
LAUNCH_FIELDS = {**_LOG_FIELDS, "channel": "channel", "version": "app_version"}
EVENT_FIELDS = {
    **_LOG_FIELDS,
    "eventId": "event_id",
    "pageId": "page_id",
    "nextPageId": "next_page_id",
    "itemId": "item_id",
}

# Order and order line fields needed to build a sale. Recipient fields are excluded.
SALE_FIELDS = (
    "id",
    "order_id",
    "order_status",
    "create_time",
    "user_id",
    "province_id",
    "sku_id",
    "sku_name",
    "order_price",
    "sku_num",
)

LOG_TOPICS = (topics.STARTUP, topics.EVENT)
ORDER_TOPICS = (topics.ORDERS, topics.LINES)


def decode_launches(messages: DataFrame) -> DataFrame:
    """Decode startup topic messages into the columns of the launches table."""
    return _decode_logs(messages, topics.STARTUP, LAUNCH_FIELDS)


def decode_events(messages: DataFrame) -> DataFrame:
    """Decode event topic messages into the columns of the events table. Numeric IDs become strings."""
    return _decode_logs(messages, topics.EVENT, EVENT_FIELDS)


def decode_orders(messages: DataFrame) -> DataFrame:
    """Decode order topic messages into the columns of the orders table."""
    return _decode_rows(messages, [topics.ORDERS], ORDER_FIELDS)


def decode_lines(messages: DataFrame) -> DataFrame:
    """Decode order line topic messages into the columns of the order lines table."""
    return _decode_rows(messages, [topics.LINES], LINE_FIELDS)


def decode_sale_parts(messages: DataFrame) -> DataFrame:
    """Decode both order topics in one pass, extracting only the fields needed to build a sale."""
    return _decode_rows(messages, list(ORDER_TOPICS), SALE_FIELDS)


def validate(messages: DataFrame) -> DataFrame:
    """Validate each message against the schema of its topic."""
    parsed = parse_payloads(
        messages, {name: name for name in ("mid", "id", "order_id", "create_time")}
    )
    reason = (
        when(
            col("topic").isin(*LOG_TOPICS),
            _rejection_reason(isnotnull("mid"), isnotnull("ts")),
        )
        .when(col("topic").isin(*ORDER_TOPICS), _row_rejection_reason())
        .otherwise("unknown_topic")
    )
    return parsed.select(*messages.columns, reason.alias("reason"))


def filter_valid(decoded: DataFrame) -> DataFrame:
    """Return the messages that passed validation."""
    return decoded.filter(isnull("reason"))


def to_quarantine_rows(decoded: DataFrame, hide_recipient: bool = False) -> DataFrame:
    """Return invalid messages as quarantine table rows."""
    payload = mask_order_payload("payload") if hide_recipient else col("payload")
    return decoded.filter(isnotnull("reason")).select(
        arrival_date().alias("arrival_date"),
        "topic",
        "message_id",
        "row_no",
        "reason",
        payload.alias("payload"),
    )


def arrival_date() -> Column:
    """Return the date on which a message reached the broker."""
    return date_text(unix_millis("broker_ts"))


def with_date_and_hour(logs: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Add ``log_date`` and ``log_hour``, derived from ``ts`` in the given time zone."""
    local_ms = to_local_millis("ts", time_zone)
    return logs.withColumns(
        {"log_date": date_text(local_ms), "log_hour": format_hour_of(local_ms)}
    )


def _decode_logs(
    messages: DataFrame, topic: str, field_mapping: dict[str, str]
) -> DataFrame:
    logs = parse_payloads(messages.filter(col("topic") == topic), field_mapping)
    return logs.withColumns(
        {
            "log_id": col("message_id"),
            "reason": _rejection_reason(isnotnull("mid"), isnotnull("ts")),
        }
    )


def _decode_rows(
    messages: DataFrame, topic_names: list[str], fields: tuple[str, ...]
) -> DataFrame:
    field_mapping = {name: name for name in (*fields, "order_id", "create_time")}
    parsed = parse_payloads(
        messages.filter(col("topic").isin(topic_names)), field_mapping
    )
    return parsed.select(
        *messages.columns,
        *fields,
        col("broker_ts").alias("change_ts"),
        _row_rejection_reason().alias("reason")
    )


def _row_rejection_reason() -> Column:
    is_order = col("topic") == topics.ORDERS
    has_key = isnotnull("id") & (is_order | isnotnull("order_id"))
    return _rejection_reason(has_key, ~is_order | parse_time("create_time").isNotNull())


def _rejection_reason(has_key: Column, has_valid_time: Column) -> Column:
    return (
        when(~col("is_object"), "not_object")
        .when(~has_key, "missing_key")
        .when(~has_valid_time, "bad_time")
    )
