"""Data quality audits for incoming data: routing, schema drift and lateness."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    greatest,
    inline,
    isnull,
    lit,
    struct,
    try_subtract,
    unix_millis,
    when,
)

from storepulse.functions.payloads import infer_field_types, parse_payloads
from storepulse.functions.times import HOUR, MINUTE, SECOND, date_text
from storepulse.operators.keyed import null_safe_join_condition
from storepulse.operators.ordered import SAMPLED, with_preceding_aggregates
from storepulse.plans.changes import explode_row_images
from storepulse.plans.ingest import topic_by_text, topic_by_type
from storepulse.plans.messages import (
    EVENT_FIELDS,
    LAUNCH_FIELDS,
    LOG_TOPICS,
    arrival_date,
)
from storepulse.session import materialize
from storepulse.sources import topics

KNOWN_LOG_FIELDS = sorted({*LAUNCH_FIELDS, *EVENT_FIELDS, "ts"})

LATENESS_THRESHOLDS = {
    "out_of_order": 0,
    "over_10s": 10 * SECOND,
    "over_30m": 30 * MINUTE,
    "over_2h": 2 * HOUR,
}


def _parse_valid_logs(requests: DataFrame, field_mapping: dict[str, str]) -> DataFrame:
    logs = parse_payloads(requests, field_mapping).filter("is_object")
    return logs.withColumn("log_date", date_text(unix_millis("received_at")))


def audit_routing(requests: DataFrame) -> DataFrame:
    """Compare text-based routing with routing by declared log type, per date.

    ``lost_devices`` counts devices missing from the daily active count because all their launches were misrouted.
    """
    logs = _parse_valid_logs(requests, {"mid": "mid", "logType": "log_type"})
    typed_topic = coalesce(topic_by_type(), lit("unknown"))
    by_route = logs.groupBy(
        "log_date",
        "mid",
        topic_by_text().alias("text_topic"),
        typed_topic.alias("typed_topic"),
    )
    # The collected list is bounded: a device has at most six topic combinations per date.
    devices = (
        by_route.count()
        .groupBy("log_date", "mid")
        .agg(
            collect_list(struct("text_topic", "typed_topic", "count")).alias("routes"),
            bool_or(col("text_topic") == topics.STARTUP).alias("counted"),
        )
    )
    is_misrouted = (col("text_topic") == topics.EVENT) & (
        col("typed_topic") == topics.STARTUP
    )
    routes = devices.select("log_date", "mid", "counted", inline("routes"))
    return routes.groupBy("log_date", "text_topic", "typed_topic").agg(
        F.sum("count").alias("requests"),
        count("mid").alias("devices"),
        count(when(is_misrouted & ~col("counted"), col("mid"))).alias("lost_devices"),
    )


def compute_field_drift(requests: DataFrame) -> DataFrame:
    """Compute the daily frequency of each top-level field and JSON type in client payloads."""
    logs = infer_field_types(
        _parse_valid_logs(requests, {}).select("log_date", "request_id", "payload")
    )
    # Append a null sentinel entry to count total requests in the same pass.
    entries = expr(
        "inline(array_append(map_entries(kinds), NULL)) AS (field_name, json_kind)"
    )
    by_field = logs.select("log_date", "request_id", entries).groupBy(
        "log_date", "field_name", "json_kind"
    )
    counts = materialize(
        by_field.agg(
            count("*").alias("requests"), F.min("request_id").alias("first_request_id")
        )
    )
    totals = counts.filter("field_name IS NULL").selectExpr(
        "log_date", "requests AS all_requests"
    )
    return (
        counts.filter("field_name IS NOT NULL")
        .join(totals, "log_date")
        .select(
            *counts.columns,
            (col("requests") / col("all_requests")).alias("share"),
            col("field_name").isin(KNOWN_LOG_FIELDS).alias("known"),
        )
    )


def compute_lateness(messages: DataFrame) -> DataFrame:
    """Summarize lateness per log topic and arrival date, relative to the topic's maximum event time so far."""
    logs = parse_payloads(messages.filter(col("topic").isin(*LOG_TOPICS)), {}).filter(
        "ts IS NOT NULL"
    )
    event_times = materialize(
        logs.select("topic", "message_id", "ts", arrival_date().alias("arrival_date"))
    )
    with_max_ts = with_preceding_aggregates(
        event_times, ["topic"], ["message_id"], SAMPLED, newest=(F.max, col("ts"))
    )
    lateness_ms = try_subtract(greatest("newest", "ts"), "ts")
    return with_max_ts.groupBy("topic", "arrival_date").agg(
        count("*").alias("messages"),
        *(
            count_if(lateness_ms > threshold).alias(name)
            for name, threshold in LATENESS_THRESHOLDS.items()
        ),
        F.max(lateness_ms).alias("max_behind_ms"),
    )


def compute_column_drift(entries: DataFrame) -> DataFrame:
    """Profile row image columns per source table: null, empty and missing counts, and first and last entry IDs."""
    images = explode_row_images(
        entries.filter("entry_type = 'ROWDATA'").dropDuplicates(["entry_id"])
    )
    # Append a null sentinel entry to count total row images in the same pass.
    column_values = images.selectExpr(
        "struct(db_name, table_name) AS source",
        "entry_id",
        "inline(array_append(map_entries(image), NULL)) AS (col_name, value)",
    )
    counts = materialize(
        column_values.groupBy("source", "col_name").agg(
            count("*").alias("images"),
            count_if(isnull("value")).alias("null_values"),
            count_if(col("value") == "").alias("empty_values"),
            F.min("entry_id").alias("first_entry_id"),
            F.max("entry_id").alias("last_entry_id"),
        )
    )
    totals = counts.filter("col_name IS NULL").selectExpr(
        "source AS counted", "images AS all_images"
    )
    same_table = null_safe_join_condition(
        col("source"), col("counted"), ["db_name", "table_name"]
    )
    column_stats = counts.filter("col_name IS NOT NULL").join(totals, same_table)
    return column_stats.selectExpr(
        "source.*",
        "col_name",
        "images",
        "null_values",
        "empty_values",
        "all_images - images AS missing",
        "first_entry_id",
        "last_entry_id",
    )
