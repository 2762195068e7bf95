"""Tests for log and CDC ingestion into topics. Recipient details and corrupted requests are synthetic."""

import json
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, now

from storepulse.plans import messages
from storepulse.queries import ingest as queries
from storepulse.sources import topics
from storepulse.sources.topics import FolderTopics, from_kafka_records, to_kafka_records
from storepulse.streaming.ingest import start_change_ingest, start_log_ingest
from tests.awkward_shop import MIDNIGHT, generate_edge_case_tables
from tests.support import to_multiset, create_df, from_epoch_millis, message, read_table


def parse_json_object(text):
    try:
        parsed = json.loads(text or "")
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def expected_logs(requests):
    logs = {}
    for request in requests:
        if (log := parse_json_object(request["payload"])) is not None:
            ts = (request["received_at"] - from_epoch_millis(0)) // (
                from_epoch_millis(1) - from_epoch_millis(0)
            )
            topic = topics.EVENT if "event" in request["payload"] else topics.STARTUP
            mid = None if log.get("mid") is None else str(log["mid"])
            logs[request["request_id"]] = (
                topic,
                f"{from_epoch_millis(ts):%Y-%m-%d}",
                ts,
                mid,
                {**log, "ts": ts},
            )
    return logs


def expected_rows(entries):
    rows = {}
    for entry in entries:
        filter_key = (entry["db_name"], entry["entry_type"], entry["event_type"])
        if filter_key == ("shop", "ROWDATA", "INSERT") and entry["table_name"] in (
            "order_info",
            "order_detail",
        ):
            for row_no, row_image in enumerate(entry["row_data"] or [], start=1):
                if row_image is not None:
                    row = {
                        col["col_name"]: col["col_value"]
                        for col in row_image
                        if col and col["col_name"] is not None
                    }
                    non_null_count = sum(value is not None for value in row.values())
                    topic_and_ts = (
                        f"topic_{entry['table_name']}",
                        entry["change_ts"].timestamp(),
                    )
                    rows[entry["entry_id"], row_no] = (
                        *topic_and_ts,
                        row.get("id"),
                        non_null_count,
                        row,
                    )
    return rows


def delete_last_commits(checkpoint):
    """Delete each stage's latest checkpoint commit to simulate a crash between writing and committing a batch."""
    for commits_dir in Path(checkpoint).glob("*/progress/commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for path in commits_dir.iterdir():
            if path.name.strip(".").partition(".")[0] == str(last_batch_id):
                path.unlink()


def test_log_ingest_publishes_requests_with_ingestion_timestamp(spark, folder):
    rows = queries.log_ingest_job(spark, folder).collect()
    expected = expected_logs(read_table(folder, "raw_logs"))
    assert len(rows) == len(expected)
    assert {
        row.request_id: (*row[1:5], json.loads(row.message)) for row in rows
    } == expected


def test_log_archive_is_partitioned_by_date(spark, awkward_folder):
    lines = queries.daily_log_archive(spark, awkward_folder).collect()
    logs = expected_logs(read_table(awkward_folder, "raw_logs")).values()
    archived = Counter(
        (day, json.dumps(json.loads(line), sort_keys=True)) for day, line in lines
    )
    assert archived == Counter(
        (day, json.dumps(log, sort_keys=True)) for _, day, _, _, log in logs
    )


def test_cdc_ingest_publishes_inserted_row_images(spark, folder):
    rows = queries.cdc_ingest_job(spark, folder).collect()
    expected = expected_rows(read_table(folder, "change_feed"))
    assert len(rows) == len(expected)
    actual = {
        row[:2]: (
            row.topic,
            row.change_ts.timestamp(),
            *row[4:6],
            json.loads(row.message),
        )
        for row in rows
    }
    assert actual == expected


def test_batch_ingest_produces_same_messages_as_streaming(spark, awkward_folder):
    logs = expected_logs(read_table(awkward_folder, "raw_logs"))
    rows = expected_rows(read_table(awkward_folder, "change_feed"))
    timestamped = sorted(queries.stamp_ingest_time(spark, awkward_folder).collect())
    assert [(row.request_id, json.loads(row.message)) for row in timestamped] == [
        (key, logs[key][-1]) for key in sorted(logs)
    ]
    flattened = sorted(queries.cdc_flatten_rows(spark, awkward_folder).collect())
    assert [(row[:2], json.loads(row.message)) for row in flattened] == [
        (key, rows[key][-1]) for key in sorted(rows)
    ]


def test_log_ingest_publishes_and_archives_exactly_once_across_restarts(
    spark, landing, drain, tmp_path
):
    requests = generate_edge_case_tables()["raw_logs"]
    broker = FolderTopics(spark, str(tmp_path / "topics"))
    archive_path = str(tmp_path / "archive")
    for batch in (requests[::2], requests[1::2], []):
        landing.deliver(raw_logs=batch)
        start_log_ingest(landing.stream("raw_logs"), broker, archive_path, drain)
        delete_last_commits(drain.checkpoint)

    logs = expected_logs(requests)
    published = broker.read(*messages.LOG_TOPICS).collect()
    assert sorted(row.message_id for row in published) == sorted(logs)
    malformed = [
        (row["request_id"], row["payload"])
        for row in requests
        if row["request_id"] not in logs
    ]
    assert to_multiset(
        broker.read(topics.QUARANTINE).select("message_id", "payload")
    ) == to_multiset(malformed)
    archive_df = spark.read.text(archive_path).selectExpr("value", "string(log_date)")
    assert to_multiset(archive_df) == Counter(
        (row.payload, logs[row.message_id][1]) for row in published
    )


def test_cdc_ingest_deduplicates_entries_across_restarts(
    spark, landing, drain, tmp_path
):
    entries = generate_edge_case_tables()["change_feed"]
    broker = FolderTopics(spark, str(tmp_path / "topics"))
    for batch in (entries[:300], entries[200:], entries[:50]):
        landing.deliver(change_feed=batch)
        start_change_ingest(landing.stream("change_feed"), broker, drain)
        delete_last_commits(drain.checkpoint)
    assert to_multiset(
        broker.read(*messages.ORDER_TOPICS).select("message_id", "row_no")
    ) == to_multiset(expected_rows(entries))


def test_topics_folder_rejects_second_publisher(spark, landing, drain, tmp_path):
    landing.deliver(raw_logs=[], change_feed=[])
    broker = FolderTopics(spark, str(tmp_path / "topics"))
    start_log_ingest(landing.stream("raw_logs"), broker, None, drain)
    with pytest.raises(ValueError, match="another job"):
        start_change_ingest(landing.stream("change_feed"), broker, drain)


def test_decoded_orders_are_typed_and_masked(spark, landing):
    order_fields = {
        "id": 7,
        "create_time": "2024-01-02 09:05:00",
        "total_amount": "12.5",
    }
    pii_fields = {
        "consignee": "Ann Example",
        "consignee_tel": "10012345678",
        "order_comment": "call 10087654321",
    }
    undated_message = message(2, topics.ORDERS, MIDNIGHT, id="8")
    landing.deliver(
        topic_messages=[
            message(1, topics.ORDERS, MIDNIGHT, **order_fields, **pii_fields),
            undated_message,
        ]
    )
    (order,) = queries.decode_orders(spark, landing.folder).collect()
    assert (order.id, order.total_amount, order.create_date, order.create_hour) == (
        "7",
        12.5,
        "2024-01-02",
        "09",
    )
    assert (order.consignee, order.consignee_tel, order.order_comment) == (
        "A**",
        "100****5678",
        "call 100****4321",
    )


def test_validator_and_decoder_agree_on_timestamp_validity(spark):
    timestamps = [MIDNIGHT, MIDNIGHT * 1000, 2**63 - 1, -(2**63), 2**63]
    messages_df = create_df(
        spark,
        "topic_messages",
        [
            message(n, topics.STARTUP, 0, mid="m", ts=ts)
            for n, ts in enumerate(timestamps)
        ],
    )
    for transform in (messages.validate, messages.decode_launches):
        assert [
            row.reason for row in transform(messages_df).orderBy("message_id").collect()
        ] == [None] * 4 + ["bad_time"]


def test_cdc_deduplication_state_never_expires(spark, landing, drain, tmp_path):
    landing.deliver(change_feed=generate_edge_case_tables()["change_feed"])
    query = start_change_ingest(
        landing.stream("change_feed"),
        FolderTopics(spark, str(tmp_path / "topics")),
        drain,
    )
    assert [
        state["operatorName"] for state in query.lastProgress["stateOperators"]
    ] == ["dedupe"]
    assert not query.lastProgress["eventTime"]


def test_kafka_round_trip_preserves_message_ids_and_timestamps(spark):
    rows = [
        {**message(5, topics.ORDERS, MIDNIGHT, id="夜"), "row_no": 2},
        message(6, topics.EVENT, MIDNIGHT + 1),
    ]
    messages_df = create_df(spark, "topic_messages", rows)
    records_df = to_kafka_records(messages_df).withColumns(
        {
            "value": F.col("value").cast("binary"),
            "partition": lit(3),
            "offset": lit(2),
            "timestamp": now(),
        }
    )
    assert to_multiset(from_kafka_records(records_df)) == to_multiset(messages_df)

    no_headers_df = records_df.withColumn(
        "headers", lit(None).cast(records_df.schema["headers"].dataType)
    )
    assert (
        from_kafka_records(no_headers_df).first().message_id
        == 2 * topics.MAX_KAFKA_PARTITIONS + 3
    )
