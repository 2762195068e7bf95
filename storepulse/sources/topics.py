"""Topics of JSON messages, backed by Kafka or by a folder when no broker is available.

Both backends use the columns in ``MESSAGE_COLUMNS``. A message is identified within its topic by
``message_id`` and ``row_no``; ``broker_ts`` is when it was received or its source row changed.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    struct,
    timestamp_micros,
    try_element_at,
    unix_micros,
)
from pyspark.sql.streaming import DataStreamWriter

from storepulse.functions.payloads import last_wins_map
from storepulse.sources import files
from storepulse.sources.datasets import SCHEMAS, read_file_stream

STARTUP = "topic_startup"
EVENT = "topic_event"
ORDERS = "topic_order_info"
LINES = "topic_order_detail"
QUARANTINE = "quarantine"

MESSAGE_COLUMNS = ("message_id", "row_no", "broker_ts", "payload", "topic")

MAX_KAFKA_PARTITIONS = 1 << 16


class Topics(Protocol):
    """Interface for publishing and consuming topic messages."""

    def stream(self, *topics: str) -> DataFrame:
        """Read messages from the given topics as a stream."""

    def writer(self, messages_df: DataFrame, publisher: str) -> DataStreamWriter:
        """Return a stream writer for ``publisher`` that routes each message by its ``topic`` column."""


@dataclass(frozen=True)
class FolderTopics:
    """File-based topics, one subfolder each. Spark's file sink gives exactly-once writes, with one job per folder."""

    spark: SparkSession
    folder: str
    files_per_batch: int | None = None

    def read(self, *topics: str) -> DataFrame:
        """Read all messages published to the given topics so far."""
        messages_df = self.spark.read.schema(SCHEMAS["topic_messages"]).parquet(
            self.folder
        )
        return messages_df.filter(col("topic").isin(*topics))

    def stream(self, *topics: str) -> DataFrame:
        """Read messages from the given topics as a stream."""
        files.make_folder(self.spark, self.folder)
        messages_df = read_file_stream(
            self.spark, self.folder, SCHEMAS["topic_messages"], self.files_per_batch
        )
        return messages_df.filter(col("topic").isin(*topics))

    def writer(self, messages_df: DataFrame, publisher: str) -> DataStreamWriter:
        """Return a stream writer for ``publisher`` that routes each message by its ``topic`` column."""
        files.reserve_sink_folder(self.spark, self.folder, publisher)
        writer = messages_df.select(*MESSAGE_COLUMNS).writeStream
        return writer.format("parquet").partitionBy("topic").option("path", self.folder)


@dataclass(frozen=True)
class KafkaTopics:
    """Kafka-backed topics. Requires Spark's Kafka connector on the classpath.

    Delivery is at-least-once. The message id is sent in a header so that consumers can deduplicate.
    """

    spark: SparkSession
    servers: str
    options: Mapping[str, str] = field(default_factory=dict)

    def stream(self, *topics: str) -> DataFrame:
        """Read messages from the given topics as a stream."""
        reader = self.spark.readStream.format("kafka").options(
            subscribe=",".join(topics),
            includeHeaders="true",
            startingOffsets="earliest",
        )
        return from_kafka_records(
            reader.option("kafka.bootstrap.servers", self.servers)
            .options(**self.options)
            .load()
        )

    def writer(self, messages_df: DataFrame, publisher: str) -> DataStreamWriter:
        """Return a stream writer for ``publisher`` that routes each message by its ``topic`` column."""
        writer = to_kafka_records(messages_df).writeStream.format("kafka")
        return writer.option("kafka.bootstrap.servers", self.servers).options(
            **self.options
        )


def to_kafka_records(messages_df: DataFrame) -> DataFrame:
    """Convert messages to Kafka sink records. Records have no key, so no single device can cause a hot partition."""
    header_values = {
        "message_id": col("message_id"),
        "row_no": col("row_no"),
        "time_us": unix_micros("broker_ts"),
    }
    headers = [
        struct(
            lit(name).alias("key"), value.cast("string").cast("binary").alias("value")
        )
        for name, value in header_values.items()
    ]
    return messages_df.select(
        "topic", col("payload").alias("value"), array(*headers).alias("headers")
    )


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka source records to messages. Without headers, fall back to offset, partition and broker time."""
    headers = last_wins_map(col("headers"), "key")

    def parse_header(name: str) -> Column:
        return try_element_at(headers, lit(name)).cast("string").try_cast("bigint")

    fallback_id = col("offset") * MAX_KAFKA_PARTITIONS + col("partition")
    return records_df.select(
        coalesce(parse_header("message_id"), fallback_id).alias("message_id"),
        parse_header("row_no").try_cast("int").alias("row_no"),
        coalesce(timestamp_micros(parse_header("time_us")), "timestamp").alias(
            "broker_ts"
        ),
        col("value").cast("string").alias("payload"),
        "topic",
    )
