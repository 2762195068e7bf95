"""Publish landing data to topics. These jobs use Spark's built-in sinks, which commit each batch as a whole."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from storepulse.plans import ingest
from storepulse.plans.changes import DATABASE
from storepulse.plans.messages import LOG_TOPICS
from storepulse.sources import files
from storepulse.sources.topics import Topics
from storepulse.streaming.runner import RunOptions, Stage


def start_log_ingest(
    requests: DataFrame,
    topics: Topics,
    archive_path: str | None,
    options: RunOptions,
    route_by_type: bool = False,
) -> list[StreamingQuery]:
    """Timestamp raw logs, publish them to their topics, and optionally append them to a daily text archive.

    Malformed requests go to the quarantine topic in the same commit, so every request ends up in
    exactly one topic. The archive query reads from the topics, so it stores exactly their messages.
    """
    spark = requests.sparkSession
    ingest_stage = Stage(spark, "log_ingest", options)
    queries = [
        ingest_stage.start(
            topics.writer(
                ingest.build_log_messages(requests, route_by_type),
                ingest_stage.identity,
            )
        )
    ]
    if archive_path:
        archive_stage = Stage(spark, "log_archive", options)
        files.reserve_sink_folder(spark, archive_path, archive_stage.identity)
        writer = ingest.format_archive_lines(topics.stream(*LOG_TOPICS)).writeStream
        queries.append(
            archive_stage.start(
                writer.format("text")
                .partitionBy("log_date")
                .option("path", archive_path)
            )
        )
    return queries


def read_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    """Read the committed lines of an archive as ``log_date`` and ``message`` columns."""
    lines = spark.read.text(archive_path).to(
        StructType.fromDDL("log_date STRING, value STRING")
    )
    return lines.withColumnRenamed("value", "message")


def start_change_ingest(
    entries: DataFrame, topics: Topics, options: RunOptions, database: str = DATABASE
) -> StreamingQuery:
    """Publish one message for each order and order line inserted in ``database``.

    The state store retains every entry id, so duplicates are dropped however late they arrive.
    """
    unique_inserts = ingest.filter_order_inserts(entries, database).dropDuplicates(
        ["entry_id"]
    )
    stage = Stage(entries.sparkSession, "change_ingest", options, uses_state_store=True)
    return stage.start(
        topics.writer(ingest.build_row_messages(unique_inserts), stage.identity)
    )
