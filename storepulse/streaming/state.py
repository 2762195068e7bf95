"""Helpers for keyed state in Spark's state store, so each batch accesses only the keys it contains.

No watermarks are used, so late rows are never dropped and a bad timestamp cannot evict a key.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    isnotnull,
    lit,
    struct,
    unix_millis,
)
from pyspark.sql.streaming import StreamingQuery

from storepulse.operators.keyed import first_row_per_key, semi_join_on_keys
from storepulse.sources import files
from storepulse.sources.datasets import read_file_stream
from storepulse.sources.warehouse import Warehouse
from storepulse.streaming.runner import BatchHandler, Stage


def batch_time() -> Column:
    """Return the batch start time in epoch milliseconds. Spark stores it with the offsets, so replays reuse it."""
    return unix_millis(current_timestamp())


def union_streams(**streams: DataFrame) -> DataFrame:
    """Union named streams, each in its own struct column, so they advance in the same micro-batches."""
    wrapped = [df.select(struct("*").alias(name)) for name, df in streams.items()]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), wrapped)


def select_stream(batch: DataFrame, name: str) -> DataFrame:
    """Extract the named stream's rows from a batch of ``union_streams`` output."""
    return batch.filter(isnotnull(name)).select(f"{name}.*")


def create_bootstrap_stream(stage: Stage, df: DataFrame) -> DataFrame:
    """Stream a static DataFrame into the stage's first batch to initialise its state."""
    path = stage.state("seed")
    if not files.exists(stage.spark, path):
        with files.draft_of(stage.spark, path) as staging_path:
            df.write.parquet(staging_path)
    return read_file_stream(stage.spark, path, df.schema)


def track_first_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Emit each key's first row, sorted by ``order_by``, whenever it changes. The state holds one row per key.

    ``revision`` is the batch time, and ``is_new`` distinguishes a key's first appearance from a correction.
    """
    value_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    first_rows = (
        df.withColumn("revision", batch_time())
        .groupBy(*keys)
        .agg(
            F.min(struct(*order_by, "revision", *value_columns)).alias("first"),
            F.min("revision").alias("since"),
        )
    )
    changed = first_rows.filter(col("first.revision") == batch_time())
    return changed.selectExpr(*keys, "first.*", "since = first.revision AS is_new")


def start_with_quarantine(
    stage: Stage,
    warehouse: Warehouse,
    updates: DataFrame,
    handler: BatchHandler,
    invalid_rows: DataFrame,
) -> StreamingQuery:
    """Run ``handler`` on each batch of a stateful stream, and quarantine the ``invalid_rows`` from the same input."""
    return stage.for_each_batch(
        union_streams(updates=updates, rejects=invalid_rows),
        lambda batch, batch_id: handler(select_stream(batch, "updates"), batch_id),
        lambda batch, _: warehouse.quarantine(stage.name).append(
            select_stream(batch, "rejects")
        ),
        output_mode="update",
    )


def start_deduplication(
    stage: Stage,
    warehouse: Warehouse,
    messages: DataFrame,
    keys: Sequence[str],
    invalid_rows: DataFrame,
) -> tuple[StreamingQuery, DataFrame]:
    """Emit the first message per key to a changelog stream that the next stage can join or aggregate.

    Rows are emitted with a ``sign`` of 1. If an earlier message arrives late, the row it supersedes
    is retracted with a ``sign`` of -1. Previous output is reread only in that case.
    """
    order_by = ["message_id", "row_no"]
    path = stage.state("admitted")
    schema = messages.withColumn("sign", lit(1)).schema
    files.make_folder(stage.spark, path)

    def write_changelog(batch: DataFrame, batch_id: int) -> None:
        row_count, correction_count = batch.agg(
            count("*"), count_if(~col("is_new"))
        ).first()
        if not row_count or files.exists(stage.spark, f"{path}/batch-{batch_id}"):
            return
        changes = batch.select(*messages.columns, lit(1).alias("sign"))
        if correction_count:
            emitted = stage.spark.read.schema(schema).parquet(
                path, recursiveFileLookup=True
            )
            superseded = first_row_per_key(
                semi_join_on_keys(emitted, batch.filter("NOT is_new"), keys),
                keys,
                order_by,
            )
            changes = changes.unionByName(superseded.withColumn("sign", lit(-1)))
        with files.draft_of(stage.spark, f"{path}/batch-{batch_id}") as staging_path:
            changes.hint("rebalance").write.parquet(staging_path)

    query = start_with_quarantine(
        stage,
        warehouse,
        track_first_rows(messages, keys, order_by),
        write_changelog,
        invalid_rows,
    )
    return query, read_file_stream(stage.spark, path, schema, recursiveFileLookup=True)
