"""Plan candidate comparisons from LSH buckets without enumerating the pairs in each bucket.

Items that share buckets are grouped into a *pool*, and pools are split into *blocks* that fit in a task. A
pair of blocks is a *tile*, so every pair of items belongs to exactly one tile. An item is sent to a tile
only if it shares a bucket with an item there that it may not be linked to yet, and only once regardless
of how many buckets they share.

A pool with many blocks is usually a large cluster of duplicates. A few of its items are sampled as *hubs*
and replicated to every block. Items linked to the same hub are connected across blocks and need no
further comparison.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from operator import or_

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from storepulse.llm.training import hash_to_unit_interval
from storepulse.operators.keyed import join_aggregated
from storepulse.session import SKEW_SETTINGS, ScratchStore, settings, ship_package

# Expected number of hubs in a pool, as a fraction of the block size.
HUB_FRACTION = 1 / 16

STEP_SETTINGS = {
    **SKEW_SETTINGS,
    # A step's shuffle files can be deleted once its result is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


@contextmanager
def workspace(spark: SparkSession) -> Iterator[ScratchStore]:
    """Provide scratch storage and Spark settings for a pipeline that materializes each step."""
    ship_package(spark)
    with settings(spark, STEP_SETTINGS), ScratchStore(reclaim=True) as scratch:
        yield scratch


def find_shared_buckets(bucket_entries: DataFrame) -> DataFrame:
    """Filter ``bucket_entries`` (id, bucket) to buckets with more than one entry.

    Adds ``pull``, a priority that increases with bucket size. Buckets with the same size and
    minimum id have the same priority.
    """
    bucket_stats = (
        bucket_entries.groupBy("bucket")
        .agg(count("*").alias("size"), F.min("id").alias("smallest"))
        .filter("size > 1")
    )
    priority_expr = "shiftleft(bigint(256 * log2(size)), 48) + shiftrightunsigned(xxhash64(smallest), 16) AS pull"
    return join_aggregated(
        bucket_entries, bucket_stats.selectExpr("bucket", priority_expr), "bucket"
    )


def assign_pools(bucket_members: DataFrame, load: Column) -> DataFrame:
    """Return the ``load`` and ``pool`` of each id from ``find_shared_buckets``.

    The pool is the highest ``pull`` of any item that shares a bucket with the id, so all large
    buckets of a duplicate cluster end up in one pool.
    """
    initial_pools = bucket_members.groupBy("id").agg(F.max("pull").alias("pool"))
    bucket_pools = (
        bucket_members.join(initial_pools, "id")
        .groupBy("bucket")
        .agg(F.max("pool").alias("pool"))
    )
    return (
        join_aggregated(bucket_members, bucket_pools, "bucket")
        .groupBy("id")
        .agg(F.max("pool").alias("pool"), F.max(load).alias("load"))
    )


def assign_blocks(items: DataFrame, capacity: int) -> DataFrame:
    """Assign each item a ``block`` by hash-partitioning its pool into ``parts`` with a load of up to about ``capacity``."""
    block_counts = items.groupBy("pool").agg(
        ceil(F.sum("load") / capacity).alias("parts")
    )
    return join_aggregated(items, block_counts, "pool").withColumn(
        "block", xxhash64("pool", pmod(xxhash64("id"), "parts"))
    )


def _list_pool_blocks(pool_col: str, num_blocks_col: str) -> Column:
    return transform(
        sequence(lit(0).cast("long"), col(num_blocks_col) - 1),
        lambda block_idx: xxhash64(pool_col, block_idx),
    )


def replicate_hubs(items: DataFrame) -> DataFrame:
    """Sample hubs and replicate each to every block of its pool.

    Adds the ``hub`` flag and ``seat``, the row's destination block. Other items stay in their own block.
    """
    flagged_items = items.withColumn(
        "hub",
        (col("parts") > 1)
        & (hash_to_unit_interval("id") * col("parts") < HUB_FRACTION),
    )
    target_blocks = when(col("hub"), _list_pool_blocks("pool", "parts")).otherwise(
        array("block")
    )
    return flagged_items.withColumn("seat", explode(target_blocks))


def reassign_blocks_by_hub(items: DataFrame, capacity: int) -> DataFrame:
    """Reassign blocks after moving ``anchored`` items into a separate pool for each hub (``root``)."""
    pool = when(col("anchored"), xxhash64("pool", "root")).otherwise(col("pool"))
    return assign_blocks(
        items.withColumn("pool", pool).drop("parts", "block"), capacity
    )


def assign_tiles(
    bucket_members: DataFrame, items: DataFrame, settled: Sequence[str]
) -> DataFrame:
    """Return a row for each tile (``low``, ``high``) in which an item must be compared.

    ``items`` must already have blocks. Two items need no comparison if they match on any ``settled`` column.
    """
    members_with_blocks = bucket_members.select("id", "bucket").join(items, "id")
    common_value_aggs = [
        when(F.min(name) == F.max(name), F.min(name)).alias(f"other_{name}")
        for name in settled
    ]
    bucket_pool_groups = members_with_blocks.groupBy(
        "bucket", col("pool").alias("other_pool"), col("parts").alias("other_parts")
    )
    can_skip = reduce(
        or_, (col(name).eqNullSafe(col(f"other_{name}")) for name in settled)
    )
    item_columns = ["id", "block", *settled]
    candidates = (
        members_with_blocks.join(bucket_pool_groups.agg(*common_value_aggs), "bucket")
        .filter(~can_skip)
        .select(*item_columns, "other_pool", "other_parts")
    )
    candidates = candidates.distinct().withColumn(
        "other", explode(_list_pool_blocks("other_pool", "other_parts"))
    )
    return candidates.select(
        *item_columns,
        least("block", "other").alias("low"),
        greatest("block", "other").alias("high"),
    )


def find_local_components(
    num_items: int, is_linked: Callable[[int, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Label each item in a task with the smallest index in its connected component.

    ``is_linked(item, candidates)`` is only called for items not already known to be connected.
    """
    roots = np.arange(num_items)
    unvisited = np.arange(num_items)
    while len(unvisited):
        root, unvisited = unvisited[0], unvisited[1:]
        stack = [root]
        while stack and len(unvisited):
            is_neighbour = is_linked(stack.pop(), unvisited)
            roots[unvisited[is_neighbour]] = root
            stack.extend(unvisited[is_neighbour])
            unvisited = unvisited[~is_neighbour]
    return roots
