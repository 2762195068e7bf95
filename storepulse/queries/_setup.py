"""Shared setup helpers for queries."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from storepulse.plans.sales import build_sales
from storepulse.sources.datasets import Datasets
from storepulse.sources.topics import FolderTopics
from storepulse.sources.warehouse import Warehouse
from storepulse.streaming.runner import RunOptions

# Ages are computed as of a fixed date so that query results do not depend on the run date.
AGE_AS_OF_DATE = date(2024, 4, 1)


def read(spark: SparkSession, data_dir: str, *table_names: str) -> list[DataFrame]:
    """Read the given raw tables from ``data_dir``."""
    return [Datasets(spark, data_dir).read(name) for name in table_names]


def load_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales table from the raw order, order line and user tables."""
    return build_sales(
        *read(spark, data_dir, "order_info", "order_detail", "user_info"),
        AGE_AS_OF_DATE
    )


def create_scratch_run(spark: SparkSession) -> tuple[Warehouse, RunOptions]:
    """Create an empty warehouse and options that run a streaming job until its input is drained."""
    warehouse = Warehouse.scratch(spark)
    parallelism = spark.sparkContext.defaultParallelism
    return warehouse, RunOptions(
        warehouse.path("checkpoints"), drain=True, state_partitions=parallelism
    )


def create_backlog_run(
    spark: SparkSession, data_dir: str, *table_names: str
) -> tuple[Warehouse, RunOptions]:
    """Like ``create_scratch_run``, but derive the state partition count from the size of the tables held in state."""
    warehouse, options = create_scratch_run(spark)
    num_partitions = Datasets(spark, data_dir).partitions(*table_names)
    return warehouse, replace(
        options,
        state_partitions=num_partitions,
        unload_state=num_partitions > options.state_partitions,
    )


def get_folder_topics(warehouse: Warehouse) -> FolderTopics:
    """Return file-based topics stored in the warehouse's ``topics`` directory."""
    return FolderTopics(warehouse.spark, warehouse.path("topics"))
