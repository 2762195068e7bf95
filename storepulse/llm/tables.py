"""Readers for corpus tables, each stored as a Parquet file or folder named ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from storepulse.sources import files

# Input size that justifies a separate task, regardless of file layout.
TASK_BYTES = 32 << 20


def read(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a table without repartitioning it."""
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def read_and_repartition(
    spark: SparkSession, folder: str, table_name: str, partition_key: str
) -> DataFrame:
    """Read a table for expensive per-row work, repartitioning by ``partition_key`` if it is too small to use all cores."""
    parallelism = spark.sparkContext.defaultParallelism
    file_count, total_bytes = files.get_file_count_and_size(
        spark, f"{folder}/{table_name}.parquet"
    )
    df = read(spark, folder, table_name)
    return (
        df.repartition(parallelism, partition_key)
        if file_count + total_bytes // TASK_BYTES < parallelism
        else df
    )
