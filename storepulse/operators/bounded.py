"""Run chained aggregations with a bounded task size, regardless of input size."""

from pyspark.sql import DataFrame

from storepulse.session import materialize, settings

TASK_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "8m",
    # AQE coalesces partitions by compressed size, which is a poor estimate of the aggregation state they produce.
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def materialize_with_partitions(df: DataFrame, num_partitions: int) -> DataFrame:
    """Materialize ``df`` using small input splits and ``num_partitions`` partitions in every shuffle.

    Unlike ``repartition``, this preserves map-side aggregation, so few rows are shuffled for a hot key.
    """
    with settings(
        df.sparkSession,
        {**TASK_SETTINGS, "spark.sql.shuffle.partitions": str(num_partitions)},
    ):
        return materialize(df)
