"""The user dimension table, reloaded for each batch because it changes while the sales jobs run."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

UserSource = Callable[[], DataFrame]

USER_COLUMNS = ("id", "user_level", "birthday", "gender")


def make_user_source(
    spark: SparkSession, location: str, options: Mapping[str, str] | None = None
) -> UserSource:
    """Return a function that reads the current users from ``location``.

    The location is a JDBC URL, ``table:<name>`` for a table in the session's catalog, or a
    Parquet path. ``options`` are passed to Spark's reader. For JDBC they hold the credentials,
    ``dbtable`` if it is not ``user_info``, and ``partitionColumn``, ``lowerBound``,
    ``upperBound`` and ``numPartitions``, which parallelize the read of a large table.
    """

    def read_users() -> DataFrame:
        if location.startswith("jdbc:"):
            users_df = (
                spark.read.format("jdbc")
                .options(url=location, dbtable="user_info")
                .load(**(options or {}))
            )
        elif location.startswith("table:"):
            table_name = location.removeprefix("table:")
            spark.catalog.refreshTable(table_name)
            users_df = spark.read.options(**(options or {})).table(table_name)
        else:
            users_df = spark.read.options(**(options or {})).parquet(location)
        return users_df.select(
            *(col(name).cast("string").alias(name) for name in USER_COLUMNS)
        )

    return read_users
