"""Operators for selecting and joining rows by key."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, struct

from storepulse.functions.numbers import ColumnOrName


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``limit`` rows for each key, numbered from 1 in ``rank_column``.

    Spark applies the limit in every task before the shuffle, so few rows are shuffled for a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(col(rank_column) <= limit)


def first_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the entire first row for each key. Unlike ``min_by`` on a struct, this allows column pruning."""
    return top_n_per_key(df, keys, order_by, 1, "_place").drop("_place")


def join_aggregated(
    df: DataFrame, aggregated: DataFrame, keys: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame with one that was aggregated by the join keys.

    AQE splits a skewed join partition only if both sides come directly from a shuffle. Spark would reuse
    the aggregate's existing partitioning, so a no-op generator is inserted to force a new shuffle.
    """
    return df.join(aggregated.select(inline(array(struct("*")))), keys, how)


def semi_join_on_keys(
    df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose key also occurs in ``other``. Handles key skew on either side."""
    return join_aggregated(df, other.select(*keys).distinct(), list(keys), "left_semi")


def null_safe_join_condition(
    left: Column, right: Column, keys: Sequence[str]
) -> Column:
    """Build a null-safe equality join condition on the ``keys`` fields of two structs."""
    return reduce(and_, (left[name].eqNullSafe(right[name]) for name in keys))
