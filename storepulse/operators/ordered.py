"""Skew-resistant running aggregates, lag, as-of joins and ranking for keys too large for one task.

A standard window sorts all rows of a key in a single task. These operators split the sort order
into slices and aggregate each one. The running aggregate over those few partial results is
prepended to the next slice as a carry-in row, so each window only has to span one slice.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    shiftright,
    spark_partition_id,
    struct,
)

from storepulse.functions.numbers import ColumnOrName
from storepulse.operators.keyed import semi_join_on_keys
from storepulse.session import materialize

# An aggregate function that can merge its own partial results (e.g. sum or max), and its input column.
Aggregate = tuple[Callable[[str], Column], Column]

# Pass as ``slice_by`` to use Spark's sampled range partitioning, which suits any value distribution.
SAMPLED = None


def time_slice(ts_ms: ColumnOrName) -> Column:
    """Bucket a millisecond timestamp into slices of about nine minutes."""
    return shiftright(ts_ms, 19)


def _build_merge_exprs(aggregates: dict[str, Aggregate]) -> list[Column]:
    return [agg_func(name).alias(name) for name, (agg_func, _) in aggregates.items()]


def with_preceding_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    slice_by: Column | None,
    **aggregates: Aggregate,
) -> DataFrame:
    """Add a column per aggregate, computed over all preceding rows of the key; null if there are none.

    ``slice_by`` gives each row's slice ID and must be non-decreasing with respect to ``order``.
    """

    def build_window_exprs(
        partition_cols: Sequence[str], *order_cols: ColumnOrName
    ) -> dict[str, Column]:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return {
            name: agg_func(name).over(window)
            for name, (agg_func, _) in aggregates.items()
        }

    if slice_by is SAMPLED:
        # Materialize so that a retry cannot change the sampled partition boundaries.
        rows = materialize(
            rows.repartitionByRange(*keys, *order).withColumn(
                "_slice", spark_partition_id()
            )
        )
        slice_by = col("_slice")
    input_cols = {name: value for name, (_, value) in aggregates.items()}
    sliced = rows.withColumns({**input_cols, "_slice": slice_by, "_own": lit(True)})
    slice_aggs = sliced.groupBy(*keys, "_slice").agg(*_build_merge_exprs(aggregates))
    carry_rows = slice_aggs.withColumns(
        {**build_window_exprs(keys, "_slice"), "_own": lit(False)}
    )
    combined = sliced.unionByName(carry_rows, allowMissingColumns=True)
    return (
        combined.withColumns(build_window_exprs([*keys, "_slice"], "_own", *order))
        .filter("_own")
        .drop("_slice", "_own")
    )


def with_previous_row(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slice_by: Column | None,
    columns: Sequence[str],
) -> DataFrame:
    """Add ``previous``, a struct of ``order`` and ``columns`` from the key's preceding row, like ``lag``."""
    return with_preceding_aggregates(
        rows, keys, order, slice_by, previous=(F.max, struct(*order, *columns))
    )


def as_of(
    rows: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    **aggregates: Aggregate,
) -> DataFrame:
    """Add to each row aggregates over the ``facts`` with the same key at or before its ``ts_col`` (milliseconds).

    Rows and facts are never joined directly. Both are unioned into one timeline of distinct timestamps,
    so the cost stays linear and slice size is independent of how many rows share a timestamp.
    """
    lookups = materialize(rows.withColumn("_before", col(ts_col) + 1))
    input_cols = [value.alias(name) for name, (_, value) in aggregates.items()]
    matched_facts = semi_join_on_keys(facts, lookups, keys).select(
        *keys, col(ts_col).alias("_before"), *input_cols
    )
    combined = matched_facts.unionByName(
        lookups.select(*keys, "_before"), allowMissingColumns=True
    )
    timeline = materialize(
        combined.groupBy(*keys, "_before").agg(*_build_merge_exprs(aggregates))
    )
    running_aggs = {
        name: (agg_func, col(name)) for name, (agg_func, _) in aggregates.items()
    }
    as_of_values = with_preceding_aggregates(
        timeline, keys, ["_before"], time_slice("_before"), **running_aggs
    )
    return lookups.join(as_of_values, [*keys, "_before"], "left").drop("_before")


def with_rank(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], rank_col: str
) -> DataFrame:
    """Add a 1-based row number per key, for any sort order and value distribution."""
    counted = with_preceding_aggregates(
        rows, keys, order, SAMPLED, **{rank_col: (F.sum, lit(1))}
    )
    return counted.withColumn(rank_col, coalesce(rank_col, lit(0)) + 1)
