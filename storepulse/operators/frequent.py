"""Find frequent values (heavy hitters) in a single pass, without shuffling the long tail."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, inline

from storepulse.session import materialize


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float, max_error: float
) -> DataFrame:
    """Find the values that account for at least ``min_share`` of a string column's non-null rows.

    Returns ``(column, value, estimate)``. Every task builds a Misra-Gries summary per column, and
    only the summaries are merged. Estimates never overcount, and undercount by at most ``max_error``
    times the non-null row count. No value with a share below ``min_share - max_error`` is returned.
    """
    capacity = math.ceil(1 / max_error)

    def merge_and_prune(counters: list[pa.Table]) -> tuple[pa.Table, int]:
        merged = (
            pa.concat_tables(counters)
            .group_by("value", use_threads=False)
            .aggregate([("count", "sum")])
        )
        counts = merged["count_sum"].to_numpy()
        decrement = (
            int(np.partition(counts, -capacity - 1)[-capacity - 1])
            if len(counts) > capacity
            else 0
        )
        return (
            pa.table({"value": merged["value"], "count": counts - decrement}).filter(
                counts > decrement
            ),
            decrement,
        )

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summaries = {name: [] for name in columns}
        non_null_counts = dict.fromkeys(columns, 0)
        error_bounds = dict.fromkeys(columns, 0)
        for batch in batches:
            for name in columns:
                values = batch[name].drop_null()
                batch_counts = pa.table(
                    values.value_counts().flatten(), names=["value", "count"]
                )
                summary, decrement = merge_and_prune([*summaries[name], batch_counts])
                summaries[name] = [summary]
                non_null_counts[name] += len(values)
                error_bounds[name] += decrement
        for name in columns:
            for summary in summaries[name]:
                if non_null_counts[name]:
                    counters = pa.ListArray.from_arrays(
                        [0, len(summary)], summary.to_struct_array().combine_chunks()
                    )
                    yield pa.record_batch(
                        {
                            "column": [name],
                            "filled": [non_null_counts[name]],
                            "lost": [error_bounds[name]],
                            "counters": counters,
                        }
                    )

    schema = "column STRING, filled BIGINT, lost BIGINT, counters ARRAY<STRUCT<value: STRING, count: BIGINT>>"
    summaries = materialize(df.select(*columns).mapInArrow(summarize_partition, schema))
    thresholds = summaries.groupBy("column").agg(
        (floor(F.sum("filled") * min_share) - F.sum("lost")).alias("bar")
    )
    counters = summaries.select("column", inline("counters"))
    estimates = counters.groupBy("column", "value").agg(
        F.sum("count").alias("estimate")
    )
    return estimates.join(thresholds, "column").filter("estimate >= bar").drop("bar")
