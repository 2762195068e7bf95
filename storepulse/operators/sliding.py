"""Exact sliding-window counts that avoid exploding each row into all of its windows.

Time is divided into blocks of one window length. A window that ends in one block starts in the
previous block, so it contains a value unless the value's last occurrence in the earlier block has
expired and its first occurrence in the later block has not yet entered. Two offsets per value and
block therefore describe all of the block's windows, and they can be aggregated map-side before the
shuffle. Even for a hot key, no step holds more rows per key than there are windows in a block.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    greatest,
    lead,
    lit,
    posexplode,
    sequence,
    when,
)

from storepulse.functions.numbers import ColumnOrName, as_column, floor_div


@dataclass(frozen=True)
class SlidingWindows:
    """Sliding windows ``[end - length, end)`` for every ``end`` that is a multiple of ``slide``, in milliseconds."""

    length: int
    slide: int

    def __post_init__(self) -> None:
        if not 0 < self.slide <= self.length or self.length % self.slide:
            raise ValueError(
                "A window's length must be a positive multiple of its slide."
            )

    def block(self, ts_ms: ColumnOrName) -> Column:
        """Return the block index of a timestamp. A window belongs to the block of its last millisecond."""
        return floor_div(ts_ms, self.length)

    def holds(self, window_end: ColumnOrName, ts_ms: ColumnOrName) -> Column:
        """Return whether the window ending at ``window_end`` contains the timestamp."""
        window_end = as_column(window_end)
        return as_column(ts_ms).between(window_end - self.length, window_end - 1)

    def place(self, df: DataFrame) -> DataFrame:
        """Explode each row into the two ``block`` values whose windows can contain its ``ts``."""
        event_block = self.block("ts")
        return df.withColumn("block", explode(array(event_block, event_block + 1)))

    def place_in(
        self, blocks: DataFrame, df: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Assign rows to blocks like ``place``, restricted to ``blocks`` (distinct rows of ``keys`` and ``block``)."""
        block_lookup = blocks.select(
            *keys, "block", expr("explode(array(block - 1, block)) AS home")
        )
        return (
            df.withColumn("home", self.block("ts"))
            .join(block_lookup, [*keys, "home"])
            .drop("home")
        )

    def counts(
        self,
        block_rows: DataFrame,
        keys: Sequence[str],
        distinct: Mapping[str, Column],
        matching: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Count ``distinct`` non-null values and ``matching`` rows in ``block_rows``, per key and window.

        Returns one row per range of consecutive windows with equal counts: ``keys``, ``block``,
        ``first_end``, ``last_end`` and the named counts. Windows where all counts are zero are omitted.
        """
        matching = matching or {}
        count_cols = [*distinct, *matching]
        deltas = self._steps(
            block_rows, keys, list(distinct.values()), list(matching.values())
        )
        net_deltas = deltas.groupBy(*keys, "block", "offset").agg(
            *(
                expr(f"sum(IF(measure = {measure}, step, 0)) AS {name}")
                for measure, name in enumerate(count_cols)
            )
        )
        block_window = Window.partitionBy(*keys, "block").orderBy("offset")
        block_start = col("block") * self.length
        window_ranges = net_deltas.select(
            *keys,
            "block",
            (block_start + col("offset") + self.slide).alias("first_end"),
            (block_start + lead("offset", 1, self.length).over(block_window)).alias(
                "last_end"
            ),
            *(F.sum(name).over(block_window).alias(name) for name in count_cols),
        )
        return window_ranges.filter(greatest(lit(0), *count_cols) > 0)

    def merge_equal(self, window_ranges: DataFrame) -> DataFrame:
        """Merge contiguous window ranges that have equal values in all other columns."""
        group_cols = [
            name
            for name in window_ranges.columns
            if name not in ("first_end", "last_end")
        ]
        span = col("last_end") - col("first_end") + self.slide
        # Gaps and islands: the cumulative gap time is constant within a contiguous run, so it identifies the run.
        run_id = col("last_end") - F.sum(span).over(
            Window.partitionBy(*group_cols).orderBy("first_end")
        )
        runs = window_ranges.withColumn("run", run_id).groupBy(*group_cols, "run")
        merged = runs.agg(
            F.min("first_end").alias("first_end"), F.max("last_end").alias("last_end")
        )
        return merged.select(window_ranges.columns)

    def ends_after(self, ts_ms: ColumnOrName) -> Column:
        """Explode a timestamp into the end time of every window that contains it."""
        slide_start = floor_div(ts_ms, self.slide) * self.slide
        return explode(
            sequence(
                slide_start + self.slide, slide_start + self.length, lit(self.slide)
            )
        )

    def each_end(self) -> Column:
        """Explode a window range into the end time of each of its windows."""
        return explode(sequence("first_end", "last_end", lit(self.slide)))

    def _steps(
        self,
        block_rows: DataFrame,
        keys: Sequence[str],
        values: list[Column],
        conditions: list[Column],
    ) -> DataFrame:
        """Compute the deltas of each count at each ``offset`` in a block."""
        # Matching rows in the same slide enter and expire together, so treat them as one weighted value.
        slide_ids = [
            when(condition, floor_div("ts", self.slide)) for condition in conditions
        ]
        string_values = array(
            *(value.cast("string") for value in (*values, *slide_ids))
        )
        occurrences = block_rows.select(
            *keys,
            "block",
            self.block("ts").alias("home"),
            expr(f"pmod(ts, {self.length}) - pmod(ts, {self.slide}) AS offset"),
            posexplode(string_values).alias("measure", "value"),
        )
        gaps = (
            occurrences.filter("value IS NOT NULL")
            .groupBy(*keys, "block", "measure", "value")
            .agg(
                expr("max(IF(block = home, 0, offset)) AS leaves"),
                expr(f"min(IF(block = home, offset, {self.length})) AS enters"),
                expr(f"IF(measure < {len(values)}, 1, count(*)) AS weight"),
            )
        )
        # A value is counted from the start of the block, except between expiring and re-entering.
        delta_expr = "stack(3, 0L, weight, least(leaves, enters), -weight, enters, weight) AS (offset, step)"
        return gaps.selectExpr(*keys, "block", "measure", delta_expr).filter(
            col("offset") < self.length
        )
