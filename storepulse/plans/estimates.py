"""Sketch-based estimates for metrics that are too expensive to compute exactly on every run."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    xxhash64,
)

from storepulse.functions.times import date_text, format_day, parse_day
from storepulse.operators.frequent import find_frequent_values
from storepulse.plans.activity import MONTH_DAYS, WEEK_DAYS, filter_device_logs
from storepulse.session import materialize

# Sketches with 2**15 buckets have a standard error of about 0.6%.
SKETCH_BITS = 15
# A percentile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

TRAFFIC_COLUMNS = ("mid", "uid", "item_id", "page_id")


def build_device_sketches(launches: DataFrame) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of active devices per ``log_date`` and ``area``."""
    # Hash the id first: sketches ignore empty strings, which are valid device ids.
    sketch = hll_sketch_agg(xxhash64("mid"), SKETCH_BITS)
    daily_sketches = (
        filter_device_logs(launches).groupBy("day", "area").agg(sketch.alias("sketch"))
    )
    return daily_sketches.select(format_day("day").alias("log_date"), "area", "sketch")


def estimate_active_devices(
    sketches: DataFrame, spans: Sequence[int] = (1, WEEK_DAYS, MONTH_DAYS)
) -> DataFrame:
    """Estimate distinct devices per area over the trailing ``span_days`` ending on each date that has a sketch."""
    contributions = (
        sketches.withColumn("span_days", explode(lit(list(spans))))
        .withColumn("age", explode(sequence(lit(0), col("span_days") - 1)))
        .withColumn("log_date", format_day(parse_day("log_date") + col("age")))
    )
    estimates = contributions.groupBy("log_date", "area", "span_days").agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("devices"),
        F.min("age").alias("youngest"),
    )
    return estimates.filter("youngest = 0").drop("youngest")


def estimate_audience_overlap(launches: DataFrame) -> DataFrame:
    """Estimate the union and intersection of active devices for every date pair, using one theta sketch per date."""
    sketch = theta_sketch_agg(xxhash64("mid"), SKETCH_BITS)
    daily_sketches = materialize(
        filter_device_logs(launches).groupBy("day").agg(sketch.alias("sketch"))
    )
    start_days = daily_sketches.select(
        "day", daily_sketches.agg(F.max("day")).scalar().alias("last_day")
    ).filter("day < last_day")
    # Pair and repartition the dates before joining their sketches to balance the load across tasks.
    pairs = start_days.select(
        "day", explode(sequence(col("day") + 1, "last_day")).alias("later_day")
    )
    repartitioned_pairs = pairs.repartition(
        launches.sparkSession.sparkContext.defaultParallelism, "day", "later_day"
    )
    sketch_pairs = repartitioned_pairs.join(daily_sketches, "day").join(
        daily_sketches.toDF("later_day", "later_sketch"), "later_day"
    )
    union_size = theta_sketch_estimate(
        theta_union("sketch", "later_sketch", SKETCH_BITS)
    )
    intersection_size = theta_sketch_estimate(
        theta_intersection("sketch", "later_sketch")
    )
    return sketch_pairs.select(
        format_day("day").alias("first_date"),
        format_day("later_day").alias("second_date"),
        union_size.alias("either_devices"),
        least(intersection_size, union_size).alias("shared_devices"),
    )


def estimate_order_gap_quantiles(
    orders: DataFrame, lines: DataFrame, percentiles: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Estimate daily percentiles of the gap between the CDC timestamps of an order and its lines."""
    order_times = orders.selectExpr(
        "id AS order_id", "unix_millis(change_ts) AS order_ms"
    ).distinct()
    line_times = lines.selectExpr(
        "id", "order_id", "unix_millis(change_ts) AS line_ms"
    ).distinct()
    gap_percentiles = percentile_approx(
        expr("abs(line_ms - order_ms)"),
        [p / 100 for p in percentiles],
        QUANTILE_ACCURACY,
    )
    by_date = line_times.join(order_times, "order_id").groupBy(
        date_text("order_ms").alias("change_date")
    )
    daily_stats = by_date.agg(
        count("*").alias("pairs"),
        map_from_arrays(lit(list(percentiles)), gap_percentiles).alias("gaps"),
    )
    quantiles = daily_stats.select(
        "change_date", "pairs", explode("gaps").alias("percentile", "gap_ms")
    )
    return quantiles.select("change_date", "percentile", "pairs", "gap_ms")


def find_heavy_hitters(
    events: DataFrame, min_share: float = 0.002, error: float = 0.0002
) -> DataFrame:
    """Find the devices, accounts, items and pages that appear in at least ``min_share`` of events."""
    return find_frequent_values(events, TRAFFIC_COLUMNS, min_share, error).toDF(
        "field_name", "field_value", "event_count"
    )
