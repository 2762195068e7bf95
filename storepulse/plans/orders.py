"""Cleaning, reconciliation, revenue and buyer metrics for captured orders and order lines."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    floor,
    isnull,
    lag,
    lit,
    posexplode,
    timestamp_micros,
    unix_micros,
    unix_millis,
    when,
)

from storepulse.functions.masking import mask_recipient_columns
from storepulse.functions.numbers import (
    MONEY_TOTAL_TYPE,
    amount,
    floor_div,
    line_amount,
    sum_money,
)
from storepulse.functions.times import (
    MINUTE,
    date_part,
    date_text,
    day_of,
    format_day,
    format_hour,
    hour_of,
    hour_part,
    parse_time,
)
from storepulse.operators.calendar import build_date_spine, with_hours
from storepulse.operators.graph import find_tree_roots
from storepulse.operators.keyed import join_aggregated
from storepulse.operators.ordered import with_preceding_aggregates
from storepulse.session import materialize

# Maximum difference in capture time for an order and its line to be joined into a sale.
MATCH_TOLERANCE_MS = 30 * MINUTE

SCORE_LEVELS = 5


def deduplicate_records(df: DataFrame) -> DataFrame:
    """Deduplicate orders or order lines.

    Duplicates are identical, so ``id`` alone would be a sufficient key. Including ``change_ts`` forces
    a separate shuffle for a downstream join on ``id``, which Spark needs in order to split skewed
    partitions caused by orders with very many lines.
    """
    return df.dropDuplicates(["id", "change_ts"])


def get_valid_orders(orders: DataFrame) -> DataFrame:
    """Return deduplicated orders with a valid ``create_time``, parsed into ``created``."""
    return deduplicate_records(
        orders.withColumn("created", parse_time("create_time")).filter(
            "created IS NOT NULL"
        )
    )


def mask_orders(orders: DataFrame) -> DataFrame:
    """Mask recipient PII and derive typed columns for storage. ``create_date`` is null if the time is invalid."""
    valid_time = when(parse_time("create_time").isNotNull(), col("create_time"))
    return orders.withColumns(
        {
            **mask_recipient_columns(),
            "total_amount": amount("total_amount").cast("double"),
            "create_date": date_part(valid_time),
            "create_hour": hour_part(valid_time),
        }
    )


def compute_match_status(
    orders: DataFrame, lines: DataFrame, tolerance_ms: int = MATCH_TOLERANCE_MS
) -> DataFrame:
    """Return the match status and capture time gap for each line and each order without lines."""
    order_times = orders.selectExpr(
        "id AS order_id", "unix_millis(change_ts) AS order_ms"
    ).distinct()
    line_times = lines.selectExpr(
        "id AS order_detail_id", "order_id", "unix_millis(change_ts) AS line_ms"
    ).distinct()
    # Spark's skew join optimization supports left joins but not full outer joins.
    joined_lines = line_times.join(order_times, "order_id", "left")
    orders_without_lines = order_times.join(
        lines.select("order_id").distinct(), "order_id", "left_anti"
    )
    gap_ms = col("line_ms") - col("order_ms")
    status = (
        when(isnull("line_ms"), "order_only")
        .when(isnull("order_ms"), "line_only")
        .when(gap_ms < -tolerance_ms, "line_early")
        .when(gap_ms > tolerance_ms, "line_late")
        .otherwise("matched")
    )
    combined = joined_lines.unionByName(orders_without_lines, allowMissingColumns=True)
    return combined.select(
        "order_id", "order_detail_id", status.alias("status"), gap_ms.alias("gap_ms")
    )


def union_capture_times(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Union the capture times of orders and lines into one batch or streaming DataFrame."""
    order_rows = orders.selectExpr(
        "'order' AS kind", "id AS row_id", "id AS order_id", "change_ts"
    )
    line_rows = lines.selectExpr(
        "'line' AS kind", "id AS row_id", "order_id", "change_ts"
    )
    change_ms = unix_millis("change_ts")
    return order_rows.union(line_rows).withColumns(
        {"change_ms": change_ms, "change_date": date_text(change_ms)}
    )


def unmatched(
    capture_times: DataFrame, tolerance_ms: int = MATCH_TOLERANCE_MS
) -> DataFrame:
    """Return orders and lines with no match within the tolerance, along with their expiry time.

    Expects the deduplicated output of ``union_capture_times``.
    """
    orders = capture_times.filter("kind = 'order'")
    lines = capture_times.filter("kind = 'line'")
    order_times = orders.selectExpr("order_id", "change_ts AS order_ts")
    within_tolerance = (
        F.abs(unix_micros("change_ts") - unix_micros("order_ts")) <= tolerance_ms * 1000
    )
    flagged_lines = lines.join(order_times, "order_id", "left").withColumn(
        "matched", coalesce(within_tolerance, lit(False))
    )
    unmatched_orders = orders.join(
        flagged_lines.filter("matched").select("order_id").distinct(),
        "order_id",
        "left_anti",
    )
    unmatched_records = (
        flagged_lines.filter("NOT matched")
        .select(capture_times.columns)
        .unionByName(unmatched_orders)
    )
    return unmatched_records.withColumn(
        "expired_at", timestamp_micros(unix_micros("change_ts") + tolerance_ms * 1000)
    )


def reconcile_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Compare each order's total with the exact sum of its lines and classify the result as ``verdict``."""
    order_totals = orders.select(
        col("id").alias("order_id"), amount("total_amount").alias("total_amount")
    ).distinct()
    line_totals = (
        lines.select("id", "order_id", line_amount().alias("amount"))
        .distinct()
        .groupBy("order_id")
        .agg(
            count("*").alias("line_count"),
            when(count("amount") == count("*"), F.sum("amount")).alias("lines_amount"),
        )
    )
    difference = (col("total_amount") - col("lines_amount")).cast(MONEY_TOTAL_TYPE)
    verdict = (
        when(col("line_count") == 0, "no_lines")
        .when(difference.isNull(), "unreadable")
        .when(difference == 0, "equal")
        .when(difference < 0, "total_lower")
        .otherwise("total_higher")
    )
    joined = order_totals.join(line_totals, "order_id", "left").fillna(
        {"line_count": 0}
    )
    return joined.select(
        "order_id",
        "line_count",
        "total_amount",
        "lines_amount",
        difference.alias("difference"),
        verdict.alias("verdict"),
    )


def compute_hourly_revenue(orders: DataFrame) -> DataFrame:
    """Compute hourly orders, buyers and revenue, with a daily running total and the previous day's hourly revenue."""
    by_hour = get_valid_orders(orders).groupBy(
        day_of("created").alias("day"), hour_of("created").alias("hour")
    )
    hourly_totals = materialize(by_hour.agg(*_order_agg_exprs()))
    zero_filled = (
        with_hours(build_date_spine(hourly_totals))
        .join(hourly_totals, ["day", "hour"], "left")
        .fillna(0)
    )
    return zero_filled.select(
        format_day("day").alias("create_date"),
        format_hour("hour").alias("create_hour"),
        "order_count",
        "buyers",
        "amount",
        F.sum("amount")
        .over(Window.partitionBy("day").orderBy("hour"))
        .alias("cumulative_amount"),
        lag("amount", 1, 0)
        .over(Window.partitionBy("hour").orderBy("day"))
        .alias("yesterday_amount"),
    )


def compute_revenue_deltas(order_changes: DataFrame) -> DataFrame:
    """Compute order count, buyer count and revenue deltas per date, province and revision.

    Each input row carries a ``sign`` and the buyer's current order count, ``orders_now``.
    """
    group_keys = ["create_date", "province_id", "revision"]
    buyer_deltas = order_changes.groupBy(*group_keys, "user_id").agg(
        F.sum("sign").alias("orders"),
        expr("sum(IF(sign > 0, amount, -amount)) AS amount"),
        F.max("orders_now").alias("orders_now"),
    )
    return buyer_deltas.groupBy(*group_keys).agg(
        F.sum("orders").alias("order_count"),
        expr("count_if(orders_now > 0) - count_if(orders_now - orders > 0) AS buyers"),
        sum_money("amount").alias("amount"),
    )


def province_revenue(partial_totals: DataFrame, provinces: DataFrame) -> DataFrame:
    """Sum totals and deltas per ``create_date`` and province, dropping groups with no remaining orders."""
    totals = partial_totals.groupBy("create_date", "province_id").agg(
        *(F.sum(name).alias(name) for name in ("order_count", "buyers", "amount"))
    )
    return totals.filter("order_count > 0").join(provinces, "province_id", "left")


def _order_agg_exprs() -> list[Column]:
    return [
        count("*").alias("order_count"),
        count_distinct("user_id").alias("buyers"),
        sum_money(amount("total_amount")).alias("amount"),
    ]


def build_rfm_profiles(orders: DataFrame) -> DataFrame:
    """Compute recency, frequency and spend per buyer. Recency is relative to the latest order date of any buyer."""
    buyers = materialize(
        get_valid_orders(orders.filter("user_id IS NOT NULL"))
        .groupBy("user_id")
        .agg(
            day_of(F.max("created")).alias("last_day"),
            count("*").alias("order_count"),
            sum_money(amount("total_amount")).alias("amount"),
        )
    )
    recency = buyers.agg(F.max("last_day")).scalar() - col("last_day")
    return buyers.select(
        "user_id", recency.alias("recency_days"), "order_count", "amount"
    )


def compute_rfm_scores(profiles: DataFrame) -> DataFrame:
    """Score buyers from 1 to 5 on each RFM metric, based on the fraction of buyers ranked strictly lower."""
    metrics = {
        "recency_score": (-col("recency_days")).cast(MONEY_TOTAL_TYPE),
        "frequency_score": col("order_count").cast(MONEY_TOTAL_TYPE),
        "spend_score": col("amount"),
    }
    unpivoted = profiles.select(
        posexplode(array(*metrics.values())).alias("measure", "merit")
    )
    histogram = unpivoted.groupBy("measure", "merit").count()
    bucket = floor(col("merit") / 1000)
    ranked = with_preceding_aggregates(
        histogram, ["measure"], ["merit"], bucket, worse=(F.sum, col("count"))
    )
    ranked = ranked.fillna({"worse": 0}).withColumn(
        "buyers", profiles.agg(count("*")).scalar()
    )
    score_lookup = materialize(
        ranked.withColumn(
            "score", floor_div(SCORE_LEVELS * col("worse"), col("buyers")) + 1
        )
    )

    scored = profiles
    for metric_index, (score_name, metric) in enumerate(metrics.items()):
        scores = score_lookup.filter(col("measure") == metric_index).select(
            "merit", col("score").cast("int").alias(score_name)
        )
        scored = scored.withColumn("merit", metric).join(scores, "merit")
    return scored.select(*profiles.columns, *metrics)


def resolve_root_orders(orders: DataFrame) -> DataFrame:
    """Follow parent links to each order's root order, flagging orphaned chains and cycles."""
    edges = materialize(
        orders.selectExpr(
            "id AS node", "nullif(parent_order_id, '') AS named"
        ).distinct()
    )
    resolved_edges = edges.join(
        edges.selectExpr("node AS named", "node AS parent"), "named", "left"
    )
    node_roots = find_tree_roots(resolved_edges.select("node", "parent"))
    root_statuses = edges.selectExpr(
        "node AS root", "IF(named IS NULL, 'complete', 'orphaned') AS status"
    )
    root_summary = (
        node_roots.groupBy("root")
        .agg(count("*").alias("family_size"))
        .join(root_statuses, "root")
    )
    return edges.join(
        join_aggregated(node_roots, root_summary, "root"), "node", "left"
    ).selectExpr(
        "node AS order_id",
        "root AS root_id",
        "depth",
        "coalesce(status, 'loop') AS status",
        "family_size",
    )
