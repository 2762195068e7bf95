"""Clickstream analytics: navigation, conversion, attribution, sessions and trending items."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    bool_and,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    isnull,
    lag,
    lit,
    sequence,
    struct,
    when,
)

from storepulse.functions.numbers import amount, floor_div, sum_money, total
from storepulse.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    date_text,
    day_of,
    format_day,
    parse_time,
)
from storepulse.operators.graph import page_rank
from storepulse.operators.keyed import first_row_per_key, join_aggregated, top_n_per_key
from storepulse.operators.ordered import (
    SAMPLED,
    as_of,
    with_preceding_aggregates,
    with_rank,
)
from storepulse.operators.sliding import SlidingWindows
from storepulse.plans.activity import LOG_ORDER
from storepulse.plans.coupons import CART, CLICK, COUPON
from storepulse.plans.orders import get_valid_orders
from storepulse.plans.sales import join_orders_and_lines
from storepulse.session import materialize

SESSION_GAP = 30 * MINUTE
TRENDING_WINDOWS = SlidingWindows(length=HOUR, slide=10 * MINUTE)


def with_launch_context(events: DataFrame, launches: DataFrame) -> DataFrame:
    """Enrich each event with the channel and app version of its device's latest preceding launch, however old."""
    launch = struct(*LOG_ORDER, "channel", "app_version")
    launch_rows = (
        launches.filter("mid IS NOT NULL")
        .select("mid", "ts", launch.alias("launch"))
        .distinct()
    )
    timeline = (
        events.select("log_id", "mid", "ts")
        .distinct()
        .unionByName(launch_rows, allowMissingColumns=True)
    )
    # Launch rows have a null log_id here, so they sort before events with the same timestamp.
    forward_filled = with_preceding_aggregates(
        timeline, ["mid"], LOG_ORDER, SAMPLED, launch=(F.max, col("launch"))
    )
    return forward_filled.filter("log_id IS NOT NULL").selectExpr(
        "log_id",
        "mid",
        "ts",
        "launch.log_id AS launch_log_id",
        "launch.channel",
        "launch.app_version",
        "ts - launch.ts AS ms_since_launch",
    )


def compute_page_transitions(events: DataFrame) -> DataFrame:
    """Compute the transition count, distinct devices, share and rank of each page's destinations."""
    page_events = (
        events.filter("page_id IS NOT NULL")
        .select("log_id", "page_id", "next_page_id", "mid")
        .distinct()
    )
    grouped = page_events.groupBy("page_id", "next_page_id")
    transitions = materialize(
        grouped.agg(count("*").alias("moves"), count_distinct("mid").alias("devices"))
    )
    ranked = with_rank(
        transitions,
        ["page_id"],
        [desc("moves"), asc_nulls_last("next_page_id")],
        "next_rank",
    )
    outgoing_totals = transitions.groupBy("page_id").agg(
        F.sum("moves").alias("outgoing")
    )
    return join_aggregated(ranked, outgoing_totals, "page_id").selectExpr(
        *transitions.columns,
        "moves / outgoing AS share",
        "CAST(next_rank AS INT) AS next_rank",
    )


def compute_pagerank(events: DataFrame) -> DataFrame:
    """Compute each page's inbound and outbound transition counts and its PageRank in the navigation graph."""
    transitions = (
        events.selectExpr("log_id", "page_id AS source", "next_page_id AS target")
        .dropna()
        .distinct()
    )
    edges = materialize(
        transitions.groupBy("source", "target").agg(count("*").alias("weight"))
    )
    endpoints = edges.selectExpr(
        "stack(2, target, weight, 0L, source, 0L, weight) AS (node, moves_in, moves_out)"
    )
    traffic = endpoints.groupBy("node").agg(
        F.sum("moves_in").alias("moves_in"), F.sum("moves_out").alias("moves_out")
    )
    return traffic.join(page_rank(edges), "node").withColumnsRenamed(
        {"node": "page_id", "rank": "importance"}
    )


def _to_purchase_events(orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Map order lines to the event column names, using the order creation time as ``ts``."""
    joined = join_orders_and_lines(
        orders.filter("user_id IS NOT NULL"), order_lines.filter("sku_id IS NOT NULL")
    )
    renamed = joined.withColumnsRenamed({"user_id": "uid", "sku_id": "item_id"})
    return renamed.select(
        "uid",
        "item_id",
        parse_time("create_time").alias("ts"),
        "order_detail_id",
        "amount",
    )


def compute_funnel(
    events: DataFrame, orders: DataFrame, order_lines: DataFrame
) -> DataFrame:
    """Compute the daily click-to-cart-to-order funnel, within 24 hours of an account's first click on an item."""
    item_events = events.dropna(subset=["uid", "item_id"])
    funnel_keys = ["uid", "item_id", "day"]
    clicks = item_events.filter(col("event_id") == CLICK).withColumn(
        "day", day_of("ts")
    )
    clicked = clicks.groupBy(*funnel_keys).agg(
        F.min("ts").alias("reached"), (F.min("ts") + DAY).alias("deadline")
    )

    def advance_funnel(previous_stage: DataFrame, stage_events: DataFrame) -> DataFrame:
        # An event can only match a funnel that started on the same day or the day before.
        day = day_of("ts")
        candidates = stage_events.select(
            "uid", "item_id", "ts", explode(array(day - 1, day)).alias("day")
        )
        converted = join_aggregated(candidates, previous_stage, funnel_keys).filter(
            "ts BETWEEN reached AND deadline"
        )
        return converted.groupBy(*funnel_keys, "deadline").agg(
            F.min("ts").alias("reached")
        )

    carted = materialize(
        advance_funnel(clicked, item_events.filter(col("event_id") == CART))
    )
    ordered = advance_funnel(carted, _to_purchase_events(orders, order_lines))
    daily_counts = clicked.groupBy("day").agg(count("*").alias("clicked"))
    for name, stage in (("carted", carted), ("ordered", ordered)):
        daily_counts = daily_counts.join(
            stage.groupBy("day").agg(count("*").alias(name)), "day", "left"
        )
    return daily_counts.fillna(0).select(
        format_day("day").alias("log_date"),
        "clicked",
        "carted",
        "ordered",
        expr("ordered / clicked AS conversion"),
    )


def compute_channel_conversion(
    launches: DataFrame, orders: DataFrame, window_ms: int = 7 * DAY
) -> DataFrame:
    """Aggregate new accounts and their orders within ``window_ms`` of first launch, by download channel and date."""
    first_launches = first_row_per_key(
        launches.filter("uid IS NOT NULL"), ["uid"], LOG_ORDER
    )
    accounts = materialize(first_launches.selectExpr("uid AS user_id", "channel", "ts"))
    account_orders = get_valid_orders(orders).join(accounts, "user_id")
    attributed = account_orders.filter(
        (col("created") >= col("ts")) & (col("created") < col("ts") + window_ms)
    )
    spending = attributed.groupBy("user_id").agg(
        count("*").alias("orders"), F.sum(amount("total_amount")).alias("spent")
    )
    cohorts = accounts.join(spending, "user_id", "left").groupBy(
        "channel", date_text("ts").alias("cohort_date")
    )
    return cohorts.agg(
        count("*").alias("accounts"),
        count("orders").alias("buyers"),
        total("orders").alias("order_count"),
        sum_money("spent").alias("revenue"),
        (count("orders") / count("*")).alias("conversion"),
    )


def attribute_coupons(
    events: DataFrame, orders: DataFrame, order_lines: DataFrame, lookback_ms: int = DAY
) -> DataFrame:
    """Return order lines with the buyer's latest coupon and coupon count for the product in the lookback window.

    Order lines and coupons are never joined directly. Each line looks up a running coupon count at
    both window boundaries, so the cost stays linear even for a reseller with many of both.
    """
    coupon_events = events.filter(col("event_id") == COUPON).dropna(
        subset=["uid", "item_id"]
    )
    window_bounds = _to_purchase_events(orders, order_lines).selectExpr(
        "* EXCEPT (ts)", f"stack(2, ts - {lookback_ms} - 1, -1, ts, 1) AS (ts, sign)"
    )
    running_counts = as_of(
        window_bounds,
        coupon_events.select("uid", "item_id", *LOG_ORDER, "mid").distinct(),
        ["uid", "item_id"],
        "ts",
        latest=(F.max, struct(*LOG_ORDER, "mid")),
        so_far=(F.sum, lit(1)),
    )
    by_line = running_counts.filter("so_far > 0").groupBy(
        "order_detail_id", "uid", "item_id", "amount"
    )
    coupon_counts = by_line.agg(
        F.max("ts").alias("created"),
        F.max("latest").alias("latest"),
        expr("sum(sign * so_far) AS coupons"),
    )
    return coupon_counts.filter("coupons > 0").selectExpr(
        "order_detail_id",
        "uid AS user_id",
        "item_id AS sku_id",
        "latest.log_id AS coupon_log_id",
        "latest.mid",
        "created - latest.ts AS lag_ms",
        "coupons",
        "amount",
    )


def sessions(events: DataFrame, gap_ms: int = SESSION_GAP) -> DataFrame:
    """Sessionize events per device, grouping consecutive events that are at most ``gap_ms`` apart.

    Events in the same time bucket of width ``gap_ms`` always share a session, so they are
    pre-aggregated and only each device's buckets need sorting.
    """
    deduped = (
        events.filter("mid IS NOT NULL")
        .select("mid", *LOG_ORDER, "uid", "event_id", "page_id")
        .distinct()
    )
    page_event = struct(*LOG_ORDER, "page_id")
    partial_aggs = deduped.groupBy(
        "mid", floor_div("ts", gap_ms).alias("cell"), "uid"
    ).agg(
        F.min(page_event).alias("entry"),
        F.max(page_event).alias("exit"),
        count("*").alias("event_count"),
        count_if(col("event_id") == COUPON).alias("coupons"),
        count_if(col("event_id") == CLICK).alias("item_clicks"),
    )
    buckets = events.filter("mid IS NOT NULL").groupBy(
        "mid", floor_div("ts", gap_ms).alias("cell")
    )
    device_window = Window.partitionBy("mid").orderBy("cell")
    idle_ms = col("first") - lag("last").over(device_window)
    flagged = buckets.agg(
        F.min("ts").alias("first"), F.max("ts").alias("last")
    ).withColumn("opens", when(idle_ms.isNull() | (idle_ms > gap_ms), col("first")))
    session_starts = flagged.select(
        "mid", "cell", F.max("opens").over(device_window).alias("start_ts")
    )
    return (
        partial_aggs.join(session_starts, ["mid", "cell"])
        .groupBy("mid", "start_ts")
        .agg(
            F.max("exit.ts").alias("end_ts"),
            F.sum("event_count").alias("event_count"),
            count_distinct("uid").alias("accounts"),
            F.sum("coupons").alias("coupons"),
            F.sum("item_clicks").alias("item_clicks"),
            *_entry_exit_columns(col("entry"), col("exit")),
        )
    )


def _entry_exit_columns(entry_event: Column, exit_event: Column) -> list[Column]:
    bounds = {"entry": F.min(entry_event), "exit": F.max(exit_event)}
    return [
        event[name].alias(f"{prefix}_{name}")
        for name in ("page_id", "log_id")
        for prefix, event in bounds.items()
    ]


def merge_sessions(
    existing: DataFrame, incoming: DataFrame, gap_ms: int = SESSION_GAP
) -> DataFrame:
    """Merge ``incoming`` sessions into ``existing`` ones using only their aggregates; return new or changed sessions.

    ``absorbed`` lists the existing sessions merged into each. Account counts are non-additive and left to the caller.
    """
    combined = incoming.unionByName(
        existing.withColumn("is_stored", lit(True)), allowMissingColumns=True
    )
    device_window = Window.partitionBy("mid").orderBy("start_ts", "entry_log_id")
    idle_ms = col("start_ts") - F.max("end_ts").over(
        device_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = combined.withColumn(
        "opens", when(idle_ms.isNull() | (idle_ms > gap_ms), col("start_ts"))
    )
    merged_sessions = (
        flagged.withColumn("visit", F.max("opens").over(device_window))
        .groupBy("mid", "visit")
        .agg(
            F.max("end_ts").alias("end_ts"),
            *(
                F.sum(name).alias(name)
                for name in ("event_count", "coupons", "item_clicks")
            ),
            *_entry_exit_columns(
                expr(
                    "struct(start_ts, entry_log_id AS log_id, entry_page_id AS page_id)"
                ),
                expr("struct(end_ts, exit_log_id AS log_id, exit_page_id AS page_id)"),
            ),
            expr(
                "collect_list(struct(start_ts, end_ts, accounts)) FILTER (WHERE is_stored) AS absorbed"
            ),
            expr("bool_or(is_stored IS NULL) AS changed"),
        )
    )
    return (
        merged_sessions.filter("changed")
        .drop("changed")
        .withColumnRenamed("visit", "start_ts")
    )


def with_session_accounts(
    merged_sessions: DataFrame, account_events: DataFrame
) -> DataFrame:
    """Add the distinct ``accounts`` count to merged sessions, using ``account_events`` (mid, uid, ts, is_new).

    A session that extends one existing session adds the accounts not already counted, so it only needs
    events for accounts seen in the new batch. A session that merges several needs all of its events.
    """
    session_days = merged_sessions.withColumn(
        "day", explode(sequence(day_of("start_ts"), day_of("end_ts")))
    )
    candidates = account_events.withColumn("day", day_of("ts")).join(
        session_days, ["mid", "day"]
    )
    session_events = candidates.filter("ts BETWEEN start_ts AND end_ts")
    accounts = session_events.groupBy("mid", "start_ts", "uid").agg(
        bool_and("is_new").alias("is_new")
    )
    counts = accounts.groupBy("mid", "start_ts").agg(
        count("*").alias("seen"), count_if("is_new").alias("gained")
    )
    with_counts = merged_sessions.join(counts, ["mid", "start_ts"], "left").fillna(
        0, ["seen", "gained"]
    )
    return with_counts.withColumn(
        "accounts", expr("IF(size(absorbed) = 1, absorbed[0].accounts + gained, seen)")
    )


def count_item_clicks(
    events: DataFrame, windows: SlidingWindows = TRENDING_WINDOWS
) -> DataFrame:
    """Compute exact ``devices`` and ``click_count`` per item and window. Supports batch and streaming input."""
    clicks = (
        events.filter(col("event_id") == CLICK)
        .select("log_id", "mid", "item_id", "ts")
        .dropna()
    )
    key_cols = [windows.ends_after("ts").alias("window_end"), "item_id"]
    devices = clicks.select(*key_cols, "mid").dropDuplicates()
    combined = devices.unionByName(
        clicks.dropDuplicates(["log_id"]).select(*key_cols), allowMissingColumns=True
    )
    return combined.groupBy("window_end", "item_id").agg(
        count("mid").alias("devices"), count_if(isnull("mid")).alias("click_count")
    )


def rank_top_items(counts: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top items per window with their ``item_rank``. Expects one row per window and item."""
    return top_n_per_key(
        counts,
        ["window_end"],
        [desc("devices"), desc("click_count"), "item_id"],
        limit,
        "item_rank",
    )


def trending_items(counts: DataFrame, limit: int = 10) -> DataFrame:
    """Return the items clicked by the most devices per window, using the maximum if an item has several counts."""
    max_counts = counts.groupBy("log_date", "window_end", "item_id").agg(
        F.max("devices").alias("devices"), F.max("click_count").alias("click_count")
    )
    return rank_top_items(max_counts, limit)
