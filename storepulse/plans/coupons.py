"""Coupon abuse detection: flag devices that claim coupons under several accounts without clicking an item.

All traffic is first prefiltered to the few time blocks in which a device could trigger the rule.
The other functions operate on those blocks' events, the ``candidates``. Most read them twice, so
callers should cache or materialize them.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)

from storepulse.functions.numbers import ColumnOrName, floor_div, total
from storepulse.functions.times import DAY, MINUTE, SECOND, date_text
from storepulse.operators.keyed import join_aggregated
from storepulse.operators.ordered import with_preceding_aggregates
from storepulse.operators.sliding import SlidingWindows
from storepulse.session import materialize, run_concurrently

# Event types, as logged by the app.
COUPON = "coupon"
CLICK = "clickItem"
CART = "addCart"

EVENT_COLUMNS = ("log_id", "mid", "uid", "event_id", "item_id", "ts")


@dataclass(frozen=True)
class CouponRule:
    """Rule that alerts when a device's window has coupons from at least ``min_accounts`` accounts and no item click."""

    window_minutes: int = 5
    slide_seconds: int = 6
    min_accounts: int = 3

    def __post_init__(self) -> None:
        if (
            min(self.window_minutes, self.slide_seconds, self.min_accounts) < 1
            or 60 % self.slide_seconds
        ):
            raise ValueError(
                "The rule's settings must be positive, and its slide must divide a minute."
            )

    @property
    def windows(self) -> SlidingWindows:
        """The sliding windows over which the rule is evaluated."""
        return SlidingWindows(self.window_minutes * MINUTE, self.slide_seconds * SECOND)


DEFAULT_RULE = CouponRule()


def when_event_type(event_type: str, column: str) -> Column:
    """Return the column's value for events of the given type, and null otherwise."""
    return when(col("event_id") == event_type, col(column))


def alert_id(timestamp_ms: ColumnOrName) -> Column:
    """Build an id from the device and epoch minute. Upserting on it keeps one alert per device and minute."""
    return concat_ws(":", "mid", floor_div(timestamp_ms, MINUTE))


def find_multi_account_blocks(
    block_events: DataFrame,
    rule: CouponRule = DEFAULT_RULE,
    despite_clicks: bool = False,
) -> DataFrame:
    """Find each ``(mid, block)`` with enough coupons, from more than one account. Supports batch and streaming input.

    ``has_click_gap`` indicates whether a full window fits between two clicks. This needs only five
    aggregates per block, so all traffic is prefiltered in a single pass with partial aggregation.
    """
    window_ms = rule.windows.length
    event_types = [COUPON] if despite_clicks else [COUPON, CLICK]
    signals = block_events.filter(
        isnotnull("mid") & col("event_id").isin(event_types)
    ).selectExpr(
        "mid",
        "block",
        f"IF(event_id = '{COUPON}' AND uid IS NOT NULL, xxhash64(uid), NULL) AS account",
        f"IF(event_id = '{CLICK}', ts - block * {window_ms}, NULL) AS click",
    )
    # Click times are offsets from the block start, so clicks in the previous block are negative.
    block_stats = signals.groupBy("mid", "block").agg(
        expr("IF(min(account) = max(account), 1, count(account)) AS most_accounts"),
        expr(f"max(IF(click < 0, click, -{window_ms})) AS click_before"),
        expr(f"min(IF(click >= 0, click, {window_ms})) AS click_after"),
    )
    multi_account_blocks = block_stats.filter(col("most_accounts") >= rule.min_accounts)
    return multi_account_blocks.selectExpr(
        "mid", "block", f"click_after - click_before > {window_ms} AS has_click_gap"
    )


def find_candidate_blocks(
    block_events: DataFrame,
    rule: CouponRule = DEFAULT_RULE,
    despite_clicks: bool = False,
) -> DataFrame:
    """Find each ``(mid, block)`` that could contain an alerting window, ignoring clicks if ``despite_clicks`` is set."""
    return (
        find_multi_account_blocks(block_events, rule, despite_clicks)
        .filter("has_click_gap")
        .select("mid", "block")
    )


def get_candidate_events(
    events: DataFrame, rule: CouponRule = DEFAULT_RULE, despite_clicks: bool = False
) -> DataFrame:
    """Return the events in the blocks from ``find_candidate_blocks``, deduplicated per block.

    The blocks are materialized first so that Spark knows their size and, when they are small
    enough, can broadcast them instead of shuffling all events.
    """
    events = events.select(*EVENT_COLUMNS)
    blocks = materialize(
        find_candidate_blocks(rule.windows.place(events), rule, despite_clicks)
    )
    return rule.windows.place_in(blocks, events, ["mid"]).distinct()


def get_micro_batch_candidates(
    block_events: DataFrame, rule: CouponRule = DEFAULT_RULE
) -> DataFrame:
    """Micro-batch variant of ``get_candidate_events``: takes events already assigned to blocks and materializes nothing."""
    return join_aggregated(
        block_events,
        find_candidate_blocks(block_events, rule),
        ["mid", "block"],
        "left_semi",
    ).distinct()


def aggregate_window_activity(
    block_events: DataFrame, rule: CouponRule = DEFAULT_RULE
) -> DataFrame:
    """Count each device's coupon accounts, coupon items, events and clicks per range of identical windows."""
    return rule.windows.counts(
        block_events,
        ["mid"],
        distinct={
            "accounts": when_event_type(COUPON, "uid"),
            "coupon_items": when_event_type(COUPON, "item_id"),
        },
        matching={"event_count": lit(True), "click_count": col("event_id") == CLICK},
    )


def evaluate_windows(events: DataFrame, rule: CouponRule = DEFAULT_RULE) -> DataFrame:
    """Return every window that meets the account threshold, and whether it alerts or is suppressed by a click."""
    candidates = get_candidate_events(events, rule, despite_clicks=True)
    multi_account_ranges = aggregate_window_activity(candidates, rule).filter(
        col("accounts") >= rule.min_accounts
    )
    return multi_account_ranges.select(
        "mid",
        rule.windows.each_end().alias("window_end"),
        "accounts",
        "coupon_items",
        "event_count",
        "click_count",
        (col("click_count") == 0).alias("alert"),
    )


def find_alert_ranges(
    candidates: DataFrame, rule: CouponRule = DEFAULT_RULE
) -> DataFrame:
    """Return the ranges of alerting windows as ``(mid, block, first_end, last_end, accounts)``."""
    distinct_columns = {
        "accounts": when_event_type(COUPON, "uid"),
        "clicked": when_event_type(CLICK, "event_id"),
    }
    counts = rule.windows.counts(candidates, ["mid"], distinct_columns)
    return counts.filter(
        (col("accounts") >= rule.min_accounts) & (col("clicked") == 0)
    ).drop("clicked")


def with_evidence(
    alert_windows: DataFrame, candidates: DataFrame, rule: CouponRule = DEFAULT_RULE
) -> DataFrame:
    """Collect the coupon accounts, coupon items and events for each ``(mid, window_end)`` in ``alert_windows``."""
    windows = rule.windows
    block_events = candidates.join(
        alert_windows.withColumn("block", windows.block(col("window_end") - 1)),
        ["mid", "block"],
    )
    timestamped_event = when(isnotnull("event_id"), struct("ts", "event_id"))
    return (
        block_events.filter(windows.holds("window_end", "ts"))
        .groupBy("mid", "window_end")
        .agg(
            sort_array(collect_set(when_event_type(COUPON, "uid"))).alias("uids"),
            sort_array(collect_set(when_event_type(COUPON, "item_id"))).alias(
                "item_ids"
            ),
            sort_array(collect_list(timestamped_event))["event_id"].alias("events"),
            count("*").alias("event_count"),
        )
    )


def find_alert_windows(
    candidates: DataFrame, rule: CouponRule = DEFAULT_RULE
) -> DataFrame:
    """Return one row per alerting window, with its evidence."""
    alert_windows = find_alert_ranges(candidates, rule).select(
        "mid", rule.windows.each_end().alias("window_end")
    )
    return with_evidence(alert_windows, candidates, rule)


def get_last_alert_per_minute(alert_ranges: DataFrame) -> DataFrame:
    """Return the end of the last alerting window per device and minute."""
    minutes = sequence(
        floor_div(col("first_end") - 1, MINUTE), floor_div(col("last_end") - 1, MINUTE)
    )
    by_minute = alert_ranges.withColumn("minute", explode(minutes)).groupBy(
        "mid", "minute"
    )
    return by_minute.agg(
        F.max(least("last_end", (col("minute") + 1) * MINUTE)).alias("window_end")
    ).drop("minute")


def with_alert_metadata(alerts: DataFrame) -> DataFrame:
    """Add ``ts``, the window's last millisecond, and the ``doc_id`` and ``log_date`` derived from it."""
    alert_ms = col("window_end") - 1
    return alerts.withColumns(
        {"ts": alert_ms, "doc_id": alert_id(alert_ms), "log_date": date_text(alert_ms)}
    )


def build_alerts(candidates: DataFrame, rule: CouponRule = DEFAULT_RULE) -> DataFrame:
    """Build one alert per device and minute from its last alerting window, timestamped at that window's last millisecond."""
    latest_windows = get_last_alert_per_minute(find_alert_ranges(candidates, rule))
    return with_alert_metadata(with_evidence(latest_windows, candidates, rule))


def split_ranges_by_account(
    alert_ranges: DataFrame, candidates: DataFrame, rule: CouponRule = DEFAULT_RULE
) -> DataFrame:
    """Split alert ranges by coupon account ``uid``, clipping each to the windows that contain the account."""
    windows = rule.windows
    next_end = (floor_div("ts", windows.slide) + 1) * windows.slide
    coupons = candidates.filter((col("event_id") == COUPON) & isnotnull("uid"))
    account_ranges = coupons.groupBy(
        "mid", "uid", "block", windows.block("ts").alias("home")
    ).agg(
        F.min(next_end).alias("enters"),
        (F.max(next_end) + windows.length - windows.slide).alias("stays_until"),
    )
    clipped_bounds = {
        "first_end": greatest("first_end", "enters"),
        "last_end": least("last_end", "stays_until"),
    }
    overlaps = (
        join_aggregated(account_ranges, alert_ranges, ["mid", "block"])
        .withColumns(clipped_bounds)
        .filter("first_end <= last_end")
    )
    return overlaps.select("uid", *alert_ranges.columns)


def with_episode_id(alert_ranges: DataFrame, slide_ms: int) -> DataFrame:
    """Add an ``episode`` id shared by a device's contiguous alert ranges (gaps and islands).

    The id is the non-alerting time before the range. It comes from a running sum, so no task needs a device's full history.
    """
    duration = col("last_end") - col("first_end") + slide_ms
    running_totals = with_preceding_aggregates(
        alert_ranges,
        ["mid"],
        ["first_end"],
        floor_div("first_end", DAY),
        alerting=(F.sum, duration),
    )
    return running_totals.withColumn(
        "episode", expr("first_end - coalesce(alerting, 0)")
    ).drop("alerting")


def build_alert_episodes(
    candidates: DataFrame, rule: CouponRule = DEFAULT_RULE
) -> DataFrame:
    """Merge each device's consecutive alerting windows into episodes, listing all accounts involved."""
    slide_ms = rule.windows.slide
    alert_ranges = with_episode_id(
        materialize(find_alert_ranges(candidates, rule)), slide_ms
    )
    episodes = (
        split_ranges_by_account(alert_ranges, candidates, rule)
        .groupBy("mid", "episode")
        .agg(
            F.min("first_end").alias("first_end"),
            F.max("last_end").alias("last_end"),
            sort_array(collect_set("uid")).alias("uids"),
            F.max("accounts").alias("peak_accounts"),
        )
    )
    window_count = floor_div(col("last_end") - col("first_end"), slide_ms) + 1
    return episodes.select(
        "mid",
        "first_end",
        "last_end",
        window_count.alias("window_count"),
        "uids",
        "peak_accounts",
    )


def backtest_rule(
    events: DataFrame,
    verdicts: DataFrame,
    window_minutes: Sequence[int] = (1, 5, 15),
    min_accounts: Sequence[int] = (2, 3, 4, 5),
) -> DataFrame:
    """Replay the rule on all ``events`` for each window length and threshold, and score it against analysts' verdicts.

    All thresholds are evaluated at once from each device's peak account count in a window without clicks.
    """

    def find_ranges_for_length(minutes: int) -> DataFrame:
        rule = CouponRule(minutes, min_accounts=min(min_accounts))
        return find_alert_ranges(get_candidate_events(events, rule), rule).withColumn(
            "minutes", lit(minutes)
        )

    alert_ranges = run_concurrently(
        events.sparkSession,
        *(partial(find_ranges_for_length, minutes) for minutes in window_minutes),
    )
    peaks = (
        reduce(DataFrame.union, alert_ranges)
        .groupBy("minutes", "mid")
        .agg(F.max("accounts").alias("peak"))
    )
    device_counts = (
        peaks.join(verdicts, "mid", "left")
        .groupBy("minutes", "peak", "is_abuse")
        .count()
    )

    param_grid = (
        verdicts.agg(count_if("is_abuse").alias("abusers"))
        .withColumn("window_minutes", explode(lit(list(window_minutes))))
        .withColumn("min_accounts", explode(lit(list(min_accounts))))
    )
    flagged = param_grid.join(
        device_counts, expr("minutes = window_minutes AND peak >= min_accounts"), "left"
    )
    scores = flagged.groupBy("window_minutes", "min_accounts", "abusers").agg(
        total("count").alias("flagged"),
        total(when(col("is_abuse"), col("count"))).alias("true_hits"),
        total(when(~col("is_abuse"), col("count"))).alias("false_hits"),
    )
    return scores.selectExpr(
        "* EXCEPT (abusers)",
        "abusers - true_hits AS missed",
        "try_divide(true_hits, true_hits + false_hits) AS hit_precision",
        "try_divide(true_hits, abusers) AS hit_recall",
    )
