"""Coupon-abuse alerts from the event topic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, unix_millis, when
from pyspark.sql.streaming import StreamingQuery

from storepulse.functions.times import MIN_DATE_MS, MAX_TIMESTAMP_MS
from storepulse.operators.calendar import Period, Periods
from storepulse.plans import coupons
from storepulse.plans.coupons import EVENT_COLUMNS, DEFAULT_RULE, CouponRule
from storepulse.plans.messages import filter_valid, decode_events
from storepulse.session import ScratchStore, cached, run_concurrently
from storepulse.sources.tables import HistoryTable, TableScope
from storepulse.sources.warehouse import Warehouse
from storepulse.streaming.runner import EventClock, RunOptions, Stage
from storepulse.streaming.state import batch_time, union_streams, select_stream

_EVENT_SCHEMA = (
    "log_id BIGINT, mid STRING, uid STRING, event_id STRING, item_id STRING, ts BIGINT"
)


def start_coupon_alerts(
    messages: DataFrame,
    warehouse: Warehouse,
    options: RunOptions,
    rule: CouponRule = DEFAULT_RULE,
) -> StreamingQuery:
    """Maintain one alert per device and minute of event time.

    An alert is written in the batch that triggers it, without waiting for its window to close. A
    click that arrives afterwards, however late, retracts it; any other event updates its evidence.
    The state store prefilters all traffic using a few aggregates per device and block of windows.
    Historical events are read only for the remaining candidate blocks, and only from the surrounding hours.
    """
    stage = Stage(warehouse.spark, "coupon_alerts", options, uses_state_store=True)
    windows = rule.windows
    history = HistoryTable(stage.spark, stage.state("events"), _EVENT_SCHEMA)
    quarantine_invalid = stage.quarantine(warehouse)

    def select_valid_events(decoded: DataFrame) -> DataFrame:
        # Window bounds would overflow for timestamps near the 64-bit limits.
        max_ts = MAX_TIMESTAMP_MS - 3 * windows.length
        return (
            filter_valid(decoded)
            .filter(col("ts").between(-max_ts, max_ts))
            .select(*EVENT_COLUMNS)
        )

    def get_block_periods(blocks: DataFrame) -> Periods:
        return Periods.around(
            blocks, col("block") * windows.length, reach=windows.length
        )

    def sync_alerts(candidate_blocks: DataFrame, events: DataFrame) -> None:
        def filter_to_candidate_blocks(stored: DataFrame) -> DataFrame:
            return stored.withColumn("block", windows.block("ts")).join(
                candidate_blocks, ["mid", "block"], "left_semi"
            )

        if (periods := get_block_periods(candidate_blocks)).parts:
            with ScratchStore() as scratch:
                candidates = scratch.keep(
                    windows.place_in(
                        candidate_blocks.filter("has_click_gap"), events, ["mid"]
                    ).distinct()
                )
                alerts = coupons.build_alerts(candidates, rule)
                stage.preview(alerts)
                warehouse.coupon_alerts.sync(
                    alerts, TableScope(periods, filter_to_candidate_blocks)
                )

    def process_batch(batch: DataFrame, _: int) -> None:
        incoming = select_valid_events(select_stream(batch, "messages"))
        blocks = select_stream(batch, "blocks")
        events = (
            incoming.union(
                history.scan(get_block_periods(blocks.filter("has_click_gap")))
            )
            if history.exists()
            else incoming
        )
        run_concurrently(
            stage.spark,
            lambda: sync_alerts(blocks, events),
            lambda: history.append(incoming),
        )

    decoded = decode_events(messages).withColumn(
        "payload", when(isnotnull("reason"), col("payload"))
    )
    decoded = decoded.select(*messages.columns, "reason", *EVENT_COLUMNS)
    return stage.for_each_batch(
        union_streams(
            messages=decoded,
            blocks=coupons.find_multi_account_blocks(
                windows.place(select_valid_events(decoded)), rule
            ),
        ),
        process_batch,
        lambda batch, batch_id: quarantine_invalid(
            select_stream(batch, "messages"), batch_id
        ),
        output_mode="update",
    )


def start_arrival_time_alerts(
    messages: DataFrame,
    warehouse: Warehouse,
    options: RunOptions,
    rule: CouponRule = DEFAULT_RULE,
) -> StreamingQuery:
    """Emit alerts over arrival-time windows. Alerts carry the processing time and are never retracted.

    Events are windowed by broker timestamp, regardless of event time. Each batch evaluates every
    window that arrival time has advanced through since the previous batch, and keeps one alert per
    device and minute of arrival, so no burst is missed while the job catches up.
    """
    stage = Stage(warehouse.spark, "instant_alerts", options)
    history = HistoryTable(stage.spark, stage.state("events"), _EVENT_SCHEMA)
    clock, windows = EventClock(stage), rule.windows

    def process_batch(batch: DataFrame, _: int) -> None:
        events = filter_valid(batch).withColumn("ts", unix_millis("broker_ts"))
        min_ts, max_ts, now = events.agg(F.min("ts"), F.max("ts"), F.max("now")).first()
        if now is None:
            return
        elapsed = Period(
            min_ts if clock.now == MIN_DATE_MS else min(min_ts, clock.now),
            max(max_ts, clock.now),
        )
        oldest_end, newest_end = (
            (ms // windows.slide + 1) * windows.slide
            for ms in (elapsed.start, elapsed.end)
        )
        recent = events.select(history.columns).union(
            history.scan(Periods([elapsed.widen(before=windows.length)]))
        )
        with cached(
            coupons.get_micro_batch_candidates(windows.place(recent), rule)
        ) as candidates:
            alert_ranges = coupons.find_alert_ranges(candidates, rule).selectExpr(
                "mid",
                f"greatest(first_end, {oldest_end}) AS first_end",
                f"least(last_end, {newest_end}) AS last_end",
            )
            latest_alerts = coupons.get_last_alert_per_minute(
                alert_ranges.filter("first_end <= last_end")
            )
            alerts = coupons.with_alert_metadata(
                coupons.with_evidence(latest_alerts, candidates, rule)
            ).withColumn("ts", lit(now))
            stage.preview(alerts)
            warehouse.instant_alerts.put(alerts.withColumn("revision", col("ts")))
        history.append(events)
        clock.advance(elapsed.end)

    decoded = decode_events(messages).withColumn("now", batch_time())
    return stage.for_each_batch(decoded, process_batch, stage.quarantine(warehouse))
