"""Streaming jobs that maintain the typed event log, sessions and trending items."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, inline, lit, sha2, struct, unhex
from pyspark.sql.streaming import StreamingQuery

from storepulse.functions.numbers import floor_div
from storepulse.functions.times import MAX_TIMESTAMP_MS, date_text
from storepulse.operators.calendar import Period
from storepulse.operators.keyed import semi_join_on_keys
from storepulse.plans import behaviour
from storepulse.plans.behaviour import SESSION_GAP
from storepulse.plans.messages import filter_valid, decode_events, with_date_and_hour
from storepulse.session import cached
from storepulse.sources.tables import JournalTable, TableScope
from storepulse.sources.warehouse import Warehouse
from storepulse.streaming.runner import RunOptions, Stage
from storepulse.streaming.state import batch_time, union_streams, select_stream

_SESSION_EVENT_SCHEMA = (
    "mid STRING, uid STRING, ts BIGINT, revision BIGINT, log_date STRING"
)


def start_event_load(
    messages: DataFrame, warehouse: Warehouse, options: RunOptions
) -> StreamingQuery:
    """Load the event topic into a typed table. Resent messages have the same payload hash, and so the same key."""
    stage = Stage(warehouse.spark, "event_load", options)
    table = warehouse.events

    def process_batch(batch: DataFrame, _: int) -> None:
        events = with_date_and_hour(filter_valid(batch)).withColumn(
            "payload_digest", unhex(sha2("payload", 256))
        )
        stage.preview(events.select(table.columns))
        table.append(events)

    return stage.for_each_batch(
        decode_events(messages), process_batch, stage.quarantine(warehouse)
    )


def start_sessions(
    events: DataFrame,
    warehouse: Warehouse,
    options: RunOptions,
    gap_ms: int = SESSION_GAP,
) -> StreamingQuery:
    """Maintain a table of device sessions, including open ones.

    Each batch merges its new events into the totals of nearby stored sessions, so a continuously
    active device costs no more to process. The state store deduplicates events and tracks the time
    buckets, each ``gap_ms`` long, in which an account was active on a device. Accounts are recounted
    only when a late event merges two sessions.
    """
    stage = Stage(warehouse.spark, "sessions", options, uses_state_store=True)
    table = warehouse.sessions
    history = JournalTable(
        stage.spark,
        stage.state("sightings"),
        _SESSION_EVENT_SCHEMA,
        ["mid", "uid", "ts"],
        "log_date",
    )
    events = events.filter("mid IS NOT NULL").select(
        "log_id", "mid", "uid", "event_id", "page_id", "ts"
    )
    events = events.withColumn("revision", batch_time())
    bucketed_events = events.filter("uid IS NOT NULL").withColumn(
        "cell", floor_div("ts", gap_ms)
    )
    accounts = bucketed_events.dropDuplicates(["mid", "uid", "cell"]).groupBy(
        "mid", "uid"
    )
    accounts = accounts.agg(collect_list(struct("ts", "revision")).alias("seen"))
    account_activity = accounts.select("mid", "uid", inline("seen")).withColumn(
        "log_date", date_text("ts")
    )

    def process_batch(batch: DataFrame, _: int) -> None:
        incoming = select_stream(batch, "events")
        batch_activity = select_stream(batch, "sightings")
        lookback_start, revision = incoming.agg(
            F.min("ts") - gap_ms, F.max("revision")
        ).first()
        if revision is None:
            return
        is_new = col("revision") == revision
        lookback = Period(lookback_start, MAX_TIMESTAMP_MS)
        scope = TableScope(
            lookback,
            lambda stored: semi_join_on_keys(
                stored.filter(lookback.holds("end_ts")), incoming, ["mid"]
            ),
        )
        merged = behaviour.merge_sessions(
            table.read_before(revision, scope),
            behaviour.sessions(incoming, gap_ms),
            gap_ms,
        )
        with cached(merged):
            recount_period = Period.spanning(
                merged.filter("size(absorbed) > 1"), "start_ts", "end_ts"
            )
            activity = (
                batch_activity.union(history.read(TableScope(recount_period)))
                if recount_period
                else batch_activity
            )
            sessions = behaviour.with_session_accounts(
                merged, activity.withColumn("is_new", is_new)
            )
            metadata_columns = {
                "end_date": date_text("end_ts"),
                "revision": lit(revision),
            }
            stage.preview(sessions.withColumns(metadata_columns).select(table.columns))
            previous_sessions = merged.select("mid", inline("absorbed")).withColumns(
                metadata_columns
            )
            stale_sessions = previous_sessions.join(
                merged.withColumns(metadata_columns), list(table.key), "left_anti"
            )
            table.put(sessions.withColumns(metadata_columns), removed=stale_sessions)
        history.append(batch_activity.filter(is_new))

    combined = union_streams(
        events=events.dropDuplicates(["log_id"]), sightings=account_activity
    )
    return stage.for_each_batch(combined, process_batch, output_mode="update")


def start_trending_items(
    events: DataFrame, warehouse: Warehouse, options: RunOptions
) -> StreamingQuery:
    """Maintain the ten items clicked by the most devices in each one-hour window, including open windows.

    The state store holds the counts. Because counts only increase, the new top ten can be computed
    from the previous top ten and the top ten of the items clicked in the batch.
    """
    stage = Stage(warehouse.spark, "trending_items", options, uses_state_store=True)

    def process_batch(batch: DataFrame, _: int) -> None:
        top_items = behaviour.rank_top_items(batch).withColumn(
            "log_date", date_text(col("window_end") - 1)
        )
        stage.preview(
            warehouse.trending_items.update(top_items, behaviour.trending_items)
        )

    counts = behaviour.count_item_clicks(events).withColumn("revision", batch_time())
    return stage.for_each_batch(counts, process_batch, output_mode="update")
