"""Streaming jobs that maintain order state, unmatched orders and lines, overdue orders and revenue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, unix_micros
from pyspark.sql.streaming import StreamingQuery

from storepulse.functions.numbers import amount
from storepulse.functions.times import MAX_DATE_MS, date_part
from storepulse.operators.calendar import Period, Periods
from storepulse.operators.keyed import first_row_per_key, semi_join_on_keys
from storepulse.plans import changes
from storepulse.plans.changes import DATABASE
from storepulse.plans.messages import filter_valid, decode_orders, to_quarantine_rows
from storepulse.plans.orders import (
    MATCH_TOLERANCE_MS,
    union_capture_times,
    province_revenue,
    compute_revenue_deltas,
    unmatched,
)
from storepulse.session import cached
from storepulse.sources.datasets import string_columns_ddl
from storepulse.sources.tables import HistoryTable, TableScope
from storepulse.sources.warehouse import Warehouse
from storepulse.streaming.runner import EventClock, RunOptions, Stage
from storepulse.streaming.state import (
    batch_time,
    union_streams,
    select_stream,
    start_deduplication,
)

_CHANGE_SCHEMA = "kind STRING, row_id STRING, order_id STRING, change_ts TIMESTAMP, change_ms BIGINT, change_date STRING"
_DEADLINE_SCHEMA = (
    "deadline BIGINT, missed BOOLEAN, paid_late BOOLEAN, revision BIGINT, "
    + string_columns_ddl("order_id", "user_id", "expire_time", "expire_date")
)


def start_order_states(
    entries: DataFrame,
    stored_orders: DataFrame,
    warehouse: Warehouse,
    options: RunOptions,
    database: str = DATABASE,
) -> StreamingQuery:
    """Apply CDC inserts, updates and deletes to the stored orders, keeping the latest committed change."""
    stage = Stage(warehouse.spark, "order_states", options)
    table = warehouse.order_states
    stage.once(
        "seeded",
        lambda: table.append(changes.build_initial_order_states(stored_orders)),
    )

    def process_batch(batch: DataFrame, _: int) -> None:
        states = table.settle(batch)
        stage.preview(states.select("id", "order_status", "deleted", "entry_id"))
        table.append(states)

    return stage.for_each_batch(changes.order_states(entries, database), process_batch)


def start_unmatched_report(
    orders: DataFrame,
    lines: DataFrame,
    warehouse: Warehouse,
    options: RunOptions,
    tolerance_ms: int = MATCH_TOLERANCE_MS,
) -> StreamingQuery:
    """Report unmatched orders and lines once they are more than ``tolerance_ms`` behind the latest capture time.

    A late-arriving match retracts the reported row. In drain mode, all pending rows expire when the input ends.
    """
    stage = Stage(warehouse.spark, "unmatched", options)
    history = HistoryTable(
        stage.spark, stage.state("captures"), _CHANGE_SCHEMA, ms="change_ms"
    )
    clock = EventClock(stage)
    # A line without an order id is grouped by its own row id.
    group_key = coalesce("order_id", "row_id")

    def sync_unmatched(incoming: DataFrame, now: int) -> None:
        expired = history.scan(
            Periods([Period(clock.now - tolerance_ms, now - tolerance_ms - 1)])
        )
        affected_rows = incoming.unionByName(expired).withColumn("group", group_key)
        periods = Periods.around(affected_rows, "change_ms", reach=tolerance_ms)
        if not periods.parts:
            return

        def filter_affected(df: DataFrame) -> DataFrame:
            return semi_join_on_keys(
                df.withColumn("group", group_key), affected_rows, ["group"]
            ).drop("group")

        in_periods = periods.holds("change_ms")
        with cached(
            incoming.unionByName(
                filter_affected(history.scan(periods.widen(tolerance_ms)))
            ).distinct()
        ) as candidates:
            unmatched_rows = unmatched(candidates, tolerance_ms).filter(
                in_periods & (col("change_ms") < now - tolerance_ms)
            )
            stage.preview(unmatched_rows)
            warehouse.unmatched.sync(
                unmatched_rows,
                TableScope(
                    periods, lambda stored: filter_affected(stored.filter(in_periods))
                ),
            )

    def process_batch(batch: DataFrame, _: int) -> None:
        batch_period = Period.spanning(batch, "change_ms")
        if batch_period:
            sync_unmatched(batch, max(clock.now, batch_period.end))
            history.append(batch)
            clock.advance(batch_period.end)

    query = stage.for_each_batch(union_capture_times(orders, lines), process_batch)
    if options.drain:
        sync_unmatched(history.scan(Periods([])), MAX_DATE_MS + tolerance_ms + 1)
    return query


def start_overdue_orders(
    entries: DataFrame,
    warehouse: Warehouse,
    options: RunOptions,
    database: str = DATABASE,
) -> StreamingQuery:
    """Maintain a table of orders that were neither paid nor cancelled by their payment deadline.

    Every CDC entry, including heartbeats, advances event time. The state store tracks each order's status,
    and future deadlines are partitioned by hour. Each batch evaluates the orders it changes and those
    whose deadline has just passed, so a late-arriving payment record removes its order from the table.
    """
    stage = Stage(warehouse.spark, "overdue_orders", options, uses_state_store=True)
    table = warehouse.overdue_orders
    clock = EventClock(stage)
    pending = HistoryTable(
        stage.spark, stage.state("deadlines"), _DEADLINE_SCHEMA, ms="deadline"
    )

    def process_batch(batch: DataFrame, _: int) -> None:
        latest_micros = (
            select_stream(batch, "times")
            .agg(F.max(unix_micros("change_ts")))
            .first()[0]
        )
        if latest_micros is None:
            return
        now = max(clock.now, (latest_micros - 1) // 1000)
        deadline = col("deadline")
        changed = select_stream(batch, "deadlines")
        due = changed.filter(deadline <= now).unionByName(
            pending.scan(Periods([Period(clock.now + 1, now)]))
        )
        overdue = first_row_per_key(
            due, ["order_id", "deadline"], [desc("revision")]
        ).filter("missed")
        stage.preview(overdue.select(table.columns))
        table.put(
            overdue, removed=changed.filter(~col("missed") & (deadline <= clock.now))
        )
        pending.append(changed.filter(deadline > now))
        clock.advance(now)

    deadlines = changes.compute_payment_deadlines(entries, database).withColumn(
        "revision", batch_time()
    )
    combined = union_streams(deadlines=deadlines, times=entries.select("change_ts"))
    return stage.for_each_batch(combined, process_batch, output_mode="update")


def start_province_revenue(
    messages: DataFrame, provinces: DataFrame, warehouse: Warehouse, options: RunOptions
) -> list[StreamingQuery]:
    """Maintain order counts, exact distinct buyer counts and revenue per date and province.

    The first stage deduplicates orders, keeping the first message of each. The second tracks each
    buyer's order count per date and province, and applies the batch's deltas to the stored totals.
    """
    decoded = decode_orders(messages)
    buyer_keys = ["create_date", "province_id", "user_id"]
    orders = filter_valid(decoded).withColumns(
        {"create_date": date_part("create_time"), "amount": amount("total_amount")}
    )
    dedup_query, changelog = start_deduplication(
        Stage(warehouse.spark, "revenue_intake", options, uses_state_store=True),
        warehouse,
        orders.select("id", "message_id", "row_no", *buyer_keys, "amount"),
        ["id"],
        to_quarantine_rows(decoded, hide_recipient=True),
    )
    stage = Stage(warehouse.spark, "province_revenue", options, uses_state_store=True)

    def process_batch(batch: DataFrame, _: int) -> None:
        table = warehouse.province_revenue
        stage.preview(
            table.update(
                compute_revenue_deltas(batch),
                lambda df: province_revenue(df, provinces),
            )
        )

    order_counts = (
        changelog.filter("user_id IS NOT NULL")
        .groupBy(*buyer_keys)
        .agg(F.sum("sign").alias("orders_now"))
    )
    combined = changelog.unionByName(order_counts, allowMissingColumns=True).withColumn(
        "revision", batch_time()
    )
    return [
        dedup_query,
        stage.for_each_batch(combined, process_batch, output_mode="update"),
    ]
