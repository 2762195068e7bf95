"""Keep the daily actives, the device register and the dashboard's counts up to date from the startup topic."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, collect_list, inline, isnull, lit, struct
from pyspark.sql.streaming import StreamingQuery

from storepulse.functions.times import date_text
from storepulse.plans import dashboard
from storepulse.plans.activity import LOG_ORDER
from storepulse.plans.messages import (
    filter_valid,
    decode_launches,
    to_quarantine_rows,
    with_date_and_hour,
)
from storepulse.sources.warehouse import Warehouse
from storepulse.streaming.runner import RunOptions, Stage
from storepulse.streaming.state import (
    batch_time,
    track_first_rows,
    create_bootstrap_stream,
    start_with_quarantine,
)

TRIGGER_INTERVAL = "5 seconds"


def _create_stage(name: str, warehouse: Warehouse, options: RunOptions) -> Stage:
    return Stage(
        warehouse.spark, name, options, TRIGGER_INTERVAL, uses_state_store=True
    )


def _precedes(new: Column, stored: Column) -> Column:
    return array(new["ts"], new["log_id"]) < array(stored["ts"], stored["log_id"])


def _start_first_launch_query(
    stage: Stage,
    messages: DataFrame,
    upsert: Callable[[DataFrame], None],
    warehouse: Warehouse,
    time_zone: str,
) -> StreamingQuery:
    decoded = decode_launches(messages)
    columns = warehouse.daily_actives.columns
    launches = with_date_and_hour(filter_valid(decoded), time_zone).select(columns)

    def process_batch(batch: DataFrame, _: int) -> None:
        stage.preview(batch.select(columns))
        upsert(batch)

    first_launches = track_first_rows(launches, ["log_date", "mid"], LOG_ORDER)
    return start_with_quarantine(
        stage, warehouse, first_launches, process_batch, to_quarantine_rows(decoded)
    )


def start_daily_actives(
    messages: DataFrame,
    warehouse: Warehouse,
    options: RunOptions,
    time_zone: str = "UTC",
) -> StreamingQuery:
    """Write the first launch per device and date in ``time_zone``.

    The state store deduplicates launches by device and date, emitting a correction if an earlier one arrives late.
    The table is read only for backfilled dates, because backfilled rows are not in the state store.
    """
    table = warehouse.daily_actives

    def upsert_launches(first_launches: DataFrame) -> None:
        backfilled_dates = table.base_dates()
        table.put(first_launches.filter(~col("log_date").isin(backfilled_dates)))
        if backfilled_dates:
            table.upsert(
                first_launches.filter(col("log_date").isin(backfilled_dates)),
                replaces=_precedes,
            )

    return _start_first_launch_query(
        _create_stage("daily_actives", warehouse, options),
        messages,
        upsert_launches,
        warehouse,
        time_zone,
    )


def start_first_launch_feed(
    messages: DataFrame,
    upsert: Callable[[DataFrame], None],
    warehouse: Warehouse,
    options: RunOptions,
) -> StreamingQuery:
    """Send first launches to a caller-provided sink, which only needs to upsert by date and device.

    Each batch emits the launches that are the earliest so far for their device and UTC date, however
    late they arrive. Invalid messages go to the warehouse's quarantine table.
    """
    return _start_first_launch_query(
        _create_stage("first_launch_feed", warehouse, options),
        messages,
        upsert,
        warehouse,
        "UTC",
    )


def start_device_register(
    messages: DataFrame,
    stored_launches: DataFrame,
    warehouse: Warehouse,
    options: RunOptions,
) -> StreamingQuery:
    """Register each device that is not in ``stored_launches``, with its earliest launch."""
    stage = _create_stage("device_register", warehouse, options)
    table = warehouse.devices
    decoded = decode_launches(messages)
    launches = filter_valid(decoded).select("mid", *LOG_ORDER, "channel", "area", "os")
    # Known devices have a null timestamp, so they sort before any launch.
    known_devices = create_bootstrap_stream(
        stage, stored_launches.select("mid").dropna().distinct()
    )
    first_launches = track_first_rows(
        launches.unionByName(known_devices, allowMissingColumns=True),
        ["mid"],
        LOG_ORDER,
    )

    def process_batch(batch: DataFrame, _: int) -> None:
        devices = batch.withColumns(
            {
                "known": isnull("ts"),
                "first_ts": col("ts"),
                "first_date": date_text("ts"),
            }
        )
        stage.preview(devices.filter("NOT known").select(table.columns))
        table.put(devices)

    return start_with_quarantine(
        stage, warehouse, first_launches, process_batch, to_quarantine_rows(decoded)
    )


def start_activity_counts(
    messages: DataFrame,
    stored_launches: DataFrame,
    warehouse: Warehouse,
    options: RunOptions,
) -> StreamingQuery:
    """Maintain active and new device counts per date and hour, bootstrapped from ``stored_launches``.

    The state holds each device's active hours, so it grows by at most one entry per device and hour. Only a
    device's first launch in an hour reaches the aggregation, and it changes the counts of at most two dates.
    """
    stage = _create_stage("activity_counts", warehouse, options)
    table = warehouse.activity_counts
    stage.once(
        "counted", lambda: table.replace(dashboard.activity_counts(stored_launches))
    )
    decoded = decode_launches(messages)
    incoming = dashboard.get_active_hours(filter_valid(decoded)).withColumn(
        "revision", batch_time()
    )
    stored = create_bootstrap_stream(
        stage, dashboard.get_active_hours(stored_launches)
    ).withColumn("revision", lit(0))
    devices = (
        incoming.union(stored)
        .groupBy("mid")
        .agg(collect_list(struct("hour", "revision")).alias("hours"))
    )
    hours = devices.select("mid", inline("hours")).withColumn(
        "is_new", col("revision") == batch_time()
    )

    def process_batch(batch: DataFrame, _: int) -> None:
        stage.preview(
            table.update(dashboard.compute_count_deltas(batch), dashboard.sum_counts)
        )

    return start_with_quarantine(
        stage,
        warehouse,
        hours.withColumn("revision", batch_time()),
        process_batch,
        to_quarantine_rows(decoded),
    )
