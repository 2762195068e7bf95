"""Commands that start streaming jobs."""

from storepulse.cli.context import (
    DATABASE_OPTION,
    INPUT_OPTION,
    RULE_OPTIONS,
    STREAM_OPTIONS,
    TOPIC_OPTIONS,
    USER_TABLE_OPTIONS,
    WAREHOUSE_OPTION,
    Context,
    CommandGroup,
    Option,
)
from storepulse.sources.topics import EVENT, LINES, ORDERS, STARTUP
from storepulse.streaming import actives, alerts, chains, events, ingest, orders
from storepulse.streaming.sales import start_sales, start_sales_in_any_order

STREAM_GROUP = CommandGroup(
    "stream", "keep topics and tables up to date as data arrives", STREAM_OPTIONS
)

ARCHIVE_OPTION = Option("--archive", "folder for the daily text archive of the logs")


@STREAM_GROUP.command(
    INPUT_OPTION,
    *TOPIC_OPTIONS,
    ARCHIVE_OPTION,
    Option("--route-by-type", "let logType choose the topic", action="store_true")
)
def ingest_logs(job: Context) -> None:
    """Timestamp raw logs, publish them to the two log topics and archive them."""
    args = job.arguments
    ingest.start_log_ingest(
        job.stream("raw_logs"), job.topics, args.archive, job.run, args.route_by_type
    )


@STREAM_GROUP.command(INPUT_OPTION, *TOPIC_OPTIONS, DATABASE_OPTION)
def ingest_changes(job: Context) -> None:
    """Publish inserted orders and order lines to the two order topics."""
    ingest.start_change_ingest(
        job.stream("change_feed"), job.topics, job.run, job.arguments.database
    )


@STREAM_GROUP.command(
    *TOPIC_OPTIONS,
    WAREHOUSE_OPTION,
    Option("--time-zone", "the zone whose dates count", default="UTC")
)
def daily_actives(job: Context) -> None:
    """Store each device's first launch of each day."""
    actives.start_daily_actives(
        job.topics.stream(STARTUP), job.warehouse, job.run, job.arguments.time_zone
    )


@STREAM_GROUP.command(INPUT_OPTION, *TOPIC_OPTIONS, WAREHOUSE_OPTION)
def new_devices(job: Context) -> None:
    """Register previously unseen devices."""
    actives.start_device_register(
        job.topics.stream(STARTUP), *job.read("startup_logs"), job.warehouse, job.run
    )


@STREAM_GROUP.command(INPUT_OPTION, *TOPIC_OPTIONS, WAREHOUSE_OPTION)
def activity_counts(job: Context) -> None:
    """Maintain active and new device counts per date and hour for the dashboard to poll."""
    actives.start_activity_counts(
        job.topics.stream(STARTUP), *job.read("startup_logs"), job.warehouse, job.run
    )


@STREAM_GROUP.command(*TOPIC_OPTIONS, WAREHOUSE_OPTION, *RULE_OPTIONS)
def coupon_alerts(job: Context) -> None:
    """Store coupon alerts by event time, correcting them when late events arrive."""
    alerts.start_coupon_alerts(
        job.topics.stream(EVENT), job.warehouse, job.run, job.rule
    )


@STREAM_GROUP.command(*TOPIC_OPTIONS, WAREHOUSE_OPTION, *RULE_OPTIONS)
def instant_alerts(job: Context) -> None:
    """Store coupon alerts by arrival time; alerts are never retracted."""
    alerts.start_arrival_time_alerts(
        job.topics.stream(EVENT), job.warehouse, job.run, job.rule
    )


@STREAM_GROUP.command(
    *TOPIC_OPTIONS,
    WAREHOUSE_OPTION,
    *USER_TABLE_OPTIONS,
    Option("--any-order", "match late messages too", action="store_true")
)
def sales(job: Context) -> None:
    """Join orders with their order lines and buyers."""
    start_stream = start_sales_in_any_order if job.arguments.any_order else start_sales
    start_stream(
        job.topics.stream(ORDERS, LINES),
        job.users,
        job.warehouse,
        job.run,
        job.arguments.as_of,
    )


@STREAM_GROUP.command(*TOPIC_OPTIONS, WAREHOUSE_OPTION)
def event_load(job: Context) -> None:
    """Load the event topic into a typed table."""
    events.start_event_load(job.topics.stream(EVENT), job.warehouse, job.run)


@STREAM_GROUP.command(INPUT_OPTION, WAREHOUSE_OPTION)
def sessions(job: Context) -> None:
    """Group each device's events into sessions."""
    events.start_sessions(job.stream("event_logs"), job.warehouse, job.run)


@STREAM_GROUP.command(INPUT_OPTION, WAREHOUSE_OPTION)
def trending_items(job: Context) -> None:
    """Rank the most clicked items of the last hour."""
    events.start_trending_items(job.stream("event_logs"), job.warehouse, job.run)


@STREAM_GROUP.command(INPUT_OPTION, WAREHOUSE_OPTION, DATABASE_OPTION)
def order_states(job: Context) -> None:
    """Apply the change feed to the stored orders."""
    change_feed = job.stream("change_feed")
    database = job.arguments.database
    orders.start_order_states(
        change_feed, *job.read("order_info"), job.warehouse, job.run, database
    )


@STREAM_GROUP.command(INPUT_OPTION, WAREHOUSE_OPTION)
def unmatched(job: Context) -> None:
    """Report orders and order lines with no match within the join window."""
    orders.start_unmatched_report(
        job.stream("order_info"), job.stream("order_detail"), job.warehouse, job.run
    )


@STREAM_GROUP.command(INPUT_OPTION, WAREHOUSE_OPTION, DATABASE_OPTION)
def overdue_orders(job: Context) -> None:
    """Flag orders that miss their payment deadline."""
    orders.start_overdue_orders(
        job.stream("change_feed"), job.warehouse, job.run, job.arguments.database
    )


@STREAM_GROUP.command(INPUT_OPTION, *TOPIC_OPTIONS, WAREHOUSE_OPTION)
def province_revenue(job: Context) -> None:
    """Aggregate daily orders, buyers and revenue by province."""
    orders.start_province_revenue(
        job.topics.stream(ORDERS), *job.read("provinces"), job.warehouse, job.run
    )


@STREAM_GROUP.command(INPUT_OPTION, *TOPIC_OPTIONS, WAREHOUSE_OPTION, ARCHIVE_OPTION)
def logs_to_daily_actives(job: Context) -> None:
    """Run log collection and daily actives together."""
    chains.start_logs_to_daily_actives(
        job.stream("raw_logs"),
        job.topics,
        job.warehouse,
        job.run,
        job.arguments.archive,
    )


@STREAM_GROUP.command(INPUT_OPTION, *TOPIC_OPTIONS, WAREHOUSE_OPTION, ARCHIVE_OPTION)
def logs_to_coupon_alerts(job: Context) -> None:
    """Run log ingestion and coupon alerts together."""
    chains.start_logs_to_coupon_alerts(
        job.stream("raw_logs"),
        job.topics,
        job.warehouse,
        job.run,
        job.arguments.archive,
    )


@STREAM_GROUP.command(
    INPUT_OPTION, *TOPIC_OPTIONS, WAREHOUSE_OPTION, *USER_TABLE_OPTIONS, DATABASE_OPTION
)
def changes_to_sales(job: Context) -> None:
    """Run CDC ingestion and the sales join together."""
    change_feed = job.stream("change_feed")
    args = job.arguments
    chains.start_changes_to_sales(
        change_feed,
        job.users,
        job.topics,
        job.warehouse,
        job.run,
        args.database,
        args.as_of,
    )
