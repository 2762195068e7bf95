"""Queries for active device metrics and the dashboard reports built on them."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline

from storepulse.jobs import backfills, reports
from storepulse.plans import activity, dashboard, estimates
from storepulse.plans.messages import filter_valid, decode_launches, with_date_and_hour
from storepulse.queries._setup import create_backlog_run, read, get_folder_topics
from storepulse.session import materialize
from storepulse.sources.datasets import Datasets
from storepulse.sources.warehouse import Warehouse
from storepulse.streaming.actives import (
    start_activity_counts,
    start_daily_actives,
    start_device_register,
    start_first_launch_feed,
)
from storepulse.streaming.chains import start_logs_to_daily_actives

TIME_ZONES = ("UTC", "Asia/Shanghai", "Asia/Kolkata", "America/New_York")
REPORT_DATES = (date(2024, 2, 15), date(2024, 3, 1), date(2024, 3, 15))

_LAUNCH_COLUMNS = (
    "log_date",
    "mid",
    "uid",
    "app_id",
    "area",
    "os",
    "channel",
    "log_type",
    "app_version",
    "ts",
    "log_hour",
)


def _load_daily_actives(spark: SparkSession, folder: str) -> DataFrame:
    return activity.get_first_launches(*read(spark, folder, "startup_logs"))


def _build_daily_actives_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    backfills.rebuild_daily_actives(*read(spark, folder, "startup_logs"), warehouse)
    return warehouse


def dau_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the startup topic into the DAU table and return its rows."""
    warehouse, options = create_backlog_run(spark, sf_dir, "topic_messages")
    start_daily_actives(
        Datasets(spark, sf_dir).stream("topic_messages"), warehouse, options
    )
    return warehouse.daily_actives.read().select(*_LAUNCH_COLUMNS)


def daily_device_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate launches in Spark's state store, upsert first launches by key, and return the table."""
    warehouse, options = create_backlog_run(spark, sf_dir, "topic_messages")
    messages = Datasets(spark, sf_dir).stream("topic_messages")
    start_first_launch_feed(messages, warehouse.daily_actives.put, warehouse, options)
    return warehouse.daily_actives.read().select("log_date", "mid", "uid", "ts")


def raw_logs_to_dau_chart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run collection and daily actives together, and chart each date's hours against the day before."""
    warehouse, options = create_backlog_run(spark, sf_dir, "raw_logs")
    start_logs_to_daily_actives(
        Datasets(spark, sf_dir).stream("raw_logs"),
        get_folder_topics(warehouse),
        warehouse,
        options,
    )
    return dashboard.build_hourly_chart(warehouse.daily_actives.read())


def stream_new_devices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Register and return devices from the startup topic that are absent from the launch history."""
    datasets = Datasets(spark, sf_dir)
    warehouse, options = create_backlog_run(
        spark, sf_dir, "topic_messages", "startup_logs"
    )
    start_device_register(
        datasets.stream("topic_messages"),
        datasets.read("startup_logs"),
        warehouse,
        options,
    )
    new_device_rows = warehouse.devices.read().filter("NOT known")
    return new_device_rows.select(
        "mid", "first_date", "first_ts", "channel", "area", "os"
    )


def stream_headline_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return dashboard counts seeded from historical launches and updated from the startup topic."""
    datasets = Datasets(spark, sf_dir)
    warehouse, options = create_backlog_run(
        spark, sf_dir, "topic_messages", "startup_logs"
    )
    start_activity_counts(
        datasets.stream("topic_messages"),
        datasets.read("startup_logs"),
        warehouse,
        options,
    )
    return warehouse.activity_counts.read()


def dau_for_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the daily actives and their counts once, and answer the dashboard's call for three dates."""
    warehouse = _build_daily_actives_warehouse(spark, sf_dir)
    backfills.rebuild_activity_counts(warehouse)
    return reduce(
        DataFrame.union,
        (reports.get_daily_summary(warehouse, day) for day in REPORT_DATES),
    )


def report_dates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the dates for the dashboard's date picker, each with its comparison date."""
    launches = Datasets(spark, sf_dir).read("startup_logs").filter("mid IS NOT NULL")
    return dashboard.with_previous_date(
        dashboard.generate_report_dates(with_date_and_hour(launches))
    )


def dau_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill the DAU table from historical launches and return its rows."""
    return (
        _build_daily_actives_warehouse(spark, sf_dir)
        .daily_actives.read()
        .select(*_LAUNCH_COLUMNS)
    )


def dau_incremental_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the startup topic into the backfilled DAU table and return the changed rows."""
    warehouse = _build_daily_actives_warehouse(spark, sf_dir)
    changes = backfills.merge_launches(
        *read(spark, sf_dir, "topic_messages"), warehouse
    )
    return changes.select("log_date", "mid", "action", "ts", "uid", "previous_ts")


def headline_totals_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish active and new device counts per date and return the metrics parsed from the responses."""
    responses = reports.publish_all_headlines(
        _build_daily_actives_warehouse(spark, sf_dir)
    )
    metrics = from_json(
        "response", "ARRAY<STRUCT<id: STRING, name: STRING, value: STRING>>"
    )
    return responses.select("report_date", inline(metrics))


def hourly_dau_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish every date's hourly chart as a JSON response."""
    return reports.publish_all_hourly(_build_daily_actives_warehouse(spark, sf_dir))


def first_launch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first historical launch per device and date, without writing a table."""
    return _load_daily_actives(spark, sf_dir).select(*_LAUNCH_COLUMNS)


def unseen_devices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return first launches from the startup topic whose (date, device) key is not in the launch history."""
    incoming = activity.get_first_launches(
        filter_valid(decode_launches(*read(spark, sf_dir, "topic_messages")))
    )
    changes = activity.get_daily_active_changes(
        _load_daily_actives(spark, sf_dir), incoming
    )
    return changes.filter("action = 'inserted'").select(*_LAUNCH_COLUMNS)


def dau_total(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count active devices per date."""
    return dashboard.count_daily_actives(_load_daily_actives(spark, sf_dir))


def dau_by_hour(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count active devices per date and hour of first launch."""
    return dashboard.count_hourly_actives(_load_daily_actives(spark, sf_dir))


def new_devices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count devices by the date of their first-ever launch."""
    return dashboard.count_new_devices(_load_daily_actives(spark, sf_dir))


def headline_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the headline metrics response for each date, without writing a table."""
    daily_actives = materialize(
        _load_daily_actives(spark, sf_dir).select("log_date", "mid")
    )
    return dashboard.build_headline_responses(
        dashboard.compute_headline_totals(
            daily_actives, dashboard.generate_report_dates(daily_actives)
        )
    )


def dau_today_vs_yesterday(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare hourly active device counts day over day."""
    return dashboard.compare_day_over_day(_load_daily_actives(spark, sf_dir))


def dense_hourly_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the zero-filled 24-hour day-over-day chart for each date in the launch history."""
    return dashboard.build_hourly_chart(_load_daily_actives(spark, sf_dir))


def dau_by_time_zone(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count active devices by local date and hour in each of ``TIME_ZONES``."""
    return activity.count_actives_by_time_zone(
        *read(spark, sf_dir, "startup_logs"), TIME_ZONES
    )


def dau_breakdown(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a cube of active and new device counts by area, OS, channel and app version."""
    return activity.build_activity_cube(_load_daily_actives(spark, sf_dir))


def hourly_activity_tiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count launches and devices per hour, with the day-over-day change."""
    return activity.compute_hourly_activity(*read(spark, sf_dir, "startup_logs"))


def rolling_active_devices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute exact daily, weekly and monthly active device counts."""
    return activity.compute_rolling_actives(*read(spark, sf_dir, "startup_logs"))


def device_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute day-N retention of new devices by cohort date and channel."""
    return activity.compute_retention(*read(spark, sf_dir, "startup_logs"))


def device_lifecycle(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count new, continuing, returning and lapsed devices per date."""
    return activity.compute_lifecycle_counts(*read(spark, sf_dir, "startup_logs"))


def version_upgrades(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count daily device transitions between app versions."""
    return activity.count_version_changes(*read(spark, sf_dir, "startup_logs"))


def approx_active_devices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store sketches by date and area and use them to estimate daily, weekly and monthly active devices."""
    sketches = backfills.rebuild_device_sketches(
        *read(spark, sf_dir, "startup_logs"), Warehouse.scratch(spark)
    )
    return estimates.estimate_active_devices(sketches)


def approx_audience_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the union and intersection sizes of active devices for each pair of dates."""
    return estimates.estimate_audience_overlap(*read(spark, sf_dir, "startup_logs"))
