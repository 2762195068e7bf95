"""Active device, lifecycle and retention metrics derived from app launches."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    grouping,
    isnull,
    lag,
    lead,
    least,
    lit,
    map_from_entries,
    sequence,
    split,
    stack,
    struct,
    try_divide,
    when,
)

from storepulse.functions.numbers import total
from storepulse.functions.times import (
    day_of,
    format_day,
    format_hour,
    hour_of,
    to_local_millis,
)
from storepulse.operators.calendar import build_date_spine, with_hours
from storepulse.operators.keyed import first_row_per_key
from storepulse.operators.ordered import SAMPLED, with_previous_row
from storepulse.plans.messages import with_date_and_hour

WEEK_DAYS = 7
MONTH_DAYS = 30

LOG_ORDER = ("ts", "log_id")
BREAKDOWN_COLUMNS = ("area", "os", "channel", "app_version")
VERSION_PATTERN = r"\A[0-9]{1,9}\.[0-9]{1,9}\.[0-9]{1,9}\z"


def filter_device_logs(logs: DataFrame) -> DataFrame:
    """Keep logs with a non-null device ID and add their ``day`` number."""
    return logs.filter("mid IS NOT NULL").withColumn("day", day_of("ts"))


def get_first_launches(launches: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """The daily actives: each device's earliest launch of each date, ties going to the first to arrive."""
    dated_launches = with_date_and_hour(launches.filter("mid IS NOT NULL"), time_zone)
    return first_row_per_key(dated_launches, ["log_date", "mid"], LOG_ORDER)


def get_daily_active_changes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return ``incoming`` first launches to upsert: new for a device and date, or earlier than the ``existing`` one."""
    joined = incoming.join(
        existing.selectExpr("log_date", "mid", "ts AS previous_ts"),
        ["log_date", "mid"],
        "left",
    )
    action = when(isnull("previous_ts"), "inserted").when(
        col("ts") < col("previous_ts"), "replaced"
    )
    return joined.withColumn("action", action).filter("action IS NOT NULL")


def count_actives_by_time_zone(
    launches: DataFrame, time_zones: Sequence[str]
) -> DataFrame:
    """Count devices by time zone, local date and local hour of their first launch that day."""
    exploded = launches.filter("mid IS NOT NULL").withColumn(
        "time_zone", explode(lit(list(time_zones)))
    )
    local_ts = to_local_millis("ts", col("time_zone"))
    first_launches = exploded.groupBy(
        "time_zone", "mid", day_of(local_ts).alias("day")
    ).agg(F.min("ts").alias("ts"))
    counts = first_launches.groupBy(
        "time_zone", "day", hour_of(local_ts).alias("hour")
    ).agg(count("*").alias("devices"))
    return counts.select(
        "time_zone",
        format_day("day").alias("log_date"),
        format_hour("hour").alias("log_hour"),
        "devices",
    )


def build_activity_cube(
    daily_actives: DataFrame, columns: Sequence[str] = BREAKDOWN_COLUMNS
) -> DataFrame:
    """Count active and new devices per date for every subset of ``columns``, labelled in ``grouped_by``."""
    is_new = col("log_date") == F.min("log_date").over(Window.partitionBy("mid"))
    # Pre-aggregate at the finest grain so the grouping sets only expand the aggregated rows.
    grouped = daily_actives.withColumn("is_new", is_new).groupBy("log_date", *columns)
    base_counts = grouped.agg(
        count("*").alias("devices"), count_if("is_new").alias("new_devices")
    )
    grouping_sets = [
        ("log_date", *subset)
        for size in range(len(columns) + 1)
        for subset in combinations(columns, size)
    ]
    label = concat_ws(",", *(when(grouping(name) == 0, name) for name in columns))
    cube = base_counts.groupingSets(grouping_sets, "log_date", *columns).agg(
        label.alias("grouped_by"),
        F.sum("devices").alias("devices"),
        F.sum("new_devices").alias("new_devices"),
    )
    return cube.replace("", "all", "grouped_by").select(
        "log_date", "grouped_by", *columns, "devices", "new_devices"
    )


def compute_hourly_activity(launches: DataFrame) -> DataFrame:
    """Count launches and active, new and cumulative devices per hour, with day-over-day changes."""
    launches = filter_device_logs(launches)
    visits = launches.groupBy("mid", "day", hour_of("ts").alias("hour")).agg(
        count_distinct("log_id").alias("logs")
    )
    previous_day = lag("day").over(Window.partitionBy("mid").orderBy("day", "hour"))
    counts = (
        visits.withColumn("previous_day", previous_day)
        .groupBy("day", "hour")
        .agg(
            F.sum("logs").alias("launches"),
            count("*").alias("active_devices"),
            count_if(isnull("previous_day")).alias("new_devices"),
            count_if(expr("previous_day IS DISTINCT FROM day")).alias("first_today"),
        )
    )
    hourly = (
        with_hours(build_date_spine(launches))
        .join(counts, ["day", "hour"], "left")
        .fillna(0)
    )
    hourly = hourly.withColumn(
        "cumulative_devices",
        F.sum("first_today").over(Window.partitionBy("day").orderBy("hour")),
    )

    def day_over_day_change(col_name: str) -> Column:
        previous_value = lag(col_name).over(Window.partitionBy("hour").orderBy("day"))
        return try_divide(col(col_name) - previous_value, previous_value)

    return hourly.select(
        format_day("day").alias("log_date"),
        format_hour("hour").alias("log_hour"),
        "launches",
        "active_devices",
        "new_devices",
        "cumulative_devices",
        day_over_day_change("launches").alias("launches_change"),
        day_over_day_change("active_devices").alias("active_change"),
        day_over_day_change("cumulative_devices").alias("cumulative_change"),
    )


def _compute_visit_gaps(launches: DataFrame, visitor_col: str) -> DataFrame:
    """Return one row per visitor and active day, with days ``since`` the previous visit and ``until`` the next."""
    active_days = launches.select(visitor_col, "day").dropna().distinct()
    visitor_window = Window.partitionBy(visitor_col).orderBy("day")
    return active_days.select(
        "day",
        (col("day") - lag("day").over(visitor_window)).alias("since"),
        (lead("day").over(visitor_window) - col("day")).alias("until"),
    )


def compute_rolling_actives(launches: DataFrame) -> DataFrame:
    """Compute exact daily, weekly and monthly active devices, weekly accounts and stickiness per date.

    Only a visitor's latest visit as of each date is counted, so distinct counts reduce to
    sums over a small table of visit counts by day and gap.
    """
    launches = filter_device_logs(launches)
    devices, accounts = (
        _compute_visit_gaps(launches, name).withColumn("visitor", lit(name))
        for name in ("mid", "uid")
    )
    visits = devices.union(accounts).groupBy(
        "visitor", "day", least("until", lit(MONTH_DAYS)).alias("lasts")
    )
    latest_visits = visits.count().withColumn(
        "age", explode(sequence(lit(0), col("lasts") - 1))
    )
    daily_snapshots = latest_visits.withColumn("day", col("day") + col("age"))

    def count_active(visitor_type: str, lookback_days: int) -> Column:
        return total(
            when(
                (col("visitor") == visitor_type) & (col("age") < lookback_days),
                col("count"),
            )
        )

    by_date = (
        build_date_spine(launches)
        .join(daily_snapshots, "day", "left")
        .groupBy(format_day("day").alias("log_date"))
    )
    counts = by_date.agg(
        count_active("mid", 1).alias("dau"),
        count_active("mid", WEEK_DAYS).alias("wau"),
        count_active("mid", MONTH_DAYS).alias("mau"),
        count_active("uid", WEEK_DAYS).alias("weekly_accounts"),
    )
    return counts.withColumn("stickiness", try_divide("dau", "mau"))


def compute_lifecycle_counts(launches: DataFrame) -> DataFrame:
    """Count new, continuing, returning and lapsed devices per date, which explain the change in weekly actives."""
    launches = filter_device_logs(launches)
    status = (
        when(isnull("since"), "new")
        .when(col("since") <= WEEK_DAYS, "continuing")
        .otherwise("returning")
    )
    lapsed_status = when(isnull("until") | (col("until") > WEEK_DAYS), "lapsed")
    transitions = _compute_visit_gaps(launches, "mid").select(
        stack(lit(2), "day", status, col("day") + WEEK_DAYS, lapsed_status).alias(
            "day", "move"
        )
    )
    statuses = ("new", "continuing", "returning", "lapsed")
    counts = transitions.groupBy("day").agg(
        *(count_if(col("move") == name).alias(f"{name}_devices") for name in statuses)
    )
    daily_counts = build_date_spine(launches).join(counts, "day", "left").fillna(0)
    return daily_counts.select(format_day("day").alias("log_date"), *counts.columns[1:])


def compute_retention(launches: DataFrame) -> DataFrame:
    """Compute day-N device retention for cohorts defined by first launch date and channel."""
    launches = filter_device_logs(launches)
    devices = launches.groupBy("mid").agg(
        F.min(struct(*LOG_ORDER, "day", "channel")).alias("first"),
        collect_set("day").alias("days"),
    )
    visits = devices.selectExpr(
        "first.day AS cohort_day", "first.channel", "explode(days) AS day"
    )
    retained_counts = visits.groupBy("cohort_day", "channel", "day").count()
    cohorts = retained_counts.groupBy("cohort_day", "channel").agg(
        map_from_entries(collect_list(struct("day", "count"))).alias("devices_on")
    )
    last_day = launches.agg(F.max("day")).scalar()
    curves = cohorts.withColumn("last_day", last_day).withColumn(
        "day", explode(sequence("cohort_day", "last_day"))
    )
    return curves.select(
        format_day("cohort_day").alias("cohort_date"),
        "channel",
        expr("day - cohort_day AS day_offset"),
        expr("devices_on[cohort_day] AS cohort_size"),
        expr("coalesce(devices_on[day], 0) AS retained"),
    ).withColumn("retention", col("retained") / col("cohort_size"))


def count_version_changes(launches: DataFrame) -> DataFrame:
    """Count app version changes and distinct devices per date and version pair, labelled by direction."""
    versions = launches.select("mid", *LOG_ORDER, "app_version").dropna().distinct()
    with_previous = with_previous_row(
        versions, ["mid"], LOG_ORDER, SAMPLED, ["app_version"]
    )
    transitions = with_previous.filter("app_version <> previous.app_version").groupBy(
        format_day(day_of("ts")).alias("log_date"),
        col("previous.app_version").alias("from_version"),
        col("app_version").alias("to_version"),
    )
    counts = transitions.agg(
        count("*").alias("changes"), count_distinct("mid").alias("devices")
    )
    old = _parse_version("from_version")
    new = _parse_version("to_version")
    direction = (
        when(new > old, "upgrade").when(new < old, "downgrade").otherwise("other")
    )
    return counts.select(
        "log_date",
        "from_version",
        "to_version",
        direction.alias("direction"),
        "changes",
        "devices",
    )


def _parse_version(col_name: str) -> Column:
    return when(col(col_name).rlike(VERSION_PATTERN), split(col_name, r"\.")).cast(
        "array<int>"
    )
