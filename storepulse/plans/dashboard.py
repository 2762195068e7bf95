"""Dashboard activity metrics, computed from the daily-active table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    date_add,
    date_sub,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    pmod,
    sort_array,
    stack,
    struct,
    to_date,
    to_json,
    unix_date,
    when,
)

from storepulse.functions.numbers import floor_div, total
from storepulse.functions.times import HOUR, format_day, format_hour
from storepulse.operators.calendar import build_date_spine, with_hours

# Headline metric ids and their dashboard display labels.
ACTIVE_METRIC = "dau"
NEW_METRIC = "new_mid"
METRIC_LABELS = {ACTIVE_METRIC: "新增日活", NEW_METRIC: "新增设备"}


def generate_report_dates(daily_actives: DataFrame, days_after: int = 0) -> DataFrame:
    """Generate every ``report_date`` from the first active date to ``days_after`` days after the last."""
    date_spine = build_date_spine(
        daily_actives, unix_date(to_date("log_date")), days_after
    )
    return date_spine.select(format_day("day").alias("report_date"))


def count_daily_actives(daily_actives: DataFrame) -> DataFrame:
    """Count active ``devices`` per ``log_date``."""
    return daily_actives.groupBy("log_date").agg(count("*").alias("devices"))


def count_new_devices(daily_actives: DataFrame) -> DataFrame:
    """Count the ``devices`` first seen on each ``log_date``."""
    return count_daily_actives(
        daily_actives.groupBy("mid").agg(F.min("log_date").alias("log_date"))
    )


def count_hourly_actives(daily_actives: DataFrame) -> DataFrame:
    """Count active ``devices`` by the hour of their first launch, so hourly counts sum to the daily total."""
    return daily_actives.groupBy("log_date", "log_hour").agg(
        count("*").alias("devices")
    )


def compute_headline_totals(daily_actives: DataFrame, dates: DataFrame) -> DataFrame:
    """Compute both headline metrics for each ``report_date`` in ``dates``, as ``(id, name, value)`` rows."""
    active_counts = count_daily_actives(daily_actives).toDF(
        "report_date", ACTIVE_METRIC
    )
    new_counts = count_new_devices(daily_actives).toDF("report_date", NEW_METRIC)
    return unpivot_headline_metrics(
        dates.join(active_counts, "report_date", "left")
        .join(new_counts, "report_date", "left")
        .fillna(0)
    )


def unpivot_headline_metrics(counts: DataFrame) -> DataFrame:
    """Unpivot each date's two counts into labelled ``(id, name, value)`` rows."""
    metric_structs = (
        struct(
            lit(metric).alias("id"),
            lit(label).alias("name"),
            col(metric).cast("string").alias("value"),
        )
        for metric, label in METRIC_LABELS.items()
    )
    return counts.select("report_date", inline(array(*metric_structs)))


def build_headline_responses(totals: DataFrame) -> DataFrame:
    """Serialize each date's headline metrics as one JSON array."""
    metrics = sort_array(collect_list(struct("id", "name", "value")))
    return totals.groupBy("report_date").agg(to_json(metrics).alias("response"))


def compare_day_over_day(daily_actives: DataFrame) -> DataFrame:
    """Return device counts per ``report_date`` and hour alongside the previous day's, where either is nonzero."""
    next_date = date_add(to_date("log_date"), 1).cast("string")
    zero = lit(0).cast("bigint")
    stacked_counts = stack(
        lit(2), "log_date", "devices", zero, next_date, zero, "devices"
    )
    hourly_counts = count_hourly_actives(daily_actives).select(
        "log_hour", stacked_counts.alias("report_date", "today", "yesterday")
    )
    return hourly_counts.groupBy("report_date", "log_hour").agg(
        *(F.sum(day).alias(day) for day in ("today", "yesterday"))
    )


def collect_hour_map(count_column: str) -> Column:
    """Aggregate into a map from ``log_hour`` to ``count_column``, sorted by hour and omitting empty hours."""
    return map_from_entries(
        sort_array(
            collect_list(when(col(count_column) > 0, struct("log_hour", count_column)))
        )
    )


def build_hourly_responses(daily_actives: DataFrame, dates: DataFrame) -> DataFrame:
    """Build the hourly chart's JSON response and both days' totals for each ``report_date`` in ``dates``."""
    hourly_counts = dates.join(
        compare_day_over_day(daily_actives), "report_date", "left"
    )
    response = struct(
        collect_hour_map("today").alias("today"),
        collect_hour_map("yesterday").alias("yesterday"),
    )
    return hourly_counts.groupBy("report_date").agg(
        total("today").alias("today_total"),
        total("yesterday").alias("yesterday_total"),
        to_json(response).alias("response"),
    )


def build_hourly_chart(daily_actives: DataFrame) -> DataFrame:
    """Build the 24-hour day-over-day comparison for every active date, filling empty hours with 0."""
    dates = daily_actives.select(col("log_date").alias("report_date")).distinct()
    hour_spine = with_hours(dates).select(
        "report_date", format_hour("hour").alias("log_hour")
    )
    return hour_spine.join(
        compare_day_over_day(daily_actives), ["report_date", "log_hour"], "left"
    ).fillna(0)


def get_active_hours(launches: DataFrame) -> DataFrame:
    """Return the distinct device and epoch ``hour`` pairs with a launch. Supports batch and streaming input."""
    return (
        launches.filter("mid IS NOT NULL")
        .select("mid", floor_div("ts", HOUR).alias("hour"))
        .dropDuplicates()
    )


def _expand_daily_and_all_time(device_hours: DataFrame) -> DataFrame:
    """Emit each row twice: with its ``day`` for daily-active counts, and with a null ``day`` for new-device counts."""
    return device_hours.withColumn(
        "day", explode(array(floor_div("hour", 24), lit(None)))
    )


def _sum_by_hour(first_seen: DataFrame, weight: Column, *keys: str) -> DataFrame:
    hourly_counts = first_seen.groupBy("hour", *keys).agg(
        total(when(isnotnull("day"), weight)).alias("hour_dau"),
        total(when(isnull("day"), weight)).alias("hour_new_mid"),
    )
    day = floor_div("hour", 24)
    hour_of_day = pmod("hour", lit(24))
    return hourly_counts.withColumns(
        {"log_date": format_day(day), "log_hour": format_hour(hour_of_day)}
    )


def sum_counts(parts: DataFrame) -> DataFrame:
    """Sum hourly counts and their deltas, and add each date's totals. Empty hours are omitted."""
    hourly_counts = parts.groupBy("log_date", "log_hour").agg(
        *(F.sum(f"hour_{m}").alias(f"hour_{m}") for m in METRIC_LABELS)
    )
    daily_totals = {
        metric: F.sum(f"hour_{metric}").over(Window.partitionBy("log_date"))
        for metric in METRIC_LABELS
    }
    return hourly_counts.filter("hour_dau > 0").withColumns(daily_totals)


def activity_counts(launches: DataFrame) -> DataFrame:
    """Active and new devices by UTC date and hour of first launch, from launches or daily actives."""
    device_hours = launches.filter("mid IS NOT NULL").withColumn(
        "hour", floor_div("ts", HOUR)
    )
    first_seen = (
        _expand_daily_and_all_time(device_hours)
        .groupBy("mid", "day")
        .agg(F.min("hour").alias("hour"))
    )
    return sum_counts(_sum_by_hour(first_seen, lit(1)))


def compute_count_deltas(device_hours: DataFrame) -> DataFrame:
    """Compute hourly count deltas per ``revision``, given all ``get_active_hours`` rows of devices with an ``is_new`` hour."""
    first_seen = (
        _expand_daily_and_all_time(device_hours)
        .groupBy("mid", "day", "revision")
        .agg(
            F.min("hour").alias("now"),
            expr("min(hour) FILTER (WHERE NOT is_new) AS before"),
        )
    )
    deltas = first_seen.filter("now IS DISTINCT FROM before").selectExpr(
        "*", "stack(2, now, 1, before, -1) AS (hour, sign)"
    )
    return _sum_by_hour(deltas.filter("hour IS NOT NULL"), col("sign"), "revision")


def with_previous_date(dates: DataFrame) -> DataFrame:
    """Add the ``previous_date`` that each ``report_date`` is compared with."""
    return dates.withColumn(
        "previous_date", date_sub(to_date("report_date"), 1).cast("string")
    )


def build_day_summary(
    counts: DataFrame, report_date: str, previous_date: str
) -> DataFrame:
    """Build one row with both dates' totals and 24 hourly counts from ``activity_counts``. Missing counts default to 0."""

    def sum_devices(
        day: str, metric: str = ACTIVE_METRIC, hour_filter: str = "true"
    ) -> Column:
        return expr(
            f"coalesce(sum(hour_{metric}) FILTER (WHERE log_date = '{day}' AND {hour_filter}), 0)"
        )

    def build_hourly_series(day: str) -> Column:
        return array(
            *(
                sum_devices(day, hour_filter=f"log_hour = '{hour:02}'")
                for hour in range(24)
            )
        )

    return counts.agg(
        lit(report_date).alias("report_date"),
        lit(previous_date).alias("previous_date"),
        sum_devices(report_date).alias("dau"),
        sum_devices(previous_date).alias("previous_dau"),
        sum_devices(report_date, NEW_METRIC).alias("new_mid"),
        build_hourly_series(report_date).alias("today_hours"),
        build_hourly_series(previous_date).alias("yesterday_hours"),
    )
