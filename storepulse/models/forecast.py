"""Forecast hourly active devices as a baseline for detecting outages and traffic spikes."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, pmod, try_divide

from storepulse.functions.times import (
    DAY,
    to_epoch_day,
    format_day,
    format_hour,
    hour_of,
)
from storepulse.operators.calendar import with_hours
from storepulse.plans.activity import WEEK_DAYS, filter_device_logs
from storepulse.session import materialize

# Exponential decay factor: the weight of a week of history relative to the following week.
WEEKLY_DECAY = 0.85


def forecast_week(launches: DataFrame, week_start: date, folder: str) -> DataFrame:
    """Return hourly ``forecast`` and ``actual`` device counts for the week starting on ``week_start``.

    Each forecast is the weighted average total for the weekday times the hour's share of daily activity.
    Hourly shares are pooled over all days, which removes most of the per-hour noise.
    Writes ``quality`` metrics to ``folder``: the absolute error of the forecast and of a seasonal
    naive baseline that repeats the previous week.
    """
    start_day = to_epoch_day(week_start)
    device_logs = filter_device_logs(
        launches.filter(col("ts") < (start_day + WEEK_DAYS) * DAY)
    )
    first_launches = device_logs.groupBy("mid", "day").agg(
        hour_of(F.min("ts")).alias("hour")
    )
    hourly_counts = materialize(
        first_launches.groupBy("day", "hour").agg(count("*").alias("actual"))
    )

    weekday = pmod("day", lit(WEEK_DAYS))
    weight = F.pow(lit(WEEKLY_DECAY), (start_day - col("day")) / WEEK_DAYS)
    history = hourly_counts.filter(col("day") < start_day).withColumn(
        "weighted", weight * col("actual")
    )
    daily_totals = history.groupBy("day").agg(F.sum("weighted").alias("weighted"))
    level = try_divide(F.sum("weighted"), F.sum(weight)).alias("level")
    weekday_levels = daily_totals.groupBy(weekday.alias("weekday")).agg(level)
    hour_weights = history.groupBy("hour").agg(F.sum("weighted").alias("weighted"))

    hour_spine = with_hours(
        launches.sparkSession.range(start_day, start_day + WEEK_DAYS, 1, 1).selectExpr(
            "int(id) AS day"
        )
    )
    previous_week = hourly_counts.select(
        (col("day") + WEEK_DAYS).alias("day"), "hour", col("actual").alias("repeated")
    )
    hour_share = try_divide("weighted", history.agg(F.sum("weighted")).scalar())
    forecasts = materialize(
        hour_spine.withColumn("weekday", weekday)
        .join(weekday_levels, "weekday", "left")
        .join(hour_weights, "hour", "left")
        .select(
            "day",
            "hour",
            (coalesce("level", daily_totals.agg(level).scalar()) * hour_share).alias(
                "forecast"
            ),
        )
        .join(hourly_counts, ["day", "hour"], "left")
        .join(previous_week, ["day", "hour"], "left")
        .fillna(0)
    )
    forecasts.selectExpr(
        "sum(actual) AS actual",
        "sum(abs(forecast - actual)) AS absolute_error",
        "sum(abs(repeated - actual)) AS absolute_error_of_repeating",
    ).write.json(f"{folder}/quality")
    return forecasts.select(
        format_day("day").alias("log_date"),
        format_hour("hour").alias("log_hour"),
        "actual",
        "forecast",
    )
