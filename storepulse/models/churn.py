"""Predict which of last week's active devices will not launch the app in the coming week."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_distinct,
    count_if,
    explode,
    greatest,
    isnotnull,
    lit,
    log,
    log1p,
    when,
)

from storepulse.functions.times import DAY, to_epoch_day
from storepulse.models import binary
from storepulse.plans.activity import WEEK_DAYS, filter_device_logs
from storepulse.session import materialize

REGULARIZATION = 0.01
FEATURES = (
    "idle_days",
    "days_last_week",
    "launches_last_week",
    "active_share",
    "launch_rate",
    "newcomer",
    "signed_in",
)


def build_snapshots(launches: DataFrame, cutoffs: list[int]) -> DataFrame:
    """Build features and the ``churned`` label for devices active in the week before each cutoff day.

    Features use all launches before the cutoff. Lifetime metrics are rates since a device was first
    seen, so that a model generalizes across cutoffs.
    """
    launches_in_range = launches.filter(col("ts") < (max(cutoffs) + WEEK_DAYS) * DAY)
    daily_activity = (
        filter_device_logs(launches_in_range)
        .groupBy("mid", "day")
        .agg(
            count_distinct("log_id").alias("launches"),
            bool_or(isnotnull("uid")).alias("signed_in"),
        )
    )
    days_ago = col("cutoff") - col("day")
    is_before_cutoff = days_ago >= 1
    is_last_week = days_ago.between(1, WEEK_DAYS)
    # Smooth the rates by adding a week to each device's age, so one launch does not make a new device look loyal.
    lifetime_days = greatest(F.max(days_ago), lit(0)) + WEEK_DAYS
    snapshots = (
        daily_activity.withColumn("cutoff", explode(lit(cutoffs)))
        .groupBy("cutoff", "mid")
        .agg(
            F.min(when(is_before_cutoff, days_ago)).alias("idle_days"),
            log1p(count_if(is_last_week)).alias("days_last_week"),
            log1p(F.sum(when(is_last_week, col("launches")))).alias(
                "launches_last_week"
            ),
            log(count_if(is_before_cutoff) / lifetime_days).alias("active_share"),
            log(F.sum(when(is_before_cutoff, col("launches"))) / lifetime_days).alias(
                "launch_rate"
            ),
            (F.max(days_ago) <= WEEK_DAYS).alias("newcomer"),
            bool_or(is_before_cutoff & col("signed_in")).alias("signed_in"),
            (~bool_or(days_ago.between(1 - WEEK_DAYS, 0))).alias("churned"),
        )
    )
    return snapshots.filter(col("idle_days") <= WEEK_DAYS)


def predict_churn(launches: DataFrame, week_start: date, folder: str) -> DataFrame:
    """Predict churn for the week starting on ``week_start``, using a model trained on the previous week.

    Writes the ``model`` and its ``quality`` metrics, evaluated on that week's actual launches, to ``folder``.
    """
    cutoff = to_epoch_day(week_start)
    snapshots = materialize(build_snapshots(launches, [cutoff - WEEK_DAYS, cutoff]))
    model_path = f"{folder}/model"
    binary.train(
        snapshots.filter(col("cutoff") < cutoff),
        FEATURES,
        "churned",
        model_path,
        REGULARIZATION,
    )
    predictions = binary.score(
        snapshots.filter(col("cutoff") == cutoff), model_path, "churn_probability"
    )
    binary.evaluate_predictions(predictions, "churned", "churn_probability").write.json(
        f"{folder}/quality"
    )
    return predictions.select("mid", "churned", "churn_probability")
