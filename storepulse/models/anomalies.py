"""Rank device-days with unsupervised anomaly detection to find abuse that no rule covers yet.

Normal behaviour is modelled by each feature's empirical tail probability: the fraction of device-days at
or above each value. The score sums the negative log tail probabilities (after Li et al., ECOD, 2022).
This is nonparametric, needs only aggregations, and identifies the feature that contributed most.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    desc,
    get,
    greatest,
    lit,
    log,
    log2,
    posexplode,
    split,
    when,
)

from storepulse.functions.numbers import floor_div
from storepulse.functions.times import MINUTE, day_of, format_day
from storepulse.models.abuse import union_device_logs
from storepulse.models.binary import SCORE_DECIMALS
from storepulse.operators.ordered import with_rank
from storepulse.plans.coupons import CART, CLICK, COUPON
from storepulse.session import materialize

FEATURES = (
    "launches",
    "events",
    "busiest_minute",
    "accounts",
    "coupon_accounts",
    "coupons_over_clicks",
    "carts_over_clicks",
    "other_actions_over_clicks",
)

# Values are binned on a log scale with this many levels per doubling, which bounds the model size.
LEVELS_PER_DOUBLING = 8


def aggregate_daily_behaviour(launches: DataFrame, events: DataFrame) -> DataFrame:
    """Compute features per device and ``log_date``. Each is a count for which high values are anomalous."""
    conditions = {
        "launches": col("is_launch"),
        "events": ~col("is_launch"),
        **{
            event_type: col("event_id") == event_type
            for event_type in (COUPON, CLICK, CART)
        },
    }
    sums = [F.sum(name).alias(name) for name in conditions]
    logs = union_device_logs(launches, events).withColumn("day", day_of("ts"))
    minute_counts = logs.groupBy("mid", "day", floor_div("ts", MINUTE)).agg(
        count_if(conditions["events"]).alias("events")
    )
    daily_peaks = minute_counts.groupBy("mid", "day").agg(
        F.max("events").alias("busiest_minute")
    )
    account_activity = logs.groupBy("mid", "day", "uid").agg(
        *(count_if(condition).alias(name) for name, condition in conditions.items())
    )
    daily_counts = account_activity.groupBy("mid", "day").agg(
        *sums,
        F.count("uid").alias("accounts"),
        F.count(when(col(COUPON) > 0, col("uid"))).alias("coupon_accounts"),
    )

    def excess_over_clicks(count: Column) -> Column:
        return greatest(count - col(CLICK), lit(0))

    excess_features = {
        "coupons_over_clicks": excess_over_clicks(col(COUPON)),
        "carts_over_clicks": excess_over_clicks(col(CART)),
        "other_actions_over_clicks": excess_over_clicks(
            col("events") - col(COUPON) - col(CART) - col(CLICK)
        ),
    }
    daily_features = daily_counts.withColumns(excess_features).join(
        daily_peaks, ["mid", "day"]
    )
    return daily_features.select(format_day("day").alias("log_date"), "mid", *FEATURES)


def _log_scale_level(measure: str) -> Column:
    return (log2(col(measure) + 1) * LEVELS_PER_DOUBLING).cast("int")


def _constant_array(values: np.ndarray) -> Column:
    return split(lit(",".join(map(str, values))), ",").cast("array<double>")


def train(behaviour: DataFrame, path: str) -> None:
    """Compute and save the negative log tail probability (``surprise``) of each level of each feature."""
    levels = behaviour.select(
        posexplode(array(*map(_log_scale_level, FEATURES))).alias("measure", "level")
    )
    histogram = levels.groupBy("measure", "level").count()
    feature_window = Window.partitionBy("measure")
    tail_count = F.sum("count").over(feature_window.orderBy(desc("level")))
    histogram.withColumn(
        "surprise", log(F.sum("count").over(feature_window) / tail_count)
    ).write.parquet(path)


def score(behaviour: DataFrame, path: str) -> DataFrame:
    """Add ``anomaly_score`` and its top contributing feature, ``main_reason``, using the saved model."""
    # A 64-bit count has only a few hundred levels, so the whole model fits in an expression.
    score_table = np.zeros((len(FEATURES), 64 * LEVELS_PER_DOUBLING))
    for row in behaviour.sparkSession.read.parquet(path).collect():
        score_table[row.measure, row.level] = row.surprise
    # Forward-fill so that a level unseen in training scores at least as high as those below it.
    filled_table = np.maximum.accumulate(score_table, axis=1)
    contributions = [
        get(_constant_array(level_scores), _log_scale_level(name))
        for name, level_scores in zip(FEATURES, filled_table)
    ]
    max_contribution = greatest(*contributions)
    top_feature = coalesce(
        *(
            when(contribution == max_contribution, name)
            for name, contribution in zip(FEATURES, contributions)
        )
    )
    return behaviour.withColumns(
        {
            "anomaly_score": F.round(sum(contributions), SCORE_DECIMALS),
            "main_reason": when(max_contribution > 0, top_feature),
        }
    )


def rank_device_days(launches: DataFrame, events: DataFrame, folder: str) -> DataFrame:
    """Rank all device-days by descending anomaly score. Writes the ``model`` under ``folder``."""
    behaviour = materialize(aggregate_daily_behaviour(launches, events))
    train(behaviour, f"{folder}/model")
    scored = score(behaviour, f"{folder}/model")
    ranked = with_rank(
        scored, [], [desc("anomaly_score"), "log_date", "mid"], "anomaly_rank"
    )
    return ranked.select(
        "log_date", "mid", "anomaly_rank", "anomaly_score", "main_reason", *FEATURES
    )
