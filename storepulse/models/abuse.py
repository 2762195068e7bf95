"""Score devices for coupon abuse using analyst labels, to also catch devices that evade the fixed rule."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    log1p,
    unix_millis,
    when,
)

from storepulse.functions.times import DAY, to_epoch_day, day_of
from storepulse.models import binary
from storepulse.operators.keyed import join_aggregated
from storepulse.plans.coupons import CART, CLICK, COUPON
from storepulse.session import materialize

REGULARIZATION = 0.02


def union_device_logs(launches: DataFrame, events: DataFrame) -> DataFrame:
    """Union and deduplicate launches and events, adding ``is_launch`` and dropping rows with a null ``mid``."""
    common_cols = ("log_id", "mid", "uid", "ts")
    launch_rows = launches.selectExpr(
        *common_cols, "true AS is_launch", "CAST(NULL AS STRING) AS event_id"
    )
    event_rows = events.selectExpr(*common_cols, "false AS is_launch", "event_id")
    return launch_rows.union(event_rows).filter("mid IS NOT NULL").distinct()


def build_device_features(launches: DataFrame, events: DataFrame) -> DataFrame:
    """Build per-device features for activity volume, event type ratios, and account usage and sharing."""
    account_activity = materialize(
        union_device_logs(launches, events)
        .groupBy("mid", "uid")
        .agg(
            count_if("is_launch").alias("launches"),
            count_if(~col("is_launch")).alias("events"),
            *(
                count_if(col("event_id") == event_type).alias(event_type)
                for event_type in (COUPON, CLICK, CART)
            ),
            day_of(F.min("ts")).alias("first_day"),
            day_of(F.max("ts")).alias("last_day"),
        )
    )
    shared_accounts = (
        account_activity.filter("uid IS NOT NULL")
        .groupBy("uid")
        .agg(count("*").alias("devices"))
        .filter("devices > 1")
    )
    is_coupon_account = isnotnull("uid") & (col(COUPON) > 0)
    count_features = {
        "launches": F.sum("launches"),
        "events": F.sum("events"),
        "coupons": F.sum(COUPON),
        "days_seen": F.max("last_day") - F.min("first_day"),
        "accounts": count("uid"),
        "coupon_accounts": count_if(is_coupon_account),
        "accounts_without_clicks": count_if(is_coupon_account & (col(CLICK) == 0)),
        "shared_accounts": count("devices"),
    }
    ratio_features = {
        f"{event_type}_share": F.sum(event_type) / (F.sum("events") + 5)
        for event_type in (COUPON, CLICK, CART)
    }
    ratio_features["shared_share"] = count("devices") / (count("uid") + 1)
    return (
        join_aggregated(account_activity, shared_accounts, "uid", "left")
        .groupBy("mid")
        .agg(
            *(log1p(value).alias(name) for name, value in count_features.items()),
            *(value.alias(name) for name, value in ratio_features.items()),
        )
    )


def score_devices(
    launches: DataFrame,
    events: DataFrame,
    verdicts: DataFrame,
    test_from: date,
    folder: str,
) -> DataFrame:
    """Train on the verdicts dated before ``test_from`` and score every device.

    Writes the ``model`` and its ``quality`` metrics on the later, held-out verdicts under ``folder``.
    """
    features = build_device_features(launches, events)
    data_role = (
        when(isnull("is_abuse"), "unlabelled")
        .when(unix_millis("reviewed_at") < to_epoch_day(test_from) * DAY, "train")
        .otherwise("test")
    )
    devices = materialize(
        features.join(verdicts, "mid", "left").withColumn("data_role", data_role)
    )
    model_path = f"{folder}/model"
    binary.train(
        devices.filter("data_role = 'train'"),
        features.columns[1:],
        "is_abuse",
        model_path,
        REGULARIZATION,
    )
    scored = binary.score(devices, model_path, "abuse_score")
    binary.evaluate_predictions(
        scored.filter("data_role = 'test'"), "is_abuse", "abuse_score"
    ).write.json(f"{folder}/quality")
    return scored.select("mid", "data_role", "abuse_score")
