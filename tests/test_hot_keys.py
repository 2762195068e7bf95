"""Data skew tests: a hot key holding a third of all rows must be distributed across tasks."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from storepulse.functions.times import DAY, MINUTE
from storepulse.models import recommender
from storepulse.operators.keyed import join_aggregated
from storepulse.operators.ordered import SAMPLED, with_preceding_aggregates
from storepulse.plans import behaviour, coupons, orders, sales
from storepulse.queries._setup import AGE_AS_OF_DATE
from storepulse.session import settings
from tests.support import to_multiset

ROW_COUNT = 60_000
HOT_KEY_EXPR = "string(IF(id % 3 = 0, 0, id DIV 3))"

# Scale down Spark's thresholds so that the small test data is planned like a large table.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "40",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
}


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with settings(spark, LARGE_TABLE_SETTINGS):
        yield


@pytest.fixture
def numbers(spark):
    return spark.range(ROW_COUNT, numPartitions=8)


@pytest.fixture
def orders_and_lines(numbers):
    change_ts_expr = "timestamp_millis(id) AS change_ts"
    order_exprs = [
        "'2024-03-10 00:00:00' AS create_time",
        "'paid' AS order_status",
        "'1' AS province_id",
    ]
    line_exprs = [
        f"'1' AS {name}" for name in ("sku_id", "sku_name", "order_price", "sku_num")
    ]
    return (
        numbers.selectExpr(
            "string(id) AS id",
            f"{HOT_KEY_EXPR} AS user_id",
            *order_exprs,
            change_ts_expr,
        ),
        numbers.selectExpr(
            "string(id) AS id",
            f"{HOT_KEY_EXPR} AS order_id",
            *line_exprs,
            change_ts_expr,
        ),
    )


def largest_task_share(df):
    """Return the largest fraction of rows produced by a single task."""
    partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


def test_join_aggregated_splits_skewed_join_key(numbers):
    skewed_df = numbers.selectExpr(
        f"{HOT_KEY_EXPR} AS key", "md5(string(id)) AS content"
    )
    counts_df = skewed_df.groupBy("key").count()
    assert largest_task_share(skewed_df.join(counts_df, "key")) > 1 / 3
    assert largest_task_share(join_aggregated(skewed_df, counts_df, "key")) < 0.1


def test_order_joins_split_skewed_order_and_user_keys(numbers, orders_and_lines):
    users_df = numbers.selectExpr(
        "string(id) AS id",
        "'F' AS gender",
        "'1' AS user_level",
        "'2000-01-01' AS birthday",
    )
    assert largest_task_share(sales.join_orders_and_lines(*orders_and_lines)) < 0.1
    assert largest_task_share(orders.compute_match_status(*orders_and_lines)) < 0.1
    assert (
        largest_task_share(
            sales.build_sales(*orders_and_lines, users_df, AGE_AS_OF_DATE)
        )
        < 0.1
    )


@pytest.mark.parametrize("span", [10 * DAY, MINUTE, 0])
def test_launch_context_splits_hot_device_regardless_of_time_span(numbers, span):
    logs_df = numbers.selectExpr(
        "id AS log_id", f"{HOT_KEY_EXPR} AS mid", f"id * {span // ROW_COUNT} AS ts"
    )
    launches_df = logs_df.filter("log_id % 1000 = 0").selectExpr(
        "*", "'store' AS channel", "'1' AS app_version"
    )
    assert largest_task_share(behaviour.with_launch_context(logs_df, launches_df)) < 0.1


def test_candidate_filter_prunes_hot_device_with_frequent_clicks(numbers):
    event_type_expr = "IF(id % 2 = 0, 'coupon', 'clickItem') AS event_id"
    events_df = numbers.selectExpr(
        "id AS log_id",
        "'hot' AS mid",
        "string(id) AS uid",
        event_type_expr,
        "'1' AS item_id",
        "id * 1000 AS ts",
    )
    assert coupons.get_candidate_events(events_df).count() < ROW_COUNT / 50


def test_running_aggregate_splits_hot_topic(numbers):
    messages_df = numbers.selectExpr("'topic' AS topic", "id")
    with settings(numbers.sparkSession, {"spark.sql.shuffle.partitions": "80"}):
        running_max_df = with_preceding_aggregates(
            messages_df, ["topic"], ["id"], SAMPLED, newest=(F.max, col("id"))
        )
        assert largest_task_share(running_max_df) < 0.1


def test_alert_episode_assignment_splits_hot_device(numbers):
    window_end_exprs = [
        "id * 60000 AS first_end",
        "id * 60000 + IF(id % 5000 = 4999, 48000, 54000) AS last_end",
    ]
    ranges_df = coupons.with_episode_id(
        numbers.selectExpr("'hot' AS mid", *window_end_exprs), 6000
    )
    assert largest_task_share(ranges_df) < 0.15
    assert [row["count"] for row in ranges_df.groupBy("episode").count().collect()] == [
        5000
    ] * (ROW_COUNT // 5000)


def test_popular_candidates_avoid_skew_on_bestsellers(numbers):
    histories_df = numbers.selectExpr("id AS user_id", "1 AS step")
    products_df = numbers.selectExpr("id AS sku_id", "id + 1 AS popularity_rank")
    with settings(
        numbers.sparkSession, {"spark.sql.adaptive.skewJoin.enabled": "false"}
    ):
        assert (
            largest_task_share(
                recommender.get_popular_candidates(histories_df, products_df, limit=1)
            )
            < 0.15
        )


@pytest.mark.parametrize("bestsellers", [0, 4, 100])
def test_popular_candidates_are_independent_of_broadcast_size(spark, bestsellers):
    histories_df = spark.range(1, 7).selectExpr(
        "id AS user_id", "explode(sequence(1, id)) AS step"
    )
    products_df = spark.range(1, 20).selectExpr("id AS sku_id", "id AS popularity_rank")
    candidates_df = recommender.get_popular_candidates(
        histories_df, products_df, 2, bestsellers
    )
    assert to_multiset(candidates_df) == to_multiset(
        (user, sku) for user in range(1, 7) for sku in range(1, user + 3)
    )
