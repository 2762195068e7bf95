"""Tests for backfills, merges, repairs and dashboard responses."""

import json
from datetime import date

import pytest

from storepulse.functions.times import DAY, HOUR, SECOND
from storepulse.jobs import backfills, reports
from storepulse.operators.calendar import Period, today
from storepulse.queries._setup import AGE_AS_OF_DATE, read
from storepulse.sources.topics import STARTUP
from tests.awkward_shop import MIDNIGHT
from tests.support import (
    assert_matches_sql,
    to_multiset,
    list_data_files,
    create_df,
    from_epoch_millis,
    message,
    format_timestamp,
)

DAY_ONE = date(2024, 3, 10)
DAY_TWO = date(2024, 3, 11)


def create_launches_df(spark, *rows):
    return create_df(
        spark,
        "startup_logs",
        [
            {"log_id": n, "mid": mid, "ts": MIDNIGHT + offset_ms}
            for n, (mid, offset_ms) in enumerate(rows)
        ],
    )


def read_daily_actives(warehouse):
    return sorted(
        (row.mid, row.ts - MIDNIGHT) for row in warehouse.daily_actives.read().collect()
    )


def test_backfill_overwrites_only_target_date_partitions(spark, warehouse):
    backfills.rebuild_daily_actives(
        create_launches_df(spark, ("a", 0), ("b", DAY), ("c", 2 * DAY), (None, 0)),
        warehouse,
    )
    corrected_df = create_launches_df(spark, ("x", 0), ("y", DAY))
    backfills.rebuild_daily_actives(
        corrected_df, warehouse, Period.of_dates(DAY_TWO, DAY_TWO)
    )
    assert read_daily_actives(warehouse) == [("a", 0), ("c", 2 * DAY), ("y", DAY)]
    backfills.rebuild_daily_actives(corrected_df, warehouse)
    assert read_daily_actives(warehouse) == [("c", 2 * DAY), ("x", 0), ("y", DAY)]
    backfills.rebuild_daily_actives(create_launches_df(spark), warehouse)
    assert len(read_daily_actives(warehouse)) == 3
    assert [
        row.log_id
        for row in spark.read.parquet(warehouse.path("quarantine/launches")).collect()
    ] == [3]


def test_alert_backfill_reads_across_midnight_and_can_clear_a_partition(
    spark, warehouse
):
    coupon_events = [
        {
            "log_id": n,
            "mid": "m",
            "uid": str(n),
            "event_id": "coupon",
            "ts": MIDNIGHT - 10 * SECOND,
        }
        for n in range(3)
    ]
    click = {
        "log_id": 9,
        "mid": "m",
        "event_id": "clickItem",
        "ts": MIDNIGHT - 9 * SECOND,
    }

    def backfill_and_count_by_date(events, period):
        backfills.rebuild_coupon_alerts(
            create_df(spark, "event_logs", events), warehouse, period
        )
        return dict(
            warehouse.coupon_alerts.read().groupBy("log_date").count().collect()
        )

    assert backfill_and_count_by_date(
        coupon_events, Period.of_dates(DAY_ONE, DAY_ONE)
    ) == {"2024-03-10": 5}
    assert backfill_and_count_by_date(coupon_events, Period()) == {
        "2024-03-09": 1,
        "2024-03-10": 5,
    }
    assert backfill_and_count_by_date(
        [*coupon_events, click], Period.of_dates(first=DAY_ONE)
    ) == {"2024-03-09": 1}


REBUILDS = {
    "daily actives": (["startup_logs"], backfills.rebuild_daily_actives),
    "alerts": (["event_logs"], backfills.rebuild_coupon_alerts),
    "masked orders": (["order_info"], backfills.load_masked_orders),
    "level history": (["user_info", "change_feed"], backfills.rebuild_level_history),
    "sales": (
        ["order_info", "order_detail", "user_info"],
        lambda *inputs: backfills.rebuild_sales(*inputs, AGE_AS_OF_DATE),
    ),
}


@pytest.mark.parametrize("table", REBUILDS)
def test_backfill_rerun_writes_no_new_files(spark, awkward_folder, warehouse, table):
    inputs, rebuild = REBUILDS[table]
    rebuild(*read(spark, awkward_folder, *inputs), warehouse)
    files_before = list_data_files(warehouse.root)
    rebuild(
        *(df.repartition(3) for df in read(spark, awkward_folder, *inputs)), warehouse
    )
    assert list_data_files(warehouse.root) == files_before


def test_orders_with_invalid_dates_are_masked_and_quarantined(spark, warehouse):
    # The recipient's details are synthetic.
    invalid_order = {
        "id": "1",
        "create_time": "2024-02-30 00:00:00",
        "consignee": "Ann",
        "consignee_tel": "10012345678",
    }
    assert backfills.load_masked_orders(
        create_df(spark, "order_info", [invalid_order] * 2), warehouse
    ).isEmpty()
    quarantined_df = spark.read.parquet(warehouse.path("quarantine/masked_orders"))
    assert to_multiset(
        quarantined_df.select("id", "consignee", "consignee_tel")
    ) == to_multiset([("1", "A**", "100****5678")])


def test_merge_is_idempotent_and_rewrites_only_affected_partitions(spark, warehouse):
    backfills.rebuild_daily_actives(
        create_launches_df(spark, ("a", 5), ("a", DAY + 5), ("b", DAY + 5)), warehouse
    )
    files_before = list_data_files(warehouse.daily_actives.path)
    launches = [("a", 5), ("a", DAY + 4), ("b", DAY + 6), ("c", DAY)]
    messages = [
        message(n, STARTUP, MIDNIGHT, mid=mid, ts=MIDNIGHT + offset_ms)
        for n, (mid, offset_ms) in enumerate(launches)
    ]
    changes_df = backfills.merge_launches(
        create_df(spark, "topic_messages", messages), warehouse
    )
    assert to_multiset(changes_df.select("mid", "action")) == to_multiset(
        [("a", "replaced"), ("c", "inserted")]
    )
    assert backfills.merge_launches(
        create_df(spark, "topic_messages", messages), warehouse
    ).isEmpty()
    assert read_daily_actives(warehouse) == [
        ("a", 5),
        ("a", DAY + 4),
        ("b", DAY + 5),
        ("c", DAY),
    ]
    assert {
        path.parent.name
        for path in list_data_files(warehouse.daily_actives.path) ^ files_before
    } == {"log_date=2024-03-11"}


def test_rerun_completes_interrupted_repair(spark, awkward_folder, warehouse):
    inputs = read(spark, awkward_folder, "order_info", "order_detail", "user_info")
    backfills.rebuild_sales(*inputs, warehouse, AGE_AS_OF_DATE)
    files_before = list_data_files(warehouse.sales.path)
    assert_matches_sql(
        backfills.repair_sales(*inputs, warehouse, AGE_AS_OF_DATE),
        awkward_folder,
        "late_sale_repair",
    )
    expected = to_multiset(warehouse.sales.read())

    min(list_data_files(warehouse.sales.path) - files_before).unlink()
    assert (
        backfills.repair_sales(*inputs, warehouse, AGE_AS_OF_DATE)
        .filter("repaired > 0")
        .count()
        == 1
    )
    assert (
        backfills.repair_sales(*inputs, warehouse, AGE_AS_OF_DATE)
        .filter("repaired > 0")
        .isEmpty()
    )
    assert to_multiset(warehouse.sales.read()) == expected


def test_validation_counts_every_message_once(spark, awkward_folder, warehouse):
    (messages_df,) = read(spark, awkward_folder, "topic_messages")
    reports.validate_topics(messages_df, warehouse)
    quarantined_count = reports.validate_topics(messages_df, warehouse).count()
    passed, failed = (
        spark.read.parquet(warehouse.path("topic_validation"))
        .groupBy()
        .sum("passed", "failed")
        .first()
    )
    assert (passed + failed, failed) == (messages_df.count(), quarantined_count)


def test_publishes_activity_responses_for_report_date(spark, warehouse):
    backfills.rebuild_daily_actives(
        create_launches_df(
            spark, ("a", 9 * HOUR), ("a", DAY), ("a", DAY + HOUR), ("b", DAY)
        ),
        warehouse,
    )
    headlines = json.loads(
        reports.publish_headlines(warehouse, DAY_TWO).first().response
    )
    assert headlines == [
        {"id": "dau", "name": "新增日活", "value": "2"},
        {"id": "new_mid", "name": "新增设备", "value": "1"},
    ]
    assert (
        reports.publish_hourly(warehouse, "dau", DAY_TWO).first().response
        == '{"today":{"00":2},"yesterday":{"09":1}}'
    )
    assert reports.publish_hourly(warehouse, "order_amount", DAY_TWO) is None

    current_report = reports.publish_headlines(warehouse).first()
    assert abs((date.fromisoformat(current_report.report_date) - today()).days) <= 1
    assert [metric["value"] for metric in json.loads(current_report.response)] == [
        "0",
        "0",
    ]
    assert spark.read.parquet(warehouse.path("responses/headlines")).count() == 2


def test_hourly_report_reads_only_two_date_partitions(spark, warehouse):
    backfills.rebuild_daily_actives(
        create_launches_df(spark, ("a", -DAY), ("a", 0), ("a", DAY)), warehouse
    )
    min(list_data_files(warehouse.daily_actives.path)).write_text(
        "made unreadable for the test"
    )
    assert reports.publish_hourly(warehouse, "dau", DAY_TWO).first()[1:3] == (1, 1)


def test_daily_summary_reads_only_two_activity_count_partitions(spark, warehouse):
    backfills.rebuild_daily_actives(
        create_launches_df(spark, ("a", -DAY), ("b", 0), ("a", DAY), ("c", DAY + HOUR)),
        warehouse,
    )
    backfills.rebuild_activity_counts(warehouse)
    for path in (
        *list_data_files(warehouse.daily_actives.path),
        min(list_data_files(warehouse.activity_counts.path)),
    ):
        path.write_text("made unreadable for the test")
    assert reports.get_daily_summary(warehouse, DAY_TWO).first()[2:] == (
        2,
        1,
        1,
        [1, 1] + [0] * 22,
        [1] + [0] * 23,
    )
    assert reports.get_daily_summary(warehouse).first()[2:] == (
        0,
        0,
        0,
        [0] * 24,
        [0] * 24,
    )
    metrics = json.loads(reports.publish_headlines(warehouse, DAY_TWO).first().response)
    assert [metric["value"] for metric in metrics] == ["2", "1"]


def test_search_response_includes_total_percentages_and_requested_page(
    spark, warehouse
):
    cdc_metadata = {"change_ts": from_epoch_millis(MIDNIGHT)}
    orders = [
        {
            "id": user,
            "user_id": user,
            "create_time": format_timestamp(MIDNIGHT),
            **cdc_metadata,
        }
        for user in "ab"
    ]
    sku_names = {
        "1": "Red phone",
        "10": "PHONE, red",
        "2": "red kettle",
        "3": "red phone case",
    }
    lines = [
        {
            "id": n,
            "order_id": "b" if n == "3" else "a",
            "sku_name": name,
            **cdc_metadata,
        }
        for n, name in sku_names.items()
    ]
    users = [{"id": "a", "gender": "F", "birthday": "2000-01-01"}, {"id": "b"}]
    inputs = (
        create_df(spark, "order_info", orders),
        create_df(spark, "order_detail", lines),
        create_df(spark, "user_info", users),
    )
    backfills.rebuild_sales(*inputs, warehouse, AGE_AS_OF_DATE)

    response = json.loads(
        reports.publish_search_response(warehouse, DAY_ONE, "phone RED", page=2, size=2)
        .first()
        .response
    )
    assert response["total"] == 3
    percentages = [
        {option["name"]: option["value"] for option in chart["options"]}
        for chart in response["stats"]
    ]
    assert percentages == [
        {"F": 66.67, "unknown": 33.33},
        {"20_to_30": 66.67, "unknown": 33.33},
    ]
    assert [(row["row_no"], row["order_detail_id"]) for row in response["detail"]] == [
        (3, "3")
    ]

    empty_response = json.loads(
        reports.publish_search_response(warehouse, DAY_TWO).first().response
    )
    assert (
        empty_response["total"],
        empty_response["detail"],
        empty_response["stats"][0]["options"],
    ) == (0, [], [])
