"""Tests for streaming job behaviour across micro-batches and restarts. The recipient data is fictitious."""

import os
import time
from dataclasses import replace
from datetime import date

import pyarrow.parquet as pq
import pytest

from storepulse.functions.times import DAY, HOUR, MINUTE
from storepulse.jobs.backfills import rebuild_daily_actives
from storepulse.sources.topics import LINES, ORDERS, STARTUP, FolderTopics
from storepulse.streaming.actives import start_daily_actives, start_first_launch_feed
from storepulse.streaming.chains import start_logs_to_daily_actives
from storepulse.streaming.orders import (
    start_order_states,
    start_overdue_orders,
    start_province_revenue,
    start_unmatched_report,
)
from storepulse.streaming.sales import start_sales, start_sales_in_any_order
from tests.support import (
    to_multiset,
    cells,
    change,
    list_data_files,
    create_df,
    from_epoch_millis,
    message,
    to_epoch_millis,
    format_timestamp,
)

NOON = to_epoch_millis("2024-03-15 12:00:00")
AS_OF = date(2024, 4, 1)
RECIPIENT = {"consignee": "Ann Example", "consignee_tel": "10012345678"}


def order(message_id, arrival_ms, order_id="o"):
    return message(
        message_id,
        ORDERS,
        arrival_ms,
        id=order_id,
        user_id="u",
        create_time=format_timestamp(arrival_ms),
        **RECIPIENT,
    )


def line(message_id, arrival_ms, line_id, order_id="o"):
    return message(
        message_id, LINES, arrival_ms, id=line_id, order_id=order_id, order_price="1.5"
    )


def process_all_available(queries):
    for query in queries:
        query.processAllAvailable()


@pytest.mark.parametrize("start", [start_sales, start_sales_in_any_order])
def test_sales_use_per_batch_user_snapshot_and_store_no_recipient_pii(
    spark, landing, warehouse, drain, tmp_path, start
):
    truncated_order = {**order(3, NOON), "payload": order(3, NOON)["payload"][:-1]}
    batches = [
        [line(1, NOON - 30 * MINUTE, "early")],
        [order(2, NOON), truncated_order],
        [
            order(4, NOON + MINUTE),
            line(5, NOON + 30 * MINUTE, "late"),
            line(6, NOON + 30 * MINUTE + 1, "too late"),
        ],
    ]
    for level, messages in enumerate(batches):
        landing.deliver(topic_messages=messages)
        users = create_df(spark, "user_info", [{"id": "u", "user_level": str(level)}])
        start(
            landing.stream("topic_messages"),
            lambda users=users: users,
            warehouse,
            drain,
            AS_OF,
        )
    assert to_multiset(
        warehouse.sales.read().select("order_detail_id", "user_level")
    ) == to_multiset([("early", "1"), ("late", "2")])

    stored_text = " ".join(
        str(pq.ParquetFile(path).read().to_pylist())
        for name in ("warehouse", "checkpoint")
        for path in list_data_files(tmp_path / name)
    )
    assert "not_object" in stored_text
    assert not [value for value in RECIPIENT.values() if value in stored_text]


def test_salted_join_keeps_initial_salt_count_across_restarts(
    spark, landing, warehouse, drain
):
    users = create_df(spark, "user_info", [{"id": "u"}])

    def run_job(num_salts):
        start_sales(
            landing.stream("topic_messages"),
            lambda: users,
            warehouse,
            replace(drain, join_salts=num_salts),
            AS_OF,
        )

    landing.deliver(topic_messages=[line(n, NOON, f"l{n}") for n in range(100)])
    run_job(16)
    landing.deliver(topic_messages=[order(100, NOON)])
    with pytest.raises(ValueError, match="16 join salts"):
        run_job(2)
    run_job(None)
    assert warehouse.sales.read().count() == 100


def test_unmatched_orders_and_lines_are_evicted_from_state(
    spark, landing, warehouse, live
):
    landing.deliver(
        topic_messages=[order(n, NOON, f"o{n}") for n in range(50)]
        + [line(50, NOON, "l", "missing")]
    )
    users = create_df(spark, "user_info", [{"id": "u"}])
    queries = start_sales(
        landing.stream("topic_messages"), lambda: users, warehouse, live, AS_OF
    )
    state_row_counts = []
    for step in (1, 2, 3):
        process_all_available(queries)
        state_row_counts.append(
            queries[-1].lastProgress["stateOperators"][0]["numRowsTotal"]
        )
        arrival_ms = NOON + step * 2 * HOUR
        landing.deliver(
            topic_messages=[
                order(100 * step, arrival_ms, f"p{step}"),
                line(100 * step + 1, arrival_ms, f"l{step}", f"p{step}"),
            ]
        )
    process_all_available(queries)
    assert state_row_counts[-1] < state_row_counts[0] / 10
    assert warehouse.sales.read().count() == 3


def test_unmatched_order_is_reported_only_after_timeout(landing, warehouse, live):
    landing.deliver(
        order_info=[{"id": "o", "change_ts": from_epoch_millis(NOON)}], order_detail=[]
    )
    query = start_unmatched_report(
        landing.stream("order_info"), landing.stream("order_detail"), warehouse, live
    )

    def get_unmatched_after(**rows_by_table):
        landing.deliver(**rows_by_table)
        query.processAllAvailable()
        return [row.row_id for row in warehouse.unmatched.read().collect()]

    assert (
        get_unmatched_after(
            order_info=[{"id": "p", "change_ts": from_epoch_millis(NOON + 30 * MINUTE)}]
        )
        == []
    )
    assert get_unmatched_after(
        order_info=[{"id": "q", "change_ts": from_epoch_millis(NOON + 31 * MINUTE)}]
    ) == ["o"]
    assert (
        get_unmatched_after(
            order_detail=[
                {"id": "l", "order_id": "o", "change_ts": from_epoch_millis(NOON)}
            ]
        )
        == []
    )


def test_heartbeat_marks_order_overdue_and_late_arriving_on_time_payment_clears_it(
    landing, warehouse, drain
):
    def get_overdue_after(entry):
        landing.deliver(change_feed=[entry])
        start_overdue_orders(landing.stream("change_feed"), warehouse, drain)
        return [
            (row.order_id, row.paid_late)
            for row in warehouse.overdue_orders.read().collect()
        ]

    deadline = NOON + 15 * MINUTE
    placed = cells(
        id="o", order_status="unpaid", expire_time=format_timestamp(deadline)
    )
    paid = cells(id="o", order_status="paid")
    assert get_overdue_after(change(1, "order_info", "INSERT", NOON, placed)) == []
    assert (
        get_overdue_after({"entry_id": 3, "change_ts": from_epoch_millis(deadline)})
        == []
    )
    assert get_overdue_after(
        {"entry_id": 4, "change_ts": from_epoch_millis(deadline, micros=1)}
    ) == [("o", False)]
    assert get_overdue_after(change(5, "order_info", "UPDATE", deadline + 1, paid)) == [
        ("o", True)
    ]
    assert get_overdue_after(change(2, "order_info", "UPDATE", deadline, paid)) == []


def test_column_added_mid_stream_is_preserved(spark, landing, warehouse, drain):
    landing.deliver(
        change_feed=[
            change(1, "order_info", "UPDATE", NOON, cells(id="o", gift_wrap="yes"))
        ]
    )
    snapshot = create_df(spark, "order_info", [{"id": "o", "user_id": "u"}])
    start_order_states(landing.stream("change_feed"), snapshot, warehouse, drain)
    (state,) = warehouse.order_states.read().collect()
    assert (state.user_id, state.other_columns) == (None, {"gift_wrap": "yes"})


def test_province_revenue_deduplicates_orders_by_earliest_message(
    spark, landing, warehouse, drain
):
    def get_totals_after(order_message):
        landing.deliver(topic_messages=[order_message])
        start_province_revenue(
            landing.stream("topic_messages"),
            create_df(spark, "provinces", []),
            warehouse,
            drain,
        )
        return (
            warehouse.province_revenue.read()
            .select("create_date", "order_count", "buyers")
            .collect()
        )

    assert (
        get_totals_after(order(2, NOON))
        == get_totals_after(order(3, NOON + 400 * DAY))
        == [("2024-03-15", 1, 1)]
    )
    assert get_totals_after(order(1, NOON - DAY)) == [("2024-03-14", 1, 1)]


def test_order_states_mask_name_and_phone(spark, landing, warehouse, drain):
    landing.deliver(
        change_feed=[
            change(1, "order_info", "INSERT", NOON, cells(id="new", **RECIPIENT))
        ]
    )
    snapshot = create_df(spark, "order_info", [{"id": "old", **RECIPIENT}])
    start_order_states(landing.stream("change_feed"), snapshot, warehouse, drain)
    written = spark.read.parquet(warehouse.order_states.path).select(*RECIPIENT)
    assert written.collect() == [("A**", "100****5678")] * 2


def test_daily_actives_handle_old_files_and_extreme_timestamps(
    landing, warehouse, drain
):
    for i, ts in enumerate((NOON * 1000, NOON, -(2**63))):
        existing_files = list_data_files(landing.folder)
        landing.deliver(topic_messages=[message(i, STARTUP, NOON, mid="m", ts=ts)])
        (new_file,) = list_data_files(landing.folder) - existing_files
        os.utime(new_file, (time.time() - i * 30 * 86_400,) * 2)
        start_daily_actives(landing.stream("topic_messages"), warehouse, drain)
    rows = warehouse.daily_actives.read().collect()
    assert {row.log_date for row in rows} == {
        "56173-09-18",
        "2024-03-15",
        "-292275055-05-16",
    }


def test_daily_actives_stream_merges_with_backfilled_date(
    spark, landing, warehouse, drain
):
    rebuild_daily_actives(
        create_df(spark, "startup_logs", [(1, NOON, "a"), (2, NOON, "b")]), warehouse
    )
    launches = [("a", NOON + 1), ("b", NOON - 1), ("c", NOON), ("a", NOON + DAY)]
    landing.deliver(
        topic_messages=[
            message(n, STARTUP, NOON, mid=mid, ts=ts)
            for n, (mid, ts) in enumerate(launches)
        ]
    )
    start_daily_actives(landing.stream("topic_messages"), warehouse, drain)
    assert to_multiset(
        warehouse.daily_actives.read().select("mid", "ts")
    ) == to_multiset([("a", NOON), *launches[1:]])


def test_daily_actives_use_configured_time_zone(landing, warehouse, drain):
    launches = [
        message(n, STARTUP, NOON, mid="m", ts=NOON + hours * HOUR)
        for n, hours in enumerate((3, 4, 5))
    ]
    landing.deliver(topic_messages=launches)
    start_daily_actives(
        landing.stream("topic_messages"), warehouse, drain, time_zone="Asia/Shanghai"
    )
    result = warehouse.daily_actives.read().select("log_date", "log_hour")
    assert to_multiset(result) == to_multiset(
        [("2024-03-15", "23"), ("2024-03-16", "00")]
    )


def test_first_launch_feed_emits_only_changes_and_retains_old_dates(
    landing, warehouse, drain
):
    def get_emitted_after(message_id, ts):
        emitted = []
        landing.deliver(
            topic_messages=[message(message_id, STARTUP, NOON, mid="m", ts=ts)]
        )
        messages = landing.stream("topic_messages")
        start_first_launch_feed(
            messages,
            lambda batch_df: emitted.extend(batch_df.collect()),
            warehouse,
            drain,
        )
        return [row.ts for row in emitted]

    assert get_emitted_after(1, NOON) == [NOON]
    assert get_emitted_after(2, NOON + 365 * DAY) == [NOON + 365 * DAY]
    assert get_emitted_after(3, NOON + HOUR) == get_emitted_after(4, None) == []
    assert get_emitted_after(5, NOON - HOUR) == [NOON - HOUR]
    assert [
        row.message_id
        for row in warehouse.quarantine("first_launch_feed").read().collect()
    ] == [4]


def test_chained_stages_can_start_with_empty_source(
    spark, landing, warehouse, live, tmp_path
):
    (tmp_path / "landing" / "raw_logs.parquet").mkdir(parents=True)
    topics = FolderTopics(spark, str(tmp_path / "topics"))
    queries = start_logs_to_daily_actives(
        landing.stream("raw_logs"), topics, warehouse, live, str(tmp_path / "archive")
    )
    process_all_available(queries)
    for request_id, ts in enumerate((NOON, NOON - HOUR)):
        landing.deliver(
            raw_logs=[
                {
                    "request_id": request_id,
                    "received_at": from_epoch_millis(ts),
                    "payload": '{"mid":"m"}',
                }
            ]
        )
        process_all_available(queries)
        assert to_multiset(
            warehouse.daily_actives.read().select("mid", "ts")
        ) == to_multiset([("m", ts)])
    assert spark.read.text(str(tmp_path / "archive")).count() == 2
