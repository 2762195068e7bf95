"""Tests that micro-batch cost does not grow with a job's history.

Each job ingests the edge-case shop dataset. Its output files are then corrupted, and a few more rows
arrive for the same devices and orders. The job must process them using only its keyed state.
"""

import pytest

from storepulse.functions.times import DAY, MINUTE
from storepulse.sources.topics import EVENT, LINES, ORDERS, STARTUP
from storepulse.streaming.events import start_sessions
from tests.awkward_shop import MIDNIGHT
from tests.support import cells, change, list_data_files, message, format_timestamp

# Event times for the incremental rows. Jobs that read stored results near a row's event time use a date with no data.
LATER = MIDNIGHT + 99 * DAY
EVENT_TIMES_BY_JOB = {
    **dict.fromkeys(
        ["dau_job", "stream_new_devices", "coupon_alert_job", "stream_unpaid_orders"],
        MIDNIGHT,
    ),
    **dict.fromkeys(["sale_detail_job", "change_feed_to_sale_detail"], MIDNIGHT),
    **dict.fromkeys(
        ["stream_province_revenue", "stream_headline_totals", "stream_trending_items"],
        LATER,
    ),
    "stream_device_sessions": LATER,
}


def make_incremental_rows(ms):
    order = {"id": "one more", "user_id": "1", "create_time": format_timestamp(ms)}
    line = {"id": "x", "order_id": "one more"}
    payloads = {
        STARTUP: {"mid": "newcomer"},
        EVENT: {"mid": "newcomer", "eventId": "coupon"},
        ORDERS: order,
        LINES: line,
    }
    unpaid_order = cells(
        **order, order_status="unpaid", expire_time=format_timestamp(ms)
    )
    return {
        "topic_messages": [
            message(10**9 + n, topic, ms, ts=ms, **payloads[topic])
            for n, topic in enumerate(payloads)
        ],
        "change_feed": [change(10**9, "order_info", "INSERT", ms, unpaid_order)],
        "event_logs": [
            {
                "log_id": 10**9,
                "mid": "hot",
                "uid": "1",
                "event_id": "clickItem",
                "item_id": "1",
                "ts": ms,
            }
        ],
    }


def corrupt_files(paths):
    for path in paths:
        path.write_text("made unreadable for the test")


def test_long_running_session_updates_from_stored_aggregates_only(
    landing, warehouse, drain
):
    events = [
        {"log_id": n, "mid": "m", "uid": str(n % 250), "ts": MIDNIGHT + n * 20 * MINUTE}
        for n in range(252)
    ]
    for batch in (events[:249], events[248:]):
        landing.deliver(event_logs=batch)
        start_sessions(landing.stream("event_logs"), warehouse, drain)
        corrupt_files(list_data_files(drain.checkpoint))
    assert warehouse.sessions.read().select(
        "start_ts", "event_count", "accounts"
    ).collect() == [(MIDNIGHT, 252, 250)]
