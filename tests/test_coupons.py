"""Tests for the coupon abuse rule and the streaming alert jobs."""

import time
from dataclasses import replace
from itertools import pairwise

import pytest

from storepulse.functions.times import DAY, MINUTE, SECOND
from storepulse.plans import coupons
from storepulse.queries.fraud import sliding_event_window
from storepulse.sources.topics import EVENT
from storepulse.streaming.alerts import start_coupon_alerts, start_arrival_time_alerts
from tests.support import (
    assert_same_rows,
    to_multiset,
    create_df,
    message,
    to_epoch_millis,
    sql,
)

START = to_epoch_millis("2024-01-01 00:00:00")
OUT_OF_RANGE_TIMESTAMPS = (START * 1000, 2**63 - 1, -(2**63))
THREE_ACCOUNTS = [(10, "coupon", "1"), (20, "coupon", "2"), (30, "coupon", "3")]

# Each case: one device's events as (second, event type, uid), expected alert window count, expected alert count.
CASES = {
    "three accounts": (THREE_ACCOUNTS, 46, 6),
    "a cart changes nothing": ([*THREE_ACCOUNTS, (15, "addCart", "1")], 46, 6),
    "a guest's click cancels": ([*THREE_ACCOUNTS, (15, "clickItem", None)], 0, 0),
    "a later click ends it": ([*THREE_ACCOUNTS, (100, "clickItem", "1")], 11, 2),
    "an account twice": ([*THREE_ACCOUNTS[:2], (30, "coupon", "1")], 0, 0),
    "a guest is no account": ([*THREE_ACCOUNTS[:2], (30, "coupon", None)], 0, 0),
    "just within five minutes": (
        [(0, "coupon", "1"), (150, "coupon", "2"), (299, "coupon", "3")],
        1,
        1,
    ),
    "exactly five minutes": (
        [(0, "coupon", "1"), (150, "coupon", "2"), (300, "coupon", "3")],
        0,
        0,
    ),
}


def make_event_messages(events, first_id=0, mid="m", delay=0):
    return [
        message(
            n,
            EVENT,
            START + second * SECOND + delay,
            mid=mid,
            uid=uid,
            eventId=event_type,
            itemId=7,
            ts=START + second * SECOND,
        )
        for n, (second, event_type, uid) in enumerate(events, first_id)
    ]


def test_coupon_rule_produces_expected_window_and_alert_counts(spark):
    case_events = [
        (name, *event) for name, (events, _, _) in CASES.items() for event in events
    ]
    rows = [
        {
            "log_id": n,
            "mid": name,
            "ts": START + second * SECOND,
            "event_id": event_type,
            "uid": uid,
        }
        for n, (name, second, event_type, uid) in enumerate(case_events)
    ]
    candidates_df = coupons.get_candidate_events(create_df(spark, "event_logs", rows))
    window_counts = to_multiset(coupons.find_alert_windows(candidates_df).select("mid"))
    alert_counts = to_multiset(coupons.build_alerts(candidates_df).select("mid"))
    assert {
        name: (window_counts[(name,)], alert_counts[(name,)]) for name in CASES
    } == {name: case[1:] for name, case in CASES.items()}


def test_slide_interval_must_evenly_divide_one_minute():
    with pytest.raises(ValueError, match="slide"):
        coupons.CouponRule(slide_seconds=7)


def test_sliding_window_counts_match_brute_force(spark, awkward_folder):
    expected_sql = """
        SELECT mid, (ts // 6000 + range) * 6000, count(DISTINCT uid) FILTER (event_id = 'coupon'),
            count(DISTINCT item_id) FILTER (event_id = 'coupon'), count(*), count(*) FILTER (event_id = 'clickItem')
        FROM (SELECT DISTINCT * FROM event_logs WHERE mid IS NOT NULL), range(1, 51) GROUP BY ALL
    """
    ranges_df = sliding_event_window(spark, awkward_folder)
    windows_df = ranges_df.select(
        "mid", coupons.DEFAULT_RULE.windows.each_end(), *ranges_df.columns[3:]
    )
    assert_same_rows(
        to_multiset(windows_df),
        to_multiset(sql(awkward_folder, expected_sql).fetchall()),
    )
    for prev, curr in pairwise(sorted(ranges_df.collect())):
        assert (prev.mid, prev.last_end + 6000, *prev[3:]) != (
            curr.mid,
            curr.first_end,
            *curr[3:],
        )


def test_alert_state_survives_restarts_and_late_click_retracts_alert(
    landing, warehouse, drain, capsys
):
    def run_alert_job(messages):
        landing.deliver(topic_messages=messages)
        start_coupon_alerts(
            landing.stream("topic_messages"), warehouse, replace(drain, preview=True)
        )
        return warehouse.coupon_alerts.read().collect()

    out_of_range_messages = [
        message(5 + n, EVENT, START, mid="m", eventId="coupon", ts=ts)
        for n, ts in enumerate(OUT_OF_RANGE_TIMESTAMPS)
    ]
    assert not run_alert_job(
        [
            *make_event_messages(THREE_ACCOUNTS[:2]),
            *out_of_range_messages,
            message(9, EVENT, START, ts=START),
        ]
    )
    alerts = run_alert_job(make_event_messages(THREE_ACCOUNTS[2:], first_id=10))
    assert [(alert.uids, alert.item_ids, alert.events) for alert in alerts] == [
        (["1", "2", "3"], ["7"], ["coupon"] * 3)
    ] * 6
    assert alerts[0].doc_id in capsys.readouterr().out
    assert not run_alert_job(
        make_event_messages([(15, "clickItem", "1")], first_id=20, delay=2 * DAY)
    )
    assert to_multiset(
        warehouse.quarantine("coupon_alerts").read().select("message_id", "reason")
    ) == to_multiset([(9, "missing_key")])


def test_instant_alerts_use_arrival_time_and_are_never_retracted(
    landing, warehouse, drain
):
    def run_alert_job(messages):
        landing.deliver(topic_messages=messages)
        start_arrival_time_alerts(landing.stream("topic_messages"), warehouse, drain)
        return warehouse.instant_alerts.read().collect()

    burst_messages = [
        message(n, EVENT, START + n, mid="m", uid=n, eventId="coupon", ts=n * DAY)
        for n in range(3)
    ]
    staggered_messages = [
        message(
            10 + n,
            EVENT,
            START - n * 4 * MINUTE,
            mid="slow",
            uid=n,
            eventId="coupon",
            ts=0,
        )
        for n in range(3)
    ]
    assert not run_alert_job(staggered_messages + burst_messages[:2])

    job_start_ms = time.time() * SECOND
    (alert,) = run_alert_job(burst_messages[2:])
    assert (alert.doc_id, alert.uids, alert.window_end) == (
        f"m:{START // MINUTE}",
        ["0", "1", "2"],
        START + 6 * SECOND,
    )
    assert job_start_ms <= alert.ts <= time.time() * SECOND
    assert run_alert_job(make_event_messages([(1, "clickItem", "1")], first_id=20)) == [
        alert
    ]


def test_instant_alert_fires_after_click_expires_from_window(landing, warehouse, drain):
    for messages, expected in (
        (make_event_messages([(0, "clickItem", "1"), *THREE_ACCOUNTS]), []),
        (
            make_event_messages([(301, "addCart", "9")], first_id=10, mid="another"),
            [("m",)],
        ),
    ):
        landing.deliver(topic_messages=messages)
        start_arrival_time_alerts(landing.stream("topic_messages"), warehouse, drain)
        assert to_multiset(
            warehouse.instant_alerts.read().select("mid")
        ) == to_multiset(expected)


def test_two_bursts_in_one_batch_both_raise_instant_alerts(landing, warehouse, drain):
    later_burst = [
        (second + 3600, event_type, f"1{uid}")
        for second, event_type, uid in THREE_ACCOUNTS
    ]
    landing.deliver(topic_messages=make_event_messages(THREE_ACCOUNTS + later_burst))
    start_arrival_time_alerts(landing.stream("topic_messages"), warehouse, drain)
    alerts = warehouse.instant_alerts.read().orderBy("window_end").collect()
    assert [alert.uids for alert in alerts] == [["1", "2", "3"]] * 6 + [
        ["11", "12", "13"]
    ]
