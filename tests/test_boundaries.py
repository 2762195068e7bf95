"""Boundary tests for each business rule, with hand-computed expected results."""

from decimal import Decimal

from storepulse.functions.times import DAY, HOUR, MINUTE, SECOND
from storepulse.queries import activity, behaviour, fraud, orders
from tests.awkward_shop import MIDNIGHT
from tests.support import (
    to_multiset,
    cells,
    change,
    from_epoch_millis,
    format_timestamp,
)


def events(*rows):
    """Build events for one device and product 7 from (uid, event type, milliseconds after midnight) tuples."""
    return [
        {
            "log_id": n,
            "mid": "m",
            "uid": uid,
            "event_id": event_type,
            "item_id": "7",
            "ts": MIDNIGHT + offset_ms,
        }
        for n, (uid, event_type, offset_ms) in enumerate(rows)
    ]


def make_purchases(*rows):
    """Build orders for two units of product 7 from (uid, milliseconds after midnight) tuples."""
    cdc_fields = {"change_ts": from_epoch_millis(MIDNIGHT)}
    line_fields = {"sku_id": "7", "order_price": "1.25", "sku_num": "2"}
    order_rows = [
        (str(n), uid, format_timestamp(MIDNIGHT + offset_ms))
        for n, (uid, offset_ms) in enumerate(rows)
    ]
    return {
        "order_info": [
            {
                "id": n,
                "user_id": uid,
                "create_time": time,
                "total_amount": "2.5",
                **cdc_fields,
            }
            for n, uid, time in order_rows
        ],
        "order_detail": [
            {"id": n, "order_id": n, **line_fields, **cdc_fields}
            for n, _, _ in order_rows
        ],
    }


def result(query, landing, **tables):
    landing.deliver(**tables)
    return to_multiset(query(landing.spark, landing.folder))


def test_funnel_includes_steps_up_to_one_day_after_first_click(landing):
    clicks = [
        (uid, "clickItem", offset_ms)
        for uid in "abcde"
        for offset_ms in (HOUR, 2 * HOUR)
    ]
    carts = zip(
        "abcde", ["addCart"] * 5, (HOUR, DAY + HOUR, DAY + HOUR + 1, HOUR - 1, 3 * HOUR)
    )
    purchases = make_purchases(
        ("a", DAY + HOUR),
        ("b", DAY + HOUR + SECOND),
        ("c", DAY),
        ("d", DAY),
        ("e", 2 * HOUR),
    )
    funnel = result(
        behaviour.shopping_funnel,
        landing,
        event_logs=events(*clicks, *carts),
        **purchases,
    )
    assert funnel == to_multiset([("2024-03-10", 5, 3, 1, 0.2)])


def test_order_line_is_attributed_to_latest_coupon_within_one_day(landing):
    coupon_events = events(
        *(("a", "coupon", offset_ms) for offset_ms in (-1, 0, DAY, DAY, DAY + 1)),
        ("b", "coupon", -1),
    )
    lines = result(
        behaviour.coupon_order_attribution,
        landing,
        event_logs=coupon_events,
        **make_purchases(("a", DAY), ("b", DAY)),
    )
    assert lines == to_multiset([("0", "a", "7", 3, "m", 0, 3, Decimal("2.50"))])


def test_alerted_orders_span_first_alert_window_to_one_day_after_last(landing):
    first_end, last_end = 6 * SECOND, 5 * MINUTE
    purchases = make_purchases(
        ("a", first_end - SECOND),
        ("a", first_end),
        ("b", last_end + DAY),
        ("b", last_end + DAY + SECOND),
        ("x", HOUR),
    )
    coupon_events = events(*((uid, "coupon", 0) for uid in "abc"))
    assert result(
        fraud.alerted_account_orders, landing, event_logs=coupon_events, **purchases
    ) == to_multiset(
        [
            ("1", "a", "m", MIDNIGHT + first_end, 1, Decimal("2.50")),
            ("2", "b", "m", MIDNIGHT + last_end, 1, Decimal("2.50")),
        ]
    )


def test_level_history_closes_version_on_delete_and_ignores_noop_update(landing):
    changes = [("UPDATE", "1"), ("UPDATE", "2"), ("DELETE", "2"), ("INSERT", "2")]
    feed = [
        change(n, "user_info", op, n, cells(id="u", user_level=level))
        for n, (op, level) in enumerate(changes, 1)
    ]
    history = result(
        orders.user_level_history,
        landing,
        user_info=[{"id": "u", "user_level": "1"}],
        change_feed=feed,
    )
    assert history == to_multiset(
        [
            ("u", 1, "1", None, from_epoch_millis(2)),
            ("u", 2, "2", from_epoch_millis(2), from_epoch_millis(3)),
            ("u", 3, "2", from_epoch_millis(4), None),
        ]
    )


def test_transition_duration_starts_at_first_repeated_status_and_percentiles_round_up(
    landing,
):
    updates = [
        (str(n), *update)
        for n in range(1, 12)
        for update in (("unpaid", 0), ("unpaid", 5), ("paid", 10 * n))
    ]
    feed = [
        change(n, "order_info", "UPDATE", ts, cells(id=order_id, order_status=status))
        for n, (order_id, status, ts) in enumerate(updates)
    ]
    transitions = result(
        orders.order_status_transitions, landing, change_feed=feed[::-1] + feed[:4]
    )
    assert transitions == to_multiset([("unpaid", "paid", 11, 60, 100, 110)])


def test_device_is_continuing_after_seven_days_and_returning_after_eight(landing):
    active_days = [("seven", 0), ("seven", 7), ("eight", 0), ("eight", 8)]
    launches = [
        {"log_id": n, "mid": mid, "ts": MIDNIGHT + day * DAY}
        for n, (mid, day) in enumerate(active_days)
    ]
    inactive_rows = [(f"2024-03-{day}", 0, 0, 0, 0) for day in range(11, 17)]
    assert result(
        activity.device_lifecycle, landing, startup_logs=launches
    ) == to_multiset(
        [
            ("2024-03-10", 2, 0, 0, 0),
            *inactive_rows,
            ("2024-03-17", 0, 1, 0, 1),
            ("2024-03-18", 0, 0, 1, 0),
        ]
    )


def test_rfm_scores_are_equal_for_ties_and_start_at_one(landing):
    purchases = make_purchases(
        ("a", DAY - SECOND),
        ("b", DAY),
        ("c", 2 * DAY - SECOND),
        ("d", 0),
        ("d", 3 * DAY),
    )
    assert result(orders.buyer_value_scores, landing, **purchases) == to_multiset(
        [
            ("a", 3, 1, Decimal("2.50"), 1, 1, 1),
            ("b", 2, 1, Decimal("2.50"), 2, 1, 1),
            ("c", 2, 1, Decimal("2.50"), 2, 1, 1),
            ("d", 0, 2, Decimal("5.00"), 4, 4, 4),
        ]
    )
