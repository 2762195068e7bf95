"""Tests that compare approximate aggregations with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations

import pytest

from storepulse.functions.times import DAY
from storepulse.plans import estimates
from storepulse.queries import activity, behaviour, orders
from tests.support import read_table, sql

LAUNCHES_SQL = "SELECT DISTINCT epoch_ms(ts)::DATE, area, mid FROM startup_logs WHERE mid IS NOT NULL"


def test_approx_active_devices_are_within_tolerance(spark, folder):
    devices = defaultdict(set)
    for day, area, mid in sql(folder, LAUNCHES_SQL).fetchall():
        devices[day, area].add(mid)
    exact_counts = {
        (str(day), area, span): len(
            set().union(
                *(devices.get((day - timedelta(n), area), ()) for n in range(span))
            )
        )
        for day, area in devices
        for span in (1, 7, 30)
    }
    rows = activity.approx_active_devices(spark, folder).collect()
    assert {tuple(row[:3]): row.devices for row in rows} == pytest.approx(
        exact_counts, rel=0.02, abs=1
    )


def test_approx_audience_overlap_matches_exact_counts(spark, folder):
    devices = defaultdict(set)
    for day, _, mid in sql(folder, LAUNCHES_SQL).fetchall():
        devices[str(day)].add(mid)
    exact_counts = [
        (a, b, len(devices[a] | devices[b]), len(devices[a] & devices[b]))
        for a, b in combinations(sorted(devices), 2)
    ]
    assert (
        sorted(map(tuple, activity.approx_audience_overlap(spark, folder).collect()))
        == exact_counts
    )


def test_sketches_stay_accurate_at_high_cardinality(spark):
    launches_df = spark.range(1_000_000).selectExpr(
        f"id % 2 * {DAY} AS ts",
        "string(id DIV 2 + id % 2 * 300000) AS mid",
        "'north' AS area",
    )
    overlap = estimates.estimate_audience_overlap(launches_df).first()
    assert (overlap.either_devices, overlap.shared_devices) == pytest.approx(
        (800_000, 200_000), abs=16_000
    )
    active_df = estimates.estimate_active_devices(
        estimates.build_device_sketches(launches_df)
    )
    second_day_df = active_df.filter(
        active_df.log_date == str(date(1970, 1, 2))
    ).select("span_days", "devices")
    assert dict(second_day_df.collect()) == pytest.approx(
        {1: 500_000, 7: 800_000, 30: 800_000}, rel=0.02
    )


def test_gap_percentiles_are_within_rank_error(spark, folder):
    gaps_sql = """
        SELECT DISTINCT l.id, epoch_us(o.change_ts) // 1000 AS ms, epoch_ms(ms)::DATE,
            abs(epoch_us(l.change_ts) // 1000 - ms)
        FROM order_detail l JOIN order_info o ON l.order_id = o.id ORDER BY 4
    """
    gaps = defaultdict(list)
    for *_, day, gap in sql(folder, gaps_sql).fetchall():
        gaps[str(day)].append(gap)
    rows = orders.approx_order_gap_quantiles(spark, folder).collect()
    assert sorted(row[:2] for row in rows) == [
        (day, p) for day in sorted(gaps) for p in (50, 90, 95, 99)
    ]
    for day, percentile, pair_count, gap in rows:
        assert pair_count == len(gaps[day])
        assert (
            bisect_left(gaps[day], gap) <= (percentile / 100 + 0.002) * pair_count + 1
        )
        assert (
            bisect_right(gaps[day], gap) >= (percentile / 100 - 0.002) * pair_count - 1
        )


def test_heavy_hitters_are_within_error_bounds(spark, folder):
    events = read_table(folder, "event_logs")
    heavy_hitters = behaviour.approx_heavy_hitters(spark, folder).collect()
    for column in estimates.TRAFFIC_COLUMNS:
        exact_counts = Counter(
            event[column] for event in events if event[column] is not None
        )
        total, approx_counts = exact_counts.total(), {
            row.field_value: row.event_count
            for row in heavy_hitters
            if row.field_name == column
        }
        assert {
            value for value, count in exact_counts.items() if count >= 0.002 * total
        } <= set(approx_counts)
        assert all(
            exact_counts[value] >= 0.001 * total >= abs(exact_counts[value] - count)
            for value, count in approx_counts.items()
        )
