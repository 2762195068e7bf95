"""Tests that compare iterative graph queries with brute-force reference implementations."""

from collections import Counter

import pytest

from storepulse.queries import behaviour, fraud
from tests import brute_force
from tests.support import assert_same_rows, to_multiset, sql

NODE_TYPES = ("device", "account")


def read_edges(folder):
    edges_sql = (
        "SELECT mid, uid FROM startup_logs UNION SELECT mid, uid FROM event_logs"
    )
    return [
        ((0, mid), (1, uid))
        for mid, uid in sql(folder, edges_sql).fetchall()
        if None not in (mid, uid)
    ]


def test_device_account_rings_match_connected_components(spark, folder):
    labels = brute_force.connected_components(read_edges(folder))
    sizes = Counter((node_type, label) for (node_type, _), label in labels.items())
    expected = [
        (NODE_TYPES[node_type], node_id, label[1], sizes[0, label], sizes[1, label])
        for (node_type, node_id), label in labels.items()
    ]
    assert_same_rows(
        to_multiset(fraud.device_account_rings(spark, folder)), to_multiset(expected)
    )


def test_abuse_risk_spread_matches_multi_source_shortest_paths(spark, folder):
    sources = [
        (0, mid)
        for (mid,) in sql(
            folder, "SELECT mid FROM device_reviews WHERE is_abuse"
        ).fetchall()
    ]
    reachable = brute_force.nearest_sources(read_edges(folder), sources)
    expected = [
        (NODE_TYPES[node_type], node_id, hops, source[1])
        for (node_type, node_id), (hops, source) in reachable.items()
    ]
    assert_same_rows(
        to_multiset(fraud.abuse_risk_spread(spark, folder)), to_multiset(expected)
    )


def test_dense_coupon_cores_match_bipartite_core(spark, folder):
    coupon_events = sql(
        folder,
        "SELECT DISTINCT log_id, mid, uid FROM event_logs WHERE event_id = 'coupon'",
    ).fetchall()
    coupon_counts = Counter(
        (mid, uid) for _, mid, uid in coupon_events if None not in (mid, uid)
    )
    core_edges, account_counts, device_counts = brute_force.bipartite_core(
        set(coupon_counts), 3, 2
    )
    expected = [
        (mid, uid, coupon_counts[mid, uid], account_counts[mid], device_counts[uid])
        for mid, uid in core_edges
    ]
    assert expected
    assert_same_rows(
        to_multiset(fraud.dense_coupon_cores(spark, folder)), to_multiset(expected)
    )


def test_page_importance_matches_pagerank(spark, folder):
    transitions = sql(
        folder,
        "SELECT page_id, next_page_id, count(DISTINCT log_id) FROM event_logs GROUP BY ALL",
    ).fetchall()
    transitions = [transition for transition in transitions if None not in transition]
    pages = behaviour.page_importance(spark, folder).collect()
    assert {page.page_id: page.importance for page in pages} == pytest.approx(
        brute_force.page_rank(transitions), rel=1e-3
    )
    assert sum(page.importance for page in pages) == pytest.approx(1)
    for page in pages:
        assert page.moves_in == sum(
            count for _, target, count in transitions if target == page.page_id
        )
        assert page.moves_out == sum(
            count for source, _, count in transitions if source == page.page_id
        )
