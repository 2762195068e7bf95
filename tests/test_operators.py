"""Tests comparing the generic operators with brute-force reference implementations."""

import random
from collections import Counter
from itertools import combinations, pairwise, permutations
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnull

from storepulse.operators import graph, similarity
from storepulse.operators.frequent import find_frequent_values
from storepulse.operators.itemsets import (
    find_frequent_itemsets,
    find_top_cooccurring_items,
)
from storepulse.operators.ordered import (
    SAMPLED,
    as_of,
    with_preceding_aggregates,
    time_slice,
    with_rank,
)
from storepulse.operators.similarity import find_similar_sets
from storepulse.operators.sliding import SlidingWindows
from storepulse.session import settings
from tests import brute_force
from tests.support import to_multiset, create_df


@pytest.fixture
def chance():
    return random.Random(7)


@pytest.mark.parametrize("sampled", [False, True])
def test_running_aggregates_carry_across_slices(spark, chance, sampled):
    positions = {
        chance.choice([-1, 1]) * chance.getrandbits(chance.choice([4, 24, 45, 62]))
        for _ in range(300)
    }
    rows = [
        (
            chance.choice(["hot", "hot", "cold", None]),
            pos,
            chance.choice([None, 1, -2, 9]),
        )
        for pos in sorted(positions)
    ]
    df = create_df(spark, "key STRING, at BIGINT, value BIGINT", rows)
    slices = SAMPLED if sampled else time_slice("at")
    result = with_preceding_aggregates(
        df,
        ["key"],
        ["at"],
        slices,
        total=(F.sum, col("value")),
        most=(F.max, col("value")),
    )
    expected = []
    for key, pos, value in rows:
        preceding = [
            v
            for k, other_pos, v in rows
            if k == key and other_pos < pos and v is not None
        ]
        expected.append(
            (
                key,
                pos,
                value,
                sum(preceding) if preceding else None,
                max(preceding, default=None),
            )
        )
    assert to_multiset(result) == to_multiset(expected)


def test_as_of_includes_equal_timestamps_and_preserves_all_rows(spark, chance):
    def generate_rows(count):
        return [
            (chance.choice([*"aab", None]), chance.randrange(-9, 9) * 200_000, n)
            for n in range(count)
        ]

    rows = [*generate_rows(40), ("no facts", 0, 0)]
    facts = generate_rows(25)
    dfs = create_df(spark, "key STRING, ms BIGINT, id INT", rows), create_df(
        spark, "key STRING, ms BIGINT, n INT", facts
    )
    expected = []
    for key, ms, row_id in rows:
        matched_values = [
            n
            for fact_key, fact_ms, n in facts
            if key is not None and fact_key == key and fact_ms <= ms
        ]
        expected.append(
            (key, ms, row_id, sum(matched_values) if matched_values else None)
        )
    assert to_multiset(
        as_of(*dfs, ["key"], "ms", total=(F.sum, col("n")))
    ) == to_multiset(expected)


@pytest.mark.parametrize("keys", [["key"], []])
def test_ranks_are_consecutive_across_range_partitions(spark, chance, keys):
    rows = [
        (chance.choice("aaab"), chance.randrange(5), row_id) for row_id in range(400)
    ]
    df = create_df(spark, "key STRING, score INT, id INT", rows)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        ranked = to_multiset(with_rank(df, keys, [desc("score"), "id"], "rank"))
    counts, expected = Counter(), []
    for row in sorted(rows, key=lambda row: (-row[1], row[2])):
        counts[row[: len(keys)]] += 1
        expected.append((*row, counts[row[: len(keys)]]))
    assert ranked == to_multiset(expected)


@pytest.mark.parametrize(("length", "slide"), [(50, 10), (10, 10), (60, 3)])
def test_sliding_window_counts_match_brute_force(spark, chance, length, slide):
    rows = [
        (
            chance.choice("ab"),
            chance.randrange(-150, 400),
            chance.choice([*"uvw", None]),
            n,
        )
        for n in range(80)
    ]
    rows += rows[:9]
    windows = SlidingWindows(length, slide)
    df = create_df(spark, "key STRING, ts BIGINT, value STRING, id INT", rows)
    distinct_cols = {"kinds": col("value"), "ids": col("id")}
    window_ranges = windows.counts(
        windows.place(df), ["key"], distinct_cols, {"blanks": isnull("value")}
    )
    expected = []
    for key in "ab":
        for end in range(-300, 600, slide):
            window_rows = [
                row for row in rows if row[0] == key and end - length <= row[1] < end
            ]
            if window_rows:
                values = [row[2] for row in window_rows]
                expected.append(
                    (
                        key,
                        end,
                        len(set(values) - {None}),
                        len(set(window_rows)),
                        values.count(None),
                    )
                )
    assert to_multiset(
        window_ranges.select("key", windows.each_end(), "kinds", "ids", "blanks")
    ) == to_multiset(expected)


def test_window_length_must_be_multiple_of_slide():
    with pytest.raises(ValueError, match="multiple"):
        SlidingWindows(10, 3)


def test_connected_components_of_long_chains_stars_and_cycles(spark, chance):
    chain = chance.sample(range(300), 300)
    edges = [
        *pairwise(chain),
        *((1000, leaf) for leaf in range(900, 990)),
        (500, 501),
        (501, 502),
        (502, 500),
        (7, 7),
    ]
    expected = {
        node: label
        for node, label in brute_force.connected_components(edges).items()
        if node != label
    }
    assert to_multiset(
        graph.label_connected_components(create_df(spark, "a INT, b INT", edges))
    ) == to_multiset(expected.items())


def test_finds_nearest_source_and_breaks_ties_by_smallest_id(spark, chance):
    edges = [(chance.randrange(60), chance.randrange(60)) for _ in range(70)] + list(
        pairwise([3, *range(100, 112)])
    )
    sources = [3, 17, 40, 999]
    result = graph.find_nearest_sources(
        create_df(spark, "a INT, b INT", edges),
        create_df(spark, "node INT", zip(sources)),
    )
    assert to_multiset(result) == to_multiset(
        (node, *nearest)
        for node, nearest in brute_force.nearest_sources(edges, sources).items()
    )


def test_k_core_iteratively_prunes_low_degree_nodes(spark):
    core_edges = [(device, account) for device in (1, 2) for account in (1, 2, 3)]
    chain_edges = [
        (device, device + step) for device in range(10, 16) for step in range(3)
    ]
    core = graph.find_k_core(
        create_df(spark, "mid INT, uid INT", core_edges + chain_edges + [(1, 10)]),
        {"mid": 3, "uid": 2},
    )
    assert to_multiset(core) == to_multiset(core_edges)


def test_finds_roots_of_deep_tree_and_excludes_cycles(spark):
    tree_edges = [(0, None), *((node, node - 1) for node in range(1, 70))]
    cyclic_edges = [
        (100, 100),
        (101, 102),
        (102, 101),
        (103, 101),
        (104, 105),
        (105, 106),
        (106, 104),
    ]
    roots = graph.find_tree_roots(
        create_df(
            spark, "node INT, parent INT", tree_edges + cyclic_edges + [(200, None)]
        )
    )
    assert to_multiset(roots) == to_multiset(
        [*((node, 0, node) for node in range(70)), (200, 200, 0)]
    )


@pytest.mark.parametrize(
    "edges",
    [
        [(0, 1, 1), (1, 0, 1), (2, 0, 5), (3, 3, 2), (4, 3, 1), (4, 2, 9)],
        [(node, node + 1, 1) for node in range(25)]
        + [(node, 0, 3) for node in range(30, 90)],
    ],
    ids=["traps", "dead end"],
)
def test_page_rank_converges_within_tolerance(spark, edges):
    ranks = dict(
        graph.page_rank(
            create_df(spark, "source INT, target INT, weight BIGINT", edges),
            tolerance=5e-4,
        ).collect()
    )
    assert ranks == pytest.approx(brute_force.page_rank(edges), rel=5e-4)


@pytest.mark.parametrize(("min_baskets", "small_basket"), [(2, 100), (2, 3), (3, 4)])
def test_frequent_itemsets_are_independent_of_basket_size_threshold(
    spark, chance, min_baskets, small_basket
):
    baskets = [
        sorted(chance.sample(range(11), chance.choice([1, 2, 3, 3, 6, 9])))
        for _ in range(18)
    ]
    basket_items = create_df(
        spark,
        "basket INT, item INT",
        [(n, item) for n, items in enumerate(baskets) for item in items],
    )
    counts = Counter(
        subset
        for items in baskets
        for size in (2, 3, 4)
        for subset in combinations(items, size)
    )
    expected = [
        (subset, count) for subset, count in counts.items() if count >= min_baskets
    ]
    assert to_multiset(
        find_frequent_itemsets(basket_items, min_baskets, 4, small_basket)
    ) == to_multiset(expected)


def test_large_basket_counts_towards_support_without_pair_explosion(spark):
    large_basket = spark.range(200_000).selectExpr("0L AS basket", "id AS item")
    basket_items = large_basket.union(
        create_df(spark, "basket BIGINT, item BIGINT", [(1, 5), (1, 6)])
    )
    single_item_baskets = large_basket.selectExpr("item + 2 AS basket", "item")
    assert to_multiset(
        find_frequent_itemsets(basket_items.union(single_item_baskets), 2, 3)
    ) == to_multiset([([5, 6], 2)])


@pytest.mark.parametrize("small_basket", [100, 4, 0])
def test_top_cooccurring_items_are_independent_of_basket_size_threshold(
    spark, chance, small_basket
):
    baskets = [
        chance.sample(range(30), chance.choice([1, 2, 3, 4, 8])) for _ in range(25)
    ]
    baskets += [range(40), range(5, 45), range(0, 60, 2), range(50, 60)]
    basket_items = create_df(
        spark,
        "basket INT, item INT",
        [(n, item) for n, items in enumerate(baskets) for item in items],
    )
    counts = Counter(pair for items in baskets for pair in permutations(items, 2))
    expected = []
    for item in range(60):
        ranked = sorted(
            (-count, other_item)
            for (base_item, other_item), count in counts.items()
            if base_item == item and count >= 2
        )
        expected += [
            (item, other_item, -count, rank)
            for rank, (count, other_item) in enumerate(ranked[:3], start=1)
        ]
    assert to_multiset(
        find_top_cooccurring_items(basket_items, 2, 3, small_basket)
    ) == to_multiset(expected)


def test_duplicate_large_baskets_do_not_cause_pair_explosion(spark):
    basket_items = spark.range(100_000).selectExpr(
        "explode(array(1, 2, 3)) AS basket", "id AS item"
    )
    assert to_multiset(
        find_top_cooccurring_items(basket_items, 2, 2)
        .groupBy("partner", "baskets")
        .count()
    ) == to_multiset([(0, 3, 99_999), (1, 3, 99_999), (2, 3, 2)])


@pytest.mark.parametrize("threshold", [0.3, 0.5, 1.0])
def test_similarity_join_finds_every_pair(spark, chance, threshold):
    sets = {
        set_id: {0, *chance.sample(range(12), chance.randrange(1, 7))}
        for set_id in range(60)
    }
    sets[60] = sets[max(sets, key=lambda set_id: len(sets[set_id]))]
    df = create_df(
        spark,
        "owner INT, member INT",
        [(set_id, member) for set_id in sets for member in sets[set_id]],
    )
    eligible_ids = [set_id for set_id in sets if len(sets[set_id]) >= 3]
    pairs = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(eligible_ids, 2)
    ]
    assert to_multiset(find_similar_sets(df, threshold, 3)) == to_multiset(
        pair for pair in pairs if pair[3] >= threshold
    )


def test_member_shared_by_all_sets_does_not_cause_pair_explosion(spark):
    df = spark.range(100_000).selectExpr(
        "id AS owner", "explode(array(-1, 2 * id, 2 * id + 1)) AS member"
    )
    assert find_similar_sets(df, 0.5).isEmpty()


def test_identical_sets_are_deduplicated_before_comparison(spark, monkeypatch):
    sets_expr = "array(array(1, 2, 3), array(1, 2, 3, 4), array(1, 8, 9))"
    df = spark.range(300).selectExpr(
        "id AS owner", f"explode({sets_expr}[id % 3]) AS member"
    )
    similar_pairs_spy = Mock(wraps=similarity._similar_pairs)
    monkeypatch.setattr(similarity, "_similar_pairs", similar_pairs_spy)
    result = (
        find_similar_sets(df, 0.5)
        .filter("first < second")
        .groupBy("shared", "similarity")
        .count()
    )
    assert to_multiset(result) == to_multiset(
        [(3, 1.0, 2 * 4950), (4, 1.0, 4950), (3, 0.75, 100 * 100)]
    )
    assert {row.owner for row in similar_pairs_spy.call_args.args[0].collect()} == {
        0,
        1,
        2,
    }


def test_frequent_value_estimates_stay_within_error_bound(spark):
    values = [str(value) for value in np.random.default_rng(3).zipf(1.2, 60_000)]
    df = create_df(
        spark,
        "filled STRING, empty STRING",
        [(value, None) for value in [*values, *[None] * 5000]],
    )
    estimates = {
        row.value: row.estimate
        for row in find_frequent_values(
            df.repartition(3), df.columns, 0.01, 0.005
        ).collect()
    }
    exact_counts = Counter(values)
    assert {value for value, count in exact_counts.items() if count >= 600} <= set(
        estimates
    )
    assert all(
        exact_counts[value] >= 300 and 0 <= exact_counts[value] - estimate <= 300
        for value, estimate in estimates.items()
    )
