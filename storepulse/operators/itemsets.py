"""Exact frequent itemsets and co-occurrence counts over ``basket_items``, distinct ``(basket, item)`` rows.

MLlib's FP-growth has no maximum itemset size, so a few identical wholesale orders would make it enumerate
all their subsets. Here only frequent itemsets are extended, one item at a time. Small baskets generate the
candidates, which bounds the fan-out; large baskets are only probed, wherever that keeps the result exact.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from storepulse.operators.keyed import join_aggregated, top_n_per_key
from storepulse.session import materialize, materialize_with_metrics

# Baskets with more items than this are treated as large.
MAX_SMALL_BASKET_SIZE = 100


def find_frequent_itemsets(
    basket_items: DataFrame,
    min_support: int,
    max_size: int,
    size_threshold: int = MAX_SMALL_BASKET_SIZE,
) -> DataFrame:
    """Find itemsets of 2 to ``max_size`` items that occur in at least ``min_support`` baskets.

    Returns the sorted ``items`` and their support count, ``baskets``.
    """
    # Each row is one occurrence of an itemset in a basket: ``prefix`` plus ``item``, the largest element.
    itemsets = basket_items.selectExpr(
        "basket", "slice(array(item), 1, 0) AS prefix", "item"
    )
    results, has_large = [], True
    for size in range(1, max_size):
        frequent = join_aggregated(
            itemsets, _filter_by_min_support(itemsets, min_support), ["prefix", "item"]
        )
        frequent, metrics = materialize_with_metrics(frequent, rows=count("*"))
        if size > 1:
            results.append(frequent.select("prefix", "item", "baskets").distinct())
        frequent = frequent.drop("baskets")
        large_groups = _find_large_groups(
            frequent, ["basket", "prefix"], size_threshold
        )
        has_large = has_large and not large_groups.isEmpty()
        pairs = (
            _generate_candidate_pairs(
                frequent, large_groups, min_support, size_threshold
            )
            if has_large
            else _generate_item_pairs(frequent, frequent)
        )
        itemsets = pairs.selectExpr(
            "basket", "array_append(prefix, item) AS prefix", "other AS item"
        )
        if not metrics["rows"]:
            break
    all_itemsets = reduce(
        DataFrame.union, results, _filter_by_min_support(itemsets, min_support)
    )
    return all_itemsets.selectExpr("array_append(prefix, item) AS items", "baskets")


def find_top_cooccurring_items(
    basket_items: DataFrame,
    min_support: int,
    limit: int,
    size_threshold: int = MAX_SMALL_BASKET_SIZE,
) -> DataFrame:
    """Return the top ``limit`` co-occurring items for each ``item``, as ``partner``, shared ``baskets`` and ``rank``.

    Ties go to the smaller partner, and a pair must occur in at least ``min_support`` baskets.
    """
    large_baskets = _find_large_groups(basket_items, ["basket"], size_threshold)
    has_large = not large_baskets.isEmpty()
    small_basket_items = (
        join_aggregated(basket_items, large_baskets, "basket", "left_anti")
        if has_large
        else basket_items
    )
    pairs = small_basket_items.join(
        small_basket_items.withColumnRenamed("item", "partner"), "basket"
    ).filter("item < partner")
    pair_counts = pairs.groupBy("item", "partner").agg(count("*").alias("baskets"))
    if has_large:
        large_basket_items = materialize(
            join_aggregated(basket_items, large_baskets, "basket", "left_semi")
        )
        fingerprints = _fingerprint_items(large_basket_items)
        candidates = _symmetrize_pairs(
            _add_large_basket_counts(pair_counts, large_basket_items, fingerprints)
        ).union(
            _find_top_large_basket_partners(
                large_basket_items, fingerprints, min_support, limit, size_threshold
            )
        )
        pair_counts = candidates.groupBy("item", "partner").agg(
            F.max("baskets").alias("baskets")
        )
    else:
        pair_counts = _symmetrize_pairs(pair_counts)
    return top_n_per_key(
        pair_counts.filter(col("baskets") >= min_support),
        ["item"],
        [desc("baskets"), "partner"],
        limit,
        "rank",
    )


def _find_large_groups(
    df: DataFrame, keys: list[str], size_threshold: int
) -> DataFrame:
    return (
        df.groupBy(*keys)
        .agg(count("*").alias("size"))
        .filter(col("size") > size_threshold)
    )


def _filter_by_min_support(itemsets: DataFrame, min_support: int) -> DataFrame:
    return (
        itemsets.groupBy("prefix", "item")
        .agg(count("*").alias("baskets"))
        .filter(col("baskets") >= min_support)
    )


def _generate_item_pairs(
    left: DataFrame, right: DataFrame, *extra_join_keys: str
) -> DataFrame:
    joined = left.join(
        right.withColumnRenamed("item", "other"), ["basket", "prefix", *extra_join_keys]
    )
    return joined.filter("item < other").select("basket", "prefix", "item", "other")


def _generate_candidate_pairs(
    itemsets: DataFrame, large_groups: DataFrame, min_support: int, bucket_size: int
) -> DataFrame:
    """Return every occurrence of each potentially frequent pair, without self-joining the largest baskets.

    Uses prefix filtering: a pair in ``min_support`` baskets still shares one after each item's
    ``min_support - 1`` largest baskets are excluded. Those baskets generate no candidates and are only
    probed for pairs generated elsewhere. The rest of a large basket is salted to spread it across tasks.
    """
    small_basket_items = join_aggregated(
        itemsets, large_groups, ["basket", "prefix"], "left_anti"
    )
    large_basket_items = materialize(
        join_aggregated(itemsets, large_groups, ["basket", "prefix"])
    )
    excluded = top_n_per_key(
        large_basket_items,
        ["prefix", "item"],
        [desc("size"), "basket"],
        min_support - 1,
        "place",
    )
    remaining = large_basket_items.join(
        excluded, ["basket", "prefix", "item"], "left_anti"
    )

    num_buckets = ceil(col("size") / max(bucket_size, 1))
    salted_pairs = _generate_item_pairs(
        remaining.withColumn("tile", pmod(xxhash64("item"), num_buckets) + 1),
        remaining.withColumn("tile", explode(sequence(lit(1), num_buckets))),
        "tile",
    )
    pairs = materialize(
        _generate_item_pairs(small_basket_items, small_basket_items).union(salted_pairs)
    )

    candidates = pairs.drop("basket").distinct()
    item_excluded = candidates.join(excluded, ["prefix", "item"]).join(
        large_basket_items.withColumnRenamed("item", "other"),
        ["basket", "prefix", "other"],
        "left_semi",
    )
    only_other_excluded = candidates.join(
        excluded.withColumnRenamed("item", "other"), ["prefix", "other"]
    ).join(remaining, ["basket", "prefix", "item"], "left_semi")
    return pairs.union(item_excluded.select(pairs.columns)).union(
        only_other_excluded.select(pairs.columns)
    )


def _symmetrize_pairs(pair_counts: DataFrame) -> DataFrame:
    return pair_counts.selectExpr(
        "stack(2, item, partner, partner, item) AS (item, partner)", "baskets"
    )


def _fingerprint_items(large_basket_items: DataFrame) -> DataFrame:
    """Return each item's large-basket count (``held``) and a 128-bit fingerprint of those baskets (``group``)."""
    fingerprint = array(*(bit_xor(xxhash64(lit(seed), "basket")) for seed in range(2)))
    return materialize(
        large_basket_items.groupBy("item").agg(
            count("*").alias("held"), fingerprint.alias("group")
        )
    )


def _add_large_basket_counts(
    pair_counts: DataFrame, large_basket_items: DataFrame, fingerprints: DataFrame
) -> DataFrame:
    """Add large-basket co-occurrences to each pair's count by probing the baskets of its less frequent item."""
    partner_counts = fingerprints.selectExpr("item AS partner", "held AS partner_held")
    lookups = (
        pair_counts.join(fingerprints, "item")
        .join(partner_counts, "partner")
        .selectExpr(
            "IF(held <= partner_held, item, partner) AS item",
            "IF(held <= partner_held, partner, item) AS partner",
        )
    )
    cooccurrences = lookups.join(large_basket_items, "item").join(
        large_basket_items.withColumnRenamed("item", "partner"),
        ["basket", "partner"],
        "left_semi",
    )
    combined = pair_counts.union(
        cooccurrences.selectExpr(
            "least(item, partner)", "greatest(item, partner)", "1L"
        )
    )
    return combined.groupBy("item", "partner").agg(F.sum("baskets").alias("baskets"))


def _find_top_large_basket_partners(
    large_basket_items: DataFrame,
    fingerprints: DataFrame,
    min_support: int,
    limit: int,
    size_threshold: int,
) -> DataFrame:
    """Find the partners that could reach the top ``limit`` through large baskets alone.

    Items in the same set of large baskets have identical counts, so one representative is counted per
    group, and only a group's first ``limit + 1`` items can be top partners. A repeated wholesale order
    therefore yields a few rows per item instead of all its pairs.
    """
    frequent_items = fingerprints.filter(col("held") >= min_support)
    top_members = materialize(
        top_n_per_key(frequent_items, ["group"], ["item"], limit + 1, "place")
    )
    representatives = top_members.filter("place = 1").selectExpr(
        "item AS head", "group", "held"
    )
    representative_rows = large_basket_items.join(
        representatives.selectExpr("head AS item"), "item", "left_semi"
    )
    group_pairs = find_frequent_itemsets(
        representative_rows, min_support, 2, size_threshold
    ).selectExpr(
        "stack(2, items[0], items[1], items[1], items[0]) AS (head, partner_head)",
        "baskets",
    )
    candidates = group_pairs.union(representatives.select("head", "head", "held")).join(
        top_members.join(representatives, "group").selectExpr(
            "head AS partner_head", "item AS partner"
        ),
        "partner_head",
    )
    top_partners = top_n_per_key(
        candidates, ["head"], [desc("baskets"), "partner"], limit + 1, "place"
    )
    item_partners = join_aggregated(
        frequent_items.join(representatives, "group"), top_partners, "head"
    ).filter("item <> partner")
    return item_partners.select("item", "partner", "baskets")
