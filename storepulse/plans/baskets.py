"""Market basket analysis: products that are frequently ordered together."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_distinct, size

from storepulse.operators.itemsets import (
    find_frequent_itemsets,
    find_top_cooccurring_items,
)
from storepulse.operators.keyed import join_aggregated
from storepulse.session import materialize


def _get_basket_items(order_lines: DataFrame) -> DataFrame:
    return materialize(
        order_lines.selectExpr("order_id AS basket", "sku_id AS item")
        .dropna()
        .distinct()
    )


def _count_baskets(basket_items: DataFrame) -> Column:
    return basket_items.agg(count_distinct("basket")).scalar()


def bundles(
    order_lines: DataFrame, min_baskets: int = 3, max_size: int = 5
) -> DataFrame:
    """Return the frequent itemsets found in at least ``min_baskets`` orders, with their support."""
    basket_items = _get_basket_items(order_lines)
    return find_frequent_itemsets(basket_items, min_baskets, max_size).select(
        col("items").alias("sku_ids"),
        size("items").alias("set_size"),
        "baskets",
        (col("baskets") / _count_baskets(basket_items)).alias("support"),
    )


def find_co_purchased_products(
    order_lines: DataFrame, min_baskets: int = 2, limit: int = 10
) -> DataFrame:
    """Return the top co-purchased products for each product, with confidence and lift."""
    basket_items = _get_basket_items(order_lines)
    top_pairs = find_top_cooccurring_items(basket_items, min_baskets, limit).toDF(
        "sku_id", "partner_sku_id", "baskets", "partner_rank"
    )
    item_counts = basket_items.groupBy("item").count()
    with_sku_count = top_pairs.join(item_counts.toDF("sku_id", "own"), "sku_id")
    pair_counts = join_aggregated(
        with_sku_count, item_counts.toDF("partner_sku_id", "theirs"), "partner_sku_id"
    )
    confidence = col("baskets") / col("own")
    lift = confidence / (col("theirs") / _count_baskets(basket_items))
    return pair_counts.select(
        "sku_id",
        "partner_sku_id",
        "partner_rank",
        "baskets",
        confidence.alias("confidence"),
        lift.alias("lift"),
    )
