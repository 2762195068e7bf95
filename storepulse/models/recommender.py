"""Recommend products using implicit-feedback matrix factorization (alternating least squares).

Training uses every purchase and never generates purchase pairs. The model is two tables of non-negative
vectors: user factors (``tastes``) and item factors (``traits``). Candidates are the top products of
each buyer's top factors, so a buyer is never scored against the whole catalogue.
Most products have too few buyers for reliable item factors, so the predicted preference is weighted by
the square root of the product's share of buyers.
"""

from datetime import date

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    posexplode,
    sequence,
    sqrt,
    transform,
    when,
)

from storepulse.functions.times import DAY, to_epoch_day
from storepulse.models.binary import SCORE_DECIMALS
from storepulse.operators.keyed import top_n_per_key
from storepulse.operators.ordered import with_rank
from storepulse.session import ScratchStore, materialize

ALS_PARAMS = {
    "rank": 48,
    "alpha": 2.0,
    "regParam": 0.1,
    "maxIter": 6,
    "implicitPrefs": True,
    "nonnegative": True,
}
# Added to every predicted preference, so ranking falls back to popularity when the user factors give no signal.
BASE_FIT = 0.1
FACTORS_PER_BUYER = 4
PRODUCTS_PER_FACTOR = 25
PURCHASES_PER_BLOCK = 500_000
# Number of most popular products to broadcast. The rest use a shuffle join.
BESTSELLERS = 10_000


def get_first_purchases(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return one row per buyer and product, with the timestamp of the first order as ``bought``."""
    buyers = (
        orders.selectExpr(
            "id AS order_id", "user_id", "unix_millis(change_ts) AS bought"
        )
        .dropna()
        .distinct()
    )
    purchases = (
        lines.select("order_id", "sku_id").dropna().distinct().join(buyers, "order_id")
    )
    return purchases.groupBy("user_id", "sku_id").agg(F.min("bought").alias("bought"))


def build_buyer_histories(purchases: DataFrame) -> DataFrame:
    """Number each buyer's purchases chronologically as ``step``."""
    return materialize(
        with_rank(purchases, ["user_id"], ["bought", "sku_id"], "step").drop("bought")
    )


def train(histories: DataFrame, model_path: str) -> None:
    """Train the model on the output of ``build_buyer_histories`` and save it.

    With many ALS blocks, the least significant digits can vary between runs.
    """
    purchase_count, buyer_count = histories.agg(
        count("*"), count_if(col("step") == 1)
    ).first()
    num_blocks = 1 + purchase_count // PURCHASES_PER_BLOCK
    with ScratchStore() as scratch:
        buyers = scratch.keep(
            with_rank(
                histories.filter("step = 1").select("user_id"), [], ["user_id"], "user"
            )
        )
        products = scratch.keep(
            with_rank(
                histories.groupBy("sku_id").count(),
                [],
                [desc("count"), "sku_id"],
                "item",
            )
        )
        user_factors = item_factors = histories.sparkSession.range(0).withColumn(
            "features", array(lit(0).cast("float"))
        )
        if purchase_count:
            ratings = (
                histories.join(buyers, "user_id")
                .join(products, "sku_id")
                .selectExpr("user", "item", "1F rating")
            )
            als = ALS(
                **ALS_PARAMS, numUserBlocks=num_blocks, numItemBlocks=num_blocks, seed=0
            )
            model = als.fit(
                ratings.repartition(num_blocks, "user", "item").sortWithinPartitions(
                    "user", "item"
                )
            )
            user_factors, item_factors = model.userFactors, model.itemFactors
        buyers.join(user_factors.toDF("user", "tastes"), "user").drop(
            "user"
        ).write.parquet(f"{model_path}/buyers")
        products.join(item_factors.toDF("item", "traits"), "item").selectExpr(
            "sku_id",
            "item AS popularity_rank",
            f"count / {max(buyer_count, 1)} AS share",
            "traits",
        ).write.parquet(f"{model_path}/products")


def get_popular_candidates(
    histories: DataFrame,
    products: DataFrame,
    limit: int,
    broadcast_limit: int = BESTSELLERS,
) -> DataFrame:
    """Return the n + ``limit`` most popular products for a buyer of n products, so at least ``limit`` are new to them.

    The top ranks are hot keys requested by every buyer, so they use a broadcast join. A lower rank is
    requested only by buyers of about that many products, who are too few to skew the shuffle join.
    """
    ranks = sequence(
        when(col("step") == 1, 1).otherwise(col("step") + limit), col("step") + limit
    )
    requested_ranks = histories.select(
        "user_id", explode(ranks).alias("popularity_rank")
    )
    ranked = products.select("popularity_rank", "sku_id")
    is_bestseller = col("popularity_rank") <= broadcast_limit
    bestsellers = requested_ranks.join(
        broadcast(ranked.filter(is_bestseller)), "popularity_rank"
    )
    return bestsellers.union(
        requested_ranks.filter(~is_bestseller).join(ranked, "popularity_rank")
    ).select("user_id", "sku_id")


def recommend(histories: DataFrame, model_path: str, limit: int = 10) -> DataFrame:
    """Return each buyer's top-scoring products under the saved model, excluding those already purchased."""
    buyers, products = (
        histories.sparkSession.read.parquet(f"{model_path}/{name}")
        for name in ("buyers", "products")
    )
    weighted_factors = transform("traits", lambda x: x * sqrt("share"))
    item_factors = products.select(
        "sku_id", posexplode(weighted_factors).alias("factor", "strength")
    )
    # Broadcast: the model's rank bounds the size, and shuffling on so few factors would leave most tasks idle.
    top_products = broadcast(
        top_n_per_key(
            item_factors,
            ["factor"],
            [desc("strength"), "sku_id"],
            PRODUCTS_PER_FACTOR,
            "place",
        )
    )
    ranked_factors = expr(
        "sort_array(transform(tastes, (taste, n) -> struct(taste, n AS factor)), false).factor"
    )
    factor_candidates = buyers.withColumn(
        "factor", explode(F.slice(ranked_factors, 1, FACTORS_PER_BUYER))
    ).join(top_products, "factor")

    candidates = (
        factor_candidates.select("user_id", "sku_id")
        .union(get_popular_candidates(histories, products, limit))
        .distinct()
    )
    unpurchased = candidates.join(histories, ["user_id", "sku_id"], "left_anti").join(
        products, "sku_id"
    )
    preference = expr(
        "aggregate(zip_with(tastes, traits, (a, b) -> a * b), 0D, (total, term) -> total + term)"
    )
    scored = unpurchased.join(buyers, "user_id").withColumn(
        "score", F.round((preference + BASE_FIT) * sqrt("share"), SCORE_DECIMALS)
    )
    recommendations = top_n_per_key(
        scored, ["user_id"], [desc("score"), "sku_id"], limit, "item_rank"
    )
    return recommendations.select("user_id", "item_rank", "sku_id", "score")


def compute_hit_rate(
    recommendations: DataFrame, histories: DataFrame, holdout_purchases: DataFrame
) -> DataFrame:
    """Return the hit rate as one row: the share of known buyers in the holdout set who bought a recommended product."""
    test_purchases = holdout_purchases.join(
        histories.filter("step = 1"), "user_id", "left_semi"
    )
    outcomes = test_purchases.join(
        recommendations, ["user_id", "sku_id"], "left"
    ).groupBy("user_id")
    return outcomes.agg(bool_or(isnotnull("item_rank")).alias("hit")).selectExpr(
        "count(*) AS test_buyers",
        "count_if(hit) AS hits",
        "try_divide(count_if(hit), count(*)) AS hit_rate",
    )


def recommend_products(
    orders: DataFrame, lines: DataFrame, before: date, folder: str
) -> DataFrame:
    """Recommend ten products to everyone who bought ``before`` the cutoff date, training only on those purchases.

    Writes the ``model``, the ``recommendations`` and their ``quality`` metrics on later purchases to ``folder``.
    """
    purchases = materialize(get_first_purchases(orders, lines))
    is_before_cutoff = col("bought") < to_epoch_day(before) * DAY
    histories = build_buyer_histories(purchases.filter(is_before_cutoff))
    train(histories, f"{folder}/model")
    recommend(histories, f"{folder}/model").write.parquet(f"{folder}/recommendations")
    recommendations = orders.sparkSession.read.parquet(f"{folder}/recommendations")
    compute_hit_rate(
        recommendations, histories, purchases.filter(~is_before_cutoff)
    ).write.json(f"{folder}/quality")
    return recommendations
