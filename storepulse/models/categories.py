"""Predict missing product categories in the catalogue from product names and brands."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    exp,
    explode,
    expr,
    isnull,
    lit,
    log,
    log1p,
    lower,
    regexp_extract_all,
    size,
    struct,
    when,
)

from storepulse.models.binary import SCORE_DECIMALS
from storepulse.operators.keyed import join_aggregated
from storepulse.plans.relevance import SPACED_WORD_PATTERN, UNSPACED_SCRIPTS
from storepulse.session import materialize

SMOOTHING = 0.3


def with_terms(products: DataFrame) -> DataFrame:
    """Add ``terms``: a brand token plus the lowercase unigrams and bigrams of the product name."""
    name = lower(coalesce("sku_name", lit("")))
    words = regexp_extract_all(
        name, lit(f"[{UNSPACED_SCRIPTS}]|{SPACED_WORD_PATTERN}"), 0
    )
    bigrams = expr(
        "zip_with(array_prepend(words, ''), words, (earlier, later) -> concat_ws(' ', earlier, later))"
    )
    brand = array(concat_ws(":", lit("#brand"), "sku_tm_id"))
    return (
        products.withColumn("words", words)
        .withColumn("terms", concat(brand, "words", bigrams))
        .drop("words")
    )


def train(products: DataFrame, path: str) -> None:
    """Fit a naive Bayes model for ``sku_category3_id``, saved as two tables to support any vocabulary size.

    ``categories`` holds each category's log ``prior`` and the ``cost`` subtracted per in-vocabulary term.
    ``terms`` holds the log-likelihood ``gain`` that offsets this cost for terms seen in the category.
    """
    labelled = with_terms(products).selectExpr(
        "sku_category3_id AS category", "array_distinct(terms) AS terms"
    )
    term_counts = (
        labelled.select("category", explode("terms").alias("term"))
        .groupBy("term", "category")
        .count()
    )
    term_counts.withColumn("gain", log1p(col("count") / SMOOTHING)).write.parquet(
        f"{path}/terms"
    )
    vocabulary_size = (
        products.sparkSession.read.parquet(f"{path}/terms")
        .agg(count_distinct("term"))
        .scalar()
    )
    category_stats = labelled.groupBy("category").agg(
        log(count("*")).alias("prior"), F.sum(size("terms")).alias("size")
    )
    cost = log(col("size") / SMOOTHING + vocabulary_size)
    category_stats.withColumn("cost", cost).write.parquet(f"{path}/categories")


def predict(products: DataFrame, path: str) -> DataFrame:
    """Add the saved model's ``predicted_category3_id`` and its ``confidence``.

    The candidates are the categories that share a term with the product, plus the most frequent category.
    """
    terms, category_stats = (
        products.sparkSession.read.parquet(f"{path}/{name}")
        for name in ("terms", "categories")
    )
    product_terms = with_terms(products).select(
        "sku_id", explode(array_distinct("terms")).alias("term")
    )
    known_term_counts = (
        join_aggregated(product_terms, terms.select("term").distinct(), "term")
        .groupBy("sku_id")
        .agg(count("*").alias("known"))
    )
    most_frequent_category = category_stats.agg(
        F.max(struct("prior", "category"))["category"]
    ).scalar()
    gains = product_terms.join(terms, "term").select("sku_id", "category", "gain")
    candidates = gains.union(
        products.select("sku_id", most_frequent_category, lit(0.0))
    ).groupBy("sku_id", "category")
    scored = (
        candidates.agg(F.sum("gain").alias("gain"))
        .join(category_stats, "category")
        .join(known_term_counts, "sku_id", "left")
    )
    # Round so that floating-point summation order does not affect tie-breaking.
    scored = scored.withColumn(
        "score", expr("round(prior + gain - nvl(known, 0) * cost, 9)")
    )
    diff_from_max = col("score") - F.max("score").over(Window.partitionBy("sku_id"))
    predictions = (
        scored.withColumn("behind", diff_from_max)
        .groupBy("sku_id")
        .agg(
            F.max(struct("score", "category"))["category"].alias(
                "predicted_category3_id"
            ),
            F.round(1 / F.sum(exp("behind")), SCORE_DECIMALS).alias("confidence"),
        )
    )
    return materialize(products.join(predictions, "sku_id"))


def fill_categories(products: DataFrame, held_out: Column, folder: str) -> DataFrame:
    """Predict categories for uncategorized products and for the ``held_out`` test set.

    Writes the ``model`` (if there is any training data) and its ``quality`` metrics under ``folder``.
    """
    data_role = when(isnull("sku_category3_id"), "missing").when(held_out, "test")
    products = products.withColumn("data_role", data_role)
    training_set = products.filter("data_role IS NULL")
    inference_set = products.filter("data_role IS NOT NULL")
    if training_set.isEmpty():
        predictions = inference_set.withColumns(
            {"predicted_category3_id": lit(None).cast("string"), "confidence": lit(0.0)}
        )
    else:
        train(training_set, f"{folder}/model")
        predictions = predict(inference_set, f"{folder}/model")
    correct_count_sql = "count_if(predicted_category3_id = sku_category3_id)"
    predictions.filter("data_role = 'test'").selectExpr(
        "count(*) AS test_products",
        f"try_divide({correct_count_sql}, count(*)) AS accuracy",
    ).write.json(f"{folder}/quality")
    return predictions.select(
        "sku_id", "data_role", "predicted_category3_id", "confidence"
    )
