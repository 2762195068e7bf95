"""Shared training, scoring and evaluation utilities for binary classifiers."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, try_divide

from storepulse.functions.numbers import total

# Digits beyond this precision only reflect floating-point summation order.
SCORE_DECIMALS = 6
ROC_STEPS = 10_000


def train(
    examples: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    path: str,
    regularization: float,
) -> None:
    """Fit a logistic regression on the boolean ``label_col`` and save it.

    If either class is missing from the training data, fall back to a model that predicts a constant score.
    """
    examples = examples.withColumn("label", col(label_col).cast("double"))
    num_examples, num_positives = examples.agg(count("*"), count_if(label_col)).first()
    if 0 < num_positives < num_examples:
        stages = [
            VectorAssembler(inputCols=list(feature_cols), outputCol="features"),
            LogisticRegression(regParam=regularization),
        ]
    else:
        smoothed_rate = (num_positives + 1) / (num_examples + 2)
        stages = [
            SQLTransformer(
                statement=f"SELECT *, {1 - smoothed_rate}D AS _no, {smoothed_rate}D AS _yes FROM __THIS__"
            ),
            VectorAssembler(inputCols=["_no", "_yes"], outputCol="probability"),
        ]
    Pipeline(stages=stages).fit(examples).save(path)


def score(df: DataFrame, path: str, score_col: str) -> DataFrame:
    """Add the saved model's positive-class probability as ``score_col``."""
    probability = F.round(vector_to_array(col("probability"))[1], SCORE_DECIMALS)
    return (
        PipelineModel.load(path)
        .transform(df)
        .select(*df.columns, probability.alias(score_col))
    )


def evaluate_predictions(
    scored: DataFrame, label_col: str, score_col: str
) -> DataFrame:
    """Return one row with the example count, positive count, mean score and ROC AUC."""
    histogram = scored.groupBy(floor(col(score_col) * ROC_STEPS).alias("step")).agg(
        count_if(label_col).alias("yes"),
        count_if(~col(label_col)).alias("no"),
        F.sum(score_col).alias("scores"),
    )
    # The unpartitioned window is safe: ROC_STEPS bounds the histogram size regardless of the input size.
    negatives_below = F.sum("no").over(Window.orderBy("step")) - col("no") / 2
    return histogram.withColumn("outscored", negatives_below).agg(
        total(col("yes") + col("no")).alias("examples"),
        total("yes").alias("positives"),
        try_divide(F.sum("scores"), F.sum(col("yes") + col("no"))).alias("mean_score"),
        try_divide(
            F.sum(col("yes") * col("outscored")),
            F.sum("yes").cast("double") * F.sum("no"),
        ).alias("auc"),
    )
