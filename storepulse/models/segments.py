"""Cluster buyers by recency, frequency and monetary value (RFM)."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    greatest,
    lit,
    log1p,
    stddev_pop,
)

from storepulse.session import run_concurrently

RFM_FEATURES = ("recency_days", "order_count", "amount")

# K-means can converge to a poor local optimum, so keep the best of several initializations.
NUM_INITIALIZATIONS = 3


def segment_buyers(profiles: DataFrame, folder: str, segments: int = 5) -> DataFrame:
    """Add a ``segment`` to each buyer's profile.

    Features are log-transformed and standardized, so an outlier such as a reseller does not get its own
    segment. Writes ``segments`` to ``folder``: each segment's size, scaled centroid and unscaled feature means.
    """
    log_features = [
        log1p(greatest(col(name).cast("double"), lit(0.0))) for name in RFM_FEATURES
    ]
    buyer_count, means, stddevs = profiles.agg(
        count("*"),
        array(*map(avg, log_features)),
        array(*map(stddev_pop, log_features)),
    ).first()
    scaled = [
        (value - mean) / stddev if stddev else lit(0.0)
        for value, mean, stddev in zip(log_features, means, stddevs)
    ]
    points = profiles.withColumn("point", array(*scaled)).withColumn(
        "features", array_to_vector(col("point"))
    )

    if buyer_count:
        estimators = [
            KMeans(k=segments, seed=seed, predictionCol="segment", maxIter=50, tol=0.01)
            for seed in range(NUM_INITIALIZATIONS)
        ]
        models = run_concurrently(
            profiles.sparkSession,
            *(partial(estimator.fit, points) for estimator in estimators),
        )
        clustered = min(models, key=lambda model: model.summary.trainingCost).transform(
            points
        )
    else:
        clustered = points.withColumn("segment", lit(0))

    clustered.groupBy("segment").agg(
        count("*").alias("buyers"),
        array(*(avg(col("point")[axis]) for axis in range(len(RFM_FEATURES)))).alias(
            "centre"
        ),
        *(avg(col(name).cast("double")).alias(f"mean_{name}") for name in RFM_FEATURES),
    ).write.json(f"{folder}/segments")
    return clustered.select(*profiles.columns, "segment")
