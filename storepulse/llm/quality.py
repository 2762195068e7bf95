"""Score document quality from text features and host- and path-level priors.

A classifier predicts the probability that each text is high quality. These are averaged by path and host
in a hierarchical model whose variances are estimated from the corpus: a path's posterior shrinks towards
its host's, and a host's towards the global mean, with stronger shrinkage for smaller groups. The
leave-one-out posterior of a document's path is the prior, which is updated with the document's own evidence.
"""

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    expr,
    greatest,
    least,
    lit,
    when,
)

from storepulse.llm.batches import (
    mark_run_starts,
    broadcast_model,
    apply_text_model,
    iter_text_slices,
)
from storepulse.llm.training import (
    Sample,
    SampleLimits,
    fit_logistic,
    draw_labelled_sample,
)
from storepulse.llm.words import TokenizedTexts
from storepulse.operators.keyed import join_aggregated
from storepulse.session import ScratchStore, materialize

CHARACTER_CLASSES = (
    "letter",
    "capital",
    "digit",
    "space",
    "line break",
    "punctuation",
    "symbol",
)
PUNCTUATION = ".,;:?'\"()-’。、，"
VOCABULARY_BITS = 20
# A word is in the vocabulary if it appears in at least this many high-quality training texts.
MIN_VOCABULARY_COUNT = 5
NUM_KNOTS = 13
# Clamp the site prior away from 0 and 1 so that strong text evidence can always override it.
PRIOR_LIMIT = 0.01


def _classify_character(character: str) -> str:
    category = unicodedata.category(character)
    if category[0] in "LMN":
        return (
            "digit"
            if category[0] == "N"
            else "capital" if category == "Lu" else "letter"
        )
    if character.isspace():
        return "line break" if character == "\n" else "space"
    return "punctuation" if character in PUNCTUATION else "symbol"


@cache
def _build_character_class_table() -> np.ndarray:
    return np.array(
        [
            CHARACTER_CLASSES.index(_classify_character(chr(code)))
            for code in range(0x10000)
        ],
        np.uint8,
    )


def _count_hashes(
    text_indices: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, vocabulary slot and count of each distinct hash in each text."""
    keys = np.sort(text_indices << 40 | (hashes >> 24).view(np.int64))
    starts = np.flatnonzero(mark_run_starts(keys))
    return (
        keys[starts] >> 40,
        keys[starts] & (1 << VOCABULARY_BITS) - 1,
        np.diff(starts, append=len(keys)),
    )


def _extract_features(words: TokenizedTexts, vocabulary_mask: np.ndarray) -> np.ndarray:
    """Return one feature row per text: length, character class ratios, word lengths, vocabulary coverage and repetition."""
    num_texts = len(words.counts)
    num_classes = len(CHARACTER_CLASSES)
    text_lengths = np.diff(words.text_starts)
    bin_indices = np.repeat(
        np.arange(num_texts) * num_classes, text_lengths
    ) + _build_character_class_table().take(words.codes, mode="clip")
    class_ratios = (
        np.bincount(bin_indices, minlength=num_texts * num_classes).reshape(
            num_texts, num_classes
        )
        / text_lengths[:, None]
    )
    word_lengths = words.ends - words.starts
    text_indices, slots, counts = _count_hashes(words.owners, words.hashes)
    shingle_text_indices, _, shingle_counts = _count_hashes(*words.shingles(4))
    word_features = [
        *map(words.totals, (word_lengths, word_lengths <= 3, word_lengths >= 20)),
        np.bincount(text_indices, minlength=num_texts),
        np.bincount(text_indices, counts * vocabulary_mask[slots], num_texts),
        np.sqrt(np.bincount(text_indices, counts**2, num_texts)),
        np.bincount(shingle_text_indices, shingle_counts - 1, num_texts),
    ]
    return np.column_stack(
        [
            np.log1p(words.counts),
            class_ratios,
            *(word_features / np.maximum(words.counts, 1)),
        ]
    )


def _build_spline_basis(features: np.ndarray, knots: np.ndarray) -> np.ndarray:
    """Build a piecewise-linear spline basis: an intercept plus one ramp per feature and knot interval."""
    ramps = (features[:, None] - knots[:-1]) / np.maximum(np.diff(knots, axis=0), 1e-3)
    return np.column_stack(
        [np.ones(len(features)), np.clip(ramps, 0, 1).reshape(len(features), -1) - 0.5]
    )


@dataclass(frozen=True)
class QualityClassifier:
    """An additive logistic model over text features. ``base`` is the log odds of the positive class across all labels."""

    base: float
    familiar: np.ndarray | None = None
    knots: np.ndarray | None = None
    coefficients: np.ndarray | None = None

    @classmethod
    def fit(cls, sample: Sample) -> Self:
        """Train on texts with binary quality labels. If either class is missing, the model predicts the base rate."""
        base = float(
            np.log(
                (sample.class_sizes.get(True, 0) + 1)
                / (sample.class_sizes.get(False, 0) + 1)
            )
        )
        if len(set(sample.labels)) < 2:
            return cls(base)
        doc_frequencies = np.zeros(1 << VOCABULARY_BITS, np.int32)
        for _, texts in iter_text_slices(
            [
                text
                for text, is_positive in zip(sample.texts, sample.labels)
                if is_positive
            ]
        ):
            words = TokenizedTexts(texts)
            np.add.at(doc_frequencies, _count_hashes(words.owners, words.hashes)[1], 1)
        vocabulary_mask = doc_frequencies >= MIN_VOCABULARY_COUNT
        features = np.concatenate(
            [
                _extract_features(TokenizedTexts(texts), vocabulary_mask)
                for _, texts in iter_text_slices(sample.texts)
            ]
        )
        knots = np.quantile(features, np.linspace(0, 1, NUM_KNOTS), axis=0)
        return cls(
            base,
            vocabulary_mask,
            knots,
            fit_logistic(
                _build_spline_basis(features, knots),
                sample.labels,
                sample.weights(),
                0.3,
            ),
        )

    def log_odds(self, texts: Sequence[str]) -> pa.Array:
        """Return the log odds that each text is high quality."""
        if self.coefficients is None:
            return pa.array(np.full(len(texts), self.base))
        return pa.array(
            _build_spline_basis(
                _extract_features(TokenizedTexts(texts), self.familiar), self.knots
            )
            @ self.coefficients
        )


@dataclass(frozen=True)
class HierarchicalPrior:
    """The global mean and variance components: within paths, between paths of a host, and between hosts."""

    mean: float
    within: float
    paths: float
    hosts: float

    @classmethod
    def estimate(cls, path_stats_df: DataFrame) -> Self:
        """Estimate the nested model by the method of moments from each path's ``n``, ``total`` and ``squares``."""
        sum_columns = ("n", "total", "squares")
        host_stats_df = path_stats_df.groupBy("host").agg(
            *(F.sum(name).alias(name) for name in sum_columns),
            count("*").alias("paths"),
            expr("sum(total * total / n) AS by_path"),
            expr("sum(n * n) AS path_sizes"),
        )
        stats = host_stats_df.agg(
            *(
                F.sum(name).alias(name)
                for name in (*sum_columns, "paths", "by_path", "path_sizes")
            ),
            count("*").alias("hosts"),
            expr("sum(total * total / n) AS by_host"),
            expr("sum(n * n) AS host_sizes"),
            expr("sum(path_sizes / n) AS nested"),
        ).first()
        if not stats.hosts:
            return cls(0.5, 1.0, 0.0, 0.0)

        def estimate_variance(excess: float, weight: float) -> float:
            return max(excess / weight, 0.0) if weight > 1e-6 else 0.0

        n, mean = stats.n, stats.total / stats.n
        # One pseudo-observation with Bernoulli(0.5) variance keeps this positive when every path has one document.
        within_var = (max(stats.squares - stats.by_path, 0.0) + 0.25) / (
            n - stats.paths + 1
        )
        path_var = estimate_variance(
            stats.by_path - stats.by_host - (stats.paths - stats.hosts) * within_var,
            n - stats.nested,
        )
        noise = (stats.hosts - 1) * within_var + (
            stats.nested - stats.path_sizes / n
        ) * path_var
        return cls(
            mean,
            within_var,
            path_var,
            estimate_variance(
                stats.by_host - n * mean**2 - noise, n - stats.host_sizes / n
            ),
        )

    def testimony(self, n: Column, total: Column) -> tuple[Column, Column]:
        """Return a path's precision as an estimate of its host, and its precision-weighted deviation from the global mean."""
        scaled_variance = self.paths * n + self.within
        return n / scaled_variance, (total - self.mean * n) / scaled_variance

    def host_posterior(self, precision: Column, weighted_deviation: Column) -> Column:
        """Return a host's posterior mean quality from the summed precisions and weighted deviations of its paths."""
        return self.mean + self.hosts * weighted_deviation / (
            1 + self.hosts * precision
        )

    def path_posterior(self, host: Column, n: Column, total: Column) -> Column:
        """Return a path's posterior mean quality from its host's posterior and its own document scores."""
        return host + self.paths * (total - host * n) / (self.paths * n + self.within)


def train(
    documents_df: DataFrame, labels_df: DataFrame, limits: SampleLimits = SampleLimits()
) -> QualityClassifier:
    """Train on a sample of the documents labelled in ``labels_df`` (doc_id, quality), capped by ``limits``."""
    binary_labels_df = labels_df.select("doc_id", col("quality").cast("boolean"))
    return QualityClassifier.fit(
        draw_labelled_sample(documents_df, binary_labels_df, "quality", limits)
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def compute_site_posteriors(
    scores_df: DataFrame,
) -> tuple[DataFrame, HierarchicalPrior]:
    """Return per-path aggregates and posteriors for ``scores_df`` (host, path, text_score), and the fitted model."""
    text_score = col("text_score")
    aggregates = [
        count("*").cast("double").alias("n"),
        F.sum(text_score).alias("total"),
        F.sum(text_score**2).alias("squares"),
    ]
    with ScratchStore() as scratch:
        path_stats_df = scratch.keep(scores_df.groupBy("host", "path").agg(*aggregates))
        model = HierarchicalPrior.estimate(path_stats_df)
        precision, weighted_deviation = model.testimony(col("n"), col("total"))
        host_stats_df = path_stats_df.groupBy("host").agg(
            F.sum(precision).alias("precision"), F.sum(weighted_deviation).alias("pull")
        )
        host_score = model.host_posterior(col("precision"), col("pull"))
        posteriors = {
            "host_score": host_score,
            "path_score": model.path_posterior(host_score, col("n"), col("total")),
        }
        return (
            materialize(
                join_aggregated(path_stats_df, host_stats_df, "host").withColumns(
                    posteriors
                )
            ),
            model,
        )


def score(
    documents_df: DataFrame, classifier: QualityClassifier, host: Column, path: Column
) -> DataFrame:
    """Score every row of ``documents_df`` (doc_id, text).

    For a URL column, derive ``host`` and ``path`` with ``urls.host`` and ``urls.extract_top_directory``.

    Returns doc_id, a ``score`` from 0 to 1, ``kept`` (score >= 0.5) and the score's components: the
    classifier's ``text_score`` and the posteriors ``host_score`` and ``path_score``. A null host or path
    is treated as an empty string. Blank texts score 0. Duplicate rows and null ids are scored like any
    other row. Texts are read once and never shuffled.
    """
    log_odds = apply_text_model(
        broadcast_model(documents_df.sparkSession, classifier),
        QualityClassifier.log_odds,
        "DOUBLE",
    )
    site_keys = [
        coalesce(column.cast("string"), lit("")).alias(name)
        for name, column in (("host", host), ("path", path))
    ]
    scores_df = documents_df.select(
        "doc_id",
        *site_keys,
        log_odds.alias("log_odds"),
        col("text").rlike(r"\S").alias("filled"),
    )
    scores_df = materialize(
        scores_df.withColumn(
            "log_odds", when(col("filled"), col("log_odds")).otherwise(-np.inf)
        )
    )
    scores_df = scores_df.withColumn("text_score", _sigmoid(col("log_odds")))
    sites_df, model = compute_site_posteriors(scores_df)

    other_count = col("n") - 1
    other_total = col("total") - col("text_score")
    with_doc = model.testimony(col("n"), col("total"))
    without_doc = model.testimony(other_count, other_total)
    leave_one_out_stats = [
        col(name) - old + new
        for name, old, new in zip(("precision", "pull"), with_doc, without_doc)
    ]
    prior = model.path_posterior(
        model.host_posterior(*leave_one_out_stats), other_count, other_total
    )
    prior = greatest(least(prior, lit(1 - PRIOR_LIMIT)), lit(PRIOR_LIMIT))
    posterior = _sigmoid(
        col("log_odds") - classifier.base + expr("ln(prior / (1 - prior))")
    )
    result_df = (
        scores_df.join(sites_df, ["host", "path"])
        .withColumn("prior", prior)
        .withColumn("score", posterior)
    )
    return result_df.selectExpr(
        "doc_id",
        "score",
        "score >= 0.5 AS kept",
        "text_score",
        "host",
        "host_score",
        "path",
        "path_score",
    )
