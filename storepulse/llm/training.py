"""Shared classifier utilities: the holdout split, bounded training samples, and logistic regression."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    create_map,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    shiftrightunsigned,
    xxhash64,
)

from storepulse.llm.batches import iter_text_slices
from storepulse.llm.words import TokenizedTexts
from storepulse.session import ScratchStore

FOLDS = 5
# Bottom-k sketch size. Texts that share half of their smallest shingle hashes are treated as near-duplicates.
SKETCH_SIZE = 8


def held_out() -> Column:
    """Return whether a row is in the 20% holdout fold. Rows with a null ``doc_id`` are always held out."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % FOLDS == 0, lit(True)
    )


def hash_to_unit_interval(*columns: str | Column) -> Column:
    """Hash the columns to a deterministic pseudorandom number in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit("chance"), *columns), 11) / float(1 << 53)


@dataclass(frozen=True)
class SampleLimits:
    """Maximum rows and characters in a training sample. Both budgets are split evenly across classes."""

    rows: int = 6_000
    characters: int = 16_000_000


@dataclass(frozen=True)
class Sample:
    """Untruncated texts with their labels, and the number of labelled rows per class before sampling."""

    texts: list[str]
    labels: np.ndarray
    class_sizes: dict

    def weights(self) -> np.ndarray:
        """Return sample weights with mean 1 that restore the original class proportions."""
        classes, class_indices, counts = np.unique(
            self.labels, return_inverse=True, return_counts=True
        )
        sizes = np.array([self.class_sizes[label] for label in classes], float)
        return (
            (sizes / counts)[class_indices] * len(class_indices) / max(sizes.sum(), 1)
        )


def draw_labelled_sample(
    documents: DataFrame, labels: DataFrame, label_col: str, limits: SampleLimits
) -> Sample:
    """Draw a stratified training sample that does not depend on how the input is partitioned.

    Rows of ``labels`` are eligible if ``label_col`` is not null and their ``doc_id`` matches a document.
    Exact and near-duplicates are removed within each class so that repeated texts are not overweighted.
    """
    with ScratchStore(reclaim=True) as scratch:
        valid_labels = labels.select("doc_id", col(label_col).alias("label")).dropna()
        valid_labels = scratch.keep(
            valid_labels.join(
                documents.select("doc_id"), "doc_id", "left_semi"
            ).distinct()
        )
        class_sizes = dict(
            valid_labels.groupBy("label").count().limit(limits.rows + 1).collect()
        )
        if len(class_sizes) > limits.rows:
            raise ValueError(
                f"{label_col} has more values than the {limits.rows} rows of the sample."
            )
        if not class_sizes:
            return Sample([], np.array([]), {})
        # A uniform hash scaled by the class size approximates the row's rank within its class.
        class_size = create_map(
            *(lit(item) for pair in class_sizes.items() for item in pair)
        )[col("label")]
        sampled = (
            valid_labels.withColumn(
                "place", hash_to_unit_interval("doc_id") * class_size
            )
            .orderBy("place", "doc_id", "label")
            .limit(limits.rows)
        )
        texts = documents.select(
            "doc_id", coalesce(col("text").cast("string"), lit("")).alias("text")
        )
        sampled = texts.join(broadcast(sampled), "doc_id").withColumn(
            "row", monotonically_increasing_id()
        )
        rows = _collect_within_limits(
            scratch.keep(sampled), limits.rows, limits.characters // len(class_sizes)
        )
    rows = _deduplicate_rows(rows)
    return Sample(
        [text for text, _ in rows], np.array([label for _, label in rows]), class_sizes
    )


def _collect_within_limits(
    sampled: DataFrame, max_rows: int, max_chars_per_class: int
) -> list[tuple]:
    """Select the rows that fit the limits using text lengths alone, then collect their texts and labels."""
    lengths = sampled.select(
        "row",
        "label",
        length("text").alias("length"),
        "place",
        xxhash64("text").alias("tie"),
    )
    chars_by_label, selected_ids = {}, []
    for row in lengths.orderBy("place", "label", "tie").limit(max_rows).collect():
        if chars_by_label.setdefault(row.label, 0) + row.length <= max_chars_per_class:
            chars_by_label[row.label] += row.length
            selected_ids.append(row.row)
    selected = sampled.filter(f"`row` IN ({', '.join(map(str, [-1, *selected_ids]))})")
    rows_by_id = {
        row[0]: row[1:]
        for row in selected.select("row", make_valid_utf8("text"), "label").collect()
    }
    return [rows_by_id[row_id] for row_id in selected_ids]


def _deduplicate_rows(rows: list[tuple]) -> list[tuple]:
    seen, unique_rows = set(), []
    for batch_slice, texts in iter_text_slices([text for text, _ in rows]):
        text_indices, hashes = TokenizedTexts(texts).shingles(5)
        for row, row_hashes in zip(
            rows[batch_slice],
            np.split(hashes, np.searchsorted(text_indices, np.arange(1, len(texts)))),
        ):
            sketch = {
                (row[1], key)
                for key in np.sort(row_hashes)[:SKETCH_SIZE].tolist() or [row[0]]
            }
            if 2 * len(sketch & seen) < len(sketch):
                unique_rows.append(row)
            seen |= sketch
    return unique_rows


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 1 / (1 + np.exp(-np.clip(log_odds, -60, 60)))


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, weights: np.ndarray, ridge: float
) -> np.ndarray:
    """Fit weighted, L2-regularized logistic regression coefficients using Newton's method with step halving."""

    def compute_loss(coefficients: np.ndarray) -> float:
        log_odds = features @ coefficients
        return (
            weights @ (np.logaddexp(0, log_odds) - targets * log_odds)
            + ridge * coefficients @ coefficients / 2
        )

    coefficients = np.zeros(features.shape[1])
    for _ in range(50):
        predicted = sigmoid(features @ coefficients)
        gradient = features.T @ (weights * (predicted - targets)) + ridge * coefficients
        hessian = (features.T * (weights * predicted * (1 - predicted))) @ features
        step = np.linalg.solve(hessian + ridge * np.eye(len(gradient)), gradient)
        while compute_loss(coefficients - step) > compute_loss(coefficients):
            step /= 2
        coefficients -= step
        if np.abs(step).max() < 1e-6:
            break
    return coefficients
