"""Language identification with a small byte-level convolutional network.

The network embeds the bytes of a fixed-length window, then applies convolution filters of several widths,
global max pooling and a softmax layer to predict the language. Each text is split into as many windows
as needed, and their log probabilities are summed.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from storepulse.llm.batches import (
    concat_ranges,
    broadcast_model,
    build_struct_array,
    apply_text_model,
)
from storepulse.llm.training import Sample, SampleLimits, draw_labelled_sample

UNDETERMINED = "und"

WINDOW = 64
WIDTHS = (2, 3, 4, 6)
FILTERS_PER_WIDTH = 16
EMBEDDING_SIZE = 8
# Windows overlap enough for the widest filter, so no byte n-gram is lost at a window boundary.
MAX_FILTER_WIDTH = max(WIDTHS)
PADDING_ID = 256

WINDOWS_PER_BATCH = 96
# Prevents a single window from ruling out a language, since texts may quote other languages.
SMOOTHING = 0.01


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


class _ByteBatch:
    """A batch of lowercased, UTF-8 encoded texts, each padded with a space on both sides."""

    def __init__(self, texts: Sequence[str]) -> None:
        encoded = [f" {text.lower()} ".encode() for text in texts]
        self.lengths = np.array([len(text_bytes) for text_bytes in encoded])
        self._starts = np.cumsum(self.lengths) - self.lengths
        data = np.frombuffer(
            b"".join([*encoded, bytes(WINDOW + MAX_FILTER_WIDTH)]), np.uint8
        )
        self._views = sliding_window_view(data, WINDOW + MAX_FILTER_WIDTH - 1)

    def windows(
        self, text_indices: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return one row of byte values per text index and start offset, padded after ``lengths`` bytes."""
        windows = self._views[self._starts[text_indices] + starts].astype(np.int16)
        windows[np.arange(windows.shape[1]) >= lengths[:, None]] = PADDING_ID
        return windows


@dataclass(frozen=True)
class ByteNetwork:
    """The network's weights. Filters of all widths share one matrix, zero-padded to the maximum width."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    SUPPORT = np.arange(MAX_FILTER_WIDTH).repeat(EMBEDDING_SIZE)[:, None] < np.repeat(
        WIDTHS, FILTERS_PER_WIDTH
    )

    @classmethod
    def untrained(cls, num_classes: int, rng: np.random.Generator) -> Self:
        """Initialize a network with small random weights."""
        num_filters = cls.SUPPORT.shape[1]
        weights = (
            rng.normal(0, 0.5, (PADDING_ID + 1, EMBEDDING_SIZE)),
            rng.normal(0, 1, cls.SUPPORT.shape)
            * cls.SUPPORT
            / np.sqrt(cls.SUPPORT.sum(axis=0)),
            np.zeros(num_filters),
            rng.normal(0, num_filters**-0.5, (num_filters, num_classes)),
            np.zeros(num_classes),
        )
        return cls(*(weight.astype(np.float32) for weight in weights))

    def _convolve(
        self, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the byte patches, their embeddings and the feature maps, ordered by position and window."""
        byte_patches = sliding_window_view(windows.T, MAX_FILTER_WIDTH, axis=0)
        patches = self.embedding.take(byte_patches, axis=0).reshape(
            -1, MAX_FILTER_WIDTH * EMBEDDING_SIZE
        )
        return (
            byte_patches,
            patches,
            (patches @ self.filters).reshape(WINDOW, len(windows), -1),
        )

    def _classify(self, max_activations: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pooled = np.maximum(max_activations + self.filter_bias, 0)
        return pooled, _softmax(pooled @ self.output + self.output_bias)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each window."""
        batches = np.split(
            windows, range(WINDOWS_PER_BATCH, len(windows), WINDOWS_PER_BATCH)
        )
        return self._classify(
            np.concatenate([self._convolve(batch)[2].max(axis=0) for batch in batches])
        )[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean cross-entropy loss with respect to each weight array."""
        byte_patches, patches, feature_maps = self._convolve(windows)
        pooled, grad_logits = self._classify(feature_maps.max(axis=0))
        rows = np.arange(len(windows))
        grad_logits[rows, labels] -= 1
        grad_logits /= len(windows)
        grad_max = (grad_logits @ self.output.T) * (pooled > 0)
        # Max pooling only propagates the gradient to each filter's argmax position.
        max_positions = feature_maps.argmax(axis=0)
        grad_filters = (
            np.einsum(
                "wfk,wf->kf",
                patches[max_positions * len(windows) + rows[:, None]],
                grad_max,
            )
            * self.SUPPORT
        )
        grad_patches = (grad_max[:, :, None] * self.filters.T).reshape(
            -1, EMBEDDING_SIZE
        )
        selected_bytes = byte_patches[max_positions, rows[:, None]].ravel()
        grad_embedding = np.column_stack(
            [
                np.bincount(selected_bytes, grad_column, PADDING_ID + 1)
                for grad_column in grad_patches.T
            ]
        )
        return [
            grad_embedding,
            grad_filters,
            grad_max.sum(axis=0),
            pooled.T @ grad_logits,
            grad_logits.sum(axis=0),
        ]


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier: the network, its language labels and their unnormalized log priors."""

    network: ByteNetwork | None
    languages: np.ndarray
    log_priors: np.ndarray

    @classmethod
    def fit(cls, sample: Sample, steps: int) -> Self:
        """Train with Adam on random windows, sampling languages uniformly. Some windows are truncated to mimic short texts."""
        valid_indices = [
            i
            for i in np.argsort(sample.labels, kind="stable")
            if _has_letter(sample.texts[i])
        ]
        languages, class_starts, class_counts = np.unique(
            sample.labels[valid_indices], return_index=True, return_counts=True
        )
        if not valid_indices:
            return cls(None, languages, np.zeros(0))
        byte_batch = _ByteBatch([sample.texts[i] for i in valid_indices])
        rng = np.random.default_rng(0)
        network = ByteNetwork.untrained(len(languages), rng)
        weights = list(vars(network).values())
        first_moments = [np.zeros_like(weight) for weight in weights]
        second_moments = [np.zeros_like(weight) for weight in weights]
        for step in range(1, steps + 1):
            labels = rng.integers(len(languages), size=WINDOWS_PER_BATCH)
            text_indices = class_starts[labels] + rng.integers(class_counts[labels])
            starts = rng.integers(
                np.maximum(byte_batch.lengths[text_indices] - WINDOW // 2, 1)
            )
            lengths = np.minimum(
                byte_batch.lengths[text_indices] - starts,
                rng.integers(MAX_FILTER_WIDTH, 3 * WINDOW, len(text_indices)),
            )
            learning_rate = (
                0.02
                * (1 - step / (steps + 1))
                * np.sqrt(1 - 0.99**step)
                / (1 - 0.9**step)
            )
            grads = network.gradients(
                byte_batch.windows(text_indices, starts, lengths), labels
            )
            for weight, grad, first_moment, second_moment in zip(
                weights, grads, first_moments, second_moments
            ):
                first_moment += 0.1 * (grad - first_moment)
                second_moment += 0.01 * (grad**2 - second_moment)
                weight -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
        return cls(
            network,
            languages,
            np.log([sample.class_sizes[language] for language in languages]),
        )

    def identify(self, texts: Sequence[str]) -> pa.StructArray:
        """Return the most likely language of each text and its probability."""
        if self.network is None:
            return build_struct_array(
                {
                    "lang_pred": [UNDETERMINED] * len(texts),
                    "score": np.zeros(len(texts)),
                }
            )
        byte_batch = _ByteBatch(texts)
        window_counts = -(-byte_batch.lengths // WINDOW)
        text_indices = np.repeat(np.arange(len(texts)), window_counts)
        starts = concat_ranges(np.zeros_like(window_counts), window_counts) * WINDOW
        log_probs = np.log(
            self.network.probabilities(
                byte_batch.windows(
                    text_indices, starts, byte_batch.lengths[text_indices] - starts
                )
            )
            + SMOOTHING
        )
        posterior = _softmax(
            np.add.reduceat(
                log_probs, np.cumsum(window_counts) - window_counts, dtype=float
            )
            + self.log_priors
        )
        has_letters = np.array([_has_letter(text) for text in texts])
        return build_struct_array(
            {
                "lang_pred": np.where(
                    has_letters, self.languages[posterior.argmax(axis=1)], UNDETERMINED
                ),
                "score": posterior.max(axis=1) * has_letters,
            }
        )


def train(
    documents: DataFrame, limits: SampleLimits = SampleLimits(), steps: int = 800
) -> LanguageModel:
    """Train a model on a sample of the labelled ``documents`` (doc_id, text, lang), capped by ``limits``."""
    labels = documents.select("doc_id", col("lang").cast("string"))
    return LanguageModel.fit(
        draw_labelled_sample(documents, labels, "lang", limits), steps
    )


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of each row of ``documents`` (doc_id, text) independently, without a shuffle.

    Returns doc_id, ``lang_pred`` and its probability ``score``. Ties go to the first language in
    alphabetical order. A text without letters is ``und`` with score 0, as is every text if the model
    had no training data. Duplicate rows and null ids get no special handling.
    """
    model_broadcast = broadcast_model(documents.sparkSession, model)
    prediction = apply_text_model(
        model_broadcast,
        LanguageModel.identify,
        "STRUCT<lang_pred: STRING, score: DOUBLE>",
    )
    return documents.select("doc_id", prediction.alias("verdict")).select(
        "doc_id", "verdict.*"
    )
