"""Toxic span detection and document scoring with a linear-chain conditional random field (CRF).

The CRF is trained on word-level labels. When only document labels are available, word labels are derived
first: a word in a toxic document is tagged if its form or stem is far more frequent in toxic documents
than in clean ones. Forward-backward marginals then give each word's probability of being toxic. Runs of
likely toxic words form the spans, and the score is based on the expected number of toxic words.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from storepulse.llm.batches import (
    mark_run_starts,
    broadcast_model,
    build_struct_list_array,
    build_struct_array,
    apply_text_model,
    iter_text_slices,
)
from storepulse.llm.crf import LinearChainCRF, TaggedSequences
from storepulse.llm.training import (
    SampleLimits,
    fit_logistic,
    draw_labelled_sample,
    sigmoid,
)
from storepulse.llm.words import TokenizedTexts, mix64
from storepulse.session import reclaim_memory

SLOT_BITS = 21
TRAINING_STEPS = 240
STEM_LENGTHS = (3, 4, 5, 6, 7)
# Per-feature learning rates: the word, its stems, its suffix, and the previous and next words.
FEATURE_LEARNING_RATES = (1.0, 0.3, 0.7, 0.7, 0.7, 0.7, 0.1, 0.1, 0.1)

# A word form is toxic if it is this many times as frequent in toxic documents and its log-likelihood ratio
# is significant. The weaker threshold applies to evidence from toxic documents that no other form explains.
MIN_LIFT = 6.0
STRONG_EVIDENCE = 12.0
WEAK_EVIDENCE = 5.0
# Marginals are never zero. Ignore those below this floor so that length alone cannot make a text toxic.
NOISE = 0.05

PREDICTION_SCHEMA = "STRUCT<score: DOUBLE, toxic_words: DOUBLE, spans: ARRAY<STRUCT<start: BIGINT, end: BIGINT, peak: DOUBLE>>>"

_MULTIPLIERS = mix64(
    np.arange(1, len(FEATURE_LEARNING_RATES) + 1, dtype=np.uint64)
) | np.uint64(1)


def _hash_word_forms(words: TokenizedTexts) -> list[np.ndarray]:
    return [words.hashes, *map(words.prefixes, STEM_LENGTHS)]


def _extract_features(words: TokenizedTexts) -> np.ndarray:
    prev_hashes = np.roll(words.hashes, 1) * ~words.opening
    next_hashes = np.roll(words.hashes * ~words.opening, -1)
    features = np.empty((len(FEATURE_LEARNING_RATES), len(words)), np.int32)
    for i, values in enumerate(
        [*_hash_word_forms(words), words.suffixes(3), prev_hashes, next_hashes]
    ):
        features[i] = ((values + 1) * _MULTIPLIERS[i]) >> (64 - SLOT_BITS)
    return features


def _tag_words(
    tagger: LinearChainCRF, words: TokenizedTexts
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's probability of being toxic and each text's expected number of toxic words."""
    marginals = tagger.marginals(_extract_features(words), words.opening)
    return marginals, words.totals(marginals * (marginals > NOISE))


def _build_score_features(
    toxic_words: np.ndarray, word_counts: np.ndarray
) -> np.ndarray:
    """Build the calibration features, including length because a toxic word matters less in a long text."""
    return np.column_stack(
        [np.ones(len(word_counts)), np.log1p(toxic_words), np.log1p(word_counts / 500)]
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A word-level CRF tagger and the logistic coefficients that calibrate its marginals into a score."""

    tagger: LinearChainCRF
    calibration: np.ndarray

    @classmethod
    def from_tagged_words(
        cls,
        texts: Sequence[str],
        tags: np.ndarray,
        is_toxic: np.ndarray,
        weights: np.ndarray,
    ) -> Self:
        """Train from one tag per word (as split by ``TokenizedTexts``) and one label and weight per text."""
        if not tags.any():
            return cls(
                LinearChainCRF(np.zeros(1 << SLOT_BITS, np.float32), -np.inf),
                np.array([-np.inf, 0, 0]),
            )
        text_batches = [batch_texts for _, batch_texts in iter_text_slices(texts)]
        tag_batches = np.split(
            tags,
            np.cumsum(
                [len(TokenizedTexts(batch_texts)) for batch_texts in text_batches]
            ),
        )

        # Features take several times the memory of their text, so cache only a few batches.
        @lru_cache(maxsize=8)
        def build_batch(index: int) -> TaggedSequences:
            words = TokenizedTexts(text_batches[index])
            return TaggedSequences(
                _extract_features(words), words.opening, tag_batches[index]
            )

        batches = (
            build_batch(step % len(text_batches))
            for step in range(max(TRAINING_STEPS, len(text_batches)))
        )
        tagger = LinearChainCRF.fit(
            batches,
            1 << SLOT_BITS,
            FEATURE_LEARNING_RATES,
            share=tags.sum() / (len(tags) + 1),
        )
        score_features = [
            _build_score_features(_tag_words(tagger, words)[1], words.counts)
            for words in map(TokenizedTexts, text_batches)
        ]
        return cls(
            tagger,
            fit_logistic(np.concatenate(score_features), is_toxic, weights, ridge=0.1),
        )

    def judge(self, texts: Sequence[str]) -> pa.StructArray:
        """Return one prediction per text, matching ``PREDICTION_SCHEMA``."""
        words = TokenizedTexts(texts)
        marginals, toxic_words = _tag_words(self.tagger, words)
        toxic_indices = np.flatnonzero(marginals >= 0.5)
        is_span_start = (np.diff(toxic_indices, prepend=-2) > 1) | words.opening[
            toxic_indices
        ]
        first = toxic_indices[is_span_start]
        last = toxic_indices[np.roll(is_span_start, -1)]
        starts, ends = words.offsets(first, last)
        peaks = np.maximum.reduceat(
            marginals[toxic_indices], np.flatnonzero(is_span_start)
        )
        scores = sigmoid(
            _build_score_features(toxic_words, words.counts) @ self.calibration
        )
        return build_struct_array(
            {
                "score": np.where(words.counts > 0, scores, 0.0),
                "toxic_words": toxic_words,
                "spans": build_struct_list_array(
                    words.owners[first],
                    len(texts),
                    {"start": starts, "end": ends, "peak": peaks},
                ),
            }
        )


def _compute_log_likelihood_ratio(
    toxic_counts: np.ndarray, clean_counts: np.ndarray, toxic_share: float
) -> np.ndarray:
    """Return the log-likelihood ratio of a form's counts against the base rate, or 0 if lift is below ``MIN_LIFT``."""
    rate = np.clip(
        toxic_counts / np.maximum(toxic_counts + clean_counts, 1), 1e-9, 1 - 1e-9
    )
    ratio = toxic_counts * np.log(rate / toxic_share) + clean_counts * np.log(
        (1 - rate) / (1 - toxic_share)
    )
    return ratio * (
        toxic_counts / toxic_share >= MIN_LIFT * clean_counts / (1 - toxic_share)
    )


def label_words(texts: Sequence[str], is_toxic: np.ndarray) -> np.ndarray:
    """Derive word-level toxicity tags from document labels.

    Each word is counted once per text. Forms are processed in descending order of evidence, and each is
    evaluated only on words not already tagged by an earlier form. This keeps a short stem from gaining
    evidence from toxic words that happen to start with it.
    """
    forms = [[] for _ in range(1 + len(STEM_LENGTHS))]
    text_indices = []
    pair_indices = []
    num_pairs = 0
    for batch_slice, batch_texts in iter_text_slices(texts or [""]):
        words = TokenizedTexts(batch_texts)
        pair_keys = words.hashes + words.owners.view(np.uint64)
        _, first_indices, inverse = np.unique(
            pair_keys, return_index=True, return_inverse=True
        )
        text_indices.append(
            (words.owners[first_indices] + batch_slice.start).astype(np.int32)
        )
        pair_indices.append((inverse + num_pairs).astype(np.int32))
        num_pairs += len(first_indices)
        for form_batches, values in zip(forms, _hash_word_forms(words)):
            form_batches.append(mix64(values[first_indices]).astype(np.uint32))
    text_indices = np.concatenate(text_indices)
    pair_indices = np.concatenate(pair_indices)
    in_toxic_text = is_toxic[text_indices]
    is_tagged = np.zeros(num_pairs, bool)
    is_explained = np.zeros(len(texts), bool)
    if in_toxic_text.all() or not in_toxic_text.any():
        return is_tagged[pair_indices]

    toxic_share = in_toxic_text.mean()
    candidates = [
        candidate
        for form_batches in forms
        for candidate in _find_toxic_candidates(
            np.concatenate(form_batches), in_toxic_text
        )
    ]
    for _, positions in sorted(candidates, key=lambda candidate: -candidate[0]):
        matched_texts = text_indices[positions[~is_tagged[positions]]]
        toxic_matches = matched_texts[is_toxic[matched_texts]]
        clean_count = np.sum(~is_toxic[matched_texts])
        has_strong_evidence = (
            _compute_log_likelihood_ratio(len(toxic_matches), clean_count, toxic_share)
            >= STRONG_EVIDENCE
        )
        if (
            has_strong_evidence
            or _compute_log_likelihood_ratio(
                np.sum(~is_explained[toxic_matches]), clean_count, toxic_share
            )
            >= WEAK_EVIDENCE
        ):
            is_tagged[positions], is_explained[toxic_matches] = True, True
    return (is_tagged & in_toxic_text)[pair_indices]


def _find_toxic_candidates(forms: np.ndarray, in_toxic_text: np.ndarray) -> list[tuple]:
    """Return (log-likelihood ratio, word indices) for each potentially toxic form."""
    order = np.argsort(forms)
    starts = np.flatnonzero(mark_run_starts(forms[order]))
    ends, toxic_counts = np.append(starts[1:], len(forms)), np.add.reduceat(
        in_toxic_text[order], starts, dtype=int
    )
    starts, ends, toxic_counts = (
        values[toxic_counts > 1] for values in (starts, ends, toxic_counts)
    )
    evidence = _compute_log_likelihood_ratio(
        toxic_counts, ends - starts - toxic_counts, in_toxic_text.mean()
    )
    return [
        (evidence[i], order[starts[i] : ends[i]].copy())
        for i in np.flatnonzero(evidence >= WEAK_EVIDENCE)
    ]


def train(
    documents: DataFrame, labels: DataFrame, limits: SampleLimits = SampleLimits()
) -> ToxicityModel:
    """Train on a sample, capped by ``limits``, of the ``documents`` that appear in ``labels`` (doc_id, toxic).

    Null labels are ignored. Without both toxic and clean examples, the model flags nothing as toxic.
    """
    sample = draw_labelled_sample(
        documents,
        labels.select("doc_id", col("toxic").cast("boolean")),
        "toxic",
        limits,
    )
    is_toxic = sample.labels.astype(bool)
    # Shuffle the sample: its tail is grouped by class, and gradient steps need mixed batches.
    order = np.random.default_rng(0).permutation(len(is_toxic))
    texts = [sample.texts[i] for i in order]
    is_toxic = is_toxic[order]
    reclaim_memory(documents.sparkSession)
    model = ToxicityModel.from_tagged_words(
        texts, label_words(texts, is_toxic), is_toxic, sample.weights()[order]
    )
    reclaim_memory(documents.sparkSession)
    return model


def _predict_toxicity(documents: DataFrame, model: ToxicityModel) -> Column:
    return apply_text_model(
        broadcast_model(documents.sparkSession, model),
        ToxicityModel.judge,
        PREDICTION_SCHEMA,
    )


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score each row of ``documents`` (doc_id, text) independently, without a shuffle.

    Returns doc_id, a ``score`` from 0 to 1, the expected number of ``toxic_words``, and the toxic
    ``spans`` with their ``peak`` word probability. A text without words scores 0. Duplicate rows
    and null ids are scored like any other row.
    """
    return documents.select(
        "doc_id", _predict_toxicity(documents, model).alias("verdict")
    ).select("doc_id", "verdict.*")


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of ``documents`` that score below ``threshold``."""
    return documents.filter(_predict_toxicity(documents, model)["score"] < threshold)
