"""Tests for word tokenization, hashing and training data sampling."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from storepulse.llm.batches import SLICE_BYTES, iter_text_slices
from storepulse.llm.training import SampleLimits, draw_labelled_sample
from storepulse.llm.words import TokenizedTexts
from tests.llm.corpus import documents, replace_words, generate_text, split_words


@settings(deadline=None, database=None)
@given(st.lists(st.text("abÄä1 .\n_😀", max_size=20), min_size=1, max_size=6))
def test_word_and_shingle_hashes_are_consistent_and_collision_free(texts):
    words = TokenizedTexts(texts)
    expected = [split_words(text) for text in texts]
    word_indices = np.arange(len(words))
    actual = [
        texts[doc_index][start:end].lower()
        for doc_index, start, end in zip(
            words.owners, *words.offsets(word_indices, word_indices)
        )
    ]
    assert actual == [word for doc_words in expected for word in doc_words]
    assert (
        len(set(zip(actual, words.hashes)))
        == len(set(actual))
        == len(set(words.hashes))
    )
    non_empty_docs = [
        (n, doc_words) for n, doc_words in enumerate(expected) if doc_words
    ]
    shingles = [
        (n, tuple(doc_words[i : i + 3]))
        for n, doc_words in non_empty_docs
        for i in range(max(len(doc_words) - 2, 1))
    ]
    doc_indices, hashes = words.shingles(3)
    assert doc_indices.tolist() == [doc_index for doc_index, _ in shingles]
    ngrams = [ngram for _, ngram in shingles]
    assert len(set(zip(ngrams, hashes))) == len(set(ngrams)) == len(set(hashes))


def test_unspaced_scripts_are_tokenized_per_character():
    assert TokenizedTexts(["東京タワーtower2", "été"]).counts.tolist() == [6, 1]


def test_slices_are_bounded_and_handle_nulls_and_invalid_utf8():
    texts = pa.array([None, b"\xff", b"x" * 2 * SLICE_BYTES, b"y"], pa.binary())
    assert [
        [text[:1] for text in text_slice] for _, text_slice in iter_text_slices(texts)
    ] == [["", "�"], ["x"], ["y"]]


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    docs_df = documents(
        spark,
        [
            (n, generate_text(n, 20), "rare" if n < 100 else "common")
            for n in range(1000)
        ],
    )
    sample = draw_labelled_sample(docs_df, docs_df, "lang", SampleLimits(rows=100))
    assert len(sample.texts) == 100 and 35 <= (sample.labels == "rare").sum() <= 65
    assert np.isclose(sample.weights()[sample.labels == "rare"].sum(), 10)
    assert (
        draw_labelled_sample(
            docs_df.repartition(3), docs_df, "lang", SampleLimits(rows=100)
        ).texts
        == sample.texts
    )
    assert (
        0
        < sum(
            map(
                len,
                draw_labelled_sample(
                    docs_df, docs_df, "lang", SampleLimits(100, 1000)
                ).texts,
            )
        )
        <= 1000
    )


def test_sample_removes_exact_and_near_duplicates(spark):
    docs_df = documents(
        spark,
        [
            (n, replace_words(generate_text("base", 400), n, n % 2), "en")
            for n in range(40)
        ],
    )
    assert (
        len(draw_labelled_sample(docs_df, docs_df, "lang", SampleLimits()).texts) == 1
    )
