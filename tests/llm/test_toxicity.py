"""Tests for the CRF against brute-force enumeration and the toxicity model on held-out documents."""

from itertools import product

import numpy as np
import pytest

from storepulse.llm import queries, toxicity
from storepulse.llm.crf import LinearChainCRF, TaggedSequences
from tests.llm.corpus import EDGE_CASE_ROWS, documents, ids, generate_text
from tests.support import create_df, read_table

# Synthetic insults that share a stem.
INSULTS = ("grumblefoo", "grumblebar", "grumblebaz", "grumblequx")


def generate_toxic_text(seed):
    return " ".join(
        f"{generate_text((seed, n), 15)} {INSULTS[(seed + n) % 4]}" for n in range(3)
    )


@pytest.fixture(scope="module")
def model(spark):
    docs_df = documents(
        spark,
        [
            (n, generate_toxic_text(n) if n % 5 == 0 else generate_text(n, 48))
            for n in range(300)
        ],
    )
    labels = [(n, int(n % 5 == 0)) for n in range(300)] + [
        (1, None),
        (None, 1),
        (5, 1),
        (7777, 1),
    ]
    return toxicity.train(docs_df, create_df(spark, "doc_id BIGINT, toxic INT", labels))


@pytest.mark.parametrize("coupling", [-4.0, 0.0, 1.5, 7.0])
def test_crf_marginals_and_gradient_match_brute_force(coupling):
    rng = np.random.default_rng(3)
    model = LinearChainCRF(rng.normal(0, 2, 10), -coupling / 2, coupling)
    features = np.arange(10)[None]
    start_mask = np.isin(np.arange(10), [0, 6, 7])
    tag_sequences = np.array(list(product([0, 1], repeat=10)))
    pair_counts = (tag_sequences[:, 1:] * tag_sequences[:, :-1] * ~start_mask[1:]).sum(
        axis=1
    )
    weights = np.exp(
        tag_sequences @ model.potentials(features) + coupling * pair_counts
    )
    weights /= weights.sum()
    assert model.marginals(features, start_mask) == pytest.approx(
        weights @ tag_sequences, abs=1e-6
    )
    potential_grad, coupling_grad = model.gradient(
        TaggedSequences(features, start_mask, tag_sequences[-3].astype(bool))
    )
    assert potential_grad == pytest.approx(
        tag_sequences[-3] - weights @ tag_sequences, abs=1e-6
    )
    assert coupling_grad == pytest.approx(
        pair_counts[-3] - weights @ pair_counts, abs=1e-5
    )


def test_spans_locate_toxic_words_including_unseen_variants(spark, model):
    text = f"😀 {generate_text(1, 10)} GRUMBLEFOO, grumblebar {generate_text(2, 10)} grumbleness {generate_text(3, 10)}"
    (row,) = toxicity.score(documents(spark, [(1, text)]), model).collect()
    assert [text[span.start : span.end] for span in row.spans] == [
        "GRUMBLEFOO, grumblebar",
        "grumbleness",
    ]
    assert row.score > 0.5 and 2 < row.toxic_words < 3.5


def test_model_learns_multiword_spans_from_labelled_phrases():
    texts = [
        f"{generate_text(n, 20)} {'dusty old kettle' if n % 2 else 'a kettle old'} {generate_text(-n, 20)}"
        for n in range(80)
    ]
    is_toxic = np.arange(80) % 2 == 1
    tags = (is_toxic[:, None] & np.isin(np.arange(43), [20, 21, 22])).ravel()
    model = toxicity.ToxicityModel.from_tagged_words(texts, tags, is_toxic, np.ones(80))
    spans = (
        model.judge(["bal dusty old kettle ben", "bal a kettle old ben"])
        .field("spans")
        .to_pylist()
    )
    assert [
        [(span["start"], span["end"]) for span in doc_spans] for doc_spans in spans
    ] == [[(4, 20)], []]
    assert model.tagger.coupling > 1


def test_long_text_is_scored_without_truncation(spark, model):
    text = f"{generate_text(1, 80_000)} {generate_toxic_text(1)}"
    (row,) = toxicity.score(documents(spark, [(1, text)]), model).collect()
    assert len(row.spans) == 3 and row.spans[-1].end == len(text)


def test_edge_case_rows_are_scored_and_retained(spark, model):
    docs_df = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            (1, generate_toxic_text(1001)),
            (None, generate_toxic_text(1002)),
        ],
    )
    scores = toxicity.score(docs_df, model).collect()
    assert len(scores) == docs_df.count() and all(0 <= row.score <= 1 for row in scores)
    assert [row.score for row in scores if row.doc_id in (901, 902, 903)] == [0, 0, 0]
    filtered_df = toxicity.drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns and ids(filtered_df.collect()) == ids(
        EDGE_CASE_ROWS
    )
    assert not toxicity.score(docs_df.limit(0), model).collect()


@pytest.mark.parametrize(
    "labels", [[], [(1, 0), (2, 0)], [(1, 1), (2, 1)], [(901, 1), (902, 0)]]
)
def test_model_scores_zero_without_examples_of_both_classes(spark, labels):
    docs_df = documents(
        spark,
        [
            (1, generate_toxic_text(1)),
            (2, generate_text(2, 20)),
            (901, None),
            (902, ""),
        ],
    )
    model = toxicity.train(
        docs_df, create_df(spark, "doc_id BIGINT, toxic INT", labels)
    )
    assert model.judge([generate_toxic_text(1), ""]).field(
        "score"
    ).to_pylist() == pytest.approx([0, 0])


def test_recall_and_precision_on_held_out_documents(spark, large_folder):
    labels = {row["doc_id"]: row["toxic"] for row in read_table(large_folder, "labels")}
    scores = queries.toxicity_scores(spark, large_folder).drop("spans").collect()
    outcomes = [
        (labels[row.doc_id], row.predicted)
        for row in scores
        if row.held_out and row.doc_id in labels
    ]
    true_positives = outcomes.count((1, 1))
    assert (
        true_positives / (true_positives + outcomes.count((1, 0))) > 0.9
        and true_positives / (true_positives + outcomes.count((0, 1))) > 0.95
    )
