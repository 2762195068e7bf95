"""Tests for ByteNetwork gradients and language identification on held-out documents."""

import zlib

import numpy as np
import pytest

from storepulse.llm import language, queries
from tests.llm.corpus import EDGE_CASE_ROWS, documents, ids, generate_text
from tests.support import read_table

LATIN_TO_CYRILLIC = str.maketrans("abdefgiklmnoprstu", "абдефгиклмнопрсту")


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, generate_text(n, 30), "xx") for n in range(30)]
    rows += [
        (n, generate_text(n, 30).translate(LATIN_TO_CYRILLIC), "yy")
        for n in range(30, 50)
    ]
    return language.train(
        documents(
            spark, [*rows, (60, "123", "zz"), (61, None, "xx"), (62, "abc", None)]
        ),
        steps=100,
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    untrained = language.ByteNetwork.untrained(3, rng)
    network = language.ByteNetwork(
        *(param.astype(float) for param in vars(untrained).values())
    )
    windows = rng.integers(
        257, size=(5, language.WINDOW + language.MAX_FILTER_WIDTH - 1)
    )
    labels = np.arange(5) % 3

    def compute_loss():
        return -np.log(network.probabilities(windows)[np.arange(5), labels]).mean()

    for weights, gradient in zip(
        vars(network).values(), network.gradients(windows, labels)
    ):
        perturbation = rng.normal(0, 1e-7, weights.shape) * (
            network.SUPPORT if weights is network.filters else 1
        )
        loss_before = compute_loss()
        weights += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_prediction_uses_full_text_not_just_prefix(spark, model):
    text = f"{generate_text(1, 20_000)} {generate_text(2, 60_000).translate(LATIN_TO_CYRILLIC)}"
    assert (
        language.identify(documents(spark, [(1, text)]), model).first().lang_pred
        == "yy"
    )


def test_edge_case_rows_get_trained_language_or_undetermined(spark, model):
    rows = language.identify(
        documents(spark, [*EDGE_CASE_ROWS, (907, "12 345")]), model
    ).collect()
    assert ids(rows) == ids([*EDGE_CASE_ROWS, (907,)])
    assert {row.doc_id: row.score for row in rows if row.lang_pred == "und"} == {
        901: 0,
        902: 0,
        903: 0,
        907: 0,
    }
    assert {row.lang_pred for row in rows if row.doc_id in (905, 906, None)} == {"xx"}
    assert list(model.languages) == ["xx", "yy"]


def test_training_and_inference_handle_empty_input(spark):
    empty_df = documents(spark, [])
    model = language.train(empty_df)
    assert not language.identify(empty_df, model).collect()
    assert model.identify(["words"]).to_pylist() == [{"lang_pred": "und", "score": 0}]


def test_identifies_language_of_held_out_documents(spark, data_root):
    input_dir = str(data_root / "sf0.01")
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_table(input_dir, "documents")
    }
    rows = queries.document_languages(spark, input_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        > 0.97
    )
