"""Tests for the hierarchical model on data with known variances and the quality classifier on held-out documents."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from storepulse.llm import quality, queries, urls
from tests.llm.corpus import EDGE_CASE_ROWS, documents, ids, generate_text
from tests.support import create_df, read_table

SCORES_SCHEMA = "host STRING, path STRING, text_score DOUBLE"


def generate_low_quality_text(seed):
    """Generate synthetic low-quality text using uppercase letters and symbol noise."""
    return generate_text(seed, 60).upper().replace(" ", "$$$ ")


@pytest.fixture(scope="module")
def classifier(spark):
    docs_df = documents(
        spark,
        [
            (n, generate_low_quality_text(n) if n % 3 == 0 else generate_text(n, 60))
            for n in range(90)
        ],
    )
    return quality.train(
        docs_df,
        create_df(
            spark,
            "doc_id BIGINT, quality INT",
            [(n, int(n % 3 > 0)) for n in range(90)],
        ),
    )


def test_variances_are_recovered_and_posteriors_outperform_sample_means(spark):
    rng = np.random.default_rng(0)
    rows = []
    true_means = {}
    for host, host_mean in enumerate(rng.normal(0.6, 0.1, 400)):
        for path in range(rng.integers(1, 8)):
            true_means[str(host), str(path)] = path_mean = host_mean + rng.normal(
                0, 0.05
            )
            rows += [
                (str(host), str(path), score)
                for score in rng.normal(path_mean, 0.2, rng.integers(1, 12))
            ]
    sites_df, model = quality.compute_site_posteriors(
        create_df(spark, SCORES_SCHEMA, rows)
    )
    std_devs = np.sqrt([model.within, model.paths, model.hosts])
    assert [model.mean, *std_devs] == pytest.approx([0.6, 0.2, 0.05, 0.1], abs=0.015)
    squared_errors = (
        np.array(
            [
                [row.path_score, row.total / row.n] - true_means[row.host, row.path]
                for row in sites_df.collect()
            ]
        )
        ** 2
    )
    assert squared_errors[:, 0].mean() < 0.4 * squared_errors[:, 1].mean()


def test_score_of_identical_text_depends_on_host_and_path_quality(spark, classifier):
    sites = {
        "good.test/a": 0,
        "good.test/b": 0,
        "bad.test/a": 1,
        "bad.test/b": 1,
        "mixed.test/a": 0,
        "mixed.test/b": 1,
    }
    text_pairs = [
        (generate_text(n, 60), generate_low_quality_text(n)) for n in range(20)
    ]
    rows = [
        (0, pair[is_low_quality], None, f"http://{site}/page")
        for site, is_low_quality in sites.items()
        for pair in text_pairs
    ]
    probe_sites = [
        "mixed.test/b",
        "bad.test/new",
        "new.test/a",
        "good.test/new",
        "mixed.test/a",
    ]
    rows += [
        (n, generate_text("probe", 60), None, f"http://{site}/page")
        for n, site in enumerate(probe_sites, 1)
    ]
    url = col("source")
    scored_df = quality.score(
        documents(spark, rows),
        classifier,
        urls.host(url),
        urls.extract_top_directory(url),
    )
    probe_rows = scored_df.filter("doc_id > 0").orderBy("score").collect()
    assert [row.doc_id for row in probe_rows] == [1, 2, 3, 4, 5]
    assert (
        np.ptp([row.text_score for row in probe_rows]) < 1e-9
        and len({row.score for row in probe_rows}) == 5
    )


def test_edge_case_rows_are_scored(spark, classifier):
    docs_df = documents(spark, [*EDGE_CASE_ROWS, (1, generate_low_quality_text(1))])
    rows = quality.score(docs_df, classifier, col("source"), col("lang")).collect()
    assert ids(rows) == ids([*EDGE_CASE_ROWS, (1,)]) and all(
        0 <= row.score <= 1 for row in rows
    )
    assert {row.doc_id for row in rows if row.score == 0} == {901, 902}
    assert {(row.doc_id, row.kept) for row in rows if row.doc_id in (1, 906)} == {
        (1, False),
        (906, True),
    }


def test_classifier_trained_without_labels_keeps_low_quality_text(spark):
    empty_df = documents(spark, [])
    classifier = quality.train(
        empty_df, create_df(spark, "doc_id BIGINT, quality INT", [])
    )
    assert not quality.score(empty_df, classifier, col("source"), col("lang")).collect()
    assert (
        quality.score(
            documents(spark, [(1, generate_low_quality_text(1))]),
            classifier,
            col("source"),
            col("lang"),
        )
        .first()
        .kept
    )


def test_recall_and_false_positive_rate_on_held_out_documents(spark, large_folder):
    labels = {
        row["doc_id"]: row["quality"] for row in read_table(large_folder, "labels")
    }
    rows = [
        row
        for row in queries.quality_scores(spark, large_folder).collect()
        if row.held_out and row.doc_id in labels
    ]
    assert np.mean([row.kept for row in rows if labels[row.doc_id]]) > 0.98
    assert np.mean([row.kept for row in rows if not labels[row.doc_id]]) < 0.05
