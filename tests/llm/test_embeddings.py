"""Test embedding deduplication against brute-force pairwise cosine similarity."""

import numpy as np
import pytest

from storepulse.llm import embeddings
from storepulse.llm.polytope import CrossPolytopeHash, hadamard_transform, padded_width
from tests.llm.corpus import connected_components, with_conflicting_columns
from tests.support import create_df

SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def collect_duplicate_components(spark, rows, options=embeddings.Options()):
    embeddings_df = with_conflicting_columns(create_df(spark, SCHEMA, rows))
    return {
        row[0]: tuple(row[1:])
        for row in embeddings.find_duplicate_components(
            embeddings_df, options
        ).collect()
    }


def test_fast_transform_matches_hadamard_matrix():
    hadamard_matrix = np.array(
        [
            [(-1) ** (row & column).bit_count() for column in range(32)]
            for row in range(32)
        ]
    )
    values = np.random.default_rng(0).normal(size=(5, 32)).T
    assert hadamard_transform(values) == pytest.approx(
        hadamard_matrix @ values / np.sqrt(32)
    )


@pytest.mark.parametrize(
    ("dimension", "vectors"), [(3, 100), (64, 5_000), (64, 10**9), (100, 10**5)]
)
def test_pairs_at_threshold_share_a_bucket_at_any_scale(dimension, vectors):
    base, orthogonal = np.linalg.qr(
        np.random.default_rng(7).normal(size=(500, dimension, 2))
    )[0].transpose(2, 0, 1)
    index = CrossPolytopeHash.tuned(padded_width(dimension), vectors, 0.93, 0.999)

    def compute_collision_rate(others):
        return (
            (index.cells(base)[..., :, None] == index.cells(others)[..., None, :])
            .any(axis=(1, 2, 3))
            .mean()
        )

    assert (
        compute_collision_rate(0.93 * base + np.sqrt(1 - 0.93**2) * orthogonal) > 0.985
    )
    assert compute_collision_rate(orthogonal) < 0.02


@pytest.mark.parametrize("block_vectors", [1024, 48])
def test_components_match_brute_force_for_any_block_size(spark, block_vectors):
    rng = np.random.default_rng(2)
    centroids = normalize_vectors(rng.normal(size=(40, 64)))
    noise_scales = np.concatenate(
        [np.zeros(60), np.full(240, 0.002), rng.uniform(0.01, 0.05, 400)]
    )
    cluster_ids = np.concatenate([np.zeros(400, int), rng.integers(1, 40, 300)])
    vectors = (
        centroids[cluster_ids] + noise_scales[:, None] * rng.normal(size=(700, 64))
    ) * rng.uniform(0.1, 9, (700, 1))
    vectors = rng.permutation(vectors).astype(np.float32)
    labels = rng.integers(2, size=700)
    adjacency = (
        normalize_vectors(vectors.astype(float))
        @ normalize_vectors(vectors.astype(float)).T
        >= 0.93
    ) & (labels[:, None] == labels)
    component_ids = connected_components(range(700), np.argwhere(adjacency).tolist())
    options = embeddings.Options(recall=1 - 1e-7, block_vectors=block_vectors)
    actual = collect_duplicate_components(
        spark, zip(range(700), vectors.tolist(), labels.tolist()), options
    )
    assert actual == {
        n: (adjacency[n].sum() - 1, component_ids[n], component_ids[n] == n)
        for n in range(700)
    }


def test_invalid_vectors_have_no_matches(spark):
    nan = float("nan")
    infinity = float("inf")
    long_vector = np.arange(3000.0).tolist()
    invalid_vectors = [None, [], [0, 0], [1, None], [1, nan], [1, infinity]]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1, 2], None),
        (21, [1, 2], None),
        (22, [1, 2], 2),
        (23, [1, 2, 0], 1),
        (None, [1, 2], 1),
    ]
    rows += [(30, [1, 2], 1), (30, [1, 2], 1), (31, [1e37, 2e37], 1)]
    rows += [(40, long_vector, 1), (41, long_vector, 1), (50, [2], 1), (51, [3], 1)]
    expected = {row[0]: (0, row[0], True) for row in rows if row[0] is not None}
    expected |= {
        root_id + offset: (1, root_id, not offset)
        for root_id in (30, 40, 50)
        for offset in (0, 1)
    }
    assert collect_duplicate_components(spark, rows) == expected


def test_empty_input_returns_no_components(spark):
    assert not collect_duplicate_components(spark, [])
