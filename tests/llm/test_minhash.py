"""Test near-duplicate clustering against brute-force pairwise comparison."""

from collections import Counter
from itertools import combinations
from math import log

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit

from storepulse.llm import linking, minhash, queries
from storepulse.llm.sampling import WeightedSampler
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    ids,
    generate_text,
    connected_components,
    split_words,
)
from tests.support import read_table


def expected_classes(rows):
    shingle_counts = {}
    for doc_id, text in rows:
        words = split_words(text)
        shingle_counts[doc_id] = Counter(
            tuple(words[i : i + 5]) or text or "" for i in range(max(len(words) - 4, 1))
        )
    doc_frequency = Counter(
        shingle for counts in shingle_counts.values() for shingle in counts
    )
    idf = {
        shingle: 1 + log(1.01 / (doc_count / len(rows) + 0.01))
        for shingle, doc_count in doc_frequency.items()
    }
    weights = {
        doc_id: {key: (1 + log(n)) * idf[key] for key, n in counts.items()}
        for doc_id, counts in shingle_counts.items()
    }
    totals = {
        doc_id: sum(doc_weights.values()) for doc_id, doc_weights in weights.items()
    }

    def weighted_jaccard(a, b):
        intersection = sum(
            min(weights[a][key], weights[b][key])
            for key in weights[a].keys() & weights[b].keys()
        )
        return intersection / (totals[a] + totals[b] - intersection)

    return connected_components(
        shingle_counts,
        [
            pair
            for pair in combinations(shingle_counts, 2)
            if weighted_jaccard(*pair) >= 0.8
        ],
    )


def generate_near_duplicate_corpus():
    texts = [generate_text(n, 60) for n in range(40)]
    texts += [replace_words(generate_text("crowd", 200), n, n % 7) for n in range(150)]
    texts += [
        replace_words(generate_text(("family", n // 4), 150), n, n % 4)
        for n in range(80)
    ]
    texts += [
        f"{generate_text('boilerplate', 60)} {generate_text(('own', n), n)}"
        for n in range(30)
    ]
    texts += [" ".join([generate_text("refrain", 12)] * n) for n in range(1, 9)]
    chain_words = generate_text("chain", 400).split()
    texts += [" ".join(chain_words[i : i + 100]) for i in range(0, 300, 8)]
    texts += ["Two words", "two, WORDS!", "two words more"]
    return list(zip(np.random.default_rng(0).permutation(len(texts)).tolist(), texts))


@pytest.mark.parametrize("size", [3, 50, 5000])
def test_sample_collision_rate_approximates_weighted_jaccard(size):
    rng = np.random.default_rng(size)
    sampler = WeightedSampler.draw(300, 5)
    elements = np.arange(size, dtype=np.uint64)
    weights_a = rng.lognormal(0, 1.5, size)
    weights_b = weights_a * rng.lognormal(0, 0.5, size)
    collision_rate = np.mean(
        sampler.samples(elements, weights_a)
        == sampler.samples(elements[::-1], weights_b[::-1])
    )
    assert collision_rate == pytest.approx(
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum(),
        abs=0.04,
    )


@pytest.mark.parametrize(
    "options",
    [minhash.Options(), minhash.Options(chunk_bytes=9000, block_shingles=32 * 1024)],
)
def test_clusters_match_brute_force_for_any_chunk_and_block_size(spark, options):
    rows = generate_near_duplicate_corpus()
    clusters = minhash.find_duplicate_clusters(
        documents(spark, rows).repartition(5), options
    ).collect()
    assert {row.doc_id: row.class_id for row in clusters} == expected_classes(rows)
    assert all(row.kept == (row.doc_id == row.class_id) for row in clusters)


def test_assigns_edge_case_rows_to_expected_clusters(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (907, replace_words(LONG_TEXT, 1, 500)),
        (908, " ?! \n"),
        (909, "..."),
        (910, LONG_TEXT[:200_000]),
    ]
    documents_df = documents(spark, rows)
    clusters_df = minhash.find_duplicate_clusters(
        documents_df, minhash.Options(chunk_bytes=100_000)
    )
    assert {
        row.doc_id: row.class_id for row in clusters_df.collect() if not row.kept
    } == {902: 901, 907: 905, 908: 903}
    assert clusters_df.count() == 10
    deduplicated_df = minhash.drop_duplicates(documents_df, clusters_df)
    assert deduplicated_df.columns == documents_df.columns and ids(
        deduplicated_df.collect()
    ) == Counter([901, 903, 904, 905, 906, 909, 910, None])


def test_nodes_sharing_a_hub_are_only_compared_with_unanchored_nodes(spark):
    nodes_df = spark.range(3000).selectExpr(
        "id", "0L pool", "1L load", "id > 1 anchored", "IF(id > 1, 2, id) root"
    )
    bucket_members_df = nodes_df.select("id", explode(lit([1, 2, 3])).alias("bucket"))
    tile_assignments_df = linking.assign_tiles(
        bucket_members_df, linking.reassign_blocks_by_hub(nodes_df, 100), ["root"]
    )
    assert tile_assignments_df.count() == 2998 + 2 * 31
    assert (
        tile_assignments_df.groupBy("low", "high")
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 140
    )


def test_query_finds_expected_clusters_in_sample_corpus(spark, data_root):
    input_dir = str(data_root / "sf0.001")
    expected = expected_classes(
        [(row["doc_id"], row["text"]) for row in read_table(input_dir, "documents")]
    )
    assert {
        row.doc_id: row.class_id
        for row in queries.near_duplicate_documents(spark, input_dir).collect()
    } == expected
    assert len(set(expected.values())) < len(expected)
