"""Test edit-distance matching against a dynamic programming reference implementation."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from storepulse.llm import decontamination, queries
from storepulse.llm.myers import Pattern
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    ids,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import create_df, read_table

BENCHMARK_ITEMS = [(n, generate_text(("item", n), 12 + 20 * n)) for n in range(6)]


def edit_distance_last_row(pattern, text, anchored=False):
    row = [index * anchored for index in range(len(text) + 1)]
    for pattern_symbol in pattern:
        prev_row, row = row, [row[0] + 1]
        for index, text_symbol in enumerate(text):
            row.append(
                min(
                    prev_row[index] + (pattern_symbol != text_symbol),
                    prev_row[index + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row


def create_benchmark_df(spark, rows):
    return with_conflicting_columns(
        create_df(spark, "item_id BIGINT, text STRING", rows)
    )


@settings(deadline=None, database=None)
@given(
    st.text("abc", min_size=1, max_size=150), st.text("abc", max_size=80), st.booleans()
)
def test_bit_parallel_distances_match_dynamic_programming(pattern, text, anchored):
    assert (
        list(Pattern(pattern).distances(text, anchored))
        == edit_distance_last_row(pattern, text, anchored)[1:]
    )


@pytest.mark.parametrize("error_rate", [0, 0.1, 0.25, 0.6])
def test_index_finds_exactly_the_items_within_max_edit_distance(error_rate):
    rng = random.Random(error_rate)
    items = [" ".join(rng.choices("abc", k=rng.randrange(15))) for _ in range(30)]
    texts = [" ".join(rng.choices("abcd", k=rng.randrange(60))) for _ in range(60)]
    matches_per_text = (
        decontamination.PieceIndex(range(30), items, error_rate)
        .matches(texts)
        .to_pylist()
    )
    for text, matches in zip(texts, matches_per_text):
        min_distances = {
            n: min(edit_distance_last_row(item.split(), text.split()))
            for n, item in enumerate(items)
            if item
        }
        expected = {
            n: edits
            for n, edits in min_distances.items()
            if edits <= len(items[n].split()) * error_rate + 1e-9
        }
        assert {match["item_id"]: match["distance"] for match in matches} == expected
        for match in matches:
            matched_words = text[match["start"] : match["end"]].split()
            assert (
                edit_distance_last_row(
                    items[match["item_id"]].split(), matched_words, True
                )[-1]
                == match["distance"]
            )


@pytest.mark.parametrize("block_bytes", [1 << 20, 1000])
def test_detects_edited_items_among_edge_case_rows(spark, block_bytes):
    contaminated_rows = [
        (1, f"😀 {BENCHMARK_ITEMS[0][1].upper().replace(' ', '!! ')}."),
        (2, f"{LONG_TEXT} {replace_words(BENCHMARK_ITEMS[5][1], 1, 28)}"),
        (3, f"{BENCHMARK_ITEMS[2][1]} {BENCHMARK_ITEMS[1][1]}"),
        (3, f"{BENCHMARK_ITEMS[2][1]} {BENCHMARK_ITEMS[1][1]}"),
        (None, BENCHMARK_ITEMS[3][1]),
    ]
    clean_rows = [*EDGE_CASE_ROWS, (4, replace_words(BENCHMARK_ITEMS[5][1], 1, 29))]
    documents_df = documents(spark, contaminated_rows + clean_rows)
    benchmark_df = create_benchmark_df(
        spark,
        [
            *BENCHMARK_ITEMS,
            BENCHMARK_ITEMS[0],
            (7, None),
            (8, ""),
            (9, "?!"),
            (None, generate_text("other", 20)),
        ],
    )
    matches_df = decontamination.find_matches(
        documents_df, benchmark_df, block_bytes=block_bytes
    )
    report = decontamination.summarize_contamination(documents_df, matches_df).collect()
    assert ids(report) == ids(contaminated_rows + clean_rows)
    actual = {
        row.doc_id: (row.n_items, row.item_id, row.distance)
        for row in report
        if row.contaminated
    }
    assert actual == {1: (1, 0, 0), 2: (1, 5, 28), 3: (2, 1, 0), None: (1, 3, 0)}
    assert [(row.start, row.end) for row in report if row.doc_id == 1] == [
        (2, len(contaminated_rows[0][1]) - 1)
    ]
    clean_df = decontamination.drop_contaminated(documents_df, matches_df)
    assert clean_df.columns == documents_df.columns and ids(clean_df.collect()) == ids(
        clean_rows
    )


def test_empty_input_returns_no_matches(spark):
    assert not decontamination.find_matches(
        documents(spark, []), create_benchmark_df(spark, BENCHMARK_ITEMS)
    ).collect()
    for items in ([], [(1, "")]):
        assert not decontamination.find_matches(
            documents(spark, BENCHMARK_ITEMS), create_benchmark_df(spark, items)
        ).collect()


def test_query_flags_documents_containing_benchmark_items(spark, data_root):
    input_dir = str(data_root / "sf0.01")
    items = [
        " ".join(split_words(row["text"])) for row in read_table(input_dir, "benchmark")
    ]
    texts = {
        row["doc_id"]: " ".join(split_words(row["text"]))
        for row in read_table(input_dir, "documents")
    }
    expected_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    report = queries.benchmark_contamination(spark, input_dir).collect()
    assert (
        expected_ids
        and {row.doc_id for row in report if row.contaminated} == expected_ids
    )
