"""Tests for tokenizer parity, bin packing plans and packed sequence round trips."""

import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from storepulse.llm import bins, packing, queries
from storepulse.llm.tokens import Encoder
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import read_table

ENCODER = queries.load_encoder()
REFERENCE_TOKENIZER = Tokenizer.from_str(ENCODER.definition)
EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\x1c",
    "　",
    "'s",
    "'LL",
    "é",
    "東",
    "😀",
    "12",
    "the",
    "<|endoftext|>",
]


def expected_ids(text, tokenizer=REFERENCE_TOKENIZER):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS)
        | st.text(st.characters(max_codepoint=0x7FF), max_size=4)
    ).map("".join)
)
def test_fast_encoder_matches_reference_tokenizer(text):
    assert ENCODER.encode(text).tolist() == expected_ids(text)


def test_other_tokenizer_types_fall_back_to_library():
    encoder = Encoder.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    assert encoder.encode("Two  Words").tolist() == expected_ids(
        "Two  Words", Tokenizer.from_str(encoder.definition)
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=9), st.integers(1, 20))
def test_subset_sum_index_fills_gap_with_fewest_items(items, gap):
    selected = bins.SubsetSumIndex(Counter(items), 20).take_exactly(gap)
    sizes = [
        size
        for size in (1, 2, 3)
        if any(sum(subset) == gap for subset in combinations(items, size))
    ]
    assert (
        len(selected) == min(sizes, default=0)
        and sum(selected) == gap * bool(sizes)
        and Counter(selected) <= Counter(items)
    )


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 5) | st.integers(1, 10**11)))
def test_plan_places_every_item_once_within_capacity(counts):
    for plan in (bins.plan_bins(counts, 40), bins.best_fit(counts, 40)):
        placed = Counter()
        for pattern, repeats in plan:
            assert repeats > 0 and 0 < sum(pattern.elements()) <= 40
            placed.update(
                {length: count * repeats for length, count in pattern.items()}
            )
        assert placed == counts


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 30)))
def test_best_fit_on_counts_matches_per_item_best_fit(items):
    gaps = []
    for item in sorted(items, reverse=True):
        gap = min((gap for gap in gaps if gap >= item), default=30)
        gaps = list((Counter(gaps) - Counter([gap]) + Counter([gap - item])).elements())
    plan = bins.best_fit(Counter(items), 30)
    assert sorted(
        30 - sum(pattern.elements())
        for pattern, repeats in plan
        for _ in range(repeats)
    ) == sorted(gaps)


def test_exact_fill_uses_fewer_bins_than_best_fit_without_short_items():
    rng = random.Random(1)
    counts = Counter(rng.randint(400, 1000) for _ in range(30_000))
    planned_bins, best_fit_bins = (
        sum(repeats for _, repeats in planner(counts, 2048))
        for planner in (bins.plan_bins, bins.best_fit)
    )
    assert planned_bins < best_fit_bins


def test_realistic_document_lengths_pack_with_minimal_waste():
    rng = random.Random(1)
    counts = Counter(int(rng.lognormvariate(6.4, 1)) % 2048 + 1 for _ in range(30_000))
    assert (
        sum(repeats for _, repeats in bins.plan_bins(counts, 2048))
        < 1.001 * sum(counts.elements()) / 2048
    )


def test_packed_sequences_round_trip_to_document_tokens(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *((n, generate_text(n, n)) for n in range(60)),
        *((n, "same length") for n in range(100, 400)),
    ]
    packed_df = packing.pack(documents(spark, rows), ENCODER, capacity=64)
    actual = Counter()
    for sequence in packing.sequences(packed_df).collect():
        ids = np.frombuffer(sequence.ids, ENCODER.id_type).tolist()
        assert len(ids) == sequence.length <= 64
        actual.update(
            (
                piece.doc_id,
                piece.piece,
                *ids[piece.offset : piece.offset + piece.length],
            )
            for piece in sequence.pieces
        )
    expected = Counter()
    for doc_id, text in rows:
        ids = expected_ids(text)
        for piece_index, end in enumerate(range(len(ids), 0, -64)[::-1]):
            expected[(doc_id, piece_index, *ids[max(end - 64, 0) : end])] += 1
    assert actual == expected


def test_empty_input_produces_no_sequences(spark):
    assert not packing.pack(documents(spark, []), ENCODER).collect()


def test_sequence_layout_covers_all_tokens_without_gaps(spark, data_root):
    folder = str(data_root / "sf0.001")
    ids_by_doc = {
        row["doc_id"]: np.array(expected_ids(row["text"]), "<u4")
        for row in read_table(folder, "documents")
    }
    sequence_lengths = defaultdict(int)
    doc_lengths = Counter()
    for row in (
        queries.sequence_layout(spark, folder)
        .orderBy("sequence_id", "offset")
        .collect()
    ):
        assert row.offset == sequence_lengths[row.sequence_id] and (
            row.piece == 0 or row.length == 2048
        )
        assert row.ids_crc32 == zlib.crc32(
            ids_by_doc[row.doc_id][row.start : row.start + row.length]
        )
        sequence_lengths[row.sequence_id] += row.length
        doc_lengths[row.doc_id] += row.length
    assert doc_lengths == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    assert (
        max(sequence_lengths.values()) == 2048
        and len(sequence_lengths) <= doc_lengths.total() / 2048 + 2
    )
