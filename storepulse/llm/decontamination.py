"""Detect benchmark contamination in a corpus by approximate string matching.

An item of ``n`` words may differ from a passage by ``k = floor(n * error_rate)`` word insertions, deletions
or substitutions, ignoring case, punctuation and whitespace. If the item is split into ``k + 1`` pieces, at
least one is unchanged (pigeonhole principle). Exact hits on pieces therefore find every match, and only
the windows around those hits are verified by edit distance.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    inline,
    isnotnull,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from storepulse.llm.batches import (
    ROW_BYTES,
    concat_ranges,
    broadcast_model,
    apply_text_model,
    iter_text_slices,
)
from storepulse.llm.myers import Pattern
from storepulse.llm.words import TokenizedTexts
from storepulse.operators.keyed import join_aggregated
from storepulse.session import materialize

MATCHES_SCHEMA = (
    "ARRAY<STRUCT<item_id: BIGINT, distance: BIGINT, start: BIGINT, end: BIGINT>>"
)
_MATCHES_ARROW_TYPE = pa.list_(
    pa.struct([(name, pa.int64()) for name in ("item_id", "distance", "start", "end")])
)


class PieceIndex:
    """A hash index over the pieces of a set of benchmark items."""

    def __init__(
        self,
        item_ids: Sequence[int | None],
        texts: pa.Array | Sequence[str],
        error_rate: float,
    ) -> None:
        self.item_ids = item_ids
        words, lengths, pieces = [], [], []
        for row_slice, text_batch in iter_text_slices(texts):
            items = TokenizedTexts(text_batch)
            item_indices, offsets, sizes, hashes = _split_into_pieces(
                items, _compute_max_edit_distances(items.counts, error_rate)
            )
            pieces.append((item_indices + row_slice.start, offsets, sizes, hashes))
            words.append(items.hashes)
            lengths.append(items.counts)
        self.words = np.concatenate(words)
        self.lengths = np.concatenate(lengths)
        self.starts, self.budgets = np.cumsum(
            self.lengths
        ) - self.lengths, _compute_max_edit_distances(self.lengths, error_rate)
        item_indices, offsets, sizes, hashes = map(np.concatenate, zip(*pieces))
        order = np.argsort(hashes)
        self.piece_hashes = hashes[order]
        self.piece_items = item_indices[order]
        self.piece_offsets = offsets[order]
        self.piece_sizes = np.unique(sizes).tolist()
        # Prefilter on the hash prefix: one lookup rules out most positions in a text.
        self.shift = 64 - (len(hashes).bit_length() + 5)
        self.occupied = np.zeros(1 << 64 - self.shift, bool)
        self.occupied[hashes >> self.shift] = True

    def matches(self, texts: Sequence[str]) -> pa.ListArray:
        """Return the best match for every benchmark item found in each text."""
        words, patterns = TokenizedTexts(texts), {}
        best_matches: list[dict[int, tuple]] = [{} for _ in texts]
        for text_idx, item_idx, window_start, window_end in self._surroundings(words):
            if item_idx not in patterns:
                patterns[item_idx] = Pattern(
                    self.words[self.starts[item_idx] :][
                        : self.lengths[item_idx]
                    ].tolist()
                )
            if alignment := patterns[item_idx].closest(
                words.hashes[window_start:window_end].tolist(),
                int(self.budgets[item_idx]),
            ):
                distance, start, end = alignment
                match = (
                    distance,
                    *words.offsets(window_start + start, window_start + end - 1),
                )
                best_matches[text_idx][item_idx] = min(
                    match, best_matches[text_idx].get(item_idx, match)
                )
        return pa.array(
            [
                [
                    (self.item_ids[item_idx], *match)
                    for item_idx, match in text_matches.items()
                ]
                for text_matches in best_matches
            ],
            _MATCHES_ARROW_TYPE,
        )

    def _hits(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the word position and piece index of every exact hit."""
        positions = [np.zeros(0, int)]
        piece_indices = [np.zeros(0, int)]
        for size in self.piece_sizes:
            hashes = words.ngrams(size)
            candidates = np.flatnonzero(
                self.occupied[(hashes >> self.shift).view(np.int64)]
            )
            left, right = (
                np.searchsorted(self.piece_hashes, hashes[candidates], side)
                for side in ("left", "right")
            )
            positions.append(np.repeat(candidates, right - left))
            piece_indices.append(concat_ranges(left, right - left))
        return np.concatenate(positions), np.concatenate(piece_indices)

    def _surroundings(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[int, int, int, int]]:
        """Return candidate windows as (text index, item index, start word, end word), merging overlaps."""
        positions, piece_indices = self._hits(words)
        text_indices = words.owners[positions]
        item_indices = self.piece_items[piece_indices]
        aligned_starts = positions - self.piece_offsets[piece_indices]
        window_starts = np.maximum(
            aligned_starts - self.budgets[item_indices], words.bounds[text_indices]
        )
        window_ends = np.minimum(
            aligned_starts + self.lengths[item_indices] + self.budgets[item_indices],
            words.bounds[text_indices + 1],
        )
        # Offset the windows by item so that those of different items or texts never overlap.
        item_offsets = item_indices * (len(words) + 1)
        order = np.argsort(item_offsets + window_starts)
        running_max_end = np.maximum.accumulate((item_offsets + window_ends)[order])
        is_new_window = (item_offsets + window_starts)[order] >= np.append(
            0, running_max_end
        )[:-1]
        first_hits = order[is_new_window]
        merged_ends = (
            running_max_end[np.roll(is_new_window, -1)] - item_offsets[first_hits]
        )
        return zip(
            text_indices[first_hits].tolist(),
            item_indices[first_hits].tolist(),
            window_starts[first_hits].tolist(),
            merged_ends.tolist(),
        )


def _compute_max_edit_distances(lengths: np.ndarray, error_rate: float) -> np.ndarray:
    return np.floor(lengths * error_rate + 1e-9).astype(int)


def _split_into_pieces(
    items: TokenizedTexts, max_distances: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Split items into ``max_distances + 1`` pieces and return each piece's item index, offset, size and hash."""
    piece_counts = np.minimum(max_distances + 1, items.counts)
    item_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
    piece_numbers = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    offsets, ends = (
        (piece_numbers + step)
        * items.counts[item_indices]
        // piece_counts[item_indices]
        for step in (0, 1)
    )
    sizes = ends - offsets
    hashes = np.zeros(len(item_indices), np.uint64)
    for size in np.unique(sizes):
        hashes[sizes == size] = items.ngrams(size)[
            (items.bounds[item_indices] + offsets)[sizes == size]
        ]
    return item_indices, offsets, sizes, hashes


def _iter_piece_indexes(
    benchmark: DataFrame, error_rate: float, block_bytes: int
) -> Iterator[PieceIndex]:
    """Yield an index per block of about ``block_bytes``, so a benchmark of any size can be broadcast block by block."""
    items = benchmark.select(
        col("item_id").cast("long"), col("text").cast("string")
    ).dropna(subset="text")
    total_bytes = items.agg(F.sum(octet_length("text") + ROW_BYTES)).first()[0] or 0
    num_blocks = -(-total_bytes // block_bytes)
    for block in range(num_blocks):
        block_items = items.filter(
            pmod(xxhash64("item_id", "text"), num_blocks) == block
        )
        if (
            rows := block_items.select("item_id", make_valid_utf8("text"))
            .distinct()
            .collect()
        ):
            yield PieceIndex(*map(list, zip(*rows)), error_rate)


def find_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.25,
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Find occurrences of ``benchmark`` items (item_id, text) in ``documents`` (doc_id, text).

    Returns doc_id, item_id, the edit ``distance`` in words, and the ``start`` and ``end`` of the closest
    passage; ties go to the earliest. The corpus is scanned once per benchmark block and never
    shuffled. Items without words never match, and duplicate items count once. Every row of
    ``documents`` is searched regardless of its id; ``text_hash`` distinguishes rows that share an id.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("error_rate must be at least 0 and less than 1.")
    key_columns = ["doc_id", xxhash64("text").alias("text_hash")]
    match_dfs = [
        documents.limit(0).select(*key_columns, inline(lit(None).cast(MATCHES_SCHEMA)))
    ]
    for index in _iter_piece_indexes(benchmark, error_rate, block_bytes):
        index_broadcast = broadcast_model(documents.sparkSession, index)
        block_matches = documents.select(
            *key_columns,
            apply_text_model(index_broadcast, PieceIndex.matches, MATCHES_SCHEMA).alias(
                "matches"
            ),
        )
        match_dfs.append(
            materialize(block_matches.select("doc_id", "text_hash", inline("matches")))
        )
        index_broadcast.destroy()
    return reduce(DataFrame.union, match_dfs)


def summarize_contamination(documents: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the ``contaminated`` flag, matched item count and closest match for each row of ``documents``.

    Ties go to the smallest item id. Rows with a null id are distinguished by their text.
    """
    closest = F.min(struct("distance", "item_id", "start", "end")).alias("closest")
    summary = (
        _with_null_safe_key(matches.distinct())
        .groupBy("key")
        .agg(count("*").alias("n_items"), closest)
    )
    joined = join_aggregated(
        _with_null_safe_key(
            documents.select("doc_id", xxhash64("text").alias("text_hash"))
        ),
        summary,
        "key",
        "left",
    )
    return joined.select(
        "doc_id",
        isnotnull("n_items").alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        *(f"closest.{name}" for name in ("item_id", "distance", "start", "end")),
    )


def drop_contaminated(documents: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the rows of ``documents`` that match no benchmark item."""
    hashed_documents = documents.select(
        "doc_id", xxhash64("text").alias("text_hash"), struct("*").alias("row")
    )
    return (
        _with_null_safe_key(hashed_documents)
        .join(_with_null_safe_key(matches).select("key"), "key", "left_anti")
        .select("row.*")
    )


def _with_null_safe_key(df: DataFrame) -> DataFrame:
    """Add a struct join key, so that null ids compare equal."""
    return df.withColumn("key", struct("doc_id", "text_hash"))
