"""Vectorized tokenization of text batches into arrays of word offsets and 64-bit hashes.

A word is a run of letters, digits and combining marks, compared in lower case. In scripts that are
written without spaces, each character is a word.
"""

import unicodedata
from collections.abc import Sequence
from functools import cache, cached_property

import numpy as np

from storepulse.llm.batches import SLICE_BYTES, mark_run_starts, concat_ranges

# Thai and Lao, kana and CJK ideographs, and the supplementary ideographic planes.
UNSPACED_SCRIPT_RANGES = ((0x0E00, 0x0EFF), (0x3040, 0x9FFF), (0x20000, 0x3FFFF))

_HASH_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def combine_hashes(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Combine several hash columns into one hash per row. The result depends on column order."""
    result = np.zeros_like(columns[0], np.uint64)
    for column in columns:
        result *= _STEP
        result += column
    return mix64(result)


@cache
def _build_case_folding_table() -> np.ndarray:
    """Build a lookup table that maps word characters to their lowercase code points and all others to 0."""
    characters = map(chr, range(UNSPACED_SCRIPT_RANGES[-1][1] + 1))
    folded = [
        ord(char.lower()[0]) if unicodedata.category(char)[0] in "LMN" else 0
        for char in characters
    ]
    return np.array(folded, np.uint32)


def _compute_hash_powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    return tuple(
        np.cumprod(np.full(length, base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
    )


@cache
def _get_default_hash_powers() -> tuple[np.ndarray, np.ndarray]:
    return _compute_hash_powers(SLICE_BYTES)


class TokenizedTexts:
    """A tokenized batch of texts. Words are indexed across the batch; offsets refer to the newline-joined texts."""

    def __init__(self, texts: Sequence[str]) -> None:
        self.codes = np.frombuffer(
            "\n".join([*texts, ""]).encode("utf-32-le"), np.uint32
        )
        self.text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
        folded = _build_case_folding_table().take(self.codes, mode="clip")
        is_word_char = folded != 0
        is_joinable = is_word_char.copy()
        for low, high in (
            UNSPACED_SCRIPT_RANGES
            if self.codes.max(initial=0) >= UNSPACED_SCRIPT_RANGES[0][0]
            else ()
        ):
            is_joinable &= (self.codes < low) | (self.codes > high)
        is_boundary = np.ones(len(folded) + 1, bool)
        is_boundary[1:-1] = ~(is_joinable[:-1] & is_joinable[1:])
        self.starts = np.flatnonzero(is_word_char & is_boundary[:-1])
        self.ends = np.flatnonzero(is_word_char & is_boundary[1:]) + 1
        #: Text i contains the words from bounds[i] (inclusive) to bounds[i + 1] (exclusive).
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)
        powers, self._inverse_powers = (
            _get_default_hash_powers()
            if len(folded) <= SLICE_BYTES
            else _compute_hash_powers(len(folded))
        )
        self._sums = np.zeros(len(folded) + 1, np.uint64)
        np.cumsum(folded * powers[: len(folded)], out=self._sums[1:])

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def opening(self) -> np.ndarray:
        """A boolean mask marking the first word of each text."""
        return mark_run_starts(self.owners)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each word."""
        return mix64(self._polynomials(self.starts, self.ends))

    def prefixes(self, length: int) -> np.ndarray:
        """Return the polynomial hash of the first ``length`` characters of each word."""
        return self._polynomials(
            self.starts, np.minimum(self.starts + length, self.ends)
        )

    def suffixes(self, length: int) -> np.ndarray:
        """Return the polynomial hash of the last ``length`` characters of each word."""
        return self._polynomials(np.maximum(self.ends - length, self.starts), self.ends)

    def ngrams(self, size: int) -> np.ndarray:
        """Return the hash of every n-gram of ``size`` words, including those that cross text boundaries."""
        count = max(len(self) - size + 1, 0)
        return combine_hashes(
            [self.hashes[shift : shift + count] for shift in range(size)]
        )

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and hash of every ``size``-word shingle. A shorter text yields one if it has any words."""
        padded = np.zeros(len(self) + (len(self.counts) + 1) * size, np.uint64)
        padded[np.arange(len(self)) + self.owners * size] = self.hashes
        hashes = combine_hashes(
            [padded[shift : len(padded) - size + shift] for shift in range(size)]
        )
        counts = np.maximum(self.counts - size + 1, np.minimum(self.counts, 1))
        text_indices = np.arange(len(counts))
        return (
            np.repeat(text_indices, counts),
            hashes[concat_ranges(self.bounds[:-1] + text_indices * size, counts)],
        )

    def offsets(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the text-relative start and end offsets of the spans from word ``first`` through word ``last``."""
        text_offsets = self.text_starts[self.owners[first]]
        return self.starts[first] - text_offsets, self.ends[last] - text_offsets

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word ``values`` for each text."""
        return np.bincount(self.owners, values, len(self.counts)).astype(float)

    def _polynomials(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]
