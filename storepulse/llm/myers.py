"""Myers' bit-parallel edit distance (1999), for patterns of any length over any hashable symbols."""

from collections.abc import Hashable, Iterable, Iterator, Sequence
from functools import cached_property


class Pattern:
    """A search pattern, encoded as Python integer bitmasks with one bit per position."""

    def __init__(self, symbols: Sequence[Hashable]) -> None:
        self.symbols = symbols
        self._positions: dict[Hashable, int] = {}
        for position, symbol in enumerate(symbols):
            self._positions[symbol] = self._positions.get(symbol, 0) | 1 << position

    @cached_property
    def _mirrored(self) -> "Pattern":
        return Pattern(self.symbols[::-1])

    def distances(
        self, text: Iterable[Hashable], anchored: bool = False
    ) -> Iterator[int]:
        """For each position in ``text``, yield the minimum edit distance to a substring ending there.

        If ``anchored`` is true, the substring must start at the beginning of the text.
        """
        distance = len(self.symbols)
        full_mask = (1 << distance) - 1
        high_bit = 1 << distance - 1
        vertical_pos, vertical_neg = full_mask, 0
        for symbol in text:
            match_mask = self._positions.get(symbol, 0)
            diagonal_zero = (
                (((match_mask & vertical_pos) + vertical_pos) ^ vertical_pos)
                | match_mask
                | vertical_neg
            )
            horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
            horizontal_neg = vertical_pos & diagonal_zero
            distance += bool(horizontal_pos & high_bit) - bool(
                horizontal_neg & high_bit
            )
            horizontal_pos = horizontal_pos << 1 | anchored
            horizontal_neg = horizontal_neg << 1
            vertical_pos = (
                horizontal_neg | ~(diagonal_zero | horizontal_pos)
            ) & full_mask
            vertical_neg = horizontal_pos & diagonal_zero & full_mask
            yield distance

    def closest(
        self, text: Sequence[Hashable], max_distance: int
    ) -> tuple[int, int, int] | None:
        """Return (distance, start, end) of the best match within ``max_distance``, or None.

        Ties go to the earliest end, then the shortest match.
        """
        distances = list(self.distances(text))
        min_distance = min(distances, default=max_distance + 1)
        if min_distance > max_distance:
            return None
        end = distances.index(min_distance) + 1
        reverse_distances = self._mirrored.distances(
            reversed(text[:end]), anchored=True
        )
        return (
            min_distance,
            end
            - next(
                length
                for length, distance in enumerate(reverse_distances, 1)
                if distance == min_distance
            ),
            end,
        )
