"""Time ranges, and gap-free date and hour spines for charts."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, explode, expr, lit, sequence

from storepulse.functions.numbers import ColumnOrName, as_column, floor_div
from storepulse.functions.times import (
    DAY,
    MIN_DATE_MS,
    EPOCH,
    HOUR,
    MAX_DATE_MS,
    to_epoch_day,
    text_to_epoch_day,
)


def today() -> date:
    """Return the current date in UTC."""
    return datetime.now(UTC).date()


@dataclass(frozen=True)
class Period:
    """An inclusive time range from ``start`` to ``end`` in epoch milliseconds. Defaults to all time."""

    start: int = MIN_DATE_MS
    end: int = MAX_DATE_MS

    @classmethod
    def of_dates(cls, first: date | None = None, last: date | None = None) -> "Period":
        """Create a period of whole days from ``first`` through ``last``. An omitted bound is open-ended."""
        return cls(
            to_epoch_day(first or date.min) * DAY,
            (to_epoch_day(last or date.max) + 1) * DAY - 1,
        )

    @classmethod
    def spanning(
        cls, df: DataFrame, start: ColumnOrName, end: ColumnOrName | None = None
    ) -> "Period | None":
        """Return the period from the earliest to the latest timestamp in ``df``, or None if there are none."""
        min_ms, max_ms = df.agg(
            F.min(start), F.max(start if end is None else end)
        ).first()
        return None if min_ms is None else cls(min_ms, max_ms)

    def widen(self, before: int = 0, after: int = 0) -> "Period":
        """Return the period extended by ``before`` milliseconds at the start and ``after`` at the end."""
        return Period(self.start - before, self.end + after)

    def holds(self, epoch_ms: ColumnOrName) -> Column:
        """Check whether a timestamp falls within the period."""
        return as_column(epoch_ms).between(self.start, self.end)

    def touches(self, date_text: ColumnOrName) -> Column:
        """Check whether a date or a timestamp string falls on one of the period's dates."""
        return as_column(date_text).between(
            _format_iso_date(self.start), f"{_format_iso_date(self.end)} 23:59:59"
        )

    def __contains__(self, date_text: str) -> bool:
        return self.start // DAY <= text_to_epoch_day(date_text) <= self.end // DAY


ALL_TIME = Period()


@dataclass(frozen=True)
class Periods:
    """A collection of separate periods."""

    parts: Sequence[Period]

    @classmethod
    def around(cls, df: DataFrame, epoch_ms: ColumnOrName, reach: int) -> "Periods":
        """Return periods covering ``reach`` milliseconds around each timestamp in ``df``.

        An isolated old row adds only its own window.
        """
        hourly_bounds = (
            df.groupBy(floor_div(epoch_ms, HOUR))
            .agg(F.min(epoch_ms), F.max(epoch_ms))
            .collect()
        )
        parts: list[Period] = []
        for _, min_ms, max_ms in sorted(hourly_bounds):
            overlaps_previous = parts and min_ms - reach <= parts[-1].end
            parts.append(
                Period(
                    parts.pop().start if overlaps_previous else min_ms - reach,
                    max_ms + reach,
                )
            )
        return cls(parts)

    def widen(self, reach: int) -> "Periods":
        """Return the periods, each extended by ``reach`` milliseconds at both ends."""
        return Periods([part.widen(reach, reach) for part in self.parts])

    def overlap(self, start_ms: int, duration_ms: int) -> bool:
        """Check whether the range ``[start_ms, start_ms + duration_ms)`` overlaps any of the periods."""
        return any(
            max(part.start, start_ms) <= min(part.end, start_ms + duration_ms - 1)
            for part in self.parts
        )

    def holds(self, epoch_ms: str) -> Column:
        """Check whether a timestamp falls within any of the periods."""
        return expr(
            " OR ".join(
                [
                    "false",
                    *(
                        f"{epoch_ms} BETWEEN {part.start} AND {part.end}"
                        for part in self.parts
                    ),
                ]
            )
        )

    def __contains__(self, date_text: str) -> bool:
        return any(date_text in part for part in self.parts)


def _format_iso_date(epoch_ms: int) -> str:
    return (
        EPOCH + timedelta(days=min(max(epoch_ms, MIN_DATE_MS), MAX_DATE_MS) // DAY)
    ).isoformat()


def collect_distinct_dates(df: DataFrame, date_column: str) -> set[str]:
    """Collect the distinct dates in ``df`` for partition pruning. Dates have low cardinality, so the result is small."""
    return set(df.agg(collect_set(date_column)).first()[0])


def build_date_spine(
    df: DataFrame, day_column: ColumnOrName = "day", days_after: int = 0
) -> DataFrame:
    """Return one row per ``day``, from the earliest epoch day in ``df`` to ``days_after`` days past the latest."""
    bounds = df.agg(
        F.min(day_column).alias("first"), (F.max(day_column) + days_after).alias("last")
    )
    return bounds.select(explode(sequence("first", "last")).alias("day"))


def with_hours(df: DataFrame) -> DataFrame:
    """Repeat each row for ``hour`` 0 to 23."""
    return df.withColumn("hour", explode(sequence(lit(0), lit(23))))
