"""Date and time expressions. Timestamps are epoch milliseconds and epoch days count from 1970-01-01, both in UTC."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    from_utc_timestamp,
    isnotnull,
    lit,
    lpad,
    pmod,
    printf,
    substring,
    timestamp_millis,
    unix_date,
    unix_millis,
    when,
)

from storepulse.functions.numbers import ColumnOrName, as_column, floor_div

SECOND = 1000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

EPOCH = date(1970, 1, 1)

# Length of the Gregorian calendar cycle, in years and in days.
CYCLE_YEARS, CYCLE_DAYS = 400, 146_097

MAX_TIMESTAMP_MS = (1 << 63) - 1
# Timestamp bounds for years 1 to 9999.
MIN_DATE_MS = (date.min - EPOCH).days * DAY
MAX_DATE_MS = ((date.max - EPOCH).days + 1) * DAY - 1

DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIME_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def to_epoch_day(day: date) -> int:
    """Convert a Python date to days since 1970-01-01."""
    return (day - EPOCH).days


def text_to_epoch_day(text: str) -> int:
    """Convert a date string produced by ``format_day`` to an epoch day."""
    year, month, day = map(int, text.rsplit("-", 2))
    cycles, year_offset = divmod(year - EPOCH.year, CYCLE_YEARS)
    return cycles * CYCLE_DAYS + to_epoch_day(
        date(EPOCH.year + year_offset, month, day)
    )


def day_of(ms: ColumnOrName) -> Column:
    """Return the epoch day of a timestamp."""
    return floor_div(ms, DAY).cast("int")


def hour_of(ms: ColumnOrName) -> Column:
    """Return the hour of a timestamp, from 0 to 23."""
    return (pmod(ms, lit(DAY)) / HOUR).cast("int")


def format_day(epoch_day: ColumnOrName) -> Column:
    """Format any epoch day as ``yyyy-MM-dd``. Years above 9999 use extra digits; negative years get a minus sign."""
    cycle_date = date_from_unix_date(pmod(epoch_day, lit(CYCLE_DAYS)).cast("int"))
    year = F.year(cycle_date) + floor_div(epoch_day, CYCLE_DAYS) * CYCLE_YEARS
    extended_date_text = printf(
        when(year < 0, "%05d%s").otherwise("%04d%s"),
        year,
        substring(cycle_date.cast("string"), 5, 6),
    )
    return when(
        as_column(epoch_day).between(0, CYCLE_DAYS - 1), cycle_date.cast("string")
    ).when(isnotnull(epoch_day), extended_date_text)


def format_hour(hour: ColumnOrName) -> Column:
    """Format an hour of the day as two digits."""
    return lpad(as_column(hour).cast("string"), 2, "0")


def date_text(ms: ColumnOrName) -> Column:
    """Format the date of a timestamp as ``yyyy-MM-dd``."""
    return format_day(floor_div(ms, DAY))


def format_hour_of(ms: ColumnOrName) -> Column:
    """Format the hour of a timestamp as two digits."""
    return format_hour(hour_of(ms))


def to_local_millis(ms: ColumnOrName, time_zone: Column | str) -> Column:
    """Shift a timestamp so that its UTC date and hour match the wall-clock time in ``time_zone``."""
    if isinstance(time_zone, str) and time_zone == "UTC":
        return as_column(ms)
    # Time zone rules are undefined outside years 1 to 9999, so those timestamps are left unchanged.
    local_ms = unix_millis(from_utc_timestamp(timestamp_millis(ms), time_zone))
    return when(as_column(ms).between(MIN_DATE_MS, MAX_DATE_MS), local_ms).otherwise(
        as_column(ms)
    )


def parse_day(text: ColumnOrName) -> Column:
    """Strictly parse ``yyyy-MM-dd`` to an epoch day; null for other formats and invalid dates."""
    text = as_column(text)
    return unix_date(when(text.rlike(DATE_PATTERN), text).try_cast("date"))


def parse_time(text: ColumnOrName) -> Column:
    """Strictly parse ``yyyy-MM-dd HH:mm:ss`` in UTC to epoch milliseconds; null for other formats and invalid times."""
    text = as_column(text)
    return unix_millis(
        when(text.rlike(TIME_PATTERN), concat(text, lit("Z"))).try_cast("timestamp")
    )


def date_part(timestamp_text: ColumnOrName) -> Column:
    """Extract the date from a ``yyyy-MM-dd HH:mm:ss`` string."""
    return substring(timestamp_text, 1, 10)


def hour_part(timestamp_text: ColumnOrName) -> Column:
    """Extract the hour from a ``yyyy-MM-dd HH:mm:ss`` string."""
    return substring(timestamp_text, 12, 2)


def age(birthday: ColumnOrName, as_of: date) -> Column:
    """Calculate age on ``as_of`` in whole 365-day years, following the shop's convention."""
    return ((to_epoch_day(as_of) - parse_day(birthday)) / 365).cast("int")
