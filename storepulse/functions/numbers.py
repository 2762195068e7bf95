"""Parsing and exact arithmetic for amounts and quantities, which arrive from the shop's database as strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, when

ColumnOrName = Column | str

# Valid formats. Anything else, including values with surrounding whitespace, parses as null.
AMOUNT_PATTERN = r"\A-?[0-9]{1,12}(\.[0-9]{1,2})?\z"
QUANTITY_PATTERN = r"\A[0-9]{1,9}\z"

MONEY_TOTAL_TYPE = "decimal(38,2)"


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def amount(text: ColumnOrName) -> Column:
    """Parse a price or total as an exact decimal; null if malformed."""
    text = as_column(text)
    return when(text.rlike(AMOUNT_PATTERN), text).cast("decimal(18,2)")


def quantity(text: ColumnOrName) -> Column:
    """Parse a quantity as a bigint; null if malformed."""
    text = as_column(text)
    return when(text.rlike(QUANTITY_PATTERN), text).cast("bigint")


def line_amount(
    price: ColumnOrName = "order_price", units: ColumnOrName = "sku_num"
) -> Column:
    """Multiply unit price by quantity, both given as strings; null if either is malformed."""
    return (amount(price) * quantity(units).cast("decimal(9,0)")).cast(MONEY_TOTAL_TYPE)


def sum_money(col: ColumnOrName) -> Column:
    """Aggregate amounts into an exact sum, defaulting to 0 if there are none."""
    return coalesce(F.sum(col), lit(0)).cast(MONEY_TOTAL_TYPE)


def total(col: ColumnOrName) -> Column:
    """Aggregate counts into a sum, defaulting to 0 if there are none."""
    return coalesce(F.sum(col), lit(0))


def floor_div(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Divide by a positive integer, rounding towards negative infinity. Exact for all 64-bit values."""
    dividend = as_column(dividend)
    divisor = lit(divisor)
    return call_function("div", dividend, divisor) - (dividend % divisor < 0).cast(
        "int"
    )


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, rounded half up to two decimal places."""
    denominator = as_column(denominator)
    basis_points = floor_div(
        as_column(numerator) * 20_000 + denominator, denominator * 2
    )
    return (basis_points.cast("decimal(7,0)") / 100).cast("decimal(5,2)")
