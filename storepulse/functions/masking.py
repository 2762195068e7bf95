"""Mask recipient PII in orders."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_replace,
    right,
    substring,
    when,
)

from storepulse.functions.numbers import ColumnOrName

# Mobile numbers have 11 digits; the first three and last four are left unmasked.
PHONE_DIGITS = 11
PHONE_PATTERN = r"([0-9]{3})[0-9]{4}([0-9]{4})"
PHONE_MASK = "$1****$2"
NAME_MASK = "**"

# Matches the recipient's name or phone in an order payload, even if it is truncated mid-value.
RECIPIENT_FIELD_PATTERN = r'("consignee(?:_tel)?"\s*:\s*")(?:[^"\\]++|\\.)*+'


def mask_name(name: ColumnOrName) -> Column:
    """Keep the first character and append two asterisks, so the name's length is not revealed."""
    return concat(substring(name, 1, 1), lit(NAME_MASK))


def mask_phones(text: ColumnOrName) -> Column:
    """Mask the middle four digits of every 11-digit sequence in text of any length."""
    return regexp_replace(text, PHONE_PATTERN, PHONE_MASK)


def mask_recipient_columns() -> dict[str, Column]:
    """Return an order's masked PII columns, including the comment and address, which may contain phone numbers."""
    masked_columns = {
        name: mask_phones(name)
        for name in ("consignee_tel", "order_comment", "delivery_address")
    }
    return {"consignee": mask_name("consignee"), **masked_columns}


def mask_order_payload(payload: ColumnOrName) -> Column:
    """Mask recipient PII in the raw payload of an order message that could not be decoded."""
    return mask_phones(
        regexp_replace(payload, RECIPIENT_FIELD_PATTERN, f"$1{NAME_MASK}")
    )


def normalize_phone_number(text: ColumnOrName) -> Column:
    """Return the last 11 digits, dropping spaces, dashes and the country code; null if there are fewer."""
    digits = regexp_replace(text, "[^0-9]", "")
    return when(length(digits) >= PHONE_DIGITS, right(digits, lit(PHONE_DIGITS)))
