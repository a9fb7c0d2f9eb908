"""Validation and parsing of text fields that land from outside.

Both checks are a regular expression plus a null-safe cast, so a bad value
becomes a null (and a reject row) instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkmine.functions.geometry import col_, is_finite

# Characters trimmed around an integer payload: space, tab, CR and LF.
PAYLOAD_TRIM = " \t\r\n"
# ASCII white space trimmed around a coordinate field: space, tab, LF, VT, FF, CR.
FIELD_TRIM = " \t\n\u000b\u000c\r"

# An optional sign followed by ASCII digits, nothing else.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
# An ASCII decimal: optional sign, digits with an optional point (or a point and
# digits), and an optional exponent.
DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def trim_chars(c, chars: str) -> Column:
    return F.btrim(col_(c), F.lit(chars))


def integer_item(payload) -> Column:
    """The 64-bit integer a payload denotes, or null when it is not a valid item.

    Valid: after trimming spaces, tabs, CR and LF, an optional sign and ASCII
    digits whose value fits in 64 bits. Leading zeros and a plus sign are
    allowed; decimals, exponents, hex and non-ASCII digits are not.
    """
    text = trim_chars(payload, PAYLOAD_TRIM)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def decimal_field(text) -> Column:
    """A trimmed ASCII decimal field as a finite double (round to nearest), else null."""
    field = trim_chars(text, FIELD_TRIM)
    value = F.when(field.rlike(DECIMAL_PATTERN), field.try_cast("double"))
    return F.when(is_finite(value), value)
