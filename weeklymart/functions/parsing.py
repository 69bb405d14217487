"""Parse strings into typed values. Malformed input returns null and never fails a job, regardless of ANSI mode.

Each cast is guarded by a regex, because a plain Spark cast also accepts `NaN`, `1d`, `0x1p3` or `2024-1`.
"""

from __future__ import annotations

from math import inf

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_INTEGER = r"[+-]?\d++"
_DECIMAL = r"[+-]?(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_DECIMAL_PARTS = r"([+-]?)(?=\.?\d)(\d*+)\.?+(\d*+)(?:[eE]([+-]?\d++))?"
_WHITESPACE = r"[ \t\r\n]*+"
_BIGINT_DIGITS = 19


def iso_date(text: Column) -> Column:
    """Parse a valid calendar date in yyyy-MM-dd format."""
    return F.when(_matches_pattern(text, _DATE), text).try_cast("date")


def midnight(text: Column) -> Column:
    """Parse a yyyy-MM-dd date as a TIMESTAMP_NTZ at the start of that day."""
    return iso_date(text).cast("timestamp_ntz")


def decimal_number(text: Column, padded: bool = False) -> Column:
    """Parse decimal or scientific notation as a finite double. If `padded`, allow surrounding whitespace."""
    value = F.when(_matches_pattern(text, _DECIMAL, padded), text).try_cast("double")
    # Modulo infinity preserves finite values and turns an overflow into NaN, so the string is parsed only once.
    return F.nanvl(value % inf, F.lit(None))


def whole_number(text: Column) -> Column:
    """Parse an optionally signed string of digits as a bigint."""
    return F.when(_matches_pattern(text, _INTEGER), text).try_cast("bigint")


def truncated_number(text: Column) -> Column:
    """Parse a decimal number as a bigint, truncating toward zero: `123.7` is 123 and `1.2E11` is 120000000000.

    Surrounding whitespace is allowed. The decimal point is shifted within the string, because an intermediate cast to
    double or decimal would lose precision or round up.
    """
    sign, integer_part, fraction, exponent = (
        F.regexp_extract(text, _DECIMAL_PARTS, group) for group in (1, 2, 3, 4)
    )
    digits = F.ltrim(F.concat(integer_part, fraction), F.lit("0"))
    width = (
        F.length(digits)
        - F.length(fraction)
        + F.when(exponent != "", exponent.try_cast("double")).otherwise(0)
    )
    truncated = F.rpad(
        digits,
        F.greatest(F.lit(0), F.least(width, F.lit(_BIGINT_DIGITS + 1))).cast("int"),
        "0",
    )
    is_integer = _matches_pattern(text, _INTEGER, padded=True)
    is_decimal = _matches_pattern(text, _DECIMAL, padded=True)
    return (
        F.when(is_integer, text)
        .when(is_decimal, F.concat(sign, F.lit("0"), truncated))
        .try_cast("bigint")
    )


def _matches_pattern(text: Column, pattern: str, padded: bool = False) -> Column:
    whitespace = _WHITESPACE if padded else ""
    return text.rlike(rf"^{whitespace}{pattern}{whitespace}\z")
