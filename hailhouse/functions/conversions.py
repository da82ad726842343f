"""Type conversions that return null for invalid values, regardless of ANSI mode."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    format_string,
    lit,
    nullif,
    raise_error,
    signum,
    trim,
    unix_micros,
    when,
)

_MONTH_AND_DAY = (
    "(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8])"
    "|(?:0[13-9]|1[0-2])-(?:29|30)"
    "|(?:0[13578]|1[02])-31"
)
_MULTIPLE_OF_FOUR = "(?:0[48]|[2468][048]|[13579][26])"
_LEAP_DAY = f"(?:[0-9]{{2}}{_MULTIPLE_OF_FOUR}|{_MULTIPLE_OF_FOUR}00)-02-29"
_DATE = f"(?:(?!0000)[0-9]{{4}}-(?:{_MONTH_AND_DAY})|{_LEAP_DAY})"

# Accepted string format for each type; any match is safe to cast. Spark's built-in casts are
# much more lenient, accepting values such as '1e3', 'NaN' or a date without a time.
_TEXT_PATTERNS = {
    "int": "-?[0-9]{1,9}",
    "bigint": "-?[0-9]{1,9}",
    "double": r"-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)",
    "timestamp_ntz": f"{_DATE} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]",
}

_INT_MAX = 2**31 - 1
_MAX_AMOUNT = 1_000_000_000

# Adding this offset and truncating rounds exactly and is far cheaper than Spark's decimal
# ``round``. Adding 0.5 would incorrectly round the largest double below 0.5 up to 1.
_NEARLY_HALF = math.nextafter(0.5, 0)


def convert(value: Column, from_type: str, to_type: str) -> Column:
    """Cast a source value to its type in the trusted schema, returning null on failure."""
    if from_type == to_type:
        return value
    if from_type == "string":
        return parse_text(trim(value), to_type)
    if (from_type, to_type) == ("double", "int"):
        return truncate_to_int(value)
    if (from_type, to_type) == ("timestamp", "timestamp_ntz"):
        return _utc_wall_clock(value)
    return value.try_cast(to_type)


def parse_text(text: Column, to_type: str) -> Column:
    """Parse a trimmed string as ``to_type``, returning null if it is empty or malformed."""
    if to_type == "string":
        return nullif(text, lit(""))
    return when(can_parse(text, to_type), text.try_cast(to_type))


def can_parse(text: Column, to_type: str) -> Column:
    """Return whether a trimmed string is valid for the given numeric or timestamp type."""
    return text.rlike(rf"\A{_TEXT_PATTERNS[to_type]}\z")


def truncate_to_int(value: Column) -> Column:
    """Truncate to a 32-bit integer, returning null for NaN and out-of-range values.

    The range check avoids the exception ``try_cast`` handles for each value that overflows.
    """
    return when((value > -_INT_MAX - 2) & (value < _INT_MAX + 1), value.cast("int"))


def count_as_int(count: Column) -> Column:
    """Cast a count to a 32-bit integer, failing the job on overflow instead of wrapping."""
    overflow_error = raise_error(
        format_string("the count %d does not fit 32 bits", count)
    )
    return when(count > _INT_MAX, overflow_error).otherwise(count.cast("int"))


def sum_cents(amount_col: str) -> Column:
    """Sum an amount column in integer cents, so the result is independent of row order.

    Each amount is first rounded to the nearest cent, with ties away from zero. Null, NaN and
    amounts above one billion in absolute value count as 0.
    """
    value = col(amount_col)
    cents = (value * 100 + signum(value) * _NEARLY_HALF).cast("bigint")
    return F.sum(when(F.abs(value) <= _MAX_AMOUNT, cents).otherwise(0))


def _utc_wall_clock(timestamp: Column) -> Column:
    """Convert to TIMESTAMP_NTZ in UTC. Writers without that type store wall-clock times as UTC."""
    since_epoch = unix_micros(timestamp) * expr("INTERVAL '0.000001' SECOND")
    return expr("TIMESTAMP_NTZ '1970-01-01'") + since_epoch
