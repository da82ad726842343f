"""Display labels used in marts for payment codes, months and hours of the day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, get

# The published names of payment codes 1 to 5 and of months 1 to 12.
PAYMENT_LABELS = ("Credit card", "Cash", "No charge", "Dispute", "Other")
MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)

TIME_BUCKET_HOURS = 3
TIME_BUCKETS = tuple(
    f"{hour:02d}-{hour + TIME_BUCKET_HOURS - 1:02d}"
    for hour in range(0, 24, TIME_BUCKET_HOURS)
)


def payment_label(code: Column) -> Column:
    """Return the label for a payment code, or null if the code is unknown."""
    return _lookup_label(code, PAYMENT_LABELS, first=1)


def month_name(month: Column) -> Column:
    """Return the English month name, regardless of locale."""
    return _lookup_label(month, MONTH_NAMES, first=1)


def span_label(hour: Column) -> Column:
    """Map an hour to its three-hour time bucket, from '00-02' to '21-23'."""
    return _lookup_label(
        hour,
        [bucket for bucket in TIME_BUCKETS for _ in range(TIME_BUCKET_HOURS)],
        first=0,
    )


def pickup_time_bucket() -> Column:
    """Return the three-hour time bucket of a trip's pickup."""
    return span_label(F.hour("pickup_datetime"))


def _lookup_label(index: Column, labels: Sequence[str], first: int) -> Column:
    """Return the label at ``index``, counting from ``first``, or null if out of range."""
    literals = ["NULL"] * first + [f"'{label}'" for label in labels]
    return get(expr(f"array({', '.join(literals)})"), index)
