"""Helpers for calendar months, the granularity of source files and table partitions."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from hailhouse.schemas import FILE_COLUMNS, MONTH_COLUMNS


class Month(NamedTuple):
    """A calendar month. Rows with a null pickup time belong to ``Month(None, None)``."""

    year: int | None
    month: int | None


def months_of(year: int, first: int = 1, last: int = 12) -> list[Month]:
    """Return the months of ``year`` from ``first`` to ``last``, inclusive."""
    return [Month(year, month) for month in range(first, last + 1)]


def months_between(first: Month, last: Month) -> list[Month]:
    """Return all months from ``first`` to ``last``, inclusive."""
    years = range(first.year, last.year + 1)
    return [
        month for year in years for month in months_of(year) if first <= month <= last
    ]


def collect_months(df: DataFrame) -> list[Month]:
    """Collect the distinct partition months. The result stays small regardless of row count."""
    return [Month(*row) for row in df.select(*MONTH_COLUMNS).distinct().collect()]


def collect_file_months(df: DataFrame) -> list[Month]:
    """Collect the distinct source file months."""
    return [Month(*row) for row in df.select(*FILE_COLUMNS).distinct().collect()]


def month_columns(time_col: Column | str) -> dict[str, Column]:
    """Derive the ``year`` and ``month`` partition columns from a timestamp or date."""
    return {"year": F.year(time_col), "month": F.month(time_col)}


def month_number(year_col: str = "year", month_col: str = "month") -> Column:
    """Return a sequential month index for computing differences between months."""
    return col(year_col) * 12 + col(month_col)


def in_months(months: Iterable[Month]) -> Column:
    """Build a predicate for the given months that enables partition pruning on monthly tables."""
    return _is_one_of(months, *MONTH_COLUMNS)


def in_files(file_months: Iterable[Month]) -> Column:
    """Build a predicate for rows from the given monthly source files."""
    return _is_one_of(file_months, *FILE_COLUMNS)


def files_through(year: int, month: int | None = None) -> Column:
    """Build a predicate for rows from source files up to and including a month or year."""
    if month is None:
        return col("file_year") <= year
    return expr(
        f"file_year < {year:d} OR (file_year = {year:d} AND file_month <= {month:d})"
    )


def _is_one_of(months: Iterable[Month], year_col: str, month_col: str) -> Column:
    """Build a predicate that supports Parquet pushdown and is never null, so it is safe to negate."""
    months_by_year = defaultdict(list)
    for year, month in months:
        months_by_year[year].append(month)
    predicates = [f"{year_col} IS NULL"] if months_by_year.pop(None, None) else []
    predicates += [
        f"({year_col} <=> {year:d} AND {month_col} IN ({', '.join(map(str, month_numbers))}))"
        for year, month_numbers in months_by_year.items()
    ]
    return expr(" OR ".join(predicates) or "false")
