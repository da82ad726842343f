"""Test type conversions and wall-clock arithmetic against plain Python results."""

from __future__ import annotations

import math
from datetime import datetime, timezone
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from hailhouse.frames import create_local_df
from hailhouse.functions.clock import duration_seconds, hour_start
from hailhouse.functions.conversions import can_parse, convert, sum_cents
from hailhouse.functions.labels import month_name, payment_label, span_label
from hailhouse.months import Month, in_months, months_between

_BOUNDARY_VALUES = [
    -2147483649.0,
    -2147483648.9,
    2147483647.9,
    2147483648.0,
    -0.9,
    math.nan,
    math.inf,
]


def evaluate_expression(spark, expression, values, data_type: str) -> list:
    df = create_local_df(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(expression(col("value"))).collect()]


def converted(spark, values, from_type: str, to_type: str) -> list:
    return evaluate_expression(
        spark, lambda value: convert(value, from_type, to_type), values, from_type
    )


def truncated(number: float) -> int | None:
    return (
        int(number)
        if math.isfinite(number) and -(2**31) <= int(number) < 2**31
        else None
    )


@settings(max_examples=10, deadline=None, derandomize=True)
@given(numbers=st.lists(st.floats() | st.floats(-3e9, 3e9), min_size=50))
def test_double_to_int_truncates_or_returns_null(spark, numbers):
    assert converted(spark, numbers, "double", "int") == list(map(truncated, numbers))


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_conversions_do_not_depend_on_ansi_mode(spark, set_option, ansi):
    set_option("spark.sql.ansi.enabled", ansi)
    assert converted(spark, _BOUNDARY_VALUES, "double", "int") == list(
        map(truncated, _BOUNDARY_VALUES)
    )
    assert converted(spark, [2**31 - 1, 2**31], "bigint", "int") == [2**31 - 1, None]

    int_cases = {
        " 02 ": 2,
        "-7": -7,
        "+1": None,
        "1.0": None,
        "1\n": None,
        "1234567890": None,
    }
    assert converted(spark, int_cases, "string", "int") == list(int_cases.values())
    double_cases = {
        "1.": 1.0,
        "-.5": -0.5,
        ".": None,
        "1e3": None,
        "NaN": None,
        "2,5": None,
        "": None,
    }
    assert converted(spark, double_cases, "string", "double") == list(
        double_cases.values()
    )


def test_timestamp_strings_parse_if_and_only_if_valid(spark):
    def parse_timestamp(text: str) -> datetime | None:
        try:
            return datetime(*map(int, text.replace("-", " ").replace(":", " ").split()))
        except ValueError:
            return None

    years = (0, 4, 1900, 1996, 2000, 2018, 2020, 2100, 2400)
    date_parts = product(years, range(14), (0, 1, 28, 29, 30, 31, 32))
    strings = [
        f"{year:04d}-{month:02d}-{day:02d} 23:59:59" for year, month, day in date_parts
    ]
    strings += [
        f"2019-03-10 {time}"
        for time in ("02:30:00", "24:00:00", "10:60:00", "10:00:60")
    ]
    expected = list(map(parse_timestamp, strings))

    assert converted(spark, strings, "string", "timestamp_ntz") == expected
    parseable = evaluate_expression(
        spark, lambda text: can_parse(text, "timestamp_ntz"), strings, "string"
    )
    assert parseable == [time is not None for time in expected]


def test_timestamp_to_ntz_uses_utc_wall_clock(spark):
    instant = datetime(2019, 1, 1, 0, 30, 0, 1, tzinfo=timezone.utc)
    df = spark.range(1).select(convert(lit(instant), "timestamp", "timestamp_ntz"))
    assert df.first()[0] == instant.replace(tzinfo=None)


def test_time_arithmetic_ignores_session_dst_transitions(spark):
    timestamps = (
        datetime(2019, 3, 10, 1, 30),
        datetime(2019, 3, 10, 2, 45, 0, 900_000),
    )
    schema = "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz"
    trips_df = create_local_df(spark, [timestamps], schema)
    row = trips_df.select(
        duration_seconds(), hour_start(col("dropoff_datetime"))
    ).first()
    assert tuple(row) == (4500, datetime(2019, 3, 10, 2))


def test_sum_cents_rounds_half_away_from_zero_before_summing(spark):
    amounts = [0.125, 0.125, -0.375, 19.99, 0.004999999999999999]
    amounts += [None, math.nan, math.inf, -1e9 - 1]
    assert evaluate_expression(
        spark, lambda _: sum_cents("value"), amounts, "double"
    ) == [13 + 13 - 38 + 1999]


def test_labels_are_null_for_out_of_range_values(spark):
    assert evaluate_expression(spark, payment_label, [-1, 0, 5, 6], "int") == [
        None,
        None,
        "Other",
        None,
    ]
    assert evaluate_expression(spark, month_name, [1, 12, None], "int") == [
        "January",
        "December",
        None,
    ]
    assert evaluate_expression(spark, span_label, [2, 3, 23], "int") == [
        "00-02",
        "03-05",
        "21-23",
    ]


def test_month_filter_and_its_negation_are_complementary(spark):
    period = months_between(Month(2019, 12), Month(2020, 1))
    months = [Month(2019, 1), *period, Month(2020, 12), Month(None, None)]
    df = create_local_df(spark, months, "year int, month int")
    for selected in ([], period, months[-1:]):
        assert df.where(in_months(selected)).collect() == selected
        assert df.where(~in_months(selected)).collect() == [
            m for m in months if m not in selected
        ]
