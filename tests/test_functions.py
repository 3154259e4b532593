"""Tests for value parsers and text functions. Addresses and invalid values are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from padron.functions import text, times, values
from padron.functions.numbers import format_chilean_number


def test_format_chilean_number(spark):
    cases = [
        (1234567.89, 1, "1.234.567,9"),
        (1234567.89, 0, "1.234.568"),
        (2.5, 0, "2"),
        (3.5, 0, "4"),
        (0.125, 2, "0,12"),
        (2.675, 2, "2,67"),
        (Decimal("2.675"), 2, "2,68"),
        (-0.4, 0, "-0"),
        (1234.5, -1, "1.234"),
        (1000, 2, "1.000,00"),
        (float("nan"), 0, "nan"),
        (float("-inf"), 1, "-inf"),
    ]
    formatted_df = spark.range(1).select(
        *(format_chilean_number(F.lit(n), decimals) for n, decimals, _ in cases)
    )
    assert list(formatted_df.first()) == [expected for _, _, expected in cases]


def test_time_arithmetic_ignores_dst_transition(spark):
    before, after = (
        F.lit(timestamp).cast("timestamp_ntz")
        for timestamp in ("2024-09-07 23:00:00.5", "2024-09-08 00:30")
    )
    result_df = spark.range(1).select(
        times.interval_to_seconds(after - before),
        times.interval_to_seconds(before - after),
        times.period_start(after, "week"),
        times.start_of_day(date(2024, 9, 8)),
    )
    assert tuple(result_df.first()) == (
        5399,
        -5400,
        date(2024, 9, 2),
        datetime(2024, 9, 8),
    )


def test_leap_day_birthday_increments_age_on_march_first_in_non_leap_years(spark):
    as_of_dates = (
        date(2023, 2, 28),
        date(2023, 3, 1),
        date(2024, 2, 29),
        date(1999, 1, 1),
    )
    ages = (
        times.age_in_years(F.lit(date(2000, 2, 29)), F.lit(as_of))
        for as_of in as_of_dates
    )
    assert tuple(spark.range(1).select(*ages).first()) == (22, 23, 24, -2)
