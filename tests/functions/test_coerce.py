from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import isnull, lit
from pyspark.sql.types import DoubleType

from crmflow.functions.coerce import coerce_boolean, coerce_number, coerce_timestamp
from crmflow.functions.dates import to_day, to_month, whole_seconds_between
from tests.builders import apply_to_texts

VALID_NUMBERS = {
    "1500": Decimal(1500),
    "1500.50": Decimal("1500.5"),
    "-3": Decimal(-3),
    " 12 ": Decimal(12),
    "+.5": Decimal("0.5"),
    "7.": Decimal(7),
    "1e3": Decimal(1000),
    "25E-1": Decimal("2.5"),
    "0.1234565": Decimal("0.123457"),
    "-0.1234565": Decimal("-0.123457"),
    "9" * 32: Decimal("9" * 32),
    "0e400": Decimal(0),
    "1e-400000000": Decimal(0),
}
INVALID_NUMBERS = [
    "",
    " ",
    ".",
    "abc",
    "1,000",
    "$5",
    "0x10",
    "NaN",
    "inf",
    "1d",
    "1e",
    "\t1",
    "1\n",
]
OVERFLOW_NUMBERS = ["1e40", "9" * 33, "1e400000000", "9" * 32 + ".9999995"]

VALID_TIMESTAMPS = {
    "2024-03-01T10:15:30.123Z": datetime(2024, 3, 1, 10, 15, 30, 123000, UTC),
    "2024-03-01 10:15:30.123000+00:00": datetime(2024, 3, 1, 10, 15, 30, 123000, UTC),
    "2024-03-01T17:15:30+07:00": datetime(2024, 3, 1, 10, 15, 30, 0, UTC),
    " 2024-03-01T10:15:30 ": datetime(2024, 3, 1, 10, 15, 30, 0, UTC),
    "2024-03-01T10:15:30.123456789Z": datetime(2024, 3, 1, 10, 15, 30, 123456, UTC),
    "2024-03-01": datetime(2024, 3, 1, tzinfo=UTC),
    "9999-12-31": datetime(9999, 12, 31, tzinfo=UTC),
}
INVALID_TIMESTAMPS = [
    "",
    "now",
    "2024",
    "10:15:30",
    "2024-3-1",
    "2024-02-30",
    "03/01/2024",
    "1709288130123",
    "2024-03-01T10:15",
    "2024-03-01T24:00:00",
    "2024-03-01T10:15:30 Europe/Paris",
]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_number_coercion(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    non_ascii_digit = "\N{ARABIC-INDIC DIGIT ONE}"
    expected = VALID_NUMBERS | dict.fromkeys(
        [*INVALID_NUMBERS, *OVERFLOW_NUMBERS, non_ascii_digit, None]
    )
    assert apply_to_texts(spark, coerce_number, expected) == expected


def test_number_coercion_to_double(spark):
    expected = {"0.1234567": 0.1234567, "1e40": 1e40, "NaN": None, "1d": None}
    actual = apply_to_texts(
        spark, lambda col: coerce_number(col, DoubleType()), expected
    )
    assert actual == expected


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles"])
def test_timestamp_coercion_ignores_session_time_zone(spark, configure, zone):
    configure({"spark.sql.session.timeZone": zone})
    expected = VALID_TIMESTAMPS | dict.fromkeys([*INVALID_TIMESTAMPS, None])
    assert apply_to_texts(spark, coerce_timestamp, expected) == expected


def test_boolean_coercion_requires_exact_literals(spark):
    expected = {
        "true": True,
        "false": False,
        "True": None,
        "1": None,
        " true": None,
        None: None,
    }
    assert apply_to_texts(spark, coerce_boolean, expected) == expected


@given(st.lists(st.text("0123456789+-.eETZ: ", max_size=30) | st.text(), min_size=30))
def test_coercion_never_raises_on_arbitrary_text(spark, texts):
    def is_unparseable(col):
        return isnull(coerce_number(col)) & isnull(coerce_timestamp(col))

    assert apply_to_texts(spark, is_unparseable, texts).keys() == set(texts)


def test_day_and_month_truncation_uses_utc(spark, configure):
    configure({"spark.sql.session.timeZone": "Asia/Tokyo"})
    days = {
        "2024-03-31T23:59:59Z": date(2024, 3, 31),
        "1969-12-31T23:59:59.5Z": date(1969, 12, 31),
    }
    assert (
        apply_to_texts(spark, lambda col: to_day(coerce_timestamp(col)), days) == days
    )
    months = {text: day.replace(day=1) for text, day in days.items()}
    assert (
        apply_to_texts(spark, lambda col: to_month(coerce_timestamp(col)), days)
        == months
    )


def test_negative_durations_are_rounded_down(spark):
    def seconds_since_start(col):
        start = coerce_timestamp(lit("2024-03-01T00:00:01.5Z"))
        return whole_seconds_between(start, coerce_timestamp(col))

    expected = {
        "2024-03-01T00:00:01Z": -1,
        "2024-03-01T00:00:02.4Z": 0,
        "2024-03-01T00:00:03Z": 1,
    }
    assert apply_to_texts(spark, seconds_since_start, expected) == expected
