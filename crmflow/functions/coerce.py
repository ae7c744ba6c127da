"""Coerce strings to numbers, timestamps and booleans. Invalid values become null without raising.

Spark's built-in casts are too permissive: they accept a bare year, a time without a date (assumed
to be today) and non-ASCII digits. Values are therefore validated against the supported formats
before casting.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, trim, when
from pyspark.sql.types import NumericType

from crmflow.schemas import DECIMAL, TIMESTAMP

_MANTISSA = r"(?:\d+(?:\.\d*)?|\.\d+)"
_NUMBER = rf"^ *[+-]?{_MANTISSA}(?:[eE][+-]?0*\d{{1,4}})? *\z"
# Matches zero with any exponent, and negative exponents so large that casting would take minutes.
_ZERO = (
    rf"^ *[+-]?(?:(?:0+(?:\.0*)?|\.0+)[eE][+-]?\d+|{_MANTISSA}[eE]-0*[1-9]\d{{4,}}) *\z"
)

_DATE = r"\d{4}-\d{2}-\d{2}"
_TIME = r"[T ]\d{2}:\d{2}:\d{2}(?:\.\d+)?"
_TIMESTAMP_WITH_TZ = rf"^ *{_DATE}{_TIME}(?:Z|[+-]\d{{2}}:\d{{2}}) *\z"
_TIMESTAMP_WITHOUT_TZ = rf"^ *{_DATE}{_TIME} *\z"
_DATE_ONLY = rf"^ *{_DATE} *\z"


def coerce_number(text: Column, kind: NumericType = DECIMAL) -> Column:
    """Parse decimal or scientific notation; return null if invalid or it does not fit ``kind``."""
    return coalesce(
        when(text.rlike(_NUMBER), text).try_cast(kind),
        when(text.rlike(_ZERO), 0).cast(kind),
    )


def coerce_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 date or timestamp, defaulting to UTC regardless of session time zone."""
    text_with_tz = coalesce(
        when(text.rlike(_TIMESTAMP_WITH_TZ), text),
        when(text.rlike(_DATE_ONLY), concat(trim(text), lit("T00:00:00Z"))),
        when(text.rlike(_TIMESTAMP_WITHOUT_TZ), concat(trim(text), lit("Z"))),
    )
    return trim(text_with_tz).try_cast(TIMESTAMP)


def coerce_boolean(text: Column) -> Column:
    """Parse exactly ``true`` or ``false``; return null for anything else."""
    return when(text.isin("true", "false"), text == "true")
