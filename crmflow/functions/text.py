"""Normalize names, email addresses and phone numbers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    trim,
    when,
)

MIN_PHONE_DIGITS = 7


def is_blank(text: Column | str) -> Column:
    """Return whether the text is null, empty or only spaces. The result is never null."""
    return coalesce(trim(text), lit("")) == ""


def normalize_text(text: Column | str) -> Column:
    """Lowercase the text and trim leading and trailing spaces."""
    return lower(trim(text))


def email_address(text: Column | str) -> Column:
    """Normalize an email; return null unless it has exactly one ``@`` with text on both sides."""
    return when(trim(text).rlike(r"^[^@]+@[^@]+\z"), normalize_text(text))


def phone_digits(text: Column | str) -> Column:
    """Extract a phone number's digits; return null if there are too few to identify a contact."""
    digits = regexp_replace(text, "[^0-9]+", "")
    return when(length(digits) >= MIN_PHONE_DIGITS, digits)


def trigrams(text: Column | str) -> Column:
    """Extract the distinct code point trigrams in linear time."""
    # Each match consumes one code point and captures the three that start there.
    return array_distinct(regexp_extract_all(text, lit("(?s)(?=(...))."), 1))
