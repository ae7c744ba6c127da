from hypothesis import given
from hypothesis import strategies as st

from crmflow.functions.text import email_address, is_blank, phone_digits, trigrams
from tests.builders import apply_to_texts


def test_is_blank_matches_only_null_empty_or_spaces(spark):
    expected = {None: True, "": True, "  ": True, "\t": False, " a ": False}
    assert apply_to_texts(spark, is_blank, expected) == expected


def test_normalizes_and_validates_email_addresses(spark):
    expected = {
        " Al@X.example ": "al@x.example",
        "a@b@c": None,
        "@x": None,
        "a@ ": None,
        "": None,
    }
    assert apply_to_texts(spark, email_address, expected) == expected


def test_phone_numbers_require_at_least_seven_digits(spark):
    expected = {"+999 (0) 12-3": "9990123", "ext. 123456": None, None: None}
    assert apply_to_texts(spark, phone_digits, expected) == expected


@given(
    st.lists(
        st.text("ab \n\r.\N{GRINNING FACE}\N{COMBINING ACUTE ACCENT}"), min_size=20
    )
)
def test_trigrams_use_consecutive_code_points(spark, texts):
    actual = apply_to_texts(spark, trigrams, texts)
    for text in texts:
        assert sorted(actual[text]) == sorted(
            {text[i : i + 3] for i in range(len(text) - 2)}
        )
