import statistics
from datetime import timedelta
from decimal import Decimal

import pytest

from crmflow.operators.quantiles import approximate_quantiles, exact_median
from crmflow.operators.sessions import sessionize
from crmflow.settings import HOT_KEY_ROWS_SETTING
from tests.builders import day, make_df, collect_rows


@pytest.mark.parametrize("hot_key_rows", [1000, 5])
def test_exact_median_from_counts(spark, configure, hot_key_rows):
    configure({HOT_KEY_ROWS_SETTING: hot_key_rows})
    counts_by_key = {
        "odd": {1: 1, 5: 1, 9: 1},
        "even": {1: 2, 4: 1, 100: 1},
        "one": {7: 4},
        None: {value * value: value % 3 + 1 for value in range(60)},
    }
    rows = [
        (key, value, n)
        for key, value_counts in counts_by_key.items()
        for value, n in value_counts.items()
    ]
    df = make_df(
        spark,
        "key string, value int, n int",
        [*rows, ("odd", None, 9), ("no", None, 1)],
    )
    assert dict(collect_rows(exact_median(df, ["key"], "value", "n"))) == {
        key: statistics.median(
            value for value, n in value_counts.items() for _ in range(n)
        )
        for key, value_counts in counts_by_key.items()
    }


def test_quantiles_preserve_decimal_precision(spark):
    amount = Decimal("123456789012345678901234.567891")
    df = make_df(spark, "key string, amount decimal(38,6)", [(None, amount)])
    quantiles_df = approximate_quantiles(df, ["key"], "amount", {"median": 0.5})
    assert collect_rows(quantiles_df) == [(None, 1, amount)]


def test_session_ends_only_when_inactivity_exceeds_gap(spark):
    times = [
        day(1) + timedelta(seconds=s) for s in (-1, 0, 59, 119, 179.000001, 200, 1000)
    ]
    events_df = make_df(
        spark, "key string, at timestamp", [*[("a", ts) for ts in times], ("b", day(1))]
    )
    assert collect_rows(sessionize(events_df, "key", "at", gap_seconds=60)) == [
        ("a", times[0], times[3], 4),
        ("a", times[4], times[5], 2),
        ("a", times[6], times[6], 1),
        ("b", day(1), day(1), 1),
    ]
