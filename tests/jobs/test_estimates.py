"""Check that approximate aggregations stay within their error bounds of the exact results."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from crmflow.plans.quality.profiles import (
    approx_frequent_values,
    approx_property_cardinality,
)
from crmflow.plans.sales.totals import AMOUNT_QUANTILES, approx_amount_quantiles
from crmflow.sources.feeds import FEED_INPUTS
from tests.builders import deliveries, record, collect_rows, staged, write_archives
from tests.comparison import query_inputs


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write a high-cardinality dataset that exceeds the capacity of every sketch."""
    rng = random.Random(5)
    weights = {"often": 1.1, "borderline": 0.7, "seldom": 0.4, "hot": 33, None: 64.8}
    samples = rng.choices(list(weights), list(weights.values()), k=60_000)
    contacts = [record("1", phone=sample or str(n)) for n, sample in enumerate(samples)]
    deals = [
        {"id": str(n), "amount": int(rng.lognormvariate(9, 2))} for n in range(60_000)
    ]
    return write_archives(
        tmp_path_factory.mktemp("crowded"),
        contact_updates=deliveries(*contacts),
        deals_staging=staged(*deals),
    )


@pytest.fixture(params=["sample_dir", "awkward_dir", "crowded_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def value_counts(input_dir, table):
    counts = defaultdict(Counter)
    for row in query_inputs(input_dir, f"SELECT DISTINCT * FROM {table}").to_pylist():
        for name, value in row["properties"] or []:
            if value:
                counts[name][value] += 1
    return counts


def test_cardinality(spark, folder):
    exact_counts = {
        (object_type, name): counts
        for object_type, table in FEED_INPUTS.items()
        for name, counts in value_counts(folder, table).items()
    }
    estimates = collect_rows(approx_property_cardinality(spark, folder))
    assert [row[:2] for row in estimates] == sorted(exact_counts)
    for object_type, name, non_empty_count, approx_distinct in estimates:
        counts = exact_counts[object_type, name]
        assert non_empty_count == counts.total()
        assert abs(approx_distinct - len(counts)) <= max(2, 0.05 * len(counts))


def test_frequent_values(spark, folder):
    exact_counts = value_counts(folder, "contact_updates")
    estimates = collect_rows(approx_frequent_values(spark, folder))
    for name, value, occurrences, non_empty_count in estimates:
        assert non_empty_count == exact_counts[name].total()
        assert exact_counts[name][value] >= max(2, 0.005 * non_empty_count)
        assert abs(occurrences - exact_counts[name][value]) <= 0.005 * non_empty_count
    for name, counts in exact_counts.items():
        min_count = max(2, 0.01 * counts.total())
        reported = [row[1] for row in estimates if row[0] == name]
        assert all(
            reported.count(value) == 1
            for value, count in counts.items()
            if count >= min_count
        )


def test_amount_quantiles(spark, folder):
    groups = query_inputs(
        folder,
        """SELECT dealtype, dealstage, list(amount ORDER BY amount) AS amounts
        FROM (SELECT DISTINCT ON (id) * FROM deals_staging WHERE id IS NOT NULL
              ORDER BY updated_at DESC NULLS LAST, staged_no DESC)
        WHERE amount IS NOT NULL GROUP BY ALL""",
    )
    amounts_by_group = {
        (row["dealtype"], row["dealstage"]): row["amounts"]
        for row in groups.to_pylist()
    }
    estimates = collect_rows(approx_amount_quantiles(spark, folder))
    assert len(estimates) == len(amounts_by_group)
    for dealtype, dealstage, count, *quantiles in estimates:
        amounts = amounts_by_group[dealtype, dealstage]
        assert (count, quantiles) == (len(amounts), sorted(quantiles))
        for probability, amount in zip(
            AMOUNT_QUANTILES.values(), quantiles, strict=True
        ):
            ranks = range(
                bisect_left(amounts, amount) + 1, bisect_right(amounts, amount) + 1
            )
            assert (
                min(abs(rank - probability * count) for rank in ranks)
                <= 0.005 * count + 1
            )
