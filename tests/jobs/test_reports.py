"""Test report consistency, thresholds, column pruning and predicate pushdown."""

import re
from collections import Counter
from itertools import pairwise

import pytest

from crmflow.jobs import JOBS
from crmflow.plans.history.deals import deal_version_history
from crmflow.plans.sales.monthly import month_end_open_deals, open_amount_bridge
from crmflow.plans.sales.open_deals import idle_open_deals, top_open_deals
from tests.builders import day, collect_rows, staged, collect_values
from tests.plans import get_physical_plan


def test_bridge_reconciles_with_month_end_open_amounts(spark, awkward_dir):
    changes = collect_rows(
        open_amount_bridge(spark, awkward_dir), "month_end", "amount_change"
    )
    open_amounts = collect_rows(
        month_end_open_deals(spark, awkward_dir), "month_end", "open_amount"
    )
    totals = Counter()
    for month_end, amount in open_amounts:
        totals[month_end] += amount
    assert totals
    for month_end, total in totals.items():
        assert sum(change for month, change in changes if month <= month_end) == total


def test_validity_periods_have_no_overlaps_or_gaps(spark, awkward_dir):
    history_df = deal_version_history(spark, awkward_dir)
    periods = collect_rows(history_df, "id", "period_no", "valid_from", "valid_to")
    for (deal_id, _, _, valid_to), (next_deal_id, _, next_valid_from, _) in pairwise(
        periods
    ):
        assert valid_to == (next_valid_from if deal_id == next_deal_id else None)


def test_open_deal_report_thresholds_are_configurable(spark, inputs):
    deals = [{"id": str(n), "amount": n, "updated_at": day(31 - n)} for n in (6, 7, 8)]
    input_dir = inputs(deals_staging=staged(*deals))
    assert collect_values(idle_open_deals(spark, input_dir, idle_days=7), "id") == [
        "7",
        "8",
    ]
    assert collect_rows(
        top_open_deals(spark, input_dir, count=1), "id", "open_amount"
    ) == [("8", 21)]


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("stage_funnel", {"dealstage", "pipeline"}),
        ("stage_moves", {"dealstage"}),
        ("close_date_slippage", {"dealstage", "closedate"}),
        ("stage_totals_rollup", {"dealstage", "pipeline", "amount"}),
    ],
)
def test_reports_prune_staging_columns_and_push_down_filters(
    spark, configure, inputs, name, columns
):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    plan = get_physical_plan(JOBS[name](spark, inputs()))
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert set(re.findall(r"(\w+):", read_schema)) == {
        "staged_no",
        "id",
        "updated_at",
        *columns,
    }
    assert "PushedFilters: [IsNotNull(id)" in plan
