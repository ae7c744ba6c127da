from datetime import date

import pytest

from crmflow.plans.sales.funnel import stage_funnel, stage_moves
from crmflow.plans.sales.monthly import monthly_won_lost
from crmflow.plans.sales.open_deals import (
    close_date_slippage,
    idle_open_deals,
    weighted_open_forecast,
)
from crmflow.plans.sales.totals import stage_totals_rollup
from tests.builders import make_deal_row, collect_rows, staged


@pytest.fixture
def report(spark, inputs):
    return lambda job, *rows: collect_rows(
        job(spark, inputs(deals_staging=staged(*rows)))
    )


def test_skipped_stages_count_as_reached(report):
    actual = report(
        stage_funnel,
        make_deal_row("1", 1, dealstage="demo", pipeline="old"),
        make_deal_row("1", 2, dealstage="closedlost"),
        make_deal_row("2", dealstage="prospect"),
        make_deal_row("3", dealstage="Demo", pipeline="stray"),
    )
    assert actual == [
        (None, 1, "prospect", 2, None),
        (None, 2, "qualified", 1, 0.5),
        (None, 3, "demo", 1, 1),
        (None, 4, "proposal", 0, 0),
        (None, 5, "contract", 0, None),
        (None, 6, "closedwon", 0, None),
    ]


def test_transition_duration_is_measured_between_stage_entries(report):
    stages = [(1, "a"), (2, "a"), (3, None), (4, "x"), (4, "b"), (4.5, "a"), (5.5, "b")]
    versions = [
        make_deal_row("1", updated_day, dealstage=stage)
        for updated_day, stage in [*stages, (None, "c")]
    ]
    actual = report(stage_moves, *versions)
    assert actual == [("a", "b", 2, 1, 2, 3), ("b", "a", 1, 1, 0.5, 0.5)]


def test_close_date_slippage_counts_postponements(report):
    actual = report(
        close_date_slippage,
        make_deal_row("1", 1, closedate="2024-05-10"),
        make_deal_row("1", 2, closedate="2024-05-10T23:00:00-02:00"),
        make_deal_row("1", 3, closedate="soon"),
        make_deal_row("1", 4, closedate="2024-05-16"),
        make_deal_row("1", 5, closedate="2024-05-08"),
        make_deal_row("1", 6, closedate="2024-09-09", dealstage="closedwon"),
        make_deal_row("2", 1, closedate="2024-05-10"),
        make_deal_row("2", 2, closedate="2024-05-10 23:59:59"),
    )
    assert actual == [("1", 2, 5, date(2024, 5, 10), date(2024, 5, 8), -2)]


def test_deal_is_idle_after_30_days_without_updates(report):
    actual = report(
        idle_open_deals,
        make_deal_row("29 days", 2, closedate="2024-03-31"),
        make_deal_row("30 days", 1.99),
        make_deal_row("overdue", None, closedate="2024-03-30"),
        make_deal_row("closed", 1, dealstage="closedlost"),
    )
    assert actual == [
        ("30 days", None, None, None, 30, None, None),
        ("overdue", None, None, None, None, 1, None),
    ]


def test_null_groups_differ_from_subtotals(report):
    actual = report(
        stage_totals_rollup,
        make_deal_row("1", 2, amount=10),
        make_deal_row("1", 1, amount=999),
        make_deal_row("2", amount=-4, dealstage=""),
        make_deal_row("3", pipeline=""),
        make_deal_row(None, amount=999),
    )
    assert actual == [
        ("stage", None, None, 1, 1, 10, 10),
        ("stage", None, "", 1, 1, -4, -4),
        ("stage", "", None, 1, 0, None, None),
        ("subtotal", None, None, 2, 2, 6, 3),
        ("subtotal", "", None, 1, 0, None, None),
        ("total", None, None, 3, 2, 6, 3),
    ]


def test_bookings_accumulate_year_to_date(report):
    won = {"dealstage": "closedwon"}
    lost = {"dealstage": "closedlost"}
    actual = report(
        monthly_won_lost,
        make_deal_row("1", **won, closedate="2023-12-31", amount=100),
        make_deal_row(
            "2",
            **won,
            closedate="2023-12-31T23:00:00-02:00",
            amount=1,
            days_to_close="10",
        ),
        make_deal_row("3", **won, closedate="2024-01-31", amount=2, days_to_close="15"),
        make_deal_row("4", **won, closedate="2024-01-31", days_to_close="30d"),
        make_deal_row(
            "5", **lost, closedate="2024-01-31", amount=999, days_to_close="999"
        ),
        make_deal_row("6", **lost, closedate="2024-02-01", amount=999),
        make_deal_row("7", **won, amount=7),
        make_deal_row("8", dealstage="demo", amount=999),
    )
    assert actual == [
        (None, None, 1, 0, 1, 7, None, None),
        (date(2023, 12, 1), None, 1, 0, 1, 100, None, 100),
        (date(2024, 1, 1), None, 3, 1, 0.75, 3, 12.5, 3),
        (date(2024, 2, 1), None, 0, 1, 0, 0, None, 3),
    ]


def test_open_amounts_are_weighted_by_historical_stage_win_rate(report):
    actual = report(
        weighted_open_forecast,
        *[
            make_deal_row(deal_id, 1, dealstage="demo")
            for deal_id in ("won", "won", "lost")
        ],
        make_deal_row("won", 2, dealstage="closedwon"),
        make_deal_row("lost", 2, dealstage="closedlost"),
        make_deal_row("1", dealstage="demo", closedate="2024-05-10", amount=30),
        make_deal_row("2", dealstage="demo"),
        make_deal_row("3", dealstage="untried", amount=5),
    )
    assert actual == [
        (None, "demo", 1, 0, 0.5, 0),
        (None, "untried", 1, 5, None, None),
        (date(2024, 5, 1), "demo", 1, 30, 0.5, 15),
    ]
