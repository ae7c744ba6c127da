import json
from datetime import date

from crmflow.plans.history.contacts import contact_property_changes
from crmflow.plans.history.deals import unpack_property_history
from crmflow.plans.quality.lateness import measure_feed_lateness
from crmflow.plans.quality.quarantine import quarantine_bad_values
from crmflow.plans.quality.reconcile import reconcile_final_with_source
from tests.builders import (
    day,
    deliveries,
    make_extract,
    record,
    make_deal_row,
    collect_rows,
    staged,
    collect_values,
)


def test_lateness_per_day(spark, inputs):
    first_batch = deliveries(
        record("1", 2), record("1", 2), record("1", None), received=3
    )
    second_batch = deliveries(record("1", 1.5), record(None, 3), first_no=4, received=4)
    future_dated = deliveries({"id": "1", "updated_at": "2024-03-01T00:00:00.5Z"})
    input_dir = inputs(
        deal_updates=first_batch + first_batch[:1] + second_batch,
        contact_updates=future_dated,
    )
    assert collect_rows(measure_feed_lateness(spark, input_dir)) == [
        ("contacts", date(2024, 3, 1), 1, 0, 0, 0, -1),
        ("deals", date(2024, 3, 3), 3, 1, 1, 0, 86_400),
        ("deals", date(2024, 3, 4), 2, 0, 0, 1, 216_000),
    ]


def test_quarantines_missing_and_unparseable_values(
    spark, inputs, output_dir, published
):
    feed = deliveries(
        {**record("1", amount=" ", createdate=""), "created_at": " "},
        {**record(None, amount="$900"), "updated_at": " "},
        {**record("3", createdate="2024-02-31"), "updated_at": "2024"},
        record("4", archived=True, amount="NaN"),
    )
    assert collect_rows(
        quarantine_bad_values(spark, inputs(deal_updates=feed * 2), output_dir)
    ) == [
        (2, "amount", 1, None, "unreadable", "$900"),
        (2, "id", 1, None, "missing", None),
        (2, "updated_at", 1, None, "missing", " "),
        (3, "createdate", 1, "3", "unreadable", "2024-02-31"),
        (3, "updated_at", 1, "3", "unreadable", "2024"),
    ]
    assert collect_values(published("quarantined_deliveries"), "delivery_no") == [2, 3]


def test_reconciliation_reports_each_mismatch_type(spark, inputs):
    versions = {
        "frozen": (None, None),
        "unversioned": (None, 2),
        "stale": (3, 2),
        "ahead": (1, 2),
    }
    source_records = [
        record(deal_id, version) for deal_id, (version, _) in versions.items()
    ]
    source_records += [
        record("missing", amount="7"),
        record("drifted", dealname=""),
        record("fine"),
    ]
    final_rows = [
        make_deal_row(deal_id, version) for deal_id, (_, version) in versions.items()
    ]
    final_rows += [
        make_deal_row("unlisted", amount=8),
        make_deal_row("drifted"),
        make_deal_row("fine"),
    ]
    input_dir = inputs(deal_pages=make_extract(source_records), deals_final=final_rows)
    assert collect_rows(reconcile_final_with_source(spark, input_dir)) == [
        ("ahead", "ahead", day(1), day(2), None, None),
        ("drifted", "drifted", day(1), day(1), None, None),
        ("frozen", "frozen", None, None, None, None),
        ("missing", "missing", day(1), None, 7, None),
        ("stale", "stale", day(3), day(2), None, None),
        ("unlisted", "unlisted", None, day(1), None, 8),
        ("unversioned", "unversioned", None, day(2), None, None),
    ]


def test_property_changes_are_ordered_by_version_not_arrival(spark, inputs):
    feed = deliveries(
        record("1", 3, archived=True, email="A", phone="", lastmodifieddate="3"),
        record("1", 2, email="overruled"),
        record("1", 2, email="a", phone=None),
        record("1", 1, email="a", company="x"),
        record("1", None, email="undated"),
    )
    assert collect_rows(
        contact_property_changes(spark, inputs(contact_updates=feed * 2))
    ) == [
        ("1", day(2), "company", "x", None),
        ("1", day(3), "email", "a", "A"),
        ("1", day(3), "phone", None, ""),
    ]


def test_property_history_deduplication_prefers_latest_staged_row(spark, inputs):
    def make_deal_with_history(*entries):
        history = [
            {"value": value, "timestamp": timestamp, "source_type": "API"}
            for value, timestamp in entries
        ]
        return make_deal_row(
            "1", properties_with_history=json.dumps({"amount": history})
        )

    rows = staged(
        make_deal_with_history(("overruled", "2024-03-02"), ("1", "2024-03-01")),
        make_deal_with_history(
            (None, "2024-03-02T00:00:00Z"), ("second", "2024-03-02"), ("x", "soon")
        ),
        make_deal_row("1", properties_with_history="{"),
    )
    assert collect_rows(unpack_property_history(spark, inputs(deals_staging=rows))) == [
        ("1", "amount", day(1), "1", "API", day(2)),
        ("1", "amount", day(2), None, "API", None),
    ]
