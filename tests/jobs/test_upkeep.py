import json

import pytest

from crmflow.plans.exports.records import export_contacts, export_deals
from crmflow.plans.upkeep.backfill import backfill_new_properties
from crmflow.plans.upkeep.deletions import mark_deleted_deals
from crmflow.plans.upkeep.erasure import erase_archived_contacts
from crmflow.plans.upkeep.retention import expire_old_extracts
from crmflow.schemas import PAGE_SCHEMA
from crmflow.sinks.tables import VersionedTable
from crmflow.sources.inputs import read_input
from tests.builders import (
    day,
    deliveries,
    make_extract,
    make_page,
    record,
    make_deal_row,
    collect_rows,
    staged,
    collect_values,
)


def test_backfills_final_rows_only_from_matching_version(
    spark, inputs, output_dir, published
):
    input_dir = inputs(
        deals_staging=staged(
            make_deal_row("1", 1, properties='{"seats": "9", "a.b": "overruled"}'),
            make_deal_row("1", 1, properties='{"seats": " 4 ", "a.b": ""}'),
            make_deal_row("2", 2, properties='{"seats": "5"}'),
            make_deal_row("3", None, properties='{"seats": "6"}'),
            make_deal_row("4", 1, properties='{"Seats": "7"}'),
            make_deal_row(None, 1, properties='{"seats": "8"} junk'),
        ),
        deals_final=[
            make_deal_row("1"),
            make_deal_row("2"),
            make_deal_row("3", None),
            make_deal_row("4"),
        ],
    )
    for _ in range(2):
        final_df = backfill_new_properties(
            spark, input_dir, output_dir, "seats int, `a.b` string"
        )
        assert collect_rows(final_df, "id", "seats", "`a.b`", "filled_from") == [
            ("1", 4, "", 2),
            ("2", None, None, None),
            ("3", None, None, None),
            ("4", None, None, 5),
        ]
        assert collect_values(published("deals_staging"), "seats") == [
            None,
            None,
            4,
            5,
            6,
            9,
        ]
    mark_deleted_deals(spark, input_dir, output_dir)
    assert published("deals_final").columns == [
        *final_df.columns,
        "state",
        "last_listed",
    ]
    with pytest.raises(ValueError, match="amount"):
        backfill_new_properties(spark, input_dir, output_dir, "Amount string")


def test_only_complete_non_empty_extracts_mark_deals_vanished(
    spark, inputs, output_dir, published
):
    pages = [
        *make_extract(
            [record(deal_id) for deal_id in ("live", "vanished", "moved", "archived")]
        ),
        *make_extract([record("live")], extract_id="e2"),
        *make_extract([], extract_id="e3"),
        make_page(0, [record("partial")], extract_id="e4"),
        *make_extract([record("moved")], account_id=2, extract_id="e0"),
    ]
    updates = deliveries(
        record("archived", archived=True), record("live", None, archived=True)
    )
    deal_ids = ("archived", "live", "moved", "partial", "unseen", "vanished")
    input_dir = inputs(
        deal_pages=pages,
        deal_updates=updates,
        deals_final=[make_deal_row(deal_id, 9) for deal_id in deal_ids],
    )
    mark_deleted_deals(spark, input_dir, output_dir)
    assert collect_rows(published("deals_final"), "id", "state", "last_listed") == [
        ("archived", "archived", "e1"),
        ("live", "live", "e2"),
        ("moved", "live", "e1"),
        ("partial", "live", None),
        ("unseen", "unseen", None),
        ("vanished", "vanished", "e1"),
    ]


def test_retention_keeps_recent_current_and_pending_extracts(
    spark, inputs, output_dir, published
):
    pages = [
        *make_extract([record("1")], landed_at=day(4.99)),
        make_page(3, body=None, extract_id="e2", landed_at=day(5)),
        *make_extract([record("3")], [], extract_id="e3", landed_at=day(1)),
        make_page(0, extract_id="e4", landed_at=day(1)),
        make_page(0, account_id=2, landed_at=day(12)),
    ]
    report_df = expire_old_extracts(
        spark, inputs(deal_pages=pages * 2), output_dir, keep_days=7
    )
    assert collect_rows(report_df.drop("object_type", "last_landed_at")) == [
        (1, "e1", "expired", 2, 0),
        (1, "e2", "recent", 2, 1),
        (1, "e3", "current", 4, 2),
        (1, "e4", "pending", 2, 1),
        (2, "e1", "pending", 2, 1),
    ]
    assert collect_rows(published("deal_pages")) == [
        tuple(map(p.get, PAGE_SCHEMA.names)) for p in pages[1:]
    ]
    assert collect_values(export_deals(spark, output_dir), "id") == ["3"]


def test_erasure_purges_archived_contacts_and_preserves_others(
    spark, inputs, output_dir, stopped_at
):
    # Synthetic contact data.
    erased_contact = record("1", email="private@x.example")
    retained_contact = {**record("2", email='say "}],"'), "score": 1.10}
    pages = [
        *make_extract(
            [erased_contact, retained_contact, "text", None], [erased_contact]
        ),
        make_page(5, body='{"results": [pri'),
    ]
    updates = deliveries(
        erased_contact,
        record("1", 2, archived=True),
        record("2", archived=True),
        retained_contact,
    )
    input_dir = inputs(contact_pages=pages * 2, contact_updates=updates * 2)
    cleaned_table = VersionedTable(spark, f"{output_dir}/cleaned_contacts")
    with stopped_at("cleaned_contacts"):
        erase_archived_contacts(spark, input_dir, output_dir)
    assert not cleaned_table.exists()

    assert collect_rows(erase_archived_contacts(spark, input_dir, output_dir)) == [
        ("contact_pages", 1, 3, 2, 1, 1),
        ("contact_updates", 1, 2, 2, 1, 0),
    ]
    bodies = collect_rows(
        read_input(spark, cleaned_table.path, "contact_pages"), "page_no", "body"
    )
    assert [body and json.loads(body) for _, body in bodies] == [
        {
            "results": [retained_contact, "text", None],
            "paging": {"next": {"after": "c1"}},
        },
        {"results": [], "paging": None},
        None,
    ]
    assert collect_values(
        read_input(spark, cleaned_table.path, "contact_updates"), "id"
    ) == ["2", "2"]
    assert collect_rows(cleaned_table.read(member="erased_ids.parquet")) == [("1",)]
    assert collect_values(export_contacts(spark, cleaned_table.path), "id") == [
        None,
        None,
        "2",
    ]
