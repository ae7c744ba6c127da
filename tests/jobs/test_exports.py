import csv
import json
import random
from datetime import date
from pathlib import Path

import pytest

from crmflow.operators.flatten import quoted
from crmflow.plans.exports.records import (
    export_contacts,
    export_deals,
    write_contact_export,
)
from crmflow.plans.exports.refresh import refresh_current_exports
from crmflow.plans.exports.reporting import build_reporting_tables
from crmflow.plans.exports.snapshots import export_dated_snapshots, last_deal_snapshots
from crmflow.plans.exports.wide import flatten_all_properties
from crmflow.plans.extracts.salvage import salvage_broken_extracts
from crmflow.plans.extracts.unpack import unpack_record_pages
from crmflow.schemas import CONTACT_PROPERTIES, RECORD_SCHEMA
from crmflow.settings import BROADCAST_KEYS_SETTING
from crmflow.sinks.tables import VersionedTable
from crmflow.sources.extracts import IncompleteExtractError, read_extracts, scan_deals
from tests.awkward import generate_edge_case_tables
from tests.builders import (
    day,
    deliveries,
    make_extract,
    write_landing_file,
    make_page,
    record,
    collect_rows,
    collect_values,
    list_published_files,
)
from tests.plans import measure_shuffle_bytes

ASSOCIATIONS = {
    "contacts": {"paging": None, "results": [{"id": "9", "type": "billing"}]}
}
DEAL = {**record("1", dealname='say "hi"\n', amount=None), "associations": ASSOCIATIONS}
SNAPSHOT = {
    "archived": False,
    "archived_at": None,
    "associations": ASSOCIATIONS,
    "id": "1",
    "object_write_trace_id": None,
    "properties": DEAL["properties"],
    "properties_with_history": None,
}


def read_json_lines(spark, path):
    files = list_published_files(spark, path)
    return [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]


def test_contact_export_reports_count_preview_and_incomplete_extracts(
    spark, inputs, output_dir
):
    contacts = [record(str(n), email=f"{n}@x.example") for n in (9, 8, 7, 6, 5, 4, 3)]
    contacts[0]["created_at"] = "0001-01-01T00:00:00+01:00"
    input_dir = inputs(
        contact_pages=[
            *make_extract(contacts[:3], contacts[3:]),
            make_page(0, extract_id="e2"),
        ]
    )
    report = write_contact_export(
        read_extracts(spark, input_dir, "contacts"), output_dir
    )

    assert report.record_count == 7
    assert [row["id"] for row in report.preview] == ["9", "8", "7", "6", "5"]
    assert collect_rows(report.incomplete_extracts, "extract_id", "resume_cursor") == [
        ("e2", "c1")
    ]
    with next(Path(report.path).glob("part-*")).open() as csv_file:
        assert next(csv.reader(csv_file)) == [
            "account_id",
            *[name for name in RECORD_SCHEMA.names if name != "properties"],
            *[f"properties.{name}" for name in CONTACT_PROPERTIES],
        ]


def test_export_from_landing_files_overwrites_previous_export(
    spark, tmp_path, output_dir
):
    for extract_id in ("e1", "e2"):
        input_dir = write_landing_file(
            tmp_path,
            "deal_pages",
            make_extract([record(extract_id)], extract_id=extract_id),
        )
        assert collect_values(export_deals(spark, input_dir, output_dir), "id") == [
            extract_id
        ]
        assert [
            deal["id"] for deal in read_json_lines(spark, f"{output_dir}/deals_json")
        ] == [extract_id]
    assert len(VersionedTable(spark, f"{output_dir}/deals_csv").folders()) == 1


def test_snapshot_preserves_nulls_and_nested_objects(spark, inputs, output_dir):
    input_dir = inputs(deal_pages=make_extract([record("2", version=9)], [DEAL]))
    assert export_deals(spark, input_dir, output_dir, last_only=True).count() == 2
    assert read_json_lines(spark, f"{output_dir}/deals_json") == [SNAPSHOT]


def test_export_writes_nothing_when_empty_or_strict_check_fails(
    spark, inputs, output_dir
):
    pages = [
        *make_extract([record("1", archived=True)]),
        make_page(0, [record("2")], extract_id="e2"),
    ]
    input_dir = inputs(deal_pages=pages, contact_pages=pages)
    assert export_deals(spark, input_dir, output_dir).count() == 0
    with pytest.raises(IncompleteExtractError):
        export_contacts(spark, input_dir, output_dir, strict=True)
    assert not Path(output_dir).exists()


def test_last_deal_snapshot_uses_last_active_deal_in_arrival_order(
    spark, inputs, output_dir
):
    archived_deal = record("gone", archived=True)
    pages = [
        *make_extract(
            [record("first")],
            [record("newest", version=9), DEAL, archived_deal],
            [archived_deal],
            [],
        ),
        *make_extract([archived_deal], extract_id="nothing active"),
        make_page(0, [record("5"), {}], extract_id="broken"),
        make_page(2, [record("beyond the break")], extract_id="broken"),
    ]
    snapshots_df = last_deal_snapshots(spark, inputs(deal_pages=pages * 2), output_dir)
    (*incomplete_row, null_json), (*complete_row, snapshot_json) = collect_rows(
        snapshots_df
    )
    assert (incomplete_row, complete_row) == (
        [1, "broken", None, None],
        [1, "e1", "1", 'say "hi"\n'],
    )
    assert json.loads(null_json) == dict.fromkeys(SNAPSHOT)
    assert json.loads(snapshot_json) == SNAPSHOT
    assert snapshot_json.startswith('{\n  "archived"')


def test_dated_snapshots_use_utc_dates(spark, inputs, output_dir):
    deal = {**DEAL, "created_at": "2024-02-28T23:00:00-02:00", "updated_at": "soon"}
    deal["associations"] = json.dumps(ASSOCIATIONS)
    export_dated_snapshots(spark, inputs(deal_updates=deliveries(deal)), output_dir)
    assert read_json_lines(spark, f"{output_dir}/dated_snapshots_json") == [
        {"delivery_no": 1, **SNAPSHOT, "created_at": "2024-02-29", "updated_at": None}
    ]


def test_wide_table_contains_all_property_values(spark, inputs, output_dir, published):
    edge_case_properties = {
        "": "no name",
        "a`b": "tick",
        "${x} y": "space",
        "always null": None,
    }
    updates = generate_edge_case_tables(seed=1)["deal_updates"]
    updates += deliveries(record("1", **edge_case_properties), first_no=999)
    props_by_delivery = {
        row["delivery_no"]: row.get("properties") or {} for row in updates
    }
    column_stats = collect_rows(
        flatten_all_properties(spark, inputs(deal_updates=updates), output_dir)
    )

    wide_df = published("deals_wide")
    keys = sorted({key for props in props_by_delivery.values() for key in props})
    for key, (path, name, *stats) in zip(keys, column_stats, strict=True):
        expected = {
            delivery_no: props.get(key)
            for delivery_no, props in props_by_delivery.items()
        }
        lengths = [len(value) for value in expected.values() if value is not None]
        assert path == f"properties.{key}"
        assert stats == [
            len(lengths),
            max(lengths, default=None),
            len(props_by_delivery),
        ]
        assert dict(collect_rows(wide_df, "delivery_no", quoted(name))) == expected


def test_flatten_preserves_rows_without_properties(spark, inputs, output_dir):
    input_dir = inputs(deal_updates=deliveries(record("1"), {"id": "2"}))
    assert flatten_all_properties(spark, input_dir, output_dir).count() == 0
    assert VersionedTable(spark, f"{output_dir}/deals_wide").read().count() == 2


def test_calendar_covers_full_years(spark, inputs, output_dir):
    deal = record("1", createdate="2023-12-31", closedate="2025-01-01")
    build_reporting_tables(
        spark, inputs(deal_updates=deliveries(deal, record("2"))), output_dir
    )
    days = collect_values(
        VersionedTable(spark, f"{output_dir}/reporting").read(member="calendar"), "day"
    )
    assert (days[0], days[-1], len(days)) == (
        date(2023, 1, 1),
        date(2025, 12, 31),
        3 * 365 + 1,
    )


def test_unpack_partitions_by_object_type_and_quarantines_malformed_pages(
    spark, inputs, output_dir
):
    input_dir = inputs(
        deal_pages=[make_page(0, [DEAL]), make_page(1, body="<html>")],
        contact_pages=[make_page(5, [record("9")])],
    )
    unpack_record_pages(spark, input_dir, output_dir)
    partitions = {
        file.parent.name
        for file in list_published_files(spark, f"{output_dir}/records")
    }
    assert partitions == {"object_type=contacts", "object_type=deals"}
    assert set(RECORD_SCHEMA.names) < set(
        VersionedTable(spark, f"{output_dir}/records").read().columns
    )
    quarantined_df = VersionedTable(spark, f"{output_dir}/quarantined_pages").read()
    assert collect_rows(quarantined_df, "page_no", "body") == [(1, "<html>")]


def test_salvaged_deals_are_marked_as_partial(spark, inputs, output_dir):
    salvage_broken_extracts(
        spark, inputs(deal_pages=[make_page(0, [DEAL])]), output_dir
    )
    salvaged_df = VersionedTable(spark, f"{output_dir}/deals_partial").read()
    assert collect_rows(salvaged_df, "id", "is_partial") == [("1", True)]


def test_flatten_writes_thousands_of_properties_to_one_table(
    spark, inputs, output_dir, published
):
    deals = [
        record(str(n), **{f"k{n}-{k}": "xy" for k in range(1000)}) for n in range(3)
    ]
    column_stats_df = flatten_all_properties(
        spark, inputs(deal_updates=deliveries(*deals)), output_dir
    )
    assert (
        collect_rows(column_stats_df, "filled", "longest", "table_rows")
        == [(1, 2, 3)] * 3000
    )
    wide_df = published("deals_wide")
    assert sum(name.startswith("properties.") for name in wide_df.columns) == 3000
    assert collect_rows(wide_df, "id", "`properties.k2-999`") == [
        ("0", None),
        ("1", None),
        ("2", "xy"),
    ]


def test_external_reader_sees_only_current_export(
    spark, inputs, output_dir, stopped_at
):
    def read_exported_ids():
        root = Path(output_dir, "deals_csv")
        files = (root / (root / "CURRENT").read_text().strip()).rglob("*.csv")
        rows = [
            row
            for file in files
            for row in csv.DictReader(file.read_text().splitlines())
        ]
        return sorted(row["id"] for row in rows)

    first_page, late_page = make_extract(
        [record("2", 3)], [record("2"), record("")], extract_id="e2"
    )
    pages = [
        *make_extract([record("1")]),
        first_page,
        {**late_page, "landed_at": day(32)},
    ]
    input_dir = inputs(
        deal_pages=pages + make_extract([], extract_id="e3", landed_at=day(62))
    )
    with stopped_at("deals_csv", tag="2-replace"):
        refresh_current_exports(spark, input_dir, output_dir)
    assert read_exported_ids() == ["1"]

    assert collect_rows(refresh_current_exports(spark, input_dir, output_dir)) == [
        ("deals", date(2024, 3, 1), 1, 1, 1, day(1)),
        ("deals", date(2024, 4, 1), 1, 3, 1, day(3)),
        ("deals", date(2024, 5, 1), 1, 3, 1, day(3)),
    ]
    assert read_exported_ids() == ["", "2", "2"]


@pytest.mark.parametrize("broadcast_keys", [1000, 2])
def test_export_shuffles_only_required_page_bodies(
    spark, inputs, configure, broadcast_keys
):
    configure({BROADCAST_KEYS_SETTING: broadcast_keys})

    def measure_scan_shuffle(extract_nos):
        pages = [
            make_page(
                n,
                [record("1", description=payload)],
                n == 2,
                account_id,
                f"e{extract_no:02d}",
            )
            for account_id in (1, 2)
            for extract_no in extract_nos
            for n in range(3)
            for payload in [
                random.Random(f"{account_id} {extract_no} {n}").randbytes(5000).hex()
            ]
        ]
        return measure_shuffle_bytes(
            scan_deals(read_extracts(spark, inputs(deal_pages=pages), "deals"))
        )

    assert 30_000 < measure_scan_shuffle(range(30)) < 1.05 * measure_scan_shuffle([29])
