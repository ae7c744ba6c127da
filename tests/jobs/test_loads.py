import json
from datetime import date
from pathlib import Path

import pytest

from crmflow.plans.exports.records import export_deals
from crmflow.plans.exports.snapshots import last_deal_snapshots
from crmflow.plans.loads import incremental
from crmflow.plans.loads.contacts import load_contacts
from crmflow.plans.loads.deals import load_deals, load_extracts_to_warehouse
from crmflow.plans.loads.incremental import stage_incremental_deals
from crmflow.plans.loads.landing_folders import stage_landing_folders
from crmflow.plans.loads.monthly import load_deals_monthly, resume_stopped_load
from crmflow.plans.loads.rebuild import replay_staged_loads
from crmflow.plans.loads.snapshots import (
    load_deal_snapshots,
    load_deals_from_json,
    load_exported_deals,
)
from crmflow.plans.loads.staging import (
    compact_staging,
    merge_staging_to_final,
    stage_deal_updates,
)
from crmflow.schemas import STAGED_DEAL_SCHEMA
from crmflow.sinks.tables import VersionedTable
from crmflow.sinks.warehouse import Warehouse
from crmflow.sources.extracts import Extracts, read_extracts
from crmflow.sources.inputs import RAW_FIELD_NAMES, InputFolder
from crmflow.sources.pages import union_pages
from crmflow.sources.staging import get_current_deals, read_staging
from tests.builders import (
    day,
    deliveries,
    make_extract,
    write_landing_file,
    make_page,
    record,
    make_deal_row,
    collect_rows,
    staged,
    collect_values,
)
from tests.plans import with_read_counter


def test_load_stages_rejects_merges_and_reports(spark, inputs, output_dir, published):
    deals = [
        record("1", 2, amount="5"),
        record(None, dealname="lost"),
        record("3", archived=True),
    ]
    input_dir = inputs(
        deal_pages=[*make_extract(deals), make_page(0, [record("4")], extract_id="e2")],
        deals_final=[{"id": "1", "updated_at": day(1)}, {"id": "3"}],
    )
    warehouse = Warehouse(spark, input_dir, output_dir)
    report = load_extracts_to_warehouse(
        read_extracts(spark, input_dir, "deals"), warehouse
    )

    assert (
        report.record_count,
        collect_values(report.incomplete_extracts, "extract_id"),
    ) == (3, ["e2"])
    assert collect_rows(report.result, "id", "amount") == [
        ("1", 5),
        ("3", None),
        ("4", None),
    ]
    assert collect_values(published("deals_incomplete_extracts"), "resume_cursor") == [
        "c1"
    ]
    assert (
        published("deals_staging").select(*STAGED_DEAL_SCHEMA.names).schema
        == STAGED_DEAL_SCHEMA
    )
    ((reason, rejected_json),) = collect_rows(published("deals_rejects"))
    assert (reason, json.loads(rejected_json)["dealname"]) == ("null_id", "lost")
    assert collect_rows(load_deals(spark, input_dir, output_dir)) == collect_rows(
        report.result
    )


@pytest.mark.parametrize("load", [load_deals, load_deals_from_json, load_contacts])
def test_missing_input_fails_before_any_write(spark, tmp_path, output_dir, load):
    with pytest.raises(FileNotFoundError):
        load(spark, str(tmp_path / "absent"), output_dir)
    assert not Path(output_dir).exists()


def test_unreadable_documents_are_rejected(spark, inputs, output_dir, published):
    # The second and third documents are intentionally invalid.
    contents = ['{\n "id": "1"\n}', '{\n "id": "2"', None, "{}"]
    documents = [{"document_id": n, "content": text} for n, text in enumerate(contents)]
    final_df = load_deals_from_json(spark, inputs(deal_documents=documents), output_dir)
    assert collect_values(final_df, "id") == ["1"]
    reasons = collect_values(published("deals_rejects"), "reason")
    assert reasons == ["null_id", "unreadable_document", "unreadable_document"]


def test_contacts_from_pages_and_updates_are_staged(
    spark, inputs, output_dir, published
):
    input_dir = inputs(
        contact_pages=make_extract([record("1", email="page"), record(None)]),
        contact_updates=deliveries(record("1", email="feed")) * 2,
    )
    assert collect_rows(load_contacts(spark, input_dir, output_dir), "id", "email") == [
        ("1", "feed")
    ]
    assert collect_values(published("contacts_staging"), "email") == [
        None,
        "feed",
        "page",
    ]
    assert published("contacts_rejects").count() == 1


def test_failed_merge_leaves_final_table_unchanged(
    spark, inputs, output_dir, published, stopped_at
):
    merge_staging_to_final(spark, inputs(deals_staging=staged({"id": "1"})), output_dir)
    with stopped_at("deals_final"):
        merge_staging_to_final(
            spark, inputs(deals_staging=staged({"id": "2"})), output_dir
        )
    assert collect_values(published("deals_final"), "id") == ["1"]


def test_staging_output_is_readable_before_and_after_compaction(
    spark, inputs, output_dir
):
    first_batch = deliveries(
        *[record(key, dealname=name) for key, name in ("1a", "1b", "2c")]
    )
    stage_deal_updates(spark, inputs(deal_updates=first_batch), output_dir)
    second_batch = deliveries(record("2", dealname="d"))
    assert (
        stage_deal_updates(spark, inputs(deal_updates=second_batch), output_dir).count()
        == 1
    )
    assert read_staging(spark, output_dir).count() == 4
    compact_staging(spark, output_dir, output_dir)
    assert read_staging(spark, output_dir).count() == 2
    assert collect_values(
        get_current_deals(read_staging(spark, output_dir)), "dealname"
    ) == ["b", "d"]


def test_compaction_accounts_for_all_rows_and_preserves_current_deals(
    spark, awkward_dir, output_dir, published
):
    original_df = read_staging(spark, awkward_dir)
    staged_counts = collect_values(
        compact_staging(spark, awkward_dir, output_dir), "times_staged"
    )
    assert (
        sum(staged_counts) + published("deals_rejects").count() == original_df.count()
    )
    compacted_df = get_current_deals(read_staging(spark, output_dir))
    columns = ["staged_no", "loaded_at", *STAGED_DEAL_SCHEMA.names]
    assert collect_rows(compacted_df, *columns) == collect_rows(
        get_current_deals(original_df), *columns
    )


def test_rebuild_matches_sequential_merges(spark, awkward_dir, output_dir):
    columns = ["loaded_at", "updated_at", "staged_no", "id", "dealname"]
    rows = collect_rows(
        read_staging(spark, awkward_dir).filter("id IS NOT NULL"), *columns
    )
    latest_per_load = {
        (loaded_at, key): (version, name) for loaded_at, version, _, key, name in rows
    }
    expected = {}
    for (_, key), (version, name) in latest_per_load.items():
        if key not in expected or (
            version and expected[key][0] and version > expected[key][0]
        ):
            expected[key] = (version, name)

    replay_staged_loads(spark, awkward_dir, output_dir)
    final_df = VersionedTable(spark, f"{output_dir}/deals_final").read()
    rebuilt_rows = collect_rows(final_df, "id", "updated_at", "dealname")
    assert rebuilt_rows == sorted((key, *values) for key, values in expected.items())


def test_incremental_load_resumes_from_high_water_marks(
    spark, inputs, output_dir, published
):
    pages = make_extract([record("1", 5), record("2", None)])
    assert (
        stage_incremental_deals(spark, inputs(deal_pages=pages), output_dir).count()
        == 2
    )
    pages += make_extract(
        [record("1", 5), record("3", 6)], [record("4", 4)], extract_id="e2"
    )
    changed_df = stage_incremental_deals(spark, inputs(deal_pages=pages), output_dir)
    assert collect_rows(changed_df, "id", "mark") == [("3", day(5))]
    assert collect_values(published("deals_staging"), "id") == ["1", "2", "3"]
    assert collect_rows(published("deal_marks")) == [
        (1, "e1", day(5)),
        (1, "e2", day(6)),
    ]


@pytest.mark.parametrize(
    ("table", "visible"),
    [("deals_staging", 1), ("deals_final", 1), ("deal_load_log", 2)],
)
def test_monthly_load_resumes_after_failure_at_any_step(
    spark, inputs, output_dir, published, stopped_at, table, visible
):
    april_deals = [record("1", 2, amount="7"), record("2", amount="1"), record(None)]
    updates = deliveries(record("1", amount="5")) + deliveries(
        *april_deals, first_no=2, received=32
    )
    input_dir = inputs(deal_updates=updates * 2)
    load_deals_monthly(spark, input_dir, output_dir, until=date(2024, 4, 1))
    with stopped_at(table):
        load_deals_monthly(spark, input_dir, output_dir)
    assert published("deals_final").count() == visible

    assert collect_rows(load_deals_monthly(spark, input_dir, output_dir)) == [
        (date(2024, 3, 1), 1, 0, 1, 0, 1, 5),
        (date(2024, 4, 1), 3, 1, 1, 1, 2, 8),
    ]
    assert collect_values(published("deals_staging"), "delivery_no") == [1, 2, 3, 4]
    assert published("deals_rejects").count() == 1


def test_new_deliveries_for_already_loaded_month_are_loaded(
    spark, inputs, output_dir, published, stopped_at
):
    updates = deliveries(record("1", amount="1"))
    resume_stopped_load(spark, inputs(deal_updates=updates), output_dir)
    updates += deliveries(record("2", amount="2"), first_no=2, received=20)
    with stopped_at("deals_final"):
        load_deals_monthly(spark, inputs(deal_updates=updates), output_dir)
    updates += deliveries(record("1", 2, amount="4"), first_no=3, received=21)
    updates += deliveries(record("3", amount="8"), first_no=4, received=32)

    assert collect_rows(
        resume_stopped_load(spark, inputs(deal_updates=updates), output_dir)
    ) == [
        (date(2024, 3, 1), 3, 0, 2, 1, 2, 6),
        (date(2024, 4, 1), 1, 0, 1, 0, 3, 14),
    ]
    assert collect_values(published("deals_staging"), "delivery_no") == [1, 2, 3, 4]
    assert collect_rows(published("deals_final"), "id", "amount") == [
        ("1", 4),
        ("2", 2),
        ("3", 8),
    ]


def test_only_extract_completed_by_late_page_is_parsed_and_staged(
    spark, inputs, output_dir, monkeypatch
):
    first_page, late_page = make_extract(
        [record("2", 2)], [record("3", 3), record("old", 1)], extract_id="e2"
    )
    pages = [
        *make_extract([record("1", 1)]),
        first_page,
        *make_extract([record("4", 4)], extract_id="e3"),
    ]
    first_run_df = stage_incremental_deals(spark, inputs(deal_pages=pages), output_dir)
    assert collect_values(first_run_df, "id") == ["1", "4"]

    parsed_extract_ids = []

    def spy_on_extracts(raw_pages_df, *args):
        parsed_extract_ids.extend(collect_values(raw_pages_df, "extract_id"))
        return Extracts(raw_pages_df, *args)

    monkeypatch.setattr(incremental, "Extracts", spy_on_extracts)
    second_run_df = stage_incremental_deals(
        spark, inputs(deal_pages=[*pages, late_page]), output_dir
    )
    assert collect_rows(second_run_df, "id", "mark") == [("2", day(1)), ("3", day(1))]
    assert parsed_extract_ids == ["e2", "e2"]


@pytest.mark.parametrize("in_place", [False, True])
def test_repeated_compaction_preserves_appended_rows_and_cumulative_counts(
    spark, inputs, output_dir, in_place
):
    input_dir = inputs(
        deals_staging=staged(
            *[make_deal_row("1", dealname=name) for name in "aab"], make_deal_row(None)
        ),
        deal_updates=deliveries(record("1", dealname="a"), record("2")),
    )
    target_dir = input_dir if in_place else output_dir
    for run_count in (1, 2):
        stage_deal_updates(spark, input_dir, target_dir)
        compacted_df = compact_staging(spark, input_dir, target_dir)
        counts = collect_rows(
            compacted_df, "id", "dealname", "times_staged", "variants"
        )
        assert counts == [("1", "a", 3 + run_count, 2), ("2", None, run_count, 1)]
        assert collect_values(compacted_df, "first_loaded_at")[0] == day(31)
    assert read_staging(spark, target_dir).count() == 2
    assert VersionedTable(spark, f"{target_dir}/deals_rejects").read().count() == 1


def test_second_merge_writes_only_upserted_rows(spark, inputs, output_dir, published):
    existing_rows = [make_deal_row(str(key), 2) for key in range(100)]
    merge_staging_to_final(spark, inputs(deals_final=existing_rows), output_dir)
    staged_rows = staged(
        make_deal_row("1", 3, amount=1),
        make_deal_row("2", 2, amount=2),
        make_deal_row("new", 1, amount=3),
    )
    merge_staging_to_final(spark, inputs(deals_staging=staged_rows), output_dir)
    latest_version_dir = VersionedTable(spark, f"{output_dir}/deals_final").folders()[
        -1
    ]
    assert collect_values(spark.read.parquet(latest_version_dir), "id") == ["1", "new"]
    assert collect_values(published("deals_final"), "amount") == [None] * 99 + [1, 3]


def test_load_reads_both_archive_and_landing_folder(spark, inputs, output_dir):
    archived_pages = make_extract([record("old")])
    input_dir = inputs(deal_pages=archived_pages)
    write_landing_file(
        Path(input_dir),
        "deal_pages",
        archived_pages + make_extract([record("new")], extract_id="e2"),
    )
    assert collect_values(load_deals(spark, input_dir, output_dir), "id") == [
        "new",
        "old",
    ]
    assert read_staging(spark, output_dir).count() == 2


def test_pagination_spans_folders_with_different_field_names(
    spark, tmp_path, output_dir, published
):
    def make_deal_records(deal_id, timestamp_field):
        return [
            {
                "id": deal_id,
                timestamp_field: "2024-03-02",
                "properties": {"updatedAt": "kept"},
            }
        ]

    raw_pages = [
        make_page(0, make_deal_records("0", "updatedAt")),
        make_page(1, make_deal_records("1", "updatedAt")),
    ]
    standard_pages = [
        make_page(1, make_deal_records("1", "updated_at")),
        make_page(2, make_deal_records("2", "updatedAt")),
    ]
    raw_dir = write_landing_file(tmp_path / "a", "deal_pages", raw_pages)
    standard_dir = write_landing_file(tmp_path / "b", "deal_pages", standard_pages)
    result_df = stage_landing_folders(
        spark, [InputFolder(raw_dir, RAW_FIELD_NAMES), standard_dir], output_dir
    )
    assert collect_rows(result_df, "id", "updated_at", "found_in") == [
        ("0", day(2), [raw_dir]),
        ("1", day(2), [raw_dir, standard_dir]),
        ("2", None, [standard_dir]),
    ]
    assert (
        collect_values(published("deals_staging"), "properties")
        == ['{"updatedAt":"kept"}'] * 3
    )
    assert collect_values(published("deals_incomplete_extracts"), "resume_cursor") == [
        "c3"
    ]


def test_tracking_source_folders_requires_no_extra_scan(spark, tmp_path, monkeypatch):
    pages = make_extract([record("1")], [record("2")])
    input_dirs = [
        write_landing_file(tmp_path / name, "deal_pages", pages) for name in "ab"
    ]
    rows_read = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(
        "crmflow.sources.extracts.union_pages",
        with_read_counter(union_pages, rows_read),
    )
    assert (
        collect_values(stage_landing_folders(spark, input_dirs), "found_in")
        == [input_dirs] * 2
    )
    assert rows_read.value == 2 * len(pages) * len(input_dirs)


def test_edge_case_pages_are_deduplicated_across_folders(
    spark, tmp_path, output_dir, published
):
    first_page, empty_page, last_page = make_extract(
        [record("1"), record("1"), record(None)], [], [record("2")]
    )
    orphan_page = make_page(0, [record("3")], is_last=True, extract_id=None)
    truncated_page = make_page(0, [record("4")], is_last=True, extract_id="e2")
    dir_a = write_landing_file(
        tmp_path / "a",
        "deal_pages",
        [first_page, first_page, empty_page, {**truncated_page, "body": None}],
    )
    dir_b = write_landing_file(
        tmp_path / "b",
        "deal_pages",
        [first_page, last_page, {**last_page, "body": None}, orphan_page],
    )
    dir_c = write_landing_file(tmp_path / "c", "deal_pages", [])
    result_df = stage_landing_folders(spark, [dir_b, dir_a, dir_c, dir_b], output_dir)
    assert collect_rows(result_df, "page_no", "pos", "id", "found_in") == [
        (0, 0, "1", [dir_a, dir_b]),
        (0, 1, "1", [dir_a, dir_b]),
        (0, 2, None, [dir_a, dir_b]),
        (2, 0, "2", [dir_b]),
    ]
    assert collect_values(published("deals_incomplete_extracts"), "extract_id") == [
        "e2"
    ]


@pytest.mark.parametrize(
    ("export", "keys"), [(export_deals, "12"), (last_deal_snapshots, "2")]
)
def test_exported_snapshots_can_be_loaded(
    spark, inputs, tmp_path, output_dir, export, keys
):
    name = 'say "hi"\r\n\\ é'
    deals = [record(key, dealname=name, amount="1e1", pipeline="") for key in "12"]
    export(spark, inputs(deal_pages=make_extract(deals)), str(tmp_path / "exports"))
    final_df = load_deal_snapshots(spark, str(tmp_path / "exports"), output_dir)
    assert collect_rows(final_df) == [(key, name, 10, "", None) for key in keys]


def test_snapshots_insert_but_never_update(spark, inputs, output_dir, published):
    duplicate_deals = [
        record("2", amount="1", hs_lastmodifieddate="2024-03-01"),
        record("2", 9, amount="2"),
    ]
    pages = make_extract([record("1", 9, amount="5"), *duplicate_deals, record(None)])
    input_dir = inputs(
        deal_pages=pages, deals_final=[make_deal_row("1"), make_deal_row("3")]
    )
    assert collect_rows(
        load_exported_deals(spark, input_dir, output_dir).drop("dealname", "pipeline")
    ) == [
        ("1", None, day(1), 1),
        ("2", 1, None, 2),
        ("3", None, day(1), 0),
    ]
    assert collect_values(published("deals_rejects"), "reason") == ["null_id"]
