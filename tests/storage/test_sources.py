import json
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from crmflow.plans.extracts.audit import check_page_chains
from crmflow.plans.extracts.unpack import unpack_record_pages
from crmflow.sources.documents import read_records_json
from crmflow.sources.extracts import (
    IncompleteExtractError,
    check_page_chain,
    reached_pages,
    read_extracts,
    scan_deals,
)
from crmflow.sources.inputs import InputFolder, read_input
from crmflow.sources.replay import ArchiveReplay, landed
from tests.builders import (
    deliveries,
    make_extract,
    write_landing_file,
    make_page,
    record,
    make_property_response,
    make_deal_row,
    collect_rows,
    collect_values,
)
from tests.plans import get_physical_plan

LAST_PAGE = {"is_last": True}
# Case name -> (landed pages by number, expected (reachable page count, complete, resume cursor)).
PAGE_CHAIN_CASES = {
    "whole": ({0: {}, 1: {}, 2: LAST_PAGE}, (3, True, None)),
    "single page": ({0: LAST_PAGE}, (1, True, None)),
    "last page lost": ({0: {}, 1: {}}, (2, False, "c2")),
    "middle page lost": ({0: {}, 2: LAST_PAGE}, (1, False, "c1")),
    "first page lost": ({1: {}, 2: LAST_PAGE}, (0, False, None)),
    "middle page cut off": (
        {0: {}, 1: {"body": '{"results": ['}, 2: LAST_PAGE},
        (1, False, "c1"),
    ),
    "only an error": ({0: {"body": '{"status": "error"}'}}, (0, False, None)),
    "wrong cursor": ({0: {}, 1: {"after_cursor": "C1", **LAST_PAGE}}, (1, False, "c1")),
    "started with a cursor": ({0: {"after_cursor": "", **LAST_PAGE}}, (0, False, None)),
    "stray page": ({0: LAST_PAGE, 1: {"after_cursor": None}}, (1, True, None)),
    "negative page": (
        {-1: {}, 0: {"after_cursor": "c0", **LAST_PAGE}},
        (0, False, None),
    ),
    "only a negative page": ({-3: LAST_PAGE}, (0, False, None)),
}


def test_page_chains_report_completeness_and_resume_cursor(spark, inputs):
    pages = [
        make_page(page_no, [record("1")], extract_id=name, **overrides)
        for name, (landed_pages, _) in PAGE_CHAIN_CASES.items()
        for page_no, overrides in landed_pages.items()
    ]
    chains_df = read_extracts(spark, inputs(deal_pages=pages * 2), "deals").chains
    actual = collect_rows(
        chains_df, "extract_id", "reached_pages", "complete", "resume_cursor"
    )
    assert {row[0]: row[1:] for row in actual} == {
        name: expected for name, (_, expected) in PAGE_CHAIN_CASES.items()
    }


def test_long_page_chain_is_checked_without_single_task_sort(spark):
    pages_df = spark.range(50_000).selectExpr(
        "'deals' AS object_type",
        "1 AS account_id",
        "'e1' AS extract_id",
        "id AS page_no",
        "id != 40000 AS readable",
        "string(nullif(id, 0)) AS after_cursor",
        "string(id + 1) AS next_cursor",
    )
    chains_df = check_page_chain(pages_df)
    assert "Window" not in get_physical_plan(chains_df)
    assert collect_rows(chains_df, "reached_pages", "resume_cursor") == [
        (40_000, "40000")
    ]
    assert collect_values(reached_pages(pages_df, chains_df), "page_no") == list(
        range(40_000)
    )


def test_strict_mode_fails_only_on_incomplete_extract(spark, inputs):
    assert (
        check_page_chains(
            spark, inputs(deal_pages=make_extract([])), strict=True
        ).count()
        == 1
    )
    with pytest.raises(IncompleteExtractError, match="1 incomplete"):
        check_page_chains(spark, inputs(contact_pages=[make_page(0)]), strict=True)


def test_scans_latest_complete_extract_across_input_dirs(spark, inputs, tmp_path):
    archive_dir = inputs(deal_pages=make_extract([record("old")], extract_id="e1"))
    deals = [record("new", amount="1", custom="x"), record("gone", archived=True)]
    recent_pages = [
        *make_extract(deals, extract_id="e2"),
        make_page(0, [record("partial")], extract_id="e3"),
    ]
    landing_dir = write_landing_file(tmp_path / "landing", "deal_pages", recent_pages)
    scanned_df = scan_deals(read_extracts(spark, [archive_dir, landing_dir], "deals"))
    assert collect_rows(scanned_df, "id", "properties") == [("new", [("amount", "1")])]


def test_supports_custom_record_field_names(spark, inputs):
    input_dir = inputs(
        deal_pages=make_extract([{"id": "1", "updatedAt": "2024-03-01"}])
    )
    extracts = read_extracts(
        spark, InputFolder(input_dir, {"updated_at": "updatedAt"}), "deals"
    )
    assert collect_rows(scan_deals(extracts), "id", "updated_at") == [
        ("1", "2024-03-01")
    ]


def test_reads_one_json_document_per_file(spark, tmp_path):
    (tmp_path / "deal_documents").mkdir()
    text = json.dumps(record("1", dealname="two\nlines"), indent=4)
    (tmp_path / "deal_documents" / "deal-12.json").write_text(text)
    # Intentionally truncated JSON.
    (tmp_path / "deal_documents" / "deal-13.json").write_text(text[:-1])
    (tmp_path / "deal_documents" / "deal-14.json").touch()
    (tmp_path / "deal_documents" / "copy of é+%20 15.json").write_text(text)
    documents_df = read_records_json(spark, str(tmp_path))
    actual = collect_rows(documents_df, "document_id", "record.properties.dealname")
    assert actual == [(12, "two\nlines"), (13, None), (14, None), (15, "two\nlines")]


def test_missing_or_malformed_input_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="deal_pages"):
        read_input(spark, str(tmp_path), "deal_pages")
    input_dir = write_landing_file(tmp_path, "deal_pages", [{"page_no": "first"}])
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_input(spark, input_dir, "deal_pages").collect()


@pytest.mark.parametrize("name", ["deal_pages", "deal_updates"])
def test_archive_replay_preserves_rows(spark, awkward_dir, name):
    archived_rows = read_input(spark, awkward_dir, name).collect()
    with landed(spark, awkward_dir, name) as landing_dir:
        replayed_df = read_input(spark, landing_dir, name)
        assert "json" in get_physical_plan(replayed_df)
        assert sorted(map(repr, replayed_df.collect())) == sorted(
            map(repr, archived_rows)
        )


def test_replay_batches_write_each_row_exactly_once_in_order(spark, inputs, output_dir):
    input_dir = inputs(deal_updates=deliveries(*[{}] * 100, first_no=-5)[::-1])
    replay = ArchiveReplay(spark, input_dir, "deal_updates", output_dir)
    snapshots = [
        collect_values(read_input(spark, output_dir, "deal_updates"), "delivery_no")
        for _ in range(2)
        for _ in replay.waves(["delivery_no"], "delivery_no", 3)
    ]
    assert len(snapshots) == 3
    assert 0 < len(snapshots[0]) < len(snapshots[1]) < len(snapshots[2]) == 100
    assert all(snapshot == list(range(-5, len(snapshot) - 5)) for snapshot in snapshots)


@pytest.mark.parametrize(
    ("name", "key", "rows"),
    [
        ("deal_updates", "delivery_no", deliveries({}, {})),
        (
            "property_responses",
            "response_id",
            [make_property_response(), make_property_response(number=2)],
        ),
    ],
)
def test_reads_both_archive_and_landing_files(spark, inputs, name, key, rows):
    input_dir = write_landing_file(Path(inputs(**{name: rows[:1]})), name, rows[1:])
    assert collect_values(read_input(spark, input_dir, name), key) == [1, 2]
    with pytest.raises(FileNotFoundError):
        read_input(spark, [input_dir, f"{input_dir}/mistyped"], name)


def test_page_parsing_tolerates_non_object_results_but_rejects_malformed_json(
    spark, inputs
):
    # Synthetic response bodies; the last two are intentionally malformed.
    bodies = [
        '{"results":[{"id":"a"},7]}',
        '{"results":["{\\"id\\":\\"x\\"}",[{"id":"y"}],null,true,{"id":"b"}],"paging":null}',
        '{"results":[{"id":"c"}]}],"ended":true} junk',
        '{"results":[{"id":"d"},7,]}',
    ]
    pages = [
        make_page(0, body=body, account_id=account_id)
        for account_id, body in enumerate(bodies)
    ]
    input_dir = inputs(deal_pages=pages)
    chains = collect_rows(
        check_page_chains(spark, input_dir), "account_id", "reached_records", "complete"
    )
    assert chains == [(0, 2, True), (1, 5, True), (2, 0, False), (3, 0, False)]
    records_df = unpack_record_pages(spark, input_dir).filter("id IS NOT NULL")
    assert collect_rows(records_df, "id", "pos") == [("a", 0), ("b", 4)]


def test_last_source_takes_precedence_for_duplicate_keys(spark, inputs):
    input_dir = Path(
        inputs(
            deals_final=[
                make_deal_row("1", dealname="old"),
                make_deal_row("2", dealname="kept"),
            ]
        )
    )
    write_landing_file(input_dir, "deals_final", [make_deal_row("1", dealname="new")])
    assert collect_values(
        read_input(spark, str(input_dir), "deals_final"), "dealname"
    ) == ["kept", "new"]


def test_large_archive_is_replayed_in_batches_of_max_files(spark, tmp_path, output_dir):
    archive_df = spark.range(0, 120, 1, 24).toDF("delivery_no")
    archive_df.write.parquet(str(tmp_path / "deal_updates.parquet"))
    replay = ArchiveReplay(spark, str(tmp_path), "deal_updates", output_dir)
    snapshots = [
        collect_values(read_input(spark, output_dir, "deal_updates"), "delivery_no")
        for _ in replay.waves(["delivery_no"], "delivery_no", 3, max_files=2)
    ]
    assert snapshots == [list(range(10 * batch_no)) for batch_no in range(1, 13)]
