from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.streaming import StreamingQuery

from crmflow.plain_sql import load_plain_sql
from crmflow.settings import BUCKET_ROWS_SETTING
from crmflow.sinks.keyed import KeyedTable
from crmflow.sinks.tables import VersionedTable
from crmflow.sinks.warehouse import Warehouse, get_null_key_rejects
from crmflow.sources.inputs import RAW_FIELD_NAMES, InputFolder
from crmflow.streaming.activity import (
    DailyActivityStream,
    EditBurstStream,
    stream_daily_activity,
    stream_edit_bursts,
)
from crmflow.streaming.events import (
    ExtractCompletionStream,
    StageChangeStream,
    stream_extract_completion,
    stream_stage_changes,
)
from crmflow.streaming.loads import (
    DealLoadStream,
    DeduplicatedStagingStream,
    stream_load_deals,
    stream_stage_once,
)
from crmflow.streaming.totals import DealTotalsStream
from tests.builders import (
    day,
    deliveries,
    make_extract,
    write_landing_file,
    make_page,
    record,
    make_deal_row,
    collect_rows,
    collect_values,
)
from tests.comparison import assert_same_rows, query_inputs
from tests.plans import with_read_counter

# Streaming jobs and their output tables.
STREAMS = [
    (DealLoadStream, "deals_final"),
    (DeduplicatedStagingStream, "deals_staging"),
    (DealTotalsStream, "deal_totals"),
    (ExtractCompletionStream, "completed_contact_extracts"),
    (StageChangeStream, "stage_changes"),
    (DailyActivityStream, "daily_activity"),
    (EditBurstStream, "edit_bursts"),
]


def test_failed_archive_replay_can_be_retried(
    spark, awkward_dir, output_dir, stopped_at
):
    with stopped_at("accepted_deliveries", tag="stage_changes-1"):
        stream_stage_changes(spark, awkward_dir, output_dir)
    expected = query_inputs(awkward_dir, load_plain_sql("stream_stage_changes"))
    assert_same_rows(stream_stage_changes(spark, awkward_dir, output_dir), expected)


def test_running_stream_updates_totals_when_deal_changes_pipeline(
    spark, tmp_path, output_dir
):
    first_batch = deliveries(
        record("1", amount="5", pipeline="a"), record("2", pipeline="b")
    )
    job = DealTotalsStream(
        spark, write_landing_file(tmp_path, "deal_updates", first_batch), output_dir
    )
    query = job.start(every="100 milliseconds", max_files_per_batch=1)
    try:
        query.processAllAvailable()
        assert collect_rows(job.result()) == [("a", 1, 1, 5), ("b", 1, 0, None)]
        pipeline_update = deliveries(
            record("1", 2, amount="6", pipeline="b"), first_no=3
        )
        write_landing_file(tmp_path, "deal_updates", pipeline_update)
        query.processAllAvailable()
        assert collect_rows(job.result()) == [("b", 2, 1, 6)]
    finally:
        query.stop()


def test_extract_completion_is_emitted_when_all_pages_arrive(
    spark, tmp_path, output_dir
):
    first_page, middle_page, last_page = make_extract(
        [record("1")], [record("2", archived=True)], [record("3")]
    )
    input_dir = write_landing_file(tmp_path, "contact_pages", [last_page, first_page])
    assert stream_extract_completion(spark, input_dir, output_dir).count() == 0
    write_landing_file(tmp_path, "contact_pages", [middle_page])
    completed_df = stream_extract_completion(spark, input_dir, output_dir)
    assert collect_rows(completed_df) == [(1, "e1", 3, 2, last_page["landed_at"])]


def test_late_edit_merges_two_bursts(spark, tmp_path, output_dir):
    def process_edits(*edit_times):
        edits = [
            {"id": "1", "updated_at": f"2024-03-01T{edit_time}:00Z"}
            for edit_time in edit_times
        ]
        input_dir = write_landing_file(tmp_path, "deal_updates", deliveries(*edits))
        return collect_values(stream_edit_bursts(spark, input_dir, output_dir), "edits")

    assert process_edits("09:58", "09:59", "10:00", "11:00", "11:01", "11:02") == [3, 3]
    assert process_edits("10:30") == [7]


def test_streams_reject_invalid_pages_and_records(spark, tmp_path, output_dir):
    pages = [make_page(0, body="<html>"), make_page(7, [record("1"), record(None)])]
    write_landing_file(tmp_path, "deal_pages", pages)
    write_landing_file(
        tmp_path, "deal_updates", deliveries(record("1"), record("2", None)) * 2
    )
    assert collect_values(
        stream_load_deals(spark, str(tmp_path), output_dir), "id"
    ) == ["1"]
    assert collect_values(
        stream_stage_once(spark, str(tmp_path), output_dir), "id"
    ) == [None, "1"]
    reasons = collect_values(
        VersionedTable(spark, f"{output_dir}/deals_rejects").read(), "reason"
    )
    assert reasons == ["no_version", "null_id", "unreadable_page"]


def test_staged_deals_are_scanned_only_for_key_lookup_and_merge(
    spark, tmp_path, monkeypatch
):
    deals = [record("1"), record("2"), record(None)]
    rows_read = spark.sparkContext.accumulator(0)
    instrumented_append = with_read_counter(Warehouse.append_staging, rows_read)
    monkeypatch.setattr(Warehouse, "append_staging", instrumented_append)
    final_df = stream_load_deals(
        spark, write_landing_file(tmp_path, "deal_pages", make_extract(deals))
    )
    assert collect_values(final_df, "id") == ["1", "2"]
    assert rows_read.value == 2 * len(deals)


def test_rejects_match_staged_null_key_rows_with_or_without_restart(
    spark, tmp_path, output_dir, published, stopped_at, configure
):
    configure({"spark.sql.session.timeZone": "America/St_Johns"})
    null_key_deals = [
        *[record(None, amount="1e1", dealname="")] * 2,
        record(None, None, amount="0"),
        None,
    ]
    deals = [record("1"), record("1", 2), record(None, archived=True), *null_key_deals]
    with stopped_at("deals_staging", after=True):
        stream_load_deals(
            spark,
            write_landing_file(tmp_path, "deal_pages", [make_page(0, deals)]),
            output_dir,
        )
    input_dir = write_landing_file(tmp_path, "deal_pages", [make_page(1, deals)] * 2)
    assert collect_rows(
        stream_load_deals(spark, input_dir, output_dir), "updated_at"
    ) == [(day(2),)]
    expected = collect_rows(get_null_key_rejects(published("deals_staging")))
    assert len(expected) == 2 * len(null_key_deals)
    assert collect_rows(published("deals_rejects")) == expected


def test_batches_without_deals_leave_final_table_unchanged(
    spark, inputs, output_dir, published
):
    input_dir = inputs(deals_final=[make_deal_row("1")])
    for pages in ([], [make_page(0), make_page(1, body=None)]):
        write_landing_file(Path(input_dir), "deal_pages", pages)
        assert collect_values(
            stream_load_deals(spark, input_dir, output_dir), "id"
        ) == ["1"]
    assert published("deals_staging").count() == 0
    assert collect_values(published("deals_rejects"), "reason") == ["unreadable_page"]


def test_activity_table_has_one_row_per_day_after_each_batch(
    spark, tmp_path, output_dir, published
):
    def process_batch(*records):
        input_dir = write_landing_file(tmp_path, "deal_updates", deliveries(*records))
        stream_daily_activity(spark, input_dir, output_dir)
        return collect_rows(published("daily_activity"))

    second_day_row = (1, date(2024, 3, 2), 1, 1, 0)
    assert process_batch(
        record("1", 1), record("1", 2), record(None), record("9", None)
    ) == [
        (1, date(2024, 3, 1), 1, 1, 0),
        second_day_row,
    ]
    duplicate_with_tz_offset = {"id": "1", "updated_at": "2024-03-01T02:00:00+02:00"}
    assert process_batch(
        duplicate_with_tz_offset, record("1", 1.5), record("2", 1.99, archived=True)
    ) == [
        (1, date(2024, 3, 1), 3, 2, 1),
        second_day_row,
    ]


def test_archived_pages_are_processed_exactly_once(
    spark, inputs, output_dir, published
):
    pages = [make_page(0, [record("1"), record(None)])]
    input_dir = inputs(deal_pages=pages)
    for _ in range(2):
        stream_load_deals(spark, input_dir, output_dir)
        assert (
            published("deals_staging").count(),
            published("deals_rejects").count(),
        ) == (2, 1)
    stream_load_deals(
        spark, inputs(deal_pages=[*pages, make_page(1, [record("2")])]), output_dir
    )
    assert collect_values(published("deals_staging"), "id") == [None, "1", "2"]


def test_stream_monitors_landing_folder_after_archive_replay(
    spark, inputs, output_dir, monkeypatch
):
    updates = deliveries(
        *[record("1", n, dealstage=stage) for n, stage in enumerate("abc", 1)]
    )
    input_dir = Path(inputs(deal_updates=updates[:1]))
    write_landing_file(input_dir, "deal_updates", updates[1:2])
    queries = []

    def fake_await_termination(query):
        queries.append(query)
        query.processAllAvailable()
        if len(queries) == 2:
            write_landing_file(input_dir, "deal_updates", updates[2:])
            query.processAllAvailable()
        query.stop()

    monkeypatch.setattr(StreamingQuery, "awaitTermination", fake_await_termination)
    events_df = stream_stage_changes(
        spark, str(input_dir), output_dir, every="100 milliseconds"
    )
    assert collect_rows(events_df, "from_stage", "to_stage") == [("a", "b"), ("b", "c")]


def test_small_batch_prunes_buckets_and_writes_only_changed_rows(
    spark, inputs, output_dir, published, configure, monkeypatch
):
    configure({BUCKET_ROWS_SETTING: 100})
    input_dir = inputs(deals_final=[make_deal_row(str(key), 2) for key in range(3000)])
    deals = [
        {"id": key, "updatedAt": day(day_no).isoformat()}
        for key, day_no in (("1", 3), ("2", 1))
    ]
    write_landing_file(Path(input_dir), "deal_pages", [make_page(0, deals)])
    scanned_files = []
    original_lookup = KeyedTable.lookup

    def spy_on_lookup(*args):
        result_df = original_lookup(*args)
        scanned_files.extend(
            path for path in result_df.inputFiles() if "/deals_final/" in path
        )
        return result_df

    monkeypatch.setattr(KeyedTable, "lookup", spy_on_lookup)
    stream_load_deals(spark, InputFolder(input_dir, RAW_FIELD_NAMES), output_dir)
    assert 0 < spark.read.parquet(*scanned_files).count() < 300
    latest_version_dir = VersionedTable(spark, f"{output_dir}/deals_final").folders()[
        -1
    ]
    assert collect_values(spark.read.parquet(latest_version_dir), "id") == ["1"]
    assert collect_values(published("deals_final"), "updated_at") == [day(2)] * 2999 + [
        day(3)
    ]
