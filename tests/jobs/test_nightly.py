from pathlib import Path

import pytest

from crmflow.plans.nightly import run_all_jobs
from crmflow.sinks.tables import VersionedTable
from tests.builders import (
    make_extract,
    make_page,
    record,
    make_property_response,
    collect_rows,
)


@pytest.fixture
def folder(inputs):
    return inputs(
        contact_pages=make_extract([record("1")]),
        deal_pages=[
            *make_extract([record("2"), record("3")]),
            make_page(0, [record("4")], extract_id="e2"),
        ],
        property_responses=[make_property_response({"name": "amount"}, account=2)],
    )


def test_restarted_run_skips_completed_work(spark, folder, output_dir, stopped_at):
    with stopped_at("deals_final") as exc_info:
        run_all_jobs(spark, folder, output_dir, run_id="monday")
    assert exc_info.value.__notes__ == [
        "load_deals failed; restart with the run id monday"
    ]

    report_df = run_all_jobs(spark, folder, output_dir, run_id="monday")
    assert collect_rows(report_df) == [(1, 1, 2, 3, 0, 1), (2, 0, 0, 0, 1, 0)]
    for table_name in (
        "contacts_csv",
        "deals_csv",
        "deals_json",
        "catalog_csv",
        "deals_staging",
    ):
        assert len(list(Path(output_dir, table_name).glob("v*"))) == 1, table_name
    assert VersionedTable(spark, f"{output_dir}/deals_final").read().count() == 3


def test_runs_only_selected_job_and_rejects_unknown_jobs(spark, folder, output_dir):
    report_df = run_all_jobs(spark, folder, output_dir, only=["build_property_catalog"])
    assert collect_rows(report_df) == [(2, 0, 0, 0, 1, 0)]
    assert {path.name for path in Path(output_dir).iterdir()} == {"catalog_csv", "runs"}
    with pytest.raises(ValueError, match="Unknown jobs"):
        run_all_jobs(spark, folder, output_dir, only=["export_everything"])
