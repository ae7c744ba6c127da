import json

import pytest

from crmflow.cli import build_parser, main
from crmflow.jobs import JOBS
from crmflow.sinks.tables import VersionedTable
from tests.builders import make_extract, write_landing_file, record, collect_rows


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in JOBS)


def test_write_job_requires_output_dir():
    with pytest.raises(SystemExit):
        build_parser().parse_args(["load_deals", "--input", "in"])


def test_load_then_report(spark, inputs, output_dir, capsys):
    input_dir = inputs(
        deal_pages=make_extract([record("1", amount="5", pipeline="retail")])
    )
    main(["load_deals", "--input", input_dir, "--output", output_dir, "--strict"])
    main(["final_deal_totals", "--input", output_dir])
    assert "retail" in capsys.readouterr().out
    main(["final_deal_totals", "--input", output_dir, "--output", output_dir])
    assert collect_rows(
        VersionedTable(spark, f"{output_dir}/final_deal_totals").read()
    ) == [("retail", 1, 1, 5)]


def test_multi_input_export_prints_current_output_path(
    spark, tmp_path, output_dir, capsys
):
    first_page, last_page = make_extract(
        [{"id": "1", "changed": "2024-03-01"}], [{"updatedAt": "2024-03-02"}]
    )
    input_dir = write_landing_file(tmp_path / "own", "contact_pages", [first_page])
    raw_input_dir = write_landing_file(tmp_path / "raw", "contact_pages", [last_page])
    input_args = [
        "--input",
        input_dir,
        "--field-names",
        "updated_at=changed",
        "--raw-input",
        raw_input_dir,
    ]
    main(["export_contacts", *input_args, "--output", output_dir])
    current_path = capsys.readouterr().out.removeprefix("contacts_csv: ").strip()
    versions_df = spark.read.csv(current_path, header=True).selectExpr(
        "left(updated_at, 10)"
    )
    assert collect_rows(versions_df) == [("2024-03-01",), ("2024-03-02",)]
