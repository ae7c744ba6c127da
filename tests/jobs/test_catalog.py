import csv
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import spark_partition_id

from crmflow.functions.formula_syntax import to_postfix
from crmflow.plans.catalog.export import (
    build_property_catalog,
    export_catalog_by_object,
)
from crmflow.plans.catalog.formulas import (
    evaluate_calculated_properties,
    formula_lineage,
)
from crmflow.settings import LISTING_TASKS_SETTING
from tests.builders import (
    deliveries,
    write_landing_file,
    record,
    make_property_response,
    collect_rows,
    list_published_files,
)
from tests.plans import tasks_per_stage

# (formula, expected value, expected status) for a deal with amount 10 and seats 4.
FORMULA_CASES = {
    "precedence": ("2 + amount * seats - 8 / 4 / 2", 41, "ok"),
    "brackets": ("(amount - seats) / 100", 0.06, "ok"),
    "signs": ("-seats * -1.5 + abs(seats - amount)", 12, "ok"),
    "a_user": ("z_used + z_used", 40, "ok"),
    "z_used": ("amount*2", 20, "ok"),
    "choice": ("if amount > 10 then 1 else if seats >= 4 then 2 else 3", 2, "ok"),
    "null_choice": ("if retired != 0 then 1 else 0", 0, "ok"),
    "extremes": ("max(seats, retired, amount) - min(amount, seats)", 6, "ok"),
    "missing": ("amount + retired", None, "no_value"),
    "other_case": ("Amount", None, "no_value"),
    "not_a_number": ("dealname * 2", None, "no_value"),
    "by_zero": ("amount / (seats - 4)", None, "no_value"),
    "hen": ("egg + 1", None, "circular"),
    "egg": ("hen + 1", None, "circular"),
    "omelette": ("max(egg, 1)", None, "circular"),
    "unclosed": ("(amount + 1", None, "malformed"),
    "on_unclosed": ("max(unclosed, 1)", None, "malformed"),
}


def make_calculated_properties(**formulas):
    return [
        {"name": name, "calculation_formula": formula}
        for name, formula in formulas.items()
    ]


def test_catalog_has_full_schema_without_custom_object_types(spark, inputs, output_dir):
    builtin_property = {
        "name": "amount",
        "vendor_defined": True,
        "created_at": "long ago",
    }
    responses = [
        make_property_response(builtin_property),
        make_property_response({"name": "x"}, object_type="tickets", number=2),
    ]
    catalog_df = build_property_catalog(
        spark, inputs(property_responses=responses), output_dir
    )
    assert len(catalog_df.columns) == 26
    actual = collect_rows(
        catalog_df, "property_name", "created_at", "is_custom", "custom_object_name"
    )
    assert actual == [("amount", None, True, None)]


def test_unreadable_input_writes_no_output(spark, tmp_path, output_dir):
    input_dir = write_landing_file(
        tmp_path, "property_responses", [make_property_response({"name": "amount"})]
    )
    with pytest.raises(FileNotFoundError):
        build_property_catalog(spark, input_dir, output_dir)
    write_landing_file(
        tmp_path, "custom_schemas", [{"account_id": "one", "object_type_id": "2-1"}]
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        build_property_catalog(spark, input_dir, output_dir)
    assert not Path(output_dir).exists()


def test_export_partitions_by_object_type_and_retains_the_column(
    spark, inputs, output_dir
):
    input_dir = inputs(
        property_responses=[
            make_property_response({"name": "subject"}, object_type="tickets"),
            make_property_response({"name": "plate"}, object_type="2-1", number=2),
            make_property_response(object_type="deals", number=3),
        ],
        custom_schemas=[{"account_id": 1, "object_type_id": "2-1", "name": "cars"}],
    )
    export_catalog_by_object(spark, input_dir, output_dir)
    actual = {
        file.parent.name: [
            row["object_type"] for row in csv.DictReader(file.read_text().split())
        ]
        for file in list_published_files(spark, f"{output_dir}/catalog_by_object_csv")
    }
    assert actual == {"export_of=tickets": ["tickets"], "export_of=2-1": ["2-1"]}


def test_small_partitions_share_tasks_and_large_ones_do_not(
    spark, inputs, output_dir, configure
):
    configure(
        {"spark.sql.shuffle.partitions": 2, "spark.sql.files.maxPartitionBytes": "4m"}
    )
    custom_types = [f"2-{number}" for number in range(60)]
    row_counts = {"contacts": 200, "deals": 200, **dict.fromkeys(custom_types, 1)}
    input_dir = inputs(
        property_responses=[
            make_property_response(
                *[{"name": "x"}] * row_count, object_type=object_type, number=number
            )
            for number, (object_type, row_count) in enumerate(row_counts.items())
        ],
        custom_schemas=[
            {"account_id": 1, "object_type_id": object_type, "name": "c"}
            for object_type in custom_types
        ],
    )
    with tasks_per_stage(spark) as task_counts:
        catalog_df = export_catalog_by_object(spark, input_dir, output_dir)
        rows_per_task = dict(
            collect_rows(catalog_df.groupBy(spark_partition_id()).count())
        ).values()
    assert max(task_counts) < 10
    assert (sum(rows_per_task), max(rows_per_task)) == (460, 200)
    assert spark.conf.get(LISTING_TASKS_SETTING, None) is None


def test_edge_case_definitions_round_trip_through_partitioned_csv(
    spark, inputs, output_dir, configure
):
    configure({LISTING_TASKS_SETTING: 3})
    # Synthetic label long enough to fill the parser's buffer several times.
    label = ' a,"b"\r\n\\é' * 9000
    definitions = [
        {"name": "x", "label": label, "description": label},
        {"name": ""},
        {},
    ]
    input_dir = inputs(
        property_responses=[
            *[make_property_response(*definitions)] * 2,
            make_property_response(
                {"name": "y"}, {"name": "y"}, object_type="", number=2
            ),
            make_property_response({"name": "z"}, object_type=None, number=3),
        ],
        custom_schemas=[{"account_id": 1, "object_type_id": "", "name": "unnamed"}],
    )
    catalog_df = export_catalog_by_object(spark, input_dir, output_dir)
    assert collect_rows(
        catalog_df, "export_of", "property_name", "label", "custom_object_name"
    ) == [
        *[(None, "y", None, "unnamed")] * 2,
        *[("deals", None, None, None)] * 2,
        ("deals", "x", label, None),
    ]
    assert spark.conf.get(LISTING_TASKS_SETTING) == "3"


def test_formulas_are_evaluated_in_dependency_order(spark, inputs):
    definitions = make_calculated_properties(
        **{name: formula for name, (formula, _, _) in FORMULA_CASES.items()}
    )
    deal = record("1", 2, amount="10", seats=" 4 ", dealname="text", z_used="999")
    input_dir = inputs(
        property_responses=[
            make_property_response(
                *make_calculated_properties(z_used="0"),
                {"name": "amount"},
                *definitions,
            )
        ],
        deal_updates=deliveries(
            deal, record("1", 1, amount="1"), record("2", archived=True)
        ),
    )
    result_df = evaluate_calculated_properties(spark, input_dir)
    actual = collect_rows(result_df, "property_name", "formula", "value", "status")
    assert actual == sorted(
        (name, *expected) for name, expected in FORMULA_CASES.items()
    )


def test_uses_latest_formulas_per_account(spark, inputs):
    input_dir = inputs(
        property_responses=[
            make_property_response(*make_calculated_properties(fee="1")),
            make_property_response(*make_calculated_properties(fee="2"), number=2),
            make_property_response(
                *make_calculated_properties(fee="3"), number=3, account=2
            ),
            make_property_response(
                *make_calculated_properties(fee="4"), number=4, object_type="contacts"
            ),
        ],
        deal_updates=deliveries(*[{"id": str(n), "account_id": n} for n in (1, 2, 3)]),
    )
    result_df = evaluate_calculated_properties(spark, input_dir)
    assert collect_rows(result_df, "id", "value") == [("1", 2), ("2", 3)]


def test_resolves_deep_dependency_chains(spark, inputs):
    depth = 120
    chain = make_calculated_properties(
        **{f"p{n}": f"p{n - 1} + 1" for n in range(depth, 0, -1)}
    )
    input_dir = inputs(
        property_responses=[make_property_response({"name": "p0"}, *chain)],
        deal_updates=deliveries(record("1", p0="0")),
    )
    lineage = collect_rows(
        formula_lineage(spark, input_dir), "property_name", "depends_on", "hops"
    )
    assert lineage == sorted(
        (f"p{n}", f"p{m}", n - m) for n in range(depth + 1) for m in range(n)
    )
    values = collect_rows(
        evaluate_calculated_properties(spark, input_dir), "value", "property_name"
    )
    assert values == [(n, f"p{n}") for n in range(1, depth + 1)]


@pytest.mark.parametrize(
    "formula",
    [
        "",
        "1 +",
        "a b",
        ")",
        "max(",
        "max()",
        "max(a",
        "abs(a, b)",
        "if a then b",
        "a%b",
        "(" * 999,
    ],
)
def test_malformed_formulas(formula):
    assert to_postfix(formula) is None


def test_evaluates_deeply_nested_formulas(spark, inputs):
    branches = " ".join(f"if amount = {n} then {2 * n} else" for n in range(1000))
    definitions = make_calculated_properties(
        chosen=f"{branches} -1", nested=f"{'-(' * 3001}amount{')' * 3001}"
    )
    input_dir = inputs(
        property_responses=[make_property_response({"name": "amount"}, *definitions)],
        deal_updates=deliveries(record("1", amount="999")),
    )
    result_df = evaluate_calculated_properties(spark, input_dir)
    assert collect_rows(result_df, "property_name", "value") == [
        ("chosen", 1998),
        ("nested", -999),
    ]
