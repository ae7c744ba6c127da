import json
from datetime import date
from decimal import Decimal

from pyspark.sql.types import StructType

from crmflow.operators.conform import add_missing_columns, conform, conform_records
from crmflow.operators.flatten import deduplicate_column_names, flatten
from crmflow.operators.records import filter_active, select_properties, union_by_name
from crmflow.operators.summaries import (
    count_records,
    get_last_arrived_record,
    preview,
    shape,
)
from crmflow.schemas import STAGED_DEAL_SCHEMA
from tests.builders import make_df, collect_rows, collect_values


def test_flatten_expands_structs_and_maps_but_not_arrays(spark):
    df = make_df(
        spark,
        "bag map<string,string>, id int, box struct<inner: struct<x: int>>, tags array<int>",
        [
            (
                {"a.b": "dot", "Key": "upper", "key": "lower"},
                1,
                {"inner": {"x": 5}},
                [1, 2],
            ),
            ({"only`here": None}, 2, None, None),
            ({}, 3, None, None),
            (None, 4, None, None),
        ],
    )
    flat_df = flatten(df)
    map_columns = ["bag.Key", "bag.a.b", "bag.key~2", "bag.only`here"]
    assert flat_df.columns == ["id", "tags", *map_columns, "box.inner.x"]
    assert collect_rows(flat_df) == [
        (1, [1, 2], "upper", "dot", "lower", None, 5),
        *[(n, *[None] * 6) for n in (2, 3, 4)],
    ]


def test_flatten_uses_declared_map_keys_instead_of_inferring_them(spark):
    df = make_df(spark, "bag map<string,string>", [({"a": "1", "b": "2"},)])
    flat_df = flatten(df, {"bag": ["b", "absent"]})
    assert (flat_df.columns, collect_rows(flat_df)) == (
        ["bag.b", "bag.absent"],
        [("2", None)],
    )


def test_generated_column_names_do_not_collide_with_existing_names():
    assert deduplicate_column_names(["a", "A", "a~2", "A"]) == [
        "a",
        "A~2",
        "a~2~2",
        "A~3",
    ]


def test_missing_columns_become_typed_nulls(spark):
    schema = StructType.fromDDL("id string, amount decimal(38,6)")
    result_df = add_missing_columns(
        make_df(spark, "id int, extra int", [(1, 2)]), schema
    )
    assert result_df.dtypes == [
        ("id", "int"),
        ("extra", "int"),
        ("amount", "decimal(38,6)"),
    ]


def test_conform_casts_to_schema_and_sets_invalid_values_to_null(spark):
    df = make_df(
        spark,
        "extra int, flag string, day string, seats string, id int",
        [
            (0, "true", "2024-03-01T23:00:00-02:00", "3", 1),
            (0, "yes", "soon", "many", 2),
        ],
    )
    schema = StructType.fromDDL("id string, seats double, day date, flag boolean")
    assert collect_rows(conform(df, schema)) == [
        ("1", 3.0, date(2024, 3, 2), True),
        ("2", None, None, None),
    ]


def test_conform_records_maps_properties_to_staging_columns(spark):
    properties = {
        "amount": "12.5",
        "closedate": "soon",
        "dealname": None,
        "custom": "x",
    }
    df = make_df(spark, "id string, properties map<string,string>", [("1", properties)])
    staged_df = conform_records(df, STAGED_DEAL_SCHEMA)
    assert staged_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in STAGED_DEAL_SCHEMA
    ]
    row = staged_df.first()
    assert (len(row), row.amount, row.closedate) == (20, Decimal("12.5"), "soon")
    assert json.loads(row.properties) == properties


def test_null_archived_flag_is_treated_as_active(spark):
    df = make_df(spark, "id int, archived boolean", [(1, False), (2, True), (3, None)])
    assert collect_values(filter_active(df), "id") == [1, 3]


def test_properties_are_selected_by_exact_name(spark):
    df = make_df(
        spark, "properties map<string,string>", [({"a": None, "A": "1", "b": "2"},)]
    )
    assert select_properties(df, ["a", "c"]).first().properties == {"a": None}


def test_union_aligns_columns_by_name(spark):
    dfs = [
        make_df(spark, "a int, b int", [(1, 2)]),
        make_df(spark, "c int, a int", [(3, 4)]),
    ]
    assert collect_rows(union_by_name(dfs)) == [(1, 2, None), (4, None, 3)]


def test_summaries_count_rows_and_follow_arrival_order(spark):
    positions = [(page_no, pos) for page_no in (2, 0, 10) for pos in (1, 0)]
    df = make_df(spark, "page_no int, pos int", positions)
    assert shape(df) == (6, 2)
    assert collect_rows(count_records(df)) == [(6,)]
    assert [tuple(row.values()) for row in preview(df, ["page_no", "pos"])] == sorted(
        positions
    )[:5]
    assert collect_rows(get_last_arrived_record(df, ["page_no", "pos"])) == [(10, 1)]
