from crmflow.plans.catalog.conformance import (
    property_usage,
    suggest_property_types,
    type_values_by_catalog,
    unique_value_violations,
)
from crmflow.plans.catalog.drift import audit_custom_objects, catalog_changes
from crmflow.plans.catalog.export import export_property_options
from tests.builders import day, deliveries, record, make_property_response, collect_rows


def test_usage_of_defined_and_undefined_properties(spark, inputs):
    deals = [record("1", a="old"), record("1", 2, a=" "), record("2", a="x", A=None)]
    input_dir = inputs(
        deal_updates=deliveries(*deals, record("3", archived=True, b="x")),
        property_responses=[
            make_property_response({"name": "dropped"}),
            make_property_response(
                {"name": "a"}, {"name": "unused", "archived": True}, {}, number=2
            ),
            make_property_response({"name": "email"}, object_type="contacts", number=3),
        ],
    )
    assert collect_rows(property_usage(spark, input_dir)) == [
        (1, "contacts", "email", True, 0, 0, None),
        (1, "deals", "A", False, 2, 0, 0),
        (1, "deals", "a", True, 2, 1, 0.5),
        (1, "deals", "unused", True, 2, 0, 0),
    ]


def test_type_suggestion_requires_95_percent_of_values_to_match(spark, inputs):
    deals = [
        record(
            str(n),
            most="1" if n else "x",
            fewer="1" if n > 1 else "x",
            known="1",
            blank=" ",
        )
        for n in range(20)
    ]
    feed = deliveries(*deals, record("x", flag="true", when="2024-03-01"))
    input_dir = inputs(
        deal_updates=feed,
        property_responses=[make_property_response({"name": "known"})],
    )
    assert collect_rows(
        suggest_property_types(spark, input_dir).drop("account_id", "object_type")
    ) == [
        ("fewer", 20, "string", 0),
        ("flag", 1, "bool", 0),
        ("most", 20, "number", 1),
        ("when", 1, "datetime", 0),
    ]


def test_values_are_cast_using_latest_definition(spark, inputs, output_dir, published):
    property_types = [("n", "string"), ("n", "number"), ("b", "bool"), ("d", "date")]
    definitions = [
        {"name": name, "type": data_type}
        for name, data_type in [*property_types, ("free", "enumeration")]
    ]
    definitions.append(
        {"name": "e", "type": "enumeration", "options": [{"value": "Yes"}]}
    )
    deal = record(
        "1", n=" 1e1", b="True", d="2024-03-02", e="yes", free="?", other="x", empty=""
    )
    input_dir = inputs(
        deal_updates=deliveries(deal),
        property_responses=[make_property_response(*definitions)],
    )
    actual = collect_rows(type_values_by_catalog(spark, input_dir, output_dir))
    assert actual == collect_rows(published("typed_deal_values"))
    assert actual == [
        ("1", "b", "True", "bool", None, None, None, False),
        ("1", "d", "2024-03-02", "date", None, day(2), None, True),
        ("1", "e", "yes", "enumeration", None, None, None, False),
        ("1", "free", "?", "enumeration", None, None, None, True),
        ("1", "n", " 1e1", "number", 10, None, None, True),
        ("1", "other", "x", None, None, None, None, None),
    ]


def test_uniqueness_check_uses_exact_match_per_account(spark, inputs):
    codes = {"9": "A", "10": "A", "11": "a", "12": "A ", "13": "", "14": ""}
    deals = [
        record(deal_id, code=code, plain="same") for deal_id, code in codes.items()
    ]
    definitions = [
        {"name": "code", "has_unique_value": True},
        {"name": "code"},
        {"name": "plain"},
    ]
    input_dir = inputs(
        deal_updates=deliveries(*deals, {**record("15", code="a"), "account_id": 2}),
        property_responses=[
            make_property_response(*definitions),
            make_property_response(*definitions, number=2, account=2),
        ],
    )
    actual = collect_rows(unique_value_violations(spark, input_dir))
    assert actual == [(1, "deals", "code", "A", 2, "10", "9")]


def test_custom_objects_with_and_without_schemas(spark, inputs):
    schemas = [
        {"account_id": 1, "object_type_id": f"2-{n}", "name": "cars"} for n in "12"
    ]
    input_dir = inputs(
        custom_schemas=schemas,
        property_responses=[
            make_property_response(
                {"name": "a"}, object_type=object_type, number=number
            )
            for number, object_type in enumerate(["2-1", "2-3", "deals"])
        ],
    )
    assert collect_rows(audit_custom_objects(spark, input_dir)) == [
        (1, "2-1", "cars", 1, "cataloged"),
        (1, "2-2", "cars", 0, "no_definitions"),
        (1, "2-3", None, 1, "no_schema"),
    ]


def test_detects_catalog_changes_between_responses(spark, inputs):
    updated_definitions = [
        {"name": "a"},
        {"name": "a", "label": "", "type": "bool"},
        {"name": "B"},
        {},
    ]
    responses = [
        make_property_response(
            {"name": "a", "type": "string"}, {"name": "b"}, {"name": "c"}
        ),
        make_property_response(
            *updated_definitions, {"name": "c", "hidden": True}, number=5
        ),
        make_property_response({"name": "c"}, object_type="tickets", number=6),
        make_property_response(object_type="tickets", number=7),
    ]
    changes_df = catalog_changes(spark, inputs(property_responses=responses * 2))
    assert collect_rows(changes_df.drop("account_id")) == [
        (5, "B", "deals", "added", [], None, None),
        (5, "a", "deals", "changed", ["label", "type"], "string", "bool"),
        (5, "b", "deals", "removed", [], None, None),
        (7, "c", "tickets", "removed", [], None, None),
    ]


def test_exports_all_options_from_latest_response(spark, inputs, output_dir, published):
    options = [
        {"value": "x", "label": "X", "display_order": -1, "hidden": True},
        {"value": "x"},
    ]
    responses = [
        make_property_response({"name": "old", "options": options}),
        make_property_response(
            {"name": "none", "options": []}, {"name": "a", "options": options}, number=2
        ),
    ]
    export_property_options(spark, inputs(property_responses=responses * 2), output_dir)
    assert collect_rows(published("property_options")) == [
        (1, "deals", 1, 0, "a", "x", "X", -1, True),
        (1, "deals", 1, 1, "a", "x", None, None, None),
    ]
