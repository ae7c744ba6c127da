import json

from pyspark.sql.functions import struct
from pyspark.sql.types import StructType

from crmflow.functions.json_text import embedded_json, nested_to_json, with_parsed_json
from tests.builders import apply_to_texts, make_df, collect_rows
from tests.plans import get_physical_plan

# Synthetic inputs, each intentionally invalid.
INVALID_JSON_OBJECTS = [
    None,
    "",
    "null",
    "<html>",
    '{"a": "x"',
    '{"a": "x"} trailing',
    '{"a": "x"}}',
    '{"a": "x"}]',
    '{"a": "x"}],"ended":true} junk',
    '{"a": "x"},{}],"more":[1',
    '{"a": "x"}{"a": "y"}',
    '{"a": "x"},{"a": "y"}',
    '[{"a": "x"}]',
    "{'a': 'x'}",
    '{"a": "x", "inner": {"flag": maybe}}',
]


def parse(spark, texts, **options):
    schema = StructType.fromDDL("a string, inner struct<flag: boolean>")
    texts = make_df(spark, "text string", [(text,) for text in texts])
    return with_parsed_json(texts, "value", "text", schema, **options)


def test_parsing_requires_single_complete_json_object(spark):
    assert dict(collect_rows(parse(spark, INVALID_JSON_OBJECTS))) == dict.fromkeys(
        INVALID_JSON_OBJECTS
    )


def test_handles_whitespace_escapes_and_unknown_fields(spark):
    parsed_df = parse(spark, [' \n{\n  "other": [1],\n  "a": "\\u00e9\\n"\n}\n', "{}"])
    assert collect_rows(parsed_df.filter("value IS NOT NULL"), "value.a") == [
        (None,),
        ("é\n",),
    ]


def test_type_mismatch_nulls_field_or_whole_struct_when_strict(spark):
    text = '{"inner": {"flag": "yes"}, "a": "x"}'
    assert collect_rows(parse(spark, [text]), "value.a", "value.inner.flag") == [
        ("x", None)
    ]
    assert collect_rows(parse(spark, [text], strict_types=True), "value") == [(None,)]


def test_filters_do_not_reparse_json(spark):
    filtered_df = parse(spark, ["{}"]).filter("value.a = 'x' AND value.inner.flag")
    assert get_physical_plan(filtered_df).count("from_json(") == 1


def test_serialization_preserves_nulls_and_embedded_objects(spark):
    def serialize(_):
        return nested_to_json(struct(embedded_json("text").alias("field")))

    serialized = apply_to_texts(
        spark, serialize, ['{"a": [1, null]}', "not JSON", None]
    )
    assert {text: json.loads(document) for text, document in serialized.items()} == {
        '{"a": [1, null]}': {"field": {"a": [1, None]}},
        "not JSON": {"field": "not JSON"},
        None: {"field": None},
    }
