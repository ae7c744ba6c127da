from functools import reduce

from hypothesis import given
from hypothesis import strategies as st

from crmflow.operators.merge import (
    upsert_by_arrival,
    select_inserts,
    select_updates,
    deduplicate_by_version,
    plan_merge,
    upsert,
)
from tests.builders import make_df, collect_rows, collect_values
from tests.plans import get_physical_plan

TARGET_SCHEMA = "id string, value string, updated_at int"
SOURCE_SCHEMA = f"{TARGET_SCHEMA}, arrival int"

TARGET_ROWS = [
    ("newer", "held", 1),
    ("equal", "held", 2),
    ("older", "held", 2),
    ("target only", "held", 1),
    ("no source version", "held", 1),
    ("no target version", "held", None),
    ("newer and null", "held", 1),
]
SOURCE_ROWS = [
    ("newer", "offered", 2),
    ("equal", "offered", 2),
    ("older", "offered", 1),
    ("new", "offered", 1),
    ("no source version", "offered", None),
    ("no target version", "offered", 2),
    ("new without version", "offered", None),
    ("newer and null", None, 2),
]

version_strategy = st.none() | st.integers(1, 3)
target_strategy = st.dictionaries(st.sampled_from("abcd"), version_strategy)
source_strategy = st.lists(
    st.tuples(st.sampled_from([None, *"abcdef"]), version_strategy), min_size=12
)


def test_plan_merge_assigns_expected_actions(spark):
    plan_df = plan_merge(
        make_df(spark, TARGET_SCHEMA, TARGET_ROWS),
        make_df(spark, TARGET_SCHEMA, SOURCE_ROWS),
    )
    assert dict(collect_rows(plan_df, "id", "action")) == {
        "newer": "update",
        "equal": "same",
        "older": "older",
        "new": "insert",
        "target only": "keep",
        "no source version": "blocked",
        "no target version": "blocked",
        "new without version": "insert",
        "newer and null": "update",
    }


def test_upserts_only_new_keys_and_strictly_newer_versions(spark):
    target_df = make_df(spark, TARGET_SCHEMA, TARGET_ROWS)
    source_df = make_df(spark, TARGET_SCHEMA, SOURCE_ROWS)
    updated_ids = ["newer", "newer and null"]
    inserted_ids = ["new", "new without version"]
    assert collect_values(select_updates(target_df, source_df), "id") == updated_ids
    assert collect_values(select_inserts(target_df, source_df), "id") == inserted_ids
    assert set(collect_rows(upsert(target_df, source_df))) == {
        *[row for row in TARGET_ROWS if row[0] not in updated_ids],
        *[row for row in SOURCE_ROWS if row[0] in updated_ids + inserted_ids],
    }


def test_null_ids_never_match(spark):
    merged_df = upsert(
        make_df(spark, TARGET_SCHEMA, [(None, "held", 1)]),
        make_df(spark, TARGET_SCHEMA, [(None, "new", 2)]),
    )
    assert collect_values(merged_df, "value") == ["held", "new"]


def test_upsert_supports_custom_key_and_version_columns(spark):
    schema = "email string, revision int"
    merged_df = upsert(
        make_df(spark, schema, [("a", 1)]),
        make_df(spark, schema, [("a", 2)]),
        "email",
        "revision",
    )
    assert collect_rows(merged_df) == [("a", 2)]


def test_deduplication_keeps_latest_version_and_breaks_ties_by_arrival(spark):
    source_rows = [
        ("a", "old", 1, 9),
        ("a", "tie", 2, 1),
        ("a", "wins", 2, 2),
        ("a", "none", None, 10),
    ]
    latest_df = deduplicate_by_version(
        make_df(spark, SOURCE_SCHEMA, [*source_rows, (None, "no id", 3, 3)]),
        ["arrival"],
    )
    assert "row_number(), 1, Partial" in get_physical_plan(
        latest_df
    ), "reduced before the shuffle"
    assert collect_values(latest_df, "value") == ["wins"]


@given(target_strategy, source_strategy, st.randoms())
def test_upsert_is_idempotent_and_independent_of_batching(
    spark, target_versions, source_versions, rng
):
    target_rows = [
        (key, "held", version, None) for key, version in target_versions.items()
    ]
    source_rows = [
        (key, f"offer {n}", version, n)
        for n, (key, version) in enumerate(source_versions)
    ]
    target_df = make_df(spark, SOURCE_SCHEMA, target_rows)
    latest_df = deduplicate_by_version(
        make_df(spark, SOURCE_SCHEMA, source_rows), ["arrival"]
    )
    expected = collect_rows(upsert(target_df, latest_df))

    assert (
        collect_rows(upsert(make_df(spark, SOURCE_SCHEMA, expected), latest_df))
        == expected
    )
    rng.shuffle(source_rows)
    overlapping_batches = [
        make_df(spark, SOURCE_SCHEMA, rows)
        for rows in (source_rows[:6], source_rows[4:9], source_rows[9:])
    ]
    incremental_df = reduce(
        lambda acc, batch_df: upsert_by_arrival(acc, batch_df, ["arrival"]),
        overlapping_batches,
        target_df,
    )
    assert collect_rows(incremental_df) == expected
