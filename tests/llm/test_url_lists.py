"""All hosts and list entries in these tests are fictitious."""

import random

import pytest

from crmflow.llm.url_lists import (
    ACTIONS,
    flag_blocked_captures,
    build_validity_intervals,
)
from crmflow.settings import BROADCAST_KEYS_SETTING, HOT_KEY_ROWS_SETTING
from tests.builders import day, make_df, collect_rows, collect_values
from tests.llm.corpus import add_conflicting_columns

ENTRY_SCHEMA = "list_name string, pattern string, action string, listed_at timestamp, expires_at timestamp"
CAPTURE_SCHEMA = "n int, url string, fetched_at timestamp"


def make_entries_df(spark, *rows):
    return make_df(
        spark, ENTRY_SCHEMA, [(*row[:3], day(row[3]), day(row[4])) for row in rows]
    )


def make_captures_df(spark, rows):
    return make_df(
        spark,
        CAPTURE_SCHEMA,
        [(n, url, day(fetched_at)) for n, (url, fetched_at) in enumerate(rows)],
    )


def test_entries_are_valid_until_superseded_or_expired(spark):
    entries_df = make_entries_df(
        spark,
        *[
            ("l", "a.example", "block", None, None),
            ("l", "A.example/", "remove", 3, None),
        ],
        *[("l", "a.example", "block", 5, 6), ("l", "a.example", "block", 5, 7)] * 2,
        *[("l", "a.example", "block", 9, None), ("l", "a.example", "allow", 9, None)],
        *[(None, "b.example/x", "block", 2, None), ("l", "c.example", "block", 4, 4)],
        *[("l", None, "block", 1, None), ("l", "a.example", None, 1, None)],
    )
    assert collect_rows(
        build_validity_intervals(entries_df).drop("labels", "segments")
    ) == [
        ("", "b.example/x", "block", day(2), None),
        ("l", "a.example", "allow", day(9), None),
        ("l", "a.example", "block", None, day(3)),
        ("l", "a.example", "block", day(5), day(7)),
    ]


def test_blocks_only_urls_matching_a_pattern(spark):
    patterns = ["bad.example", "mixed.example/a b", "10.0.0.1", "[::1]"]
    matched_urls = [
        *[
            "HTTPS://user:pw@WWW.Bad.Example.:8080/x?y#z",
            "bad.example",
            "//bad.example?to=a@b",
        ],
        *["http://mixed.example//a%20b/c", "http://10.0.0.1/", "http://[::1]:80/"],
        f"http://{'deep.' * 5000}bad.example/{'x/' * 50_000}%",
    ]
    unmatched_urls = [
        *[
            "http://notbad.example/",
            "http://bad.example.org/",
            "http://ok.example/bad.example",
        ],
        *[
            "http://bad.example@ok.example/",
            "http://mixed.example/a%20bc",
            "http://9.10.0.0.1/",
        ],
        *["http://mixed.example/a+b", None, "", "http:///", "?"],
    ]
    entries_df = make_entries_df(
        spark, *[("l", pattern, "block", 1, None) for pattern in patterns]
    )
    flagged_df = flag_blocked_captures(
        make_captures_df(spark, [(url, 2) for url in matched_urls + unmatched_urls]),
        entries_df,
    )
    assert collect_values(flagged_df.filter("blocked"), "n") == list(
        range(len(matched_urls))
    )
    assert flagged_df.filter("NOT blocked AND rule IS NULL").count() == len(
        unmatched_urls
    )


@pytest.mark.parametrize("limit", [20_000, 8])
def test_blocked_flags_match_sequential_replay(spark, configure, limit):
    configure({HOT_KEY_ROWS_SETTING: limit, BROADCAST_KEYS_SETTING: limit})
    rng = random.Random(limit)
    patterns = ["h.example", "h.example/p", "w.h.example", "w.h.example/p"]
    entries = [
        (
            name,
            rng.choice(patterns),
            rng.choice(ACTIONS),
            listed_at,
            rng.choice([None, listed_at + 2]),
        )
        for name in "xy"
        for listed_at in rng.sample(range(1, 60), 30)
    ]
    captures = [(rng.choice(patterns), rng.randrange(62)) for _ in range(400)]

    def replay_entries(url, fetched_at):
        latest_entries = {
            row[:2]: row
            for row in sorted(entries, key=lambda row: row[3])
            if row[3] <= fetched_at
        }
        active_rules = [
            (patterns.index(pattern), action == "allow", name, pattern)
            for name, pattern, action, _, expires_at in latest_entries.values()
            if pattern in url
            and action != "remove"
            and (expires_at is None or fetched_at < expires_at)
        ]
        return (
            (not max(active_rules)[1], *max(active_rules)[2:])
            if active_rules
            else (False, None, None)
        )

    flagged_df = flag_blocked_captures(
        make_captures_df(spark, captures), make_entries_df(spark, *entries)
    )
    assert collect_rows(
        flagged_df, "n", "blocked", "rule.list_name", "rule.pattern"
    ) == [(n, *replay_entries(*capture)) for n, capture in enumerate(captures)]


def test_handles_edge_case_rows_conflicting_columns_and_empty_inputs(spark):
    captures_df = make_captures_df(spark, [("a.example", 1), ("a.example", None)])
    captures_df = add_conflicting_columns(
        captures_df.union(captures_df), "capture", "row", "pattern", "blocked", "rule"
    )
    entries_df = make_entries_df(spark, ("l", "a.example", "block", None, None))
    flagged_df = flag_blocked_captures(captures_df, entries_df)
    assert flagged_df.columns == captures_df.columns
    actual = collect_rows(flagged_df, "n", "blocked", "row")
    assert actual == [(0, True, "mine")] * 2 + [(1, False, "mine")] * 2
    assert (
        collect_values(
            flag_blocked_captures(captures_df, make_entries_df(spark)), "blocked"
        )
        == [False] * 4
    )
    assert flag_blocked_captures(make_captures_df(spark, []), entries_df).count() == 0
