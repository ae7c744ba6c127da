import random
import re
import string
from itertools import combinations

import pytest

from crmflow.llm import jaccard
from crmflow.llm.jaccard import drop_near_duplicates, find_near_duplicate_groups
from crmflow.llm.plain_sql import DUPLICATE_DOCUMENTS
from crmflow.llm.queries import duplicate_documents
from crmflow.settings import BROADCAST_KEYS_SETTING
from tests.builders import make_df, collect_rows, collect_values
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    query_corpus,
    compute_component_ids,
    make_texts_df,
    add_conflicting_columns,
)
from tests.plans import get_physical_plan

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_clusters(texts, shingle_size, threshold_percent):
    shingles = []
    for text in texts:
        words = re.findall(
            r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_MAP)
        )
        starts = range(max(len(words) - shingle_size + 1, min(len(words), 1)))
        shingles.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
    edges = [
        (a, b)
        for a, b in combinations(range(len(shingles)), 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b])
        >= threshold_percent * len(shingles[a] | shingles[b])
    ]
    ids = list(range(len(shingles)))
    return list(
        zip(ids, map(len, shingles), compute_component_ids(ids, edges), strict=True)
    )


def make_numbered_words(start, stop):
    return " ".join(f"w{number}" for number in range(start, stop))


def generate_near_duplicates(seed):
    """Repeatedly copy and mutate texts so that many pairs fall near any similarity threshold."""
    rng = random.Random(seed)
    passage = [f"p{number}" for number in range(30)]
    texts = [
        [f"w{rng.randrange(40)}" for _ in range(rng.randint(1, 90))] for _ in range(12)
    ]
    texts += [passage + [f"u{n}-{k}" for k in range(n % 7)] for n in range(30)]
    for _ in range(260):
        words = list(rng.choice(texts))
        for _ in range(rng.randrange(3)):
            pos = rng.randint(0, len(words))
            words[pos : pos + rng.randrange(3)] = [
                f"w{rng.randrange(99)}"
            ] * rng.randrange(2)
        texts.append(words)
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


@pytest.mark.parametrize(
    ("width", "percent", "keys"), [(4, 85, 10**6), (5, 80, 0), (1, 60, 10**6)]
)
def test_clusters_match_brute_force(spark, configure, width, percent, keys):
    configure({BROADCAST_KEYS_SETTING: keys})
    edge_cases = [None, "", " \t\n", "", "One", "one ", "one\x0btwo", "ONE\r\ntwo"]
    edge_cases += ["É", "é", "a\xa0b", "a b"]
    texts = [
        *generate_near_duplicates(width),
        *edge_cases,
        make_numbered_words(0, 60_000),
        make_numbered_words(900, 60_000),
    ]
    clusters_df = find_near_duplicate_groups(
        make_texts_df(spark, texts), width, percent / 100
    )
    assert collect_rows(clusters_df) == brute_force_clusters(texts, width, percent)


def test_threshold_is_inclusive_and_clustering_is_transitive(spark):
    # The first text has 20 shingles; the others share 17, 15 and 12 of them.
    texts = [
        make_numbered_words(0, 23),
        make_numbered_words(0, 20),
        make_numbered_words(0, 18),
        make_numbered_words(0, 15),
    ]
    clusters_df = find_near_duplicate_groups(
        make_texts_df(spark, texts), shingle_words=4, threshold=0.85
    )
    assert collect_rows(clusters_df) == [(0, 20, 0), (1, 17, 0), (2, 15, 0), (3, 12, 3)]


@pytest.fixture
def counted(monkeypatch):
    """Record the number of candidate pairs passed to each ``_count_overlaps`` call."""
    pair_counts = []
    original_count_overlaps = jaccard._count_overlaps

    def count_overlaps_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_count_overlaps(pairs_df, *args)

    monkeypatch.setattr(jaccard, "_count_overlaps", count_overlaps_spy)
    return pair_counts


def test_borderline_duplicates_without_original_avoid_all_pairs_comparison(
    spark, counted, monkeypatch
):
    monkeypatch.setattr(jaccard, "_ENTRIES_PER_TASK", 50)
    rng, texts = random.Random(0), []
    for doc_id in range(700):
        words = make_numbered_words(0, 153).split()
        for pos in rng.sample(range(3, 150), 2 + doc_id % 2):
            words[pos] = f"own{doc_id}-{pos}"
        texts.append(" ".join(words))
    clusters_df = find_near_duplicate_groups(
        make_texts_df(spark, texts), shingle_words=4, threshold=0.85
    )
    assert collect_rows(clusters_df) == brute_force_clusters(texts, 4, 85)
    assert len(counted) > 2 and sum(counted) < 30 * len(texts)


def test_large_clusters_and_boilerplate_avoid_all_pairs_comparison(spark, counted):
    near_duplicates = [f"{make_numbered_words(0, 60)} own{n}" for n in range(600)]
    boilerplate_texts = [
        f"{make_numbered_words(100, 124)} a{n} b{n} c{n}" for n in range(600)
    ]
    clusters_df = find_near_duplicate_groups(
        make_texts_df(
            spark, near_duplicates + [near_duplicates[0]] * 600 + boilerplate_texts
        )
    )
    assert collect_values(clusters_df, "component_id") == [0] * 1200 + list(
        range(1200, 1800)
    )
    assert sum(counted) <= 2 * len(near_duplicates)


def test_handles_null_ids_duplicate_ids_and_conflicting_columns(spark):
    text_a = make_numbered_words(0, 9)
    text_b = make_numbered_words(20, 29)
    rows = [
        (None, text_a),
        (7, text_a),
        (7, text_a),
        (7, text_b),
        (3, text_b),
        (None, "x"),
    ]
    rows += [(5, ""), (5, "")]
    docs_df = add_conflicting_columns(
        make_df(spark, "doc_id long, text string", rows), "key", "row", "group"
    )
    actual = collect_rows(find_near_duplicate_groups(docs_df), "doc_id", "component_id")
    assert actual == [
        (None, None),
        (None, 7),
        (3, 3),
        (5, 5),
        (5, 5),
        (7, 3),
        (7, 7),
        (7, 7),
    ]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_rows(deduplicated_df, "doc_id", "text") == [
        (None, "x"),
        (3, text_b),
        (5, ""),
        (5, ""),
        (7, text_a),
    ]


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    empty_df = make_texts_df(spark, [])
    assert find_near_duplicate_groups(empty_df).count() == 0
    with pytest.raises(ValueError, match="threshold"):
        find_near_duplicate_groups(empty_df, threshold=0)


def test_sample_corpus_duplicates_match_reference_sql(spark, sample_dir):
    expected = query_corpus(sample_dir, DUPLICATE_DOCUMENTS)
    assert_same_rows(duplicate_documents(spark, sample_dir), expected)


def test_deduplication_rescans_documents_only_once(spark):
    deduplicated_df = drop_near_duplicates(
        make_texts_df(spark, ["a b", None, "A  b", "c"])
    )
    assert collect_values(deduplicated_df, "doc_id") == [0, 1, 3]
    assert "Union" not in get_physical_plan(deduplicated_df)
