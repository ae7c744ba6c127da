import math

import numpy as np
import pytest

from crmflow.llm.frames import uniform_hash
from crmflow.llm.plain_sql import DUPLICATE_EMBEDDINGS
from crmflow.llm.queries import duplicate_embeddings
from crmflow.llm.range_join import (
    sample_pivots,
    find_near_duplicate_vectors,
    compute_replication_mask,
)
from tests.builders import make_df, collect_rows
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    query_corpus,
    compute_component_ids,
    add_conflicting_columns,
)

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_clusters(vectors, min_cosine):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= min_cosine) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    ids = list(range(len(unit_vectors)))
    components = compute_component_ids(ids, np.argwhere(np.triu(adjacency)).tolist())
    return [(n, adjacency[n].sum(), components[n], components[n] == n) for n in ids]


@pytest.mark.parametrize(
    ("width", "min_cosine", "block_values"),
    [(3, 0.99, 90), (6, 0.9, 300), (16, 0.7, 1 << 20)],
)
def test_near_duplicates_match_brute_force(spark, width, min_cosine, block_values):
    rng = np.random.default_rng(width)
    scattered = rng.normal(size=(500, width))
    dense_cluster = scattered[0] + rng.normal(scale=0.02, size=(250, width))
    vectors = rng.permutation(
        np.vstack([scattered, dense_cluster, scattered[:40], 3 * scattered[:20]])
    )
    df = make_df(spark, VECTOR_SCHEMA, enumerate(vectors.tolist()))
    result_df = find_near_duplicate_vectors(df, min_cosine, block_values=block_values)
    assert collect_rows(result_df) == brute_force_clusters(vectors, min_cosine)


def test_counts_all_neighbours_in_dense_cluster(spark):
    dense_cluster = 1 + np.random.default_rng(0).normal(scale=0.01, size=(9000, 4))
    result_df = find_near_duplicate_vectors(
        make_df(spark, VECTOR_SCHEMA, enumerate(dense_cluster.tolist())), max_pivots=2
    )
    assert collect_rows(result_df) == [(n, 8999, 0, n == 0) for n in range(9000)]


@pytest.mark.parametrize(("count", "wanted"), [(3, 8), (50_000, 1), (50_000, 300)])
def test_sampled_pivots_match_global_sort_by_hash(spark, count, wanted):
    vectors_df = spark.range(count).selectExpr("array(double(id), 1D) AS vector")
    expected = (
        vectors_df.orderBy(uniform_hash("vector")).limit(wanted).toArrow()["vector"]
    )
    assert sample_pivots(vectors_df, count, wanted) == expected


def test_replicates_only_vectors_near_partition_boundary():
    angles = np.radians([1, 20, 43, 47])
    unit_vectors = np.stack([np.cos(angles), np.sin(angles)], axis=1)
    mask = compute_replication_mask(
        unit_vectors, np.array([0, 0, 0, 1]), np.eye(2), np.ones(2), math.cos(0.1)
    )
    assert np.argwhere(mask).tolist() == [[2, 1]]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    # The first two vectors have a cosine similarity of exactly 0.9.
    valid_rows = [
        (20, [1.0, 3.0]),
        (21, [0.0, 3.0, 1.0]),
        (30, [-1e300]),
        (31, [-1e-300, 0.0]),
    ]
    duplicate_rows = [
        (40, [0.0, 0.0, -1.0]),
        (40, [0.0, 0.0, -1.0]),
        (None, [-0.0, 0.0, -1.0]),
    ]
    df = make_df(
        spark,
        VECTOR_SCHEMA,
        [*enumerate(invalid_vectors), *valid_rows, *duplicate_rows],
    )
    assert collect_rows(
        find_near_duplicate_vectors(add_conflicting_columns(df, "id", "vector", "kept"))
    ) == [
        (None, 2, 40, False),
        *[(n, 0, n, True) for n in range(len(invalid_vectors))],
        *[(20, 1, 20, True), (21, 1, 20, False), (30, 1, 30, True), (31, 1, 30, False)],
        *[(40, 2, 40, True)] * 2,
    ]
    assert find_near_duplicate_vectors(make_df(spark, VECTOR_SCHEMA, [])).count() == 0


def test_matches_reference_sql_on_sample_corpus(spark, sample_dir):
    expected = query_corpus(sample_dir, DUPLICATE_EMBEDDINGS)
    assert_same_rows(duplicate_embeddings(spark, sample_dir), expected)
