"""Exact top-k inner-product search using Fagin's threshold algorithm.

Candidates and queries are hash-partitioned into blocks, and each task processes one block of each.
The task sorts the candidates by every dimension and scans each list from the top or bottom,
depending on the sign of the query's weight. Every candidate it sees is fully scored. The values at
the current depth give an upper bound on the scores of unseen candidates, and a query stops once
that bound cannot beat its k-th result. Queries are batched so that scoring is a matrix
multiplication. The per-block results are then merged.

The search terminates early when a few dimensions dominate the scores. Like any exact search, it
has to score nearly all candidates when vectors are uniformly distributed over many dimensions.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from crmflow.llm.arrays import to_padded_matrix, sorted_distinct
from crmflow.llm.frames import is_finite_vector
from crmflow.llm.tasks import prepare_tasks
from crmflow.operators.versions import top_per_key

_LONG = np.iinfo(np.int64)
_QUERY_BATCH_SIZE = 256
_CANDIDATE_BATCH_SIZE = 2048


def quantize(vector: Column | str, scale: int = 1024) -> Column:
    """Return ``floor(scale * x)`` for each element, or null unless all elements are finite."""
    scaled = transform(vector, lambda x: floor(x.cast("double") * scale))
    return when(is_finite_vector(vector), scaled)


def find_top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_values: int = 1 << 21,
) -> DataFrame:
    """Return the top ``k`` candidates per query as ``query_id``, ``rank``, the id and ``score``.

    Both inputs must have integer ids and integer vectors; see ``quantize``. The score is the inner
    product, with ties broken by the smaller id. Candidates with the query's own id are excluded.
    Each block holds about ``block_values`` vector elements, which bounds memory usage per task.

    Rows with a null id, vector or element are dropped. Shorter vectors are zero-padded, and scores
    are clamped to the int64 range. Duplicate candidates are ranked separately, duplicate queries
    are deduplicated, and different vectors with the same id are separate queries. Other columns
    are ignored. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = candidates.sparkSession
    prepare_tasks(spark)
    queries = _filter_valid_vectors(queries, id_column, vector_column).distinct()
    candidates = _filter_valid_vectors(candidates, id_column, vector_column)
    (num_queries, num_query_dims), (num_candidates, num_dims) = (
        df.agg(count("*"), F.max(size("vector"))).first()
        for df in (queries, candidates)
    )
    num_dims = max(num_dims or 1, num_query_dims or 1)
    num_query_blocks = max(1, math.ceil(num_queries * num_dims / block_values))
    num_candidate_blocks = max(
        math.ceil(num_candidates * num_dims / block_values),
        math.ceil(spark.sparkContext.defaultParallelism / num_query_blocks),
    )

    def assign_tiles(
        df: DataFrame,
        block_column: str,
        num_blocks: int,
        other_column: str,
        num_other_blocks: int,
    ) -> DataFrame:
        return df.select(
            "*",
            lit(block_column == "query_block").alias("is_query"),
            pmod(xxhash64("id", "vector"), lit(num_blocks))
            .cast("int")
            .alias(block_column),
            explode(sequence(lit(0), lit(num_other_blocks - 1))).alias(other_column),
        )

    tile_results = (
        assign_tiles(
            queries, "query_block", num_query_blocks, "block", num_candidate_blocks
        )
        .unionByName(
            assign_tiles(
                candidates,
                "block",
                num_candidate_blocks,
                "query_block",
                num_query_blocks,
            )
        )
        .withColumn("variant", when(col("is_query"), xxhash64("vector")))
        .groupBy("query_block", "block")
        .applyInArrow(
            lambda tile: _search_tile(tile, k, num_dims),
            "query_id long, variant long, id long, score long",
        )
    )
    ranked = top_per_key(
        tile_results, ["query_id", "variant"], [desc("score"), "id"], k, "rank"
    )
    return ranked.select("query_id", "rank", col("id").alias(id_column), "score")


class SortedListIndex:
    """Index over a block of candidates ordered by id, with one sorted list per dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self._ids, self._vectors = ids, vectors
        self._lists = np.argsort(vectors, axis=0)
        self.scored = 0

    def search(
        self, ids: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top-k scores and row indices. Empty slots point one past the last row."""
        num_candidates = len(self._ids)
        dimensions = np.arange(self._vectors.shape[1])
        scores = np.full((len(ids), k), _LONG.min)
        rows = np.full((len(ids), k), num_candidates)
        split_weights = np.hstack([np.maximum(weights, 0), np.minimum(weights, 0)])
        active = np.arange(len(ids))
        unseen = np.ones(num_candidates, bool)
        depth = 0
        while len(active) and unseen.any():
            next_depth = min(num_candidates, 2 * depth + 1)
            highest = self._lists[
                num_candidates - next_depth : num_candidates - depth,
                (weights[active] >= 0).any(axis=0),
            ]
            lowest = self._lists[depth:next_depth, (weights[active] < 0).any(axis=0)]
            new_rows = np.concatenate([highest.ravel(), lowest.ravel()])
            new_rows = sorted_distinct(new_rows[unseen[new_rows]])
            unseen[new_rows], depth = False, next_depth
            update_top_k = partial(self._improve, ids[active], weights[active])
            for start in range(0, len(new_rows), _CANDIDATE_BATCH_SIZE):
                batch = new_rows[start : start + _CANDIDATE_BATCH_SIZE]
                scores[active], rows[active] = update_top_k(
                    scores[active], rows[active], batch
                )

            frontier = self._vectors[
                self._lists[[num_candidates - depth, depth - 1]], dimensions
            ]
            upper_bound = _inner_products(
                split_weights[active], frontier.reshape(1, -1)
            )[:, 0]
            # An unseen candidate that ties the k-th score can still win the tie-break on id.
            active = active[upper_bound >= scores[active, -1]]
        return scores, rows

    def _improve(
        self,
        ids: np.ndarray,
        weights: np.ndarray,
        scores: np.ndarray,
        rows: np.ndarray,
        new_rows: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Score ``new_rows`` and merge those that beat a query's k-th result into its top k."""
        new_scores = _inner_products(weights, self._vectors[new_rows])
        self.scored += new_scores.size
        beats_kth = (new_scores > scores[:, -1:]) | (new_scores == scores[:, -1:]) & (
            new_rows < rows[:, -1:]
        )
        query_idx, candidate_idx = np.nonzero(
            beats_kth & (ids[:, None] != self._ids[new_rows])
        )
        query_range = np.arange(len(ids))
        k = scores.shape[1]
        all_queries = np.concatenate([query_range.repeat(k), query_idx])
        all_scores = np.concatenate(
            [scores.ravel(), new_scores[query_idx, candidate_idx]]
        )
        all_rows = np.concatenate([rows.ravel(), new_rows[candidate_idx]])
        order = np.lexsort((all_rows, ~all_scores, all_queries))
        top_k_idx = order[
            all_queries[order].searchsorted(query_range)[:, None] + np.arange(k)
        ]
        return all_scores[top_k_idx], all_rows[top_k_idx]


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors = df.select(
        col(id_column).cast("long").alias("id"),
        col(vector_column).cast("array<long>").alias("vector"),
    )
    return vectors.filter("id IS NOT NULL AND NOT exists(vector, x -> x IS NULL)")


def _search_tile(tile: pa.Table, k: int, num_dims: int) -> pa.Table:
    queries = tile.filter(tile["is_query"])
    candidates = tile.filter(pc.invert(tile["is_query"])).sort_by("id")
    ids = candidates["id"].to_numpy()
    index = SortedListIndex(ids, to_padded_matrix(candidates["vector"], num_dims))
    query_ids = queries["id"].to_numpy()
    weights = to_padded_matrix(queries["vector"], num_dims)
    scores, rows = np.zeros((2, len(query_ids), k), np.int64)
    for start in range(0, len(query_ids), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        scores[batch], rows[batch] = index.search(query_ids[batch], weights[batch], k)
    query_idx, rank_idx = np.nonzero(rows < len(ids))
    return pa.table(
        {
            "query_id": query_ids[query_idx],
            "variant": queries["variant"].take(query_idx),
            "id": ids[rows[query_idx, rank_idx]],
            "score": scores[query_idx, rank_idx],
        }
    )


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute all pairwise inner products using the fastest dtype that guarantees exact results."""
    left_floats = left.astype(float)
    right_floats = right.astype(float)
    max_magnitude = np.abs(left_floats).sum(axis=1).max() * np.abs(right_floats).max()
    if max_magnitude < 2.0**52:
        return (left_floats @ right_floats.T).astype(np.int64)
    if max_magnitude < 2.0**62:
        return left @ right.T
    products = left.astype(object) @ right.astype(object).T
    return np.clip(products, _LONG.min, _LONG.max).astype(np.int64)
