"""Near-duplicate embedding detection using an exact metric range join.

On the unit sphere, a minimum cosine similarity is equivalent to a maximum distance, the range.
Vectors are partitioned into Voronoi cells, and a vector's home cell is that of its nearest pivot.
By the triangle inequality, a vector can only have a match in another cell if it is within range of
both the boundary between the two cells and the other cell's bounding ball. If so, it is replicated
to that cell. Replication between any two cells goes in one direction only, so each pair is compared
once and cells are joined independently.

Identical vectors are deduplicated, and large cells are split into blocks. Each task counts the
links between two blocks and emits only their spanning forest, so a dense cluster is never
materialized as pairs. Replication is low for clustered vectors. Uniformly distributed
high-dimensional vectors are near every boundary, so their cost approaches that of comparing all
pairs of blocks.
"""

import math
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    exists,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
    zeroifnull,
)

from crmflow.llm.arrays import to_list_array, to_padded_matrix, lengths_to_offsets
from crmflow.llm.frames import (
    Materializer,
    is_finite_vector,
    find_linked_components,
    uniform_hash,
    working_tables,
)
from crmflow.llm.tasks import prepare_tasks
from crmflow.operators.joins import lookup_join
from crmflow.scratch import materialize

_ROW_BATCH_SIZE = 1024
# Tolerance for the filters before the exact comparison, so rounding errors never drop a match.
_MARGIN = 1e-6
# Oversample so that there are enough pivot candidates even when only a few pivots are requested.
_EXTRA_PIVOT_SAMPLES = 64


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.9,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_values: int = 1 << 20,
    max_pivots: int = 2048,
) -> DataFrame:
    """Return the id, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Two rows are linked if their double-precision cosine similarity is at least ``min_cosine``.
    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true if
    that is the row's own id. One pivot is used per ``block_values`` vector elements, up to
    ``max_pivots``; neither setting affects the result.

    Vectors that are null, empty or zero, or contain a null or non-finite element, have no links.
    Shorter vectors are zero-padded. Duplicate rows count as separate vectors and link to each
    other. A row with a null id is linked as usual, but never supplies a component id and is not
    kept. Other columns are ignored, and empty input produces empty output.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("A cosine lies between -1 and 1")
    spark = vectors.sparkSession
    prepare_tasks(spark)
    is_valid = is_finite_vector(vector_column) & exists(vector_column, lambda x: x != 0)
    rows = vectors.select(
        col(id_column).alias("id"), when(is_valid, col(vector_column)).alias("vector")
    )
    with working_tables(spark) as store:
        nodes = store(
            rows.groupBy("vector")
            .agg(F.min("id").alias("first_id"), count("vector").alias("copies"))
            .filter("copies > 0")
            .withColumn("node", monotonically_increasing_id())
        )
        links = store(
            _find_links_in_cells(nodes, min_cosine, block_values, max_pivots, store)
        )
        components = find_linked_components(
            links.filter("node != root").selectExpr("node AS a", "root AS b")
        )
        degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
        nodes = store(
            nodes.join(degrees.join(components, "node"), "node", "left").selectExpr(
                "vector",
                "first_id",
                "copies - 1 + zeroifnull(links) AS n_links",
                "coalesce(group, node) AS group",
            )
        )
        min_ids = nodes.groupBy("group").agg(F.min("first_id").alias("least_id"))
        component_id = coalesce("least_id", "id")
        return materialize(
            lookup_join(
                rows, lookup_join(nodes, min_ids, ["group"]), ["vector"]
            ).select(
                col("id").alias(id_column),
                zeroifnull("n_links").alias("n_links"),
                component_id.alias("component_id"),
                coalesce(component_id == col("id"), lit(False)).alias("kept"),
            )
        )


def sample_pivots(nodes: DataFrame, num_nodes: int, num_pivots: int) -> pa.ChunkedArray:
    """Select the ``num_pivots`` vectors with the smallest hashes from ``num_nodes`` distinct ones.

    The input is first filtered to about twice ``num_pivots`` rows. Otherwise the sort would send
    every partition's top rows to a single task.
    """
    sample_hash = uniform_hash("vector")
    candidates = nodes.select("vector").filter(
        sample_hash * num_nodes < 2 * num_pivots + _EXTRA_PIVOT_SAMPLES
    )
    return candidates.orderBy(sample_hash).limit(num_pivots).toArrow()["vector"]


def compute_replication_mask(
    unit_vectors: np.ndarray,
    home_cells: np.ndarray,
    pivots: np.ndarray,
    radii: np.ndarray,
    min_cosine: float,
) -> np.ndarray:
    """Return a (vector, cell) boolean mask of the cells each unit vector must be replicated to."""
    max_distance = _cosine_to_euclidean(min_cosine) + _MARGIN
    cosines = unit_vectors @ pivots.T
    # The distance to a cell boundary is this gap divided by the distance between the two pivots.
    cosine_gap = np.take_along_axis(cosines, home_cells[:, None], axis=1) - cosines
    near_boundary = (
        cosine_gap
        <= max_distance * _cosine_to_euclidean(pivots[home_cells] @ pivots.T) + _MARGIN
    )
    near_ball = _cosine_to_euclidean(cosines) <= radii + max_distance
    # Alternate the direction so that each cell receives replicas from about half of the others.
    cell_offsets = np.arange(len(pivots)) - home_cells[:, None]
    direction_allowed = (cell_offsets != 0) & (
        (cell_offsets > 0) == (cell_offsets % 2 == 1)
    )
    return near_boundary & near_ball & direction_allowed


def _find_links_in_cells(
    nodes: DataFrame,
    min_cosine: float,
    block_values: int,
    max_pivots: int,
    store: Materializer,
) -> DataFrame:
    """Return each linked ``node`` per tile, with its local ``links`` count and component ``root``."""
    spark = nodes.sparkSession
    schema = "node long, links long, root long"
    num_nodes, num_dims = nodes.agg(count("*"), F.max(size("vector"))).first()
    if not num_nodes:
        return spark.createDataFrame([], schema)
    block_rows = max(1, block_values // num_dims)
    num_pivots = max(
        spark.sparkContext.defaultParallelism, math.ceil(num_nodes / block_rows)
    )
    pivots = _normalize_vectors(
        _rescale_vectors(
            sample_pivots(nodes, num_nodes, min(num_pivots, max_pivots)), num_dims
        )
    )
    assigned_nodes = _assign_cells(nodes.drop("first_id"), pivots, min_cosine, store)
    return (
        _partition_into_tiles(assigned_nodes, block_rows)
        .groupBy("cell", "home_block", "other_block")
        .applyInArrow(lambda tile: _join_tile(tile, num_dims, min_cosine), schema)
    )


def _assign_cells(
    nodes: DataFrame, pivots: np.ndarray, min_cosine: float, store: Materializer
) -> DataFrame:
    """Add each node's ``home`` cell and the cells it is replicated to (``visits``)."""
    broadcast_pivots = nodes.sparkSession.sparkContext.broadcast(pivots)
    num_dims = pivots.shape[1]

    def iter_normalized_slices(vectors: pa.Array) -> Iterator[tuple[slice, np.ndarray]]:
        for row_slice in _batch_slices(0, len(vectors)):
            yield row_slice, _normalize_vectors(
                _rescale_vectors(vectors[row_slice], num_dims)
            )

    @arrow_udf("home int, distance double")
    def find_nearest_pivot(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            for _, unit_vectors in iter_normalized_slices(vectors):
                cosines = unit_vectors @ broadcast_pivots.value.T
                fields = [
                    cosines.argmax(axis=1).astype(np.int32),
                    _cosine_to_euclidean(cosines.max(axis=1)),
                ]
                yield pa.StructArray.from_arrays(fields, ["home", "distance"])

    assigned_nodes = store(
        nodes.select("*", find_nearest_pivot("vector").alias("at")).select(
            *nodes.columns, "at.*"
        )
    )
    radii = np.full(len(pivots), -np.inf)
    for cell, radius in assigned_nodes.groupBy("home").agg(F.max("distance")).collect():
        radii[cell] = radius

    @arrow_udf("array<int>")
    def find_replica_cells(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for vectors, home_cells in batches:
            for row_slice, unit_vectors in iter_normalized_slices(vectors):
                mask = compute_replication_mask(
                    unit_vectors,
                    home_cells[row_slice].to_numpy(),
                    broadcast_pivots.value,
                    radii,
                    min_cosine,
                )
                yield to_list_array(
                    np.nonzero(mask)[1].astype(np.int32),
                    lengths_to_offsets(mask.sum(axis=1)),
                )

    return store(
        assigned_nodes.drop("distance").withColumn(
            "visits", find_replica_cells("vector", "home")
        )
    )


def _partition_into_tiles(assigned_nodes: DataFrame, block_rows: int) -> DataFrame:
    """Split each cell into blocks and pair every block with each of the cell's home blocks."""
    members = assigned_nodes.withColumn(
        "cell", explode(array_append("visits", col("home")))
    )
    is_home = col("cell") == col("home")
    # One row per pivot.
    block_counts = members.groupBy("cell").agg(
        ceil(count_if(is_home) / block_rows).alias("home_blocks"),
        ceil(count_if(~is_home) / block_rows).alias("visitor_blocks"),
    )
    home_blocks = col("home_blocks")
    replica_blocks = col("visitor_blocks")
    node_hash = xxhash64("node")
    block = when(is_home, pmod(node_hash, home_blocks)).otherwise(
        home_blocks + pmod(node_hash, replica_blocks)
    )
    num_paired_blocks = when(is_home, home_blocks + replica_blocks).otherwise(
        home_blocks
    )
    return (
        members.join(broadcast(block_counts), "cell")
        .withColumn("block", block)
        .withColumn("partner", explode(sequence(lit(0), num_paired_blocks - 1)))
        .selectExpr(
            "cell",
            "least(block, partner) AS home_block",
            "greatest(block, partner) AS other_block",
            "block",
            "node",
            "copies",
            "vector",
        )
    )


def _join_tile(tile: pa.Table, num_dims: int, min_cosine: float) -> pa.Table:
    """Find the links between two blocks, or within one block for a self-join."""
    tile = tile.sort_by("block")
    home_block = tile["home_block"][0].as_py()
    other_block = tile["other_block"][0].as_py()
    left_end = tile["block"].to_numpy().searchsorted(home_block, "right")
    right_start = 0 if home_block == other_block else left_end
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    vectors = _rescale_vectors(tile["vector"], num_dims)
    squared_norms = np.square(vectors).sum(axis=1)
    unit_vectors_f32 = _normalize_vectors(vectors).astype(np.float32)
    link_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))

    for left_slice, right_slice in product(
        _batch_slices(0, left_end), _batch_slices(right_start, len(nodes))
    ):
        if right_slice.start < left_slice.start:
            continue
        is_candidate = (
            unit_vectors_f32[left_slice] @ unit_vectors_f32[right_slice].T
            >= min_cosine - _MARGIN * num_dims
        )
        if left_slice == right_slice:
            is_candidate = np.triu(is_candidate, 1)
        left = left_slice.start + np.flatnonzero(is_candidate.any(axis=1))
        right = right_slice.start + np.flatnonzero(is_candidate.any(axis=0))
        norm_products = np.sqrt(np.outer(squared_norms[left], squared_norms[right]))
        cosines = vectors[left] @ vectors[right].T / norm_products
        is_linked = (cosines >= min_cosine) & (left[:, None] < right)
        link_counts[left] += is_linked @ copies[right]
        link_counts[right] += copies[left] @ is_linked
        a, b = np.nonzero(is_linked)
        roots = _union_components(roots, left[a], right[b])
    return pa.table({"node": nodes, "links": link_counts, "root": nodes[roots]}).filter(
        link_counts > 0
    )


def _union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return each row's union-find root after merging rows ``a`` and ``b`` pairwise."""
    while (roots_differ := roots[a] != roots[b]).any():
        a = roots[a[roots_differ]]
        b = roots[b[roots_differ]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _batch_slices(start: int, stop: int) -> list[slice]:
    return [
        slice(offset, min(offset + _ROW_BATCH_SIZE, stop))
        for offset in range(start, stop, _ROW_BATCH_SIZE)
    ]


def _rescale_vectors(vectors: pa.Array | pa.ChunkedArray, num_dims: int) -> np.ndarray:
    """Scale each vector by a power of two, which is exact and prevents overflow when squaring."""
    matrix = to_padded_matrix(vectors, num_dims).astype(float)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _cosine_to_euclidean(cosine: np.ndarray | float) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))
