"""Connected components of a graph made up of disjoint scopes, such as accounts.

Edges are hash-partitioned by scope. A partition whose edge count is within the limit is solved in
a single task. Larger partitions are contracted with joins until they fit. Contraction merges nodes
into their neighbours, so the graph shrinks geometrically regardless of its diameter.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct, when, xxhash64

from crmflow.operators.joins import lookup_join
from crmflow.scratch import materialize
from crmflow.settings import hot_key_rows, get_shuffle_partitions


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, identified by one of the component's nodes.

    ``edges`` has the columns ``scope``, ``a`` and ``b``. Each node must belong to a single scope.
    """
    return _compute_components(edges.select("scope", "a", "b"), depth=0)


def _compute_components(edges: DataFrame, depth: int) -> DataFrame:
    edges = materialize(edges.distinct())
    num_edges = edges.count()
    max_edges = hot_key_rows(edges.sparkSession)
    # Partitions average a quarter of the limit, so only a large scope pushes one over it.
    num_partitions = max(
        get_shuffle_partitions(edges.sparkSession), 4 * num_edges // max_edges
    )
    edges = edges.withColumn("part", pmod(xxhash64("scope"), lit(num_partitions)))
    if num_edges <= max_edges:
        return _solve_partitions(edges)

    oversized = materialize(
        edges.groupBy("part").count().filter(col("count") > max_edges)
    )
    components = _solve_partitions(lookup_join(edges, oversized, ["part"], "left_anti"))
    if oversized.isEmpty():
        return components
    return components.unionByName(
        _contract_and_solve(lookup_join(edges, oversized, ["part"], "left_semi"), depth)
    )


def _contract_and_solve(edges: DataFrame, depth: int) -> DataFrame:
    """Contract nodes into their parents, recurse, and propagate component IDs to the children."""
    parents = materialize(_choose_parents(edges, depth))
    for endpoint in ("a", "b"):
        edges = lookup_join(
            edges, parents.toDF(endpoint, f"{endpoint}_parent"), [endpoint], "inner"
        )
    contracted_edges = edges.filter("a_parent != b_parent").selectExpr(
        "scope", "least(a_parent, b_parent) AS a", "greatest(a_parent, b_parent) AS b"
    )
    parent_components = _compute_components(contracted_edges, depth + 1).toDF(
        "parent", "component"
    )
    return lookup_join(parents, parent_components, ["parent"]).selectExpr(
        "node", "coalesce(component, parent) AS component"
    )


def _choose_parents(edges: DataFrame, depth: int) -> DataFrame:
    """Choose each node's ``parent`` among itself and its neighbours by lowest depth-seeded hash.

    At odd depths a leaf always merges into its only neighbour. This collapses all nodes that share
    a placeholder value in one step, whereas hash ordering alone would only halve them.
    """
    adjacency = edges.selectExpr(
        "inline(array(struct(a, b), struct(b AS a, a AS b))) AS (node, other)"
    )
    seed = lit(depth)
    neighbours = adjacency.groupBy("node").agg(
        F.min(struct(xxhash64(seed, "other").alias("rank"), "other")).alias("best"),
        (F.min("other") == F.max("other")).alias("is_leaf"),
    )
    should_merge = col("best.rank") < xxhash64(seed, "node")
    if depth % 2:
        should_merge = should_merge | col("is_leaf")
    parent = when(should_merge, col("best.other")).otherwise(col("node"))
    return neighbours.select("node", parent.alias("parent"))


def _solve_partitions(edges: DataFrame) -> DataFrame:
    def find_components(partition: pa.Table) -> pa.Table:
        endpoints = pa.concat_arrays(
            partition["a"].chunks + partition["b"].chunks
        ).dictionary_encode()
        nodes, (a, b) = endpoints.dictionary, endpoints.indices.to_numpy().reshape(
            2, -1
        )
        # Union-find: link each root to its smallest adjacent root, then compress paths.
        root = np.arange(len(nodes))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root[root] != root).any():
                root = root[root]
        return pa.table({"node": nodes, "component": nodes.take(root)})

    node_type = edges.schema["a"].dataType.simpleString()
    return edges.groupBy("part").applyInArrow(
        find_components, f"node {node_type}, component {node_type}"
    )
