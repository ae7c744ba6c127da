import random
from collections import defaultdict

import pytest

from crmflow.operators.components import connected_components
from crmflow.settings import HOT_KEY_ROWS_SETTING
from tests.builders import make_df, collect_rows

rng = random.Random(2)
EDGES = [
    *[("chain", f"chain {n}", f"chain {n + 1}") for n in range(200)],
    *[("star", "hub", f"leaf {n}") for n in range(300)],
    *[("pairs", f"left {n}", f"right {n}") for n in range(50)],
    *[
        ("random", f"node {rng.randrange(150)}", f"node {rng.randrange(150)}")
        for _ in range(110)
    ],
    *[("loops", "self", "self")] * 2,
]


def brute_force_components(edges):
    component_by_node = {}
    for _, a, b in edges:
        merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, frozenset([b])
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


@pytest.mark.parametrize("edges_per_task", [1000, 20])
def test_components_with_and_without_contraction(spark, configure, edges_per_task):
    configure({HOT_KEY_ROWS_SETTING: edges_per_task})
    edges_df = make_df(spark, "scope string, a string, b string", EDGES)
    assignments = collect_rows(connected_components(edges_df))
    nodes_by_component = defaultdict(set)
    for node, component in assignments:
        nodes_by_component[component].add(node)
    assert len(assignments) == len(dict(assignments))
    assert set(map(frozenset, nodes_by_component.values())) == brute_force_components(
        EDGES
    )
    assert all(component in nodes for component, nodes in nodes_by_component.items())
