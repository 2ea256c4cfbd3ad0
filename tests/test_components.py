import numpy as np
import pytest

from marquee.functions.graphs import label_components
from marquee.operators import components
from tests.support import create_dataframe


def test_shuffled_chain_is_labelled_with_smallest_node():
    chain = np.random.default_rng(0).permutation(100_000) - 7
    nodes, roots = label_components(chain[1:], chain[:-1])
    assert len(nodes) == len(chain) and set(roots) == {-7}


@pytest.mark.parametrize("most_in_a_task", [1000, 20])
def test_chains_stars_and_cycles_form_separate_components(
    spark, monkeypatch, most_in_a_task
):
    monkeypatch.setattr(components, "MAX_LINKS_IN_A_TASK", most_in_a_task)
    chain = [(n, n + 1) for n in range(200)]
    star = [(300, n) for n in range(301, 400)]
    edges_df = create_dataframe(
        spark, "a BIGINT, b BIGINT", [*chain, *star, (-1, -1), (-3, -2), (-2, -3)]
    )
    nodes_by_component = {}
    for node, component in sorted(components.connected_components(edges_df).collect()):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(nodes_by_component.values()) == [
        [-3, -2],
        [-1],
        list(range(201)),
        list(range(300, 400)),
    ]
    assert all(component in nodes for component, nodes in nodes_by_component.items())
