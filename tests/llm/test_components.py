"""Tests that the number of graph contraction steps depends on component diameter, not size."""

from unittest import mock

from playstrata.llm import components


def test_large_star_graphs_converge_within_two_steps(spark):
    star_edges = spark.range(3, 30_000).selectExpr("id % 3 AS a", "id AS b")
    step_spy = mock.Mock(wraps=components._lowest_neighbours)
    with mock.patch.object(components, "_lowest_neighbours", step_spy):
        roots = components.connected_components(star_edges).collect()
    assert step_spy.call_count <= 2
    assert sorted(node for node, _ in roots) == list(range(30_000))
    assert (
        len({(node % 3, root) for node, root in roots})
        == len({root for _, root in roots})
        == 3
    )
