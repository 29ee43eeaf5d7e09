"""Test k-core pruning and connected components against pure Python reference implementations."""

from collections import Counter

import pytest

from tallyrec.operators import graph
from tallyrec.plans import inputs
from tallyrec.plans import ratings as rating_plans
from tests.comparison import assert_rows_equal
from tests.samples import make_df, random_ratings, ratings


def compute_k_core(rows, threshold):
    while True:
        user_counts, item_counts = Counter(row[0] for row in rows), Counter(
            row[1] for row in rows
        )
        filtered_rows = [
            row
            for row in rows
            if min(user_counts[row[0]], item_counts[row[1]]) > threshold
        ]
        if len(filtered_rows) == len(rows):
            return [(*row, user_counts[row[0]], item_counts[row[1]]) for row in rows]
        rows = filtered_rows


def find_connected_components(rows):
    components = []
    for user, item, _ in rows:
        edge = {("user", user), ("item", item)}
        overlapping = [
            component for component in components if not component.isdisjoint(edge)
        ]
        components = [
            component for component in components if component.isdisjoint(edge)
        ] + [edge.union(*overlapping)]
    for component in components:
        items = [node_id for node_type, node_id in component if node_type == "item"]
        yield from (
            (*node, min(items), len(component) - len(items), len(items))
            for node in component
        )


def test_k_core_prunes_chain_and_counts_duplicate_rows(spark):
    chain = [(f"u{i}", f"i{i + offset}", 1.0) for i in range(4) for offset in (0, 1)]
    rows = chain + [("twice", "i0", 2.0)] * 2
    assert_rows_equal(
        graph.prune_to_core(ratings(spark, rows), 1), [("twice", "i0", 2.0, 2, 2)] * 2
    )


def test_k_core_can_be_empty(spark):
    assert_rows_equal(
        graph.prune_to_core(ratings(spark, random_ratings(1, 20, 20, 30)), 3), []
    )


def test_k_core_matches_reference_on_sample_data(spark, data_dir):
    expected = compute_k_core(inputs.train(spark, data_dir).collect(), 3)
    assert_rows_equal(rating_plans.prune_to_core(spark, data_dir), expected)


@pytest.mark.parametrize("remainder", [0, 10])
def test_connected_components_of_chain_star_and_isolated_node(spark, remainder):
    chain = [f"c{i:02}" for i in range(24)]
    star = [f"s{i}" for i in range(9)]
    edges = [*zip(chain, chain[1:]), *(("s5", node) for node in star), ("c03", "c02")]
    nodes_df = make_df(spark, [(node,) for node in (*chain, *star, "")], "node string")
    assert_rows_equal(
        graph.connected_components(
            nodes_df, make_df(spark, edges, "a string, b string"), remainder
        ),
        [
            *((node, "c00", 24) for node in chain),
            *((node, "s0", 9) for node in star),
            ("", "", 1),
        ],
    )


def test_user_and_item_with_same_id_are_distinct_nodes(spark):
    rows = [("x", "ｚ", 1.0), ("x", "𝒳", 1.0), ("x", "𝒳", 2.0), ("y", "x", 1.0)]
    assert_rows_equal(
        graph.rating_components(ratings(spark, rows)), find_connected_components(rows)
    )


def test_connected_components_match_reference_on_sample_data(spark, data_dir):
    expected = find_connected_components(inputs.train(spark, data_dir).collect())
    assert_rows_equal(rating_plans.rating_graph_components(spark, data_dir), expected)
