import random
from collections import defaultdict

import pytest

from arpent.operators import graphs
from arpent.operators.graphs import (
    connected_components,
    transitive_closure,
    propagate_values_bfs,
)
from arpent.plans.parcels import parcel_ancestor_sales
from arpent.sources.tables import create_local_table
from tests.examples import make_lines_df
from tests.support import as_if_huge, assert_same_rows, record_calls, settings


def make_edges_df(spark, pairs, node_type="bigint"):
    return create_local_table(spark, {"src": node_type, "dst": node_type}, pairs)


def bfs_distances(start, pairs) -> dict:
    """Return the hop count to each reachable node, including `start` only if it is on a cycle."""
    hops, frontier = {}, {start}
    for distance in range(1, len(pairs) + 1):
        frontier = {dst for src, dst in pairs if src in frontier} - set(hops)
        if not frontier:
            break
        hops |= dict.fromkeys(frontier, distance)
    return hops


@pytest.mark.parametrize(
    ("kind", "name"), [("bigint", lambda n: 2**60 + n), ("string", str)]
)
def test_connected_components_on_chain_star_and_random_graphs(
    spark, monkeypatch, kind, name
):
    monkeypatch.setattr(graphs, "_EDGES_PER_MERGE", 200)
    rng = random.Random(0)
    chain_edges = [(n, n + 1) for n in range(400)]
    star_edges = [(1000, 1001 + n) for n in range(400)]
    random_edges = [tuple(rng.sample(range(2000, 2300), 2)) for _ in range(150)]
    pairs = [(name(a), name(b)) for a, b in chain_edges + star_edges + random_edges]
    small_batches = settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}
    )
    with as_if_huge(spark), small_batches:
        rows = connected_components(
            make_edges_df(spark, [*pairs, (name(-5), name(-5))], kind)
        ).collect()

    nodes_by_component = defaultdict(set)
    for node, component in rows:
        nodes_by_component[component].add(node)
    symmetric_edges = pairs + [(b, a) for a, b in pairs]
    assert len(rows) == len({node for pair in pairs for node in pair})
    assert all(
        nodes == set(bfs_distances(root, symmetric_edges))
        for root, nodes in nodes_by_component.items()
    )


def test_shortest_paths_through_long_chains_and_cycles(spark):
    pairs = [(n, n + 1) for n in range(40)] + [
        (3, 9),
        (20, 17),
        (50, 5),
        (50, 5),
        (51, 5),
    ]
    sources = {src for src, _ in pairs}
    expected = [
        (src, *path) for src in sources for path in bfs_distances(src, pairs).items()
    ]
    with as_if_huge(spark, max_group_rows=1):
        assert_same_rows(transitive_closure(make_edges_df(spark, pairs)), expected)


def test_bfs_propagation_averages_previous_frontier_per_layer(spark):
    edges = make_edges_df(
        spark, [(1, 3), (3, 1), (3, 2), (3, 4), (2, 5), (5, 3), (4, 4), (8, 9)]
    )
    schema = {"layer": "string", "node": "bigint", "value": "double"}
    seeds = create_local_table(
        spark, schema, [("a", 1, 10.0), ("a", 2, 30.0), ("b", 9, 7.0)]
    )
    assert_same_rows(
        propagate_values_bfs(seeds, edges, ["layer"]).filter("ring > 0"),
        [("a", 3, 20.0, 1), ("a", 5, 30.0, 1), ("a", 4, 20.0, 2), ("b", 8, 7.0, 1)],
    )


def test_ancestor_sales_on_long_chain_with_skewed_ancestor(spark, monkeypatch):
    edges = make_edges_df(spark, [(f"P{n + 1}", f"P{n}") for n in range(999)], "string")
    sold_parcels = [*range(1000), *[10] * 500]
    lines = make_lines_df(spark, [{"id_parcelle": f"P{n}"} for n in sold_parcels])
    materialize_calls = record_calls(monkeypatch, graphs, "materialize")
    with as_if_huge(spark, max_group_rows=400):
        result = parcel_ancestor_sales(
            lines, edges.toDF("id_parcelle", "ancien_id_parcelle")
        )
        assert_same_rows(
            result.drop("last_sale_date"),
            [(f"P{n}", n, 1, n, n + 500 * (n > 10)) for n in range(1, 1000)],
        )
    assert sum(paths.count() for (paths,) in materialize_calls) == 999 * 1000 // 2


def test_ancestor_paths_are_computed_once_for_sibling_parcels(spark, monkeypatch):
    pairs = [(f"P{n + 1}", f"P{n}") for n in range(6)] + [
        (f"L{n}", "P6") for n in range(2000)
    ]
    edges = make_edges_df(
        spark, [*pairs, ("L7", "P6"), ("J", "P6"), ("J", "P0")], "string"
    )
    lines = make_lines_df(
        spark, [{"id_parcelle": parcel} for parcel in ("P2", "P6", "L0")]
    )
    materialize_calls = record_calls(monkeypatch, graphs, "materialize")
    with as_if_huge(spark, max_group_rows=400):
        result = parcel_ancestor_sales(
            lines, edges.toDF("id_parcelle", "ancien_id_parcelle")
        )
        assert_same_rows(
            result.drop("last_sale_date"),
            [(f"P{n}", n, 1, n, int(n > 2)) for n in range(1, 7)]
            + [(f"L{n}", 7, 1, 7, 2) for n in range(2000)]
            + [("J", 7, 1, 6, 2)],
        )
    assert (
        sum(paths.count() for (paths,) in materialize_calls) == sum(range(1, 7)) + 7 + 7
    )
