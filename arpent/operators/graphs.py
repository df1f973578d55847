"""Graph algorithms on edge DataFrames with `src` and `dst` columns. Each runs to convergence."""

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arpent.operators.scratch import materialize, materialize_with_count
from arpent.operators.skew import grid_join, lookup_join, max_group_rows

# A task runs union-find whenever it has buffered more than this many edges.
_EDGES_PER_MERGE = 2_000_000


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return every edge in both directions, dropping self-loops."""
    src, dst = F.col("src"), F.col("dst")
    return edges.where(src != dst).select(
        F.stack(F.lit(2), src, dst, dst, src).alias("src", "dst")
    )


def connected_components(edges: DataFrame, seed: int = 0) -> DataFrame:
    """Label each `node` with its `component`, identified by an arbitrary member node.

    Nodes with only self-loops are omitted. Each task computes local components from the edges in
    its partition. Local components that share a node form a contracted graph, which is solved
    recursively. Roots are chosen by hash, so the graph shrinks by a constant factor at each step
    regardless of node numbering, until it fits in a single task.
    """
    edges, n_edges = materialize_with_count(edges.where(F.col("src") != F.col("dst")))
    if n_edges <= min(max_group_rows(edges.sparkSession), _EDGES_PER_MERGE):
        return materialize(
            _find_local_components(edges.coalesce(1), seed).toDF("node", "component")
        )
    # Rebalancing co-locates each node's edges, but splits those of high-degree nodes.
    local_components = materialize(
        _find_local_components(symmetrize_edges(edges).hint("rebalance", "src"), seed)
    )
    labels = materialize(
        local_components.groupBy("node").agg(F.min("root").alias("component"))
    )
    contracted_edges = (
        local_components.join(labels, "node")
        .select("root", "component")
        .toDF("src", "dst")
        .distinct()
    )
    merged_labels = connected_components(contracted_edges, seed + 1).toDF(
        "component", "merged"
    )
    return materialize(
        lookup_join(labels, merged_labels, ["component"], "left").select(
            "node", F.coalesce("merged", "component").alias("component")
        )
    )


def _find_local_components(edges: DataFrame, seed: int) -> DataFrame:
    """Run union-find on each chunk of edges and return one `root` per `node` per chunk."""

    def read_chunk(batches: Iterator[pd.DataFrame]) -> list[pd.DataFrame]:
        chunk, n_edges = [], 0
        for batch in batches:
            chunk.append(batch)
            if (n_edges := n_edges + len(batch)) > _EDGES_PER_MERGE:
                break
        return chunk

    def run_union_find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        while chunk := read_chunk(batches):
            edges_pdf = pd.concat(chunk)
            endpoints, nodes = pd.factorize(
                np.concatenate([edges_pdf["src"], edges_pdf["dst"]])
            )
            hash_order = np.argsort(
                pd.util.hash_array(pd.util.hash_array(nodes) + np.uint64(seed))
            )
            nodes = nodes[hash_order]
            endpoints = np.argsort(hash_order)[endpoints].reshape(2, -1)
            root = np.arange(len(nodes))
            while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
                np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
                while (root != root[root]).any():
                    root = root[root]
                endpoints = root[endpoints]
            yield pd.DataFrame({"node": nodes, "root": nodes[root]})

    node_type = edges.schema["src"].dataType.simpleString()
    return edges.mapInPandas(run_union_find, f"node {node_type}, root {node_type}")


def transitive_closure(edges: DataFrame) -> DataFrame:
    """Return every reachable (`src`, `dst`) pair with its shortest path length in `hops`.

    A node on a cycle is reachable from itself. Each iteration doubles the maximum path length, so
    a chain of a thousand edges takes ten iterations. Only newly found paths are materialized.
    """
    path_dfs = [
        materialize(edges.select("src", "dst").distinct().withColumn("hops", F.lit(1)))
    ]
    max_hops = 1
    while not (
        longest_paths := path_dfs[-1].where(F.col("hops") == max_hops)
    ).isEmpty():
        paths = reduce(DataFrame.unionByName, path_dfs)
        prefixes = longest_paths.select("src", F.col("dst").alias("via"))
        suffixes = paths.select(
            F.col("src").alias("via"), "dst", (F.col("hops") + max_hops).alias("hops")
        )
        extended_paths = grid_join(prefixes, suffixes, ["via"]).drop("via")
        shortest_paths = (
            paths.unionByName(extended_paths)
            .groupBy("src", "dst")
            .agg(F.min("hops").alias("hops"))
        )
        path_dfs.append(materialize(shortest_paths.where(F.col("hops") > max_hops)))
        max_hops *= 2
    return reduce(DataFrame.unionByName, path_dfs)


def propagate_values_bfs(
    seeds: DataFrame, edges: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Propagate each seed's `value` breadth-first over undirected edges, separately per group.

    Seeds have `ring` 0. For any other reachable `node`, `ring` is its BFS depth and `value` is the
    mean value of its neighbours at the previous depth.
    """
    neighbours = materialize(symmetrize_edges(edges).distinct())
    levels = [
        materialize(seeds.select(*group_keys, "node", "value", F.lit(0).alias("ring")))
    ]
    while not levels[-1].isEmpty():
        reached = (
            levels[-1]
            .join(neighbours, F.col("node") == F.col("src"))
            .select(*group_keys, F.col("dst").alias("node"), "value", F.col("ring") + 1)
        )
        # A neighbour of the frontier is either in one of the last two levels or unvisited.
        levels.append(
            materialize(
                reduce(DataFrame.union, [*levels[-2:], reached])
                .groupBy(*group_keys, "node")
                .agg(F.avg("value").alias("value"), F.min("ring").alias("ring"))
                .where(F.col("ring") == len(levels))
            )
        )
    return reduce(DataFrame.union, levels)
