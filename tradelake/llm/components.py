"""Connected components, computed locally within a task or distributed over an edge table of any size."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import cycle

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.operators.hot_keys import salted_join
from tradelake.sources.scratch import materialize


class UnionFind:
    """Union-find over node indices. Edges are batched so a dense component's edges are never all in memory."""

    def __init__(self, size: int):
        self._parents = np.arange(size)

    def linked(self, edge_batches: Iterable[np.ndarray]) -> UnionFind:
        """Union the endpoints of every edge. Each batch is an array with one edge per column."""
        for edges in edge_batches:
            while edges.size:
                edges = self._roots(edges)
                edges = edges[:, edges[0] != edges[1]]
                np.minimum.at(self._parents, edges.max(axis=0), edges.min(axis=0))
        return self

    def stars(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the non-root nodes and their roots. A root is the smallest node in its component."""
        nodes = np.arange(len(self._parents))
        roots = self._roots(nodes)
        return nodes[roots != nodes], roots[roots != nodes]

    def _roots(self, nodes: np.ndarray) -> np.ndarray:
        roots = self._parents[nodes]
        while ((grandparents := self._parents[roots]) != roots).any():
            self._parents[nodes] = roots = grandparents
        return roots


def connected_components(links: DataFrame) -> DataFrame:
    """Given edges with ``node`` > ``parent``, return each non-root node with its component's minimum as ``parent``.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), which never increase the edge count and
    converge in a logarithmic number of steps, even on a path graph. Each step is materialized to shared storage.
    """
    links = materialize(links.select("node", "parent").distinct())
    unchanged_steps = 0
    for step in cycle((_small_star, _large_star)):
        updated_df = step(links)
        if updated_df.filter("moved").isEmpty():
            unchanged_steps += 1
        else:
            links = materialize(updated_df.select("node", "parent").distinct())
            unchanged_steps = 0
        if unchanged_steps == 2:
            break
    return links


def _get_min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("parent").alias("lowest"))


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its other parents to the node's minimum parent."""
    joined_df = salted_join(
        links, _get_min_neighbours(links), ["node"], spread_by="parent"
    )
    return joined_df.selectExpr(
        "parent != lowest AS moved",
        "IF(moved, parent, node) AS node",
        "lowest AS parent",
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's minimum parent, if it has one."""
    grandparents_df = _get_min_neighbours(links).withColumnRenamed("node", "parent")
    joined_df = salted_join(
        links, grandparents_df, ["parent"], spread_by="node", how="left"
    )
    return joined_df.selectExpr(
        "node", "coalesce(lowest, parent) AS parent", "lowest IS NOT NULL AS moved"
    )
