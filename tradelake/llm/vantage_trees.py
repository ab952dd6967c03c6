"""Exact all-pairs search for 64-bit fingerprints within a Hamming distance, using vantage-point trees.

Each node splits its points into an inner and an outer branch by their distance from a vantage point. By the triangle
inequality, a close pair that straddles the boundary has its outer point within ``reach`` of it. Replicating this
overlap region to the inner branch therefore lets the branches be searched independently. The top of the tree
partitions the points into overlapping shards, one per task, and each task splits its shard further into small leaves.

On all 64 bits, the overlap would contain over half of the outer branch at every level. However, two fingerprints
within distance ``d`` are within ``d // 2`` on one of their 32-bit halves, where the overlap is much smaller, so each
half gets its own tree.

A large cluster of near-duplicates is so dense that even this overlap would contain most of it. In that case the tree
forks, applying the pigeonhole principle again: the varying bits are divided into ``d + 1`` bands, a close pair matches
exactly on at least one band, and a boundary on that band needs no overlap. As a result, no cluster is too dense to
split, and shard size does not grow with cluster size.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tradelake.llm.components import UnionFind
from tradelake.llm.sampling import bounded_sample
from tradelake.sources.executors import ship_library
from tradelake.sources.parallel import get_shuffle_partitions

MIN_SHARD_POINTS = 1_000
MAX_SHARD_POINTS = 500_000
# Sample size for fitting the top of the trees. The sample only affects shard balance, never the result.
SAMPLE_PER_SHARD, MAX_SAMPLE = 64, 4_000_000
# Points in a leaf are compared pairwise. Forks are expensive, so dense clusters use larger leaves.
LEAF_POINTS, TIGHT_LEAF_POINTS = 256, 4096

_HALVES = (np.uint64(0xFFFFFFFF), np.uint64(0xFFFFFFFF << 32))
_ALL_BITS = _HALVES[0] | _HALVES[1]
_VANTAGE_TRIALS = 4
# Maximum fraction of a node's points in its larger branch: to stop searching early, and to prefer a split to a fork.
_GOOD_SHARE, _USEFUL_SHARE = 0.65, 0.75
_COMPARISONS_AT_ONCE = 1 << 20


class Metric(NamedTuple):
    """Hamming distance over the bits in ``mask``, where ``reach`` is the maximum distance of a matching pair."""

    mask: np.uint64
    reach: int


# Candidate metrics for splitting a branch, smallest overlap first. The last two cover one half and all 64 bits.
Metrics = tuple[Metric, ...]


class Boundary(NamedTuple):
    metric: Metric
    vantage: np.uint64
    radius: int

    def sides(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return boolean masks for the inner and outer branches. Points in the overlap belong to both."""
        distances = np.bitwise_count((points ^ self.vantage) & self.metric.mask)
        return distances <= self.radius + self.metric.reach, distances > self.radius


class Node(NamedTuple):
    """A node at the top of the tree. Each branch is either another node or a shard ID.

    A node with a boundary has an inner and an outer branch. A fork has no boundary and replicates every point to
    all branches.
    """

    boundary: Boundary | None
    branches: list[Node | int]


class Sharding:
    """The top of the tree, split recursively until each shard has at most ``per_shard`` sample points."""

    def __init__(self, sample: np.ndarray, per_shard: int, max_distance: int):
        self._per_shard = per_shard
        self.metrics_of_shard: list[Metrics] = []
        full = Metric(_ALL_BITS, max_distance)
        self._root = Node(
            None,
            [
                self._grow(sample, (Metric(half, max_distance // 2), full))
                for half in _HALVES
            ],
        )

    def deal(self, points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Assign points to shards, yielding ``(shard_id, points)`` for each shard that receives any."""
        stack = [(self._root, points)]
        while stack:
            node, node_points = stack.pop()
            if not isinstance(node, Node):
                yield node, node_points
            elif node.boundary is None:
                stack += [(branch, node_points) for branch in node.branches]
            else:
                branch_masks = zip(node.branches, node.boundary.sides(node_points))
                stack += [
                    (branch, node_points[mask])
                    for branch, mask in branch_masks
                    if mask.any()
                ]

    def _grow(self, sample: np.ndarray, metrics: Metrics) -> Node | int:
        if len(sample) > self._per_shard:
            if boundary := _choose_boundary(sample, metrics):
                return Node(
                    boundary,
                    [
                        self._grow(sample[mask], metrics)
                        for mask in boundary.sides(sample)
                    ],
                )
            if forks := _choose_fork_metrics(sample, metrics):
                return Node(None, [self._grow(sample, fork) for fork in forks])
        self.metrics_of_shard.append(metrics)
        return len(self.metrics_of_shard) - 1


def find_close_pairs(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Return each pair of fingerprints within ``max_distance`` once, with ``node`` > ``parent``.

    The input ``fingerprint`` values must be distinct and non-null.
    """
    return _search_shards(fingerprints_df, max_distance, spanning=False).distinct()


def find_spanning_edges(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Return edges with the same connected components as ``find_close_pairs``, at most one per point and shard."""
    return _search_shards(fingerprints_df, max_distance, spanning=True)


def _search_shards(
    fingerprints_df: DataFrame, max_distance: int, spanning: bool
) -> DataFrame:
    spark = fingerprints_df.sparkSession
    ship_library(spark)
    num_points = fingerprints_df.count()
    points_per_partition = num_points // get_shuffle_partitions(spark)
    shard_size = min(MAX_SHARD_POINTS, max(MIN_SHARD_POINTS, points_per_partition))
    sample_size = min(MAX_SAMPLE, SAMPLE_PER_SHARD * num_points // shard_size)
    sample = _extract_points(
        bounded_sample(fingerprints_df.select("fingerprint"), sample_size).toArrow()
    )
    per_shard = max(1, shard_size * len(sample) // max(num_points, 1))
    sharding = spark.sparkContext.broadcast(Sharding(sample, per_shard, max_distance))

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for points in _rebatch_points(batches):
            shard_ids, shard_points = zip(*sharding.value.deal(points))
            columns = [
                np.repeat(shard_ids, list(map(len, shard_points))),
                np.concatenate(shard_points).view(np.int64),
            ]
            yield pa.record_batch(columns, ["shard", "fingerprint"])

    def search_shard(shard: pa.Table) -> pa.Table:
        signed = np.sort(shard["fingerprint"].to_numpy())
        pairs = _iter_local_pairs(
            signed.view(np.uint64),
            sharding.value.metrics_of_shard[shard["shard"][0].as_py()],
        )
        if spanning:
            node_idx, parent_idx = UnionFind(len(signed)).linked(pairs).stars()
        else:
            node_idx, parent_idx = np.concatenate(
                [np.empty((2, 0), np.int64), *pairs], axis=1
            )
        return pa.table({"node": signed[node_idx], "parent": signed[parent_idx]})

    sharded_df = fingerprints_df.select("fingerprint").mapInArrow(
        assign_shards, "shard bigint, fingerprint bigint"
    )
    return sharded_df.groupBy("shard").applyInArrow(
        search_shard, "node bigint, parent bigint"
    )


def _extract_points(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return rows["fingerprint"].to_numpy().view(np.uint64)


def _rebatch_points(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield points in roughly shard-sized batches to amortise the cost of traversing the top of the tree."""
    buffer = []
    for batch in batches:
        buffer.append(_extract_points(batch))
        if sum(map(len, buffer)) >= MAX_SHARD_POINTS:
            yield np.concatenate(buffer)
            buffer = []
    if any(map(len, buffer)):
        yield np.concatenate(buffer)


def _choose_boundary(points: np.ndarray, metrics: Metrics) -> Boundary | None:
    """Choose a well-balanced split, trying the metrics in order. Return None if the points are too dense to split."""
    best_boundary, best_size = None, len(points)
    for metric in metrics:
        # Without overlap no points are replicated, so any split is worthwhile.
        size_limit = _USEFUL_SHARE * len(points) if metric.reach else len(points)
        for vantage in points[:: max(1, len(points) // _VANTAGE_TRIALS)]:
            distances = np.bitwise_count((points ^ vantage) & metric.mask)
            cumulative_counts = np.cumsum(
                np.bincount(distances, minlength=65 + metric.reach)
            )
            branch_sizes = np.maximum(
                cumulative_counts[metric.reach :], len(points) - cumulative_counts[:65]
            )
            if branch_sizes.min() < min(best_size, size_limit):
                best_boundary = Boundary(metric, vantage, int(branch_sizes.argmin()))
                best_size = branch_sizes.min()
            if best_size <= _GOOD_SHARE * len(points):
                return best_boundary
    return best_boundary


def _choose_fork_metrics(points: np.ndarray, metrics: Metrics) -> list[Metrics]:
    """Return the metrics for each branch of a fork, such that the branches together cover every close pair.

    Return an empty list if so few bits vary that all pairs are close.
    """
    half, full = metrics[-2:]
    set_bit_counts = {
        1 << bit: np.count_nonzero(points & np.uint64(1 << bit)) for bit in range(64)
    }
    minority_counts = {
        bit: min(count, len(points) - count) for bit, count in set_bit_counts.items()
    }
    bits = sorted(filter(minority_counts.get, minority_counts), key=minority_counts.get)
    num_bands = full.reach + 1
    if len(bits) < num_bands:
        return []
    return [
        (Metric(np.uint64(sum(bits[band::num_bands])), 0), half, full)
        for band in range(num_bands)
    ]


def _iter_local_pairs(points: np.ndarray, metrics: Metrics) -> Iterator[np.ndarray]:
    """Yield close pairs as ``(2, n)`` index arrays, larger indices first. Pairs in an overlap are duplicated."""
    stack = [(np.arange(len(points)), metrics)]
    full = metrics[-1]
    while stack:
        indices, metrics = stack.pop()
        node_points = points[indices]
        if len(indices) > LEAF_POINTS and (
            boundary := _choose_boundary(node_points, metrics)
        ):
            stack += [(indices[mask], metrics) for mask in boundary.sides(node_points)]
            continue
        if len(indices) > TIGHT_LEAF_POINTS and (
            forks := _choose_fork_metrics(node_points, metrics)
        ):
            stack += [(indices, fork) for fork in forks]
            continue
        batch_size = max(1, _COMPARISONS_AT_ONCE // len(indices))
        for start in range(0, len(indices), batch_size):
            dists = np.bitwise_count(
                node_points[start : start + batch_size, None]
                ^ node_points[: start + batch_size]
            )
            row_idx, col_idx = np.divmod(
                np.flatnonzero(dists <= full.reach), dists.shape[1]
            )
            below_diagonal = row_idx + start > col_idx
            if below_diagonal.any():
                yield indices[
                    np.stack([row_idx[below_diagonal] + start, col_idx[below_diagonal]])
                ]
