"""Hamming-distance similarity join for 64-bit fingerprints, implemented as a self-join of their binary trie.

The trie is traversed in pairs of nodes at the same depth. Descending to children with different bits adds one to
the pair's distance, and a pair that exceeds the threshold is pruned along with its descendants. Spark traverses
the top of the trie as a DataFrame of node pairs, a few levels per join, until both nodes of a pair are small. A
single task then finishes that pair. Dense regions of the trie are therefore split as many times as needed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    lit,
    shiftrightunsigned,
    struct,
)

from plyhouse.llm import arrays
from plyhouse.llm.corpus import map_batches
from plyhouse.runtime import literal_table, materialize_with_metrics

_BITS = 64
_LEVELS_PER_JOIN = 4
_PAIRS_PER_BATCH = 1 << 15


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, max_node_size: int = 1 << 16
) -> DataFrame:
    """Return ``node, neighbour`` edges with the same connected components as all pairs within ``max_distance`` bits.

    ``fingerprints`` must be a materialized table of distinct ``fingerprint`` values. Each task processes trie nodes
    of at most ``max_node_size`` fingerprints, finds all matching pairs, and emits only their spanning forest.
    """
    frontier = literal_table(
        fingerprints.sparkSession, [(0, 0)], "first bigint, second bigint"
    )
    small_pairs = []
    for depth in range(_LEVELS_PER_JOIN, _BITS + 1, _LEVELS_PER_JOIN):
        members = fingerprints.select(
            "fingerprint",
            shiftrightunsigned("fingerprint", _BITS - depth).alias("node"),
        )
        nodes = members.groupBy("node").agg(
            (count("*") <= max_node_size).alias("is_small")
        )
        pairs, small_count, large_count = materialize_with_metrics(
            _expand_frontier(frontier, nodes, max_distance),
            count_if("is_small"),
            count_if(~col("is_small")),
        )
        if small_count or not large_count:
            small_members = (
                members.join(nodes.filter("is_small"), "node", "left_semi")
                if large_count
                else members
            )
            by_node = small_members.groupBy("node").agg(collect_list("fingerprint"))
            joined = pairs.filter("is_small").join(
                by_node.toDF("first", "firsts"), "first"
            )
            small_pairs.append(
                joined.join(by_node.toDF("second", "seconds"), "second").withColumn(
                    "depth", lit(depth)
                )
            )
        if not large_count:
            break
        frontier = pairs.filter("NOT is_small")

    def find_partition_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in batches:
            sizes = sum(
                pc.list_value_length(batch[side]).to_numpy()
                for side in ("firsts", "seconds")
            )
            for batch_slice in arrays.batch_slices(sizes, max_node_size):
                yield _Subtries(batch[batch_slice]).spanning_forest(max_distance)

    edges = (
        map_batches(pairs, find_partition_edges, "node bigint, neighbour bigint")
        for pairs in small_pairs
    )
    return reduce(DataFrame.union, edges)


def _expand_frontier(
    frontier: DataFrame, nodes: DataFrame, max_distance: int
) -> DataFrame:
    """Return the pairs of existing descendants within ``max_distance``. A node's id is its bit prefix."""

    def select_descendants(side: str) -> DataFrame:
        parent: Column = shiftrightunsigned("node", _LEVELS_PER_JOIN)
        return nodes.select(
            parent.alias(side), struct("node", "is_small").alias(f"{side}_child")
        )

    return (
        frontier.join(select_descendants("first"), "first")
        .join(select_descendants("second"), "second")
        .filter("first <> second OR first_child.node <= second_child.node")
        .filter(f"bit_count(first_child.node ^ second_child.node) <= {max_distance}")
        .selectExpr(
            "first_child.node AS first",
            "second_child.node AS second",
            "first_child.is_small AND second_child.is_small AS is_small",
        )
    )


class _Subtries:
    """The subtries rooted at a batch of same-depth node pairs. Each node is a range of the sorted fingerprints."""

    def __init__(self, pairs: pa.RecordBatch):
        self._depth = pairs["depth"][0].as_py()
        fingerprints = np.concatenate(
            [pairs[side].flatten().to_numpy() for side in ("firsts", "seconds")]
        )
        self._leaves = np.sort(fingerprints.view(np.uint64))
        self._leaves = self._leaves[arrays.changes(self._leaves)]
        prefixes = self._leaves >> (_BITS - self._depth)
        prefixes = prefixes[arrays.changes(prefixes)]
        self._roots = [
            np.searchsorted(prefixes, pairs[side].to_numpy().view(np.uint64))
            for side in ("first", "second")
        ]
        self._root_errors = np.bitwise_count(
            prefixes[self._roots[0]] ^ prefixes[self._roots[1]]
        )
        self._levels: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def _level(self, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Return, per node at ``depth``, its leaf if it has exactly one and its child for each bit; -1 means none."""
        if depth not in self._levels:
            is_start = arrays.changes(self._leaves >> (_BITS - depth))
            node_starts = np.flatnonzero(is_start)
            child_prefixes = self._leaves >> max(_BITS - depth - 1, 0)
            child_starts = np.flatnonzero(arrays.changes(child_prefixes))
            children = np.full((2, len(node_starts)), -1, np.int32)
            children[
                child_prefixes[child_starts] & 1, np.cumsum(is_start[child_starts]) - 1
            ] = np.arange(len(child_starts))
            single_leaf = np.where(
                np.diff(node_starts, append=len(is_start)) == 1, node_starts, -1
            ).astype(np.int32)
            self._levels[depth] = single_leaf, children
        return self._levels[depth]

    def close_leaves(
        self, max_distance: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all leaf pairs within ``max_distance``. Depth-first traversal limits the number of pending pairs."""
        stack = [(self._depth, *self._roots, self._root_errors)]
        while stack:
            depth, *pairs = stack.pop()
            if len(pairs[0]) > _PAIRS_PER_BATCH:
                stack.append((depth, *(column[_PAIRS_PER_BATCH:] for column in pairs)))
            first, second, distances = (column[:_PAIRS_PER_BATCH] for column in pairs)
            single_leaf, children = self._level(depth)

            # Two single-leaf nodes cannot branch further, so compare their fingerprints directly.
            src = single_leaf.take(first)
            dst = single_leaf.take(second)
            done = (src >= 0) & (dst >= 0)
            src, dst = src[done], dst[done]
            is_match = (src != dst) & (
                np.bitwise_count(self._leaves[src] ^ self._leaves[dst]) <= max_distance
            )
            yield src[is_match], dst[is_match]

            left, right, branches = (
                children.take(first, axis=1),
                children.take(second, axis=1),
                [],
            )
            may_differ = ~done & (distances < max_distance)
            for a, b, allowed in (
                (0, 0, ~done),
                (1, 1, ~done),
                (0, 1, may_differ),
                (1, 0, may_differ & (distances > 0)),
            ):
                rows = np.flatnonzero(allowed & (left[a] >= 0) & (right[b] >= 0))
                branches.append(
                    (left[a][rows], right[b][rows], distances[rows] + (a ^ b))
                )
            if any(len(branch[0]) for branch in branches):
                stack.append((depth + 1, *map(np.concatenate, zip(*branches))))

    def spanning_forest(self, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
        """Use union-find to link each non-root fingerprint to the smallest one in its local connected component."""
        roots = np.arange(len(self._leaves))
        for src, dst in self.close_leaves(max_distance):
            while (unmerged := roots[src] != roots[dst]).any():
                src = roots[src[unmerged]]
                dst = roots[dst[unmerged]]
                np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
                while (roots[roots] != roots).any():
                    roots = roots[roots]
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        fingerprints = self._leaves.view(np.int64)
        return fingerprints[non_roots], fingerprints[roots[non_roots]]
