"""Distributed connected components for graphs that do not fit on one machine.

Alternates large-star and small-star steps, as in Kiveris et al., "Connected Components in MapReduce
and Beyond" (2014). Between steps, each task locally contracts the edges in its partition.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from tiffin.execution import pinned
from tiffin.operators.joins import salted_join
from tiffin.shipping import ship_library

EDGES_SCHEMA = "node bigint, parent bigint"
EDGES_PER_TASK = 1_000_000


class UnionFind:
    """Disjoint sets over the values of an array, with vectorized unions."""

    def __init__(self, values: np.ndarray):
        self._nodes, self._node_at = np.unique(values, return_inverse=True)
        self._roots = np.arange(len(self._nodes))

    def join(self, left_indices: np.ndarray, right_indices: np.ndarray) -> None:
        """Union the sets of the values at each pair of indices into the input array."""
        left = self._node_at[left_indices]
        right = self._node_at[right_indices]
        while (disjoint := self._roots[left] != self._roots[right]).any():
            left = self._roots[left[disjoint]]
            right = self._roots[right[disjoint]]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self._roots[self._roots], self._roots
            ):
                self._roots = grandparents

    def links(self) -> pa.RecordBatch:
        """Return an edge from each non-root value to its root, the smallest value in its set."""
        parents = self._nodes[self._roots]
        is_child = parents != self._nodes
        return pa.record_batch(
            {"node": self._nodes[is_child], "parent": parents[is_child]}
        )


def find_component_roots(
    edges_df: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return one edge from each node to its root, the smallest node in its component.

    Input and output use ``EDGES_SCHEMA``, and roots have no row of their own. Each task holds about
    ``links_per_task`` edges at a time, and joins on high-degree nodes are salted, so components can
    be of any size.
    """
    ship_library(edges_df.sparkSession)
    edges_df = pinned(edges_df.distinct())
    # The edge count never grows, so this partition count is enough for every step.
    num_partitions = edges_df.count() // links_per_task + 1

    def contract_partitions(df: DataFrame) -> DataFrame:
        contract = partial(_contract_edges, most=links_per_task)
        return pinned(df.repartition(num_partitions).mapInArrow(contract, EDGES_SCHEMA))

    node = col("node")
    parent = col("parent")
    min_parent = col("lowest")
    small_star = when(parent == min_parent, node).otherwise(parent), min_parent
    large_star = node, coalesce(min_parent, parent)
    edges_df = contract_partitions(edges_df)
    while not _is_star_forest(edges_df):
        for join_key, step in (("node", small_star), ("parent", large_star)):
            rewired_df = (
                _with_min_parent(edges_df, join_key)
                .select(*step)
                .toDF("node", "parent")
            )
            edges_df = contract_partitions(rewired_df.distinct())
    return edges_df


def _with_min_parent(edges_df: DataFrame, join_key: str) -> DataFrame:
    min_df = edges_df.groupBy(col("node").alias(join_key)).agg(
        F.min("parent").alias("lowest")
    )
    return salted_join(edges_df, min_df, join_key, spread_by=edges_df.columns)


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints_df = edges_df.select(
        posexplode(array("parent", "node")).alias("is_child", "end")
    )
    unresolved = (F.max("is_child") == 1) & (count("*") > 1)
    return (
        endpoints_df.groupBy("end")
        .agg(unresolved.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )


def _contract_edges(
    batches: Iterator[pa.RecordBatch], most: int
) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= most:
            yield _contract_to_stars(pa.concat_batches(buffer))
            buffer = []
    if buffer:
        yield _contract_to_stars(pa.concat_batches(buffer))


def _contract_to_stars(edges: pa.RecordBatch) -> pa.RecordBatch:
    union_find = UnionFind(
        np.concatenate([column.to_numpy() for column in edges.columns])
    )
    indices = np.arange(len(edges))
    union_find.join(indices, indices + len(edges))
    return union_find.links()
