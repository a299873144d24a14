"""Distributed connected components for graphs that may not fit in a single task.

Each iteration contracts the edges within each partition into stars, then applies the large-star and
small-star steps across partitions (Kiveris et al., 2014). The edge count never grows, and high-degree
nodes are handled with partial aggregation and a skew-aware join.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barlab.functions.formulas import project, aggregate_by
from barlab.llm.batches import limit_arrow_batch_size
from barlab.llm.tables import materialize
from barlab.operators.joins import skew_aware_join

EDGES_PER_TASK = 1_000_000
EDGE_SCHEMA = "node bigint, root bigint"


def connected_components(
    edges_df: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Given (``node``, ``root``) edges, return each node with its component's minimum ID as ``root``.

    The minimum node of each component has no row in the output.
    """
    limit_arrow_batch_size(edges_df.sparkSession)
    edges_df = materialize(edges_df, "links")
    num_partitions = max(1, ceil(edges_df.count() / links_per_task))
    while True:
        edges_df = materialize(
            edges_df.repartition(num_partitions).mapInArrow(
                _contract_local_components, EDGE_SCHEMA
            ),
            "stars",
        )
        if num_partitions == 1 or _is_star_forest(edges_df):
            return edges_df
        edges_df = _small_star(_large_star(edges_df))


def _contract_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Connect each node to the minimum node of its component within this partition."""
    edge_arrays = [
        np.stack([batch["node"].to_numpy(), batch["root"].to_numpy()])
        for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, node_indices = np.unique(
        np.concatenate(edge_arrays, axis=1), return_inverse=True
    )
    src, dst = node_indices.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (src != dst).any():
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        src, dst = parent[src], parent[dst]
    is_non_root = nodes[parent] != nodes
    yield pa.RecordBatch.from_pydict(
        {"node": nodes[is_non_root], "root": nodes[parent[is_non_root]]}
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check that every node with a root has exactly one and is not itself a root."""
    endpoints_df = project(edges_df, "node", has_root="true").union(
        edges_df.selectExpr("root", "false")
    )
    return (
        aggregate_by(endpoints_df, ["node"], unsettled="any(has_root) AND count(*) > 1")
        .filter("unsettled")
        .isEmpty()
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's root with that root's minimum neighbour, if it has a smaller one."""
    min_roots_df = aggregate_by(
        edges_df, ["node"], lowest="min(root)"
    ).withColumnRenamed("node", "root")
    return project(
        skew_aware_join(edges_df, min_roots_df, ["root"], "left"),
        "node",
        root="coalesce(lowest, root)",
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its other roots to its minimum root."""
    min_roots_df = aggregate_by(edges_df, ["node"], lowest="min(root)")
    joined_df = skew_aware_join(edges_df, min_roots_df, ["node"])
    return project(
        joined_df, node="IF(root = lowest, node, root)", root="lowest"
    ).distinct()
