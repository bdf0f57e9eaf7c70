"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
is logarithmic in the length of the longest chain. A node's neighbours are only ever aggregated, so a
high-degree node with millions of edges is never collected into one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.operators.lookup import lookup
from closebell.storage.scratch import materialise

EDGES_PER_TASK = 500_000


def connected_components(
    input_edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each connected ``node`` to its component's ``root``, the smallest node in the component.

    ``input_edges`` holds undirected edges as two columns of the same type, string or integer. Roots have
    no output row, and self-loops and edges with a null endpoint are ignored. Between iterations each task
    applies path compression to ``links_per_task`` edges at a time, which does not change the result.
    """
    edges = input_edges.toDF("node", "root").filter("node != root")
    while True:
        edges = _contract_edges(materialise(edges, "links"), links_per_task)
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge edges into an in-memory union-find array that labels each node with the smallest node in its component."""
    while (labels_differ := labels[left] != labels[right]).any():
        endpoint_labels = labels[left[labels_differ]], labels[right[labels_differ]]
        left = np.maximum(*endpoint_labels)
        right = np.minimum(*endpoint_labels)
        labels = labels.copy()
        np.minimum.at(labels, left, right)
        while not np.array_equal(labels[labels], labels):
            labels = labels[labels]
    return labels


def _contract_edges(edges: DataFrame, links_per_task: int) -> DataFrame:
    coalesced = edges.coalesce(edges.count() // links_per_task + 1)
    return materialise(
        coalesced.mapInArrow(
            partial(_combine_edge_batches, links_per_task), edges.schema
        ).distinct(),
        "links",
    )


def _combine_edge_batches(
    limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        for start in range(0, len(batch), limit):
            buffer.append(batch.slice(start, limit))
            if sum(map(len, buffer)) >= limit:
                yield _to_star_edges(pa.concat_batches(buffer))
                buffer = []
    if buffer:
        yield _to_star_edges(pa.concat_batches(buffer))


def _to_star_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Connect each node to the smallest node reachable within this batch, acting as a map-side combiner."""
    endpoints = pa.concat_arrays(edges.columns)
    nodes = endpoints.unique().sort()
    node_indices = np.arange(len(nodes))
    labels = merge_labels(
        node_indices, *pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
    )
    return pa.record_batch({"node": nodes, "root": nodes.take(labels)}).filter(
        labels != node_indices
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum of that endpoint and its neighbours."""
    min_neighbours = edges.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("lowest")
    )
    return lookup(edges, min_neighbours, "root", "left").selectExpr(
        "node", "coalesce(lowest, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of those neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    return lookup(edges, min_neighbours, "node").selectExpr(
        "IF(root = lowest, node, root) AS node", "lowest AS root"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (name, has_root)"
    )
    return (
        endpoints.groupBy("name")
        .agg(F.expr("bool_or(has_root) AND count(*) > 1 AS open"))
        .filter("open")
        .isEmpty()
    )
