"""Connected components of a graph of any size, by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from terrasift.llm.scratch import materialise
from terrasift.llm.workers import ship_library

# Contract the graph until at most this many edges (about 2 MB) remain, then finish in a single task.
MAX_TASK_EDGES = 100_000


def connected_components(
    edges: DataFrame, max_task_edges: int = MAX_TASK_EDGES
) -> DataFrame:
    """Map each ``node`` to a representative node of its ``component``.

    ``edges`` must be materialised and have the long columns ``a`` and ``b``.

    Each iteration merges every node into its minimum neighbour, which removes a constant fraction of the nodes for any
    graph topology. The first iteration compares node ids, which immediately collapses all stars centred on a minimum
    node; later iterations compare reseeded hashes. High-degree nodes are partially aggregated on the map side, and the
    joins are between plain shuffles, so adaptive query execution can split skewed partitions.
    """
    mappings: list[DataFrame] = []
    while not mappings or edges.count() > max_task_edges:
        priority = xxhash64("b", lit(len(mappings))) if mappings else col("b")
        adjacency = edges.withColumn("node", explode(array("a", "b"))).withColumn(
            "b", explode(array("a", "b"))
        )
        mapping = materialise(
            adjacency.groupBy("node").agg(min_by("b", priority).alias("component"))
        )
        contracted = _relabel_nodes(
            _relabel_nodes(edges, "a", mapping), "b", mapping
        ).where("a != b")
        edges = materialise(
            contracted.select(
                least("a", "b").alias("a"), greatest("a", "b").alias("b")
            ).distinct()
        )
        mappings.append(mapping)

    ship_library(edges.sparkSession)
    components = edges.repartition(1).mapInArrow(
        _label_nodes, "node long, component long"
    )
    for mapping in reversed(mappings):
        components = materialise(_relabel_nodes(mapping, "component", components))
    return components


def label_local_components(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label nodes 0 to ``n_nodes - 1`` of an in-memory graph with the minimum node id of their component."""
    labels = np.arange(n_nodes)
    while (differs := labels[src] != labels[dst]).any():
        src = labels[src[differs]]
        dst = labels[dst[differs]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def _relabel_nodes(df: DataFrame, node_col: str, mapping: DataFrame) -> DataFrame:
    lookup = mapping.select(
        col("node").alias(node_col), col("component").alias("new_name")
    )
    return (
        df.join(lookup, node_col, "left")
        .withColumn(node_col, coalesce("new_name", node_col))
        .select(*df.columns)
    )


def _label_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = np.concatenate(
        [np.empty((2, 0), np.int64), *([batch["a"], batch["b"]] for batch in batches)],
        axis=1,
    )
    nodes, indices = np.unique(endpoints.ravel(), return_inverse=True)
    yield pa.record_batch(
        {
            "node": nodes,
            "component": nodes[
                label_local_components(len(nodes), *indices.reshape(2, -1))
            ],
        }
    )
