"""Feature binning that packs training rows into uint8 blocks, compact enough to rescan at every tree level."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import approx_count_distinct, col, lit, raise_error, when

from terrasift.columns import LABEL
from terrasift.functions.randomness import random_bits, uniform
from terrasift.learning.workers import settle_worker
from terrasift.shipping import ship_source

Item = TypeVar("Item")

# Sized so that a block's temporary arrays fit in the CPU cache.
BLOCK_ROWS = 65_536
_MIN_SAMPLE_ROWS = 10_000


class Block(NamedTuple):
    """A block of binned training rows.

    ``cells`` is a feature-major matrix of ``2 * bin + label`` values. ``name`` is the (partition, block index) pair
    used to seed row sampling.
    """

    name: tuple[int, int]
    cells: np.ndarray


def compute_bin_edges(
    examples: DataFrame, class_weights: Sequence[float], n_bins: int, seed: int
) -> list[np.ndarray]:
    """Compute the bin edges for each feature.

    As in MLlib, the edges are weighted quantiles of a sample of about ``max(n_bins**2, 10_000)`` rows. Sampling is
    keyed on the row hash in the ``order`` column, so it does not depend on partitioning or row order.
    """
    n_distinct = examples.agg(approx_count_distinct("order")).first()[0]
    is_sampled = uniform(random_bits(col("order"), "bins", seed), 0, n_distinct) < max(
        n_bins**2, _MIN_SAMPLE_ROWS
    )
    sample = (
        examples.where(is_sampled)
        .groupBy("values", col(LABEL).cast("int").alias(LABEL))
        .count()
        .toArrow()
    )
    labels = sample[LABEL].to_numpy()
    counts = sample["count"].to_numpy()

    def compute_feature_edges(values: np.ndarray) -> np.ndarray:
        distinct, inverse = np.unique(values, return_inverse=True)
        upper_idx = np.arange(1, min(len(distinct), n_bins))
        if len(distinct) > n_bins:
            weights = sum(
                np.bincount(inverse, counts * (labels == label)) * class_weights[label]
                for label in (0, 1)
            )
            quantile_idx = np.searchsorted(
                weights.cumsum() - weights / 2,
                upper_idx * weights.sum() / n_bins,
                "right",
            )
            # Shift quantiles that land on the same frequent value to subsequent values to avoid duplicate edges.
            upper_idx = (
                np.maximum.accumulate(np.maximum(quantile_idx - upper_idx, 0))
                + upper_idx
            )
            upper_idx = upper_idx[upper_idx < len(distinct)]
        return distinct[upper_idx - 1] / 2 + distinct[upper_idx] / 2

    return [
        compute_feature_edges(values)
        for values in to_feature_major(sample["values"].combine_chunks())
    ]


def build_binned_blocks(
    examples: DataFrame, edges: Sequence[np.ndarray], n_partitions: int
) -> RDD[Block]:
    """Bin all rows, partition and sort them by content, and pack them into blocks.

    Binning runs before the repartition to reduce shuffle size.
    """
    ship_source(examples.sparkSession)
    label = when(col(LABEL).isin(0, 1), col(LABEL)).otherwise(
        raise_error(lit("labels must be 0 or 1"))
    )
    return (
        examples.select("order", "values", label.cast("int").alias(LABEL))
        .mapInArrow(partial(_bin_rows, edges), "order long, cells binary")
        .repartition(n_partitions, "order")
        .sortWithinPartitions("order", "cells")
        .select("cells")
        .mapInArrow(partial(_pack_blocks, len(edges)), "cells binary")
        .rdd.mapPartitionsWithIndex(partial(_decode_blocks, len(edges)))
    )


def batch_by_size(
    items: Iterable[Item], size_fn: Callable[[Item], int], target_size: int
) -> Iterator[list[Item]]:
    """Group consecutive ``items`` into batches, yielding each once its total size reaches ``target_size``."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        if (batch_size := batch_size + size_fn(item)) >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def by_row(cells: np.ndarray) -> np.ndarray:
    """Convert ``cells`` to row-major layout with a power-of-two width, making random row access several times faster."""
    rows = np.zeros((cells.shape[1], 1 << (len(cells) - 1).bit_length()), np.uint8)
    rows[:, : len(cells)] = cells.T
    return rows


def to_feature_major(values: pa.ListArray) -> np.ndarray:
    return values.flatten().to_numpy().reshape(len(values), -1).T


def _bin_rows(
    edges: Sequence[np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    settle_worker()
    for batch in filter(len, batches):
        bins = np.column_stack(
            [*map(np.searchsorted, edges, to_feature_major(batch["values"]))]
        )
        cells = (2 * bins + batch[LABEL].to_numpy()[:, None]).astype(np.uint8)
        rows = pa.Array.from_buffers(
            pa.binary(len(edges)), len(batch), [None, pa.py_buffer(cells.tobytes())]
        )
        yield pa.record_batch(
            {"order": batch["order"], "cells": rows.cast(pa.binary())}
        )


def _pack_blocks(
    n_features: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split a partition into blocks whose boundaries do not depend on the Arrow batch size."""
    settle_worker()
    buffer = b"".join(
        b"".join(batch["cells"].to_numpy(zero_copy_only=False)) for batch in batches
    )
    rows = np.frombuffer(buffer, np.uint8).reshape(-1, n_features)
    for block in (
        np.array_split(rows, math.ceil(len(rows) / BLOCK_ROWS)) if buffer else ()
    ):
        yield pa.record_batch({"cells": [block.T.tobytes()]})


def _decode_blocks(
    n_features: int, partition: int, rows: Iterator[Row]
) -> Iterator[Block]:
    settle_worker()
    for block_index, row in enumerate(rows):
        yield Block(
            (partition, block_index),
            np.frombuffer(row.cells, np.uint8).reshape(n_features, -1),
        )
