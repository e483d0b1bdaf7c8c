"""Cluster near-duplicate texts using LSH banding, exact verification and connected components.

1. Texts with the same shingle set are collapsed into one node, so exact duplicates add no further cost.
2. Nodes that share a band form a bucket, whose hub is its lowest node id. Buckets with the same hub are merged into a
   neighbourhood, so a pair that collides in many bands is compared only once or a few times.
3. Each neighbourhood is verified in tiles of bounded size. A task compares the full shingle sets in a tile and returns
   a spanning forest of the similarity graph instead of all matching pairs. Nearly all neighbourhoods fit in one tile.
4. Larger neighbourhoods contain pairs that shared no tile. Most are already in the same component, or share too few
   shingles with other components to match. A second round of tiles covers the rest, so no candidate pair is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_union,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from terrasift.llm.components import connected_components, label_local_components
from terrasift.llm.minhash import MinHash
from terrasift.llm.scratch import materialise
from terrasift.llm.workers import kernel_column, to_list_array
from terrasift.operators.joins import join_lookup

# A node occupies ceil(n_shingles / SHINGLES_PER_SLOT) slots of a block.
SHINGLES_PER_SLOT = 1024

_LINKS_PER_BATCH = 50_000


def cluster_similar_texts(
    signatures: DataFrame,
    fetch_texts: Callable[[DataFrame], DataFrame],
    minhash: MinHash,
    prefilter: bool = False,
) -> DataFrame:
    """Cluster texts into connected components of the similarity graph. Texts without words never match.

    ``signatures`` has the fields of ``MinHash.signatures`` and a non-null ``key`` of any orderable type that identifies
    the text. ``fetch_texts`` maps a table of ``node`` and ``key`` to one of ``node`` and ``text``; it is only called for
    texts that need verification. Returns each row's ``key`` and ``n_shingles``, plus the ``first`` and ``last`` key of
    its cluster. With ``prefilter``, bands that occur in only one text are shuffled once instead of twice.
    """
    signatures = materialise(signatures)
    nodes = materialise(
        signatures.where("n_shingles > 0")
        .groupBy("digest", "n_shingles")
        .agg(
            F.min("key").alias("first"),
            F.max("key").alias("last"),
            any_value("bands").alias("bands"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    members = _build_neighbourhoods(nodes, prefilter)
    candidates = nodes.join(members.select("node").distinct(), "node").select(
        "node", col("first").alias("key")
    )
    packed_set = kernel_column(
        signatures.sparkSession, minhash.packed_sets, "text", pa.binary()
    )
    shingle_sets = materialise(
        fetch_texts(candidates).select("node", packed_set.alias("set")).distinct()
    )

    linked_nodes = materialise(
        nodes.drop("bands").join(
            _find_components(members, shingle_sets, minhash), "node"
        )
    )
    key_ranges = materialise(
        linked_nodes.groupBy("component").agg(
            F.min("first").alias("first"), F.max("last").alias("last")
        )
    )
    near_duplicates = join_lookup(
        linked_nodes.select("digest", "component"), key_ranges, ["component"]
    ).drop("component")
    exact_duplicates = (
        nodes.where("first != last")
        .join(linked_nodes, "node", "left_anti")
        .select("digest", "first", "last")
    )
    clustered = join_lookup(
        signatures.drop("bands"),
        materialise(near_duplicates.unionByName(exact_duplicates)),
        ["digest"],
    )
    return clustered.select(
        "key",
        "n_shingles",
        *(coalesce(name, "key").alias(name) for name in ("first", "last")),
    )


def _build_neighbourhoods(nodes: DataFrame, prefilter: bool) -> DataFrame:
    """Return distinct (``hub``, ``node``) pairs with the node's ``n_shingles``. Each hub is in its own neighbourhood."""
    entries = nodes.select("node", "n_shingles", explode("bands").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("hub"), count("*").alias("size")
    )
    shared_buckets = materialise(buckets.where("size > 1"))
    return materialise(
        join_lookup(entries, shared_buckets, ["bucket"], "inner", "size", prefilter)
        .drop("bucket", "size")
        .distinct()
    )


def _find_components(
    members: DataFrame, shingle_sets: DataFrame, minhash: MinHash
) -> DataFrame:
    slots = ceil(col("n_shingles") / SHINGLES_PER_SLOT)
    members = members.withColumn("load", least(slots / minhash.block_slots, lit(0.5)))
    hub_stats = members.groupBy("hub").agg(
        ceil(F.sum("load")).alias("n_blocks"), F.min("n_shingles").alias("smallest")
    )
    large_hubs = materialise(hub_stats.where("n_blocks > 1"))
    n_blocks = coalesce("n_blocks", lit(1))
    # Replicate the hub to every tile so that it can connect components across tiles.
    block_ids = when(col("node") == col("hub"), _all_block_ids(n_blocks)).otherwise(
        array(_node_block_id(n_blocks))
    )
    tiles = join_lookup(members, large_hubs, ["hub"]).select(
        "hub", explode(block_ids).alias("tile"), "node"
    )
    components = connected_components(
        materialise(_verify_candidates(tiles, shingle_sets, minhash))
    )
    if large_hubs.isEmpty():
        return components

    large_hub_members = join_lookup(members, large_hubs, ["hub"], "inner").join(
        components, "node", "left"
    )
    large_hub_members = materialise(
        large_hub_members.withColumn("component", coalesce("component", "node"))
    )
    candidates = materialise(
        _prune_candidates(large_hub_members, shingle_sets, minhash)
    )
    if candidates.isEmpty():
        return components
    edges = _verify_candidates(
        _build_cross_component_tiles(candidates), shingle_sets, minhash
    )
    return connected_components(
        materialise(edges.union(components.select("node", "component")))
    )


def _prune_candidates(
    members: DataFrame, shingle_sets: DataFrame, minhash: MinHash
) -> DataFrame:
    """Drop members that provably cannot match any member of another component.

    A node shares no more shingles with other components than its whole component does, and any match is at least as
    large as the neighbourhood's ``smallest`` set. This gives an upper bound on Jaccard similarity, which prunes both
    texts that only share a common passage and heavily edited copies.
    """
    shingles = kernel_column(
        shingle_sets.sparkSession, _unpack_shingle_sets, "set", pa.list_(pa.int64())
    )
    component_shingles = (
        shingle_sets.join(members.select("node", "component").distinct(), "node")
        .select("component", shingles.alias("shingles"))
        .select("component", explode("shingles").alias("shingle"))
        .distinct()
    )
    shingle_counts = component_shingles.groupBy("shingle").agg(
        F.min("component").alias("component"), count("*").alias("n_holders")
    )
    shared_counts = (
        component_shingles.select("component", lit(1).alias("n"))
        .union(shingle_counts.where("n_holders = 1").select("component", lit(-1)))
        .groupBy("component")
        .agg(F.sum("n").alias("n_shared"))
    )
    members_with_counts = join_lookup(
        members, materialise(shared_counts), ["component"], "inner"
    )
    max_intersection = least("n_shared", "n_shingles")
    min_union = col("n_shingles") + greatest(col("smallest") - max_intersection, lit(0))
    return members_with_counts.where(
        100 * max_intersection >= minhash.min_percent * min_union
    )


def _build_cross_component_tiles(members: DataFrame) -> DataFrame:
    """Build a tile grid per neighbourhood, crossing blocks of nodes outside its largest component with blocks of all nodes."""
    grids = (
        members.groupBy("hub", "component")
        .agg(F.sum("load").alias("load"))
        .groupBy("hub")
        .agg(
            count("*").alias("n_components"),
            max_by("component", "load").alias("largest"),
            ceil(F.sum("load") - F.max("load")).alias("n_rows"),
            ceil(F.sum("load")).alias("n_columns"),
        )
        .where("n_components > 1")
    )
    n_rows = col("n_rows")
    n_columns = col("n_columns")
    column_tiles = transform(
        _all_block_ids(n_rows), lambda row: row * n_columns + _node_block_id(n_columns)
    )
    row_tiles = transform(
        _all_block_ids(n_columns),
        lambda column: _node_block_id(n_rows) * n_columns + column,
    )
    tiles = when(col("component") == col("largest"), column_tiles).otherwise(
        array_union(column_tiles, row_tiles)
    )
    return join_lookup(members, materialise(grids), ["hub"], "inner").select(
        "hub", explode(tiles).alias("tile"), "node"
    )


def _node_block_id(n_blocks: Column) -> Column:
    return pmod(xxhash64("node"), n_blocks)


def _all_block_ids(n_blocks: Column) -> Column:
    return sequence(lit(0), n_blocks - 1)


def _verify_candidates(
    tiles: DataFrame, shingle_sets: DataFrame, minhash: MinHash
) -> DataFrame:
    tile_sets = tiles.join(shingle_sets, "node").select("hub", "tile", "node", "set")
    partitioned = tile_sets.repartition("hub", "tile").sortWithinPartitions(
        "hub", "tile"
    )
    return partitioned.mapInArrow(
        partial(_build_spanning_forests, minhash), "a long, b long"
    )


def _build_spanning_forests(
    minhash: MinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Connect each node to the lowest node id reachable within its tile. Only one tile is held in memory at a time."""

    def iter_edges() -> Iterator[tuple[int, int]]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for _, tile in groupby(rows, key=lambda row: row[:2]):
            nodes, packed_sets = zip(*sorted(row[2:] for row in tile))
            roots = label_local_components(
                len(nodes), *minhash.linked_pairs(packed_sets)
            )
            yield from (
                (nodes[root], node)
                for root, node in zip(roots, nodes)
                if nodes[root] != node
            )

    edges = iter_edges()
    while edge_batch := list(islice(edges, _LINKS_PER_BATCH)):
        yield pa.record_batch(
            [pa.array(node_ids, pa.int64()) for node_ids in zip(*edge_batch)],
            names=["a", "b"],
        )


def _unpack_shingle_sets(packed_sets: pa.Array) -> pa.ListArray:
    buffers = packed_sets.to_pylist()
    return to_list_array(
        np.frombuffer(b"".join(buffers), np.int64),
        np.array([len(buffer) // 8 for buffer in buffers]),
    )
