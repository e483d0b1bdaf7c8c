"""Approximate nearest neighbour search by inner product, using one HNSW graph per shard and merging the results.

Rows are hash-partitioned into shards by id, so shards stay balanced however the vectors cluster. A search shuffles each
shard once, to a task that keeps it in memory and streams all queries through it; nothing is broadcast or collected.

Inputs must have ``vec_id`` and ``embedding``; other columns are ignored. A row is skipped if its id is null, or its
vector is null, empty, all zeros, or has a null or non-finite component. Rows are deduplicated by id, keeping the
greatest vector. Only vectors of the same dimension are compared. An empty table produces an empty index. Searching an
empty index, or searching with no queries, returns no rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from terrasift.llm.hashing import RaggedArray, concat_ranges
from terrasift.llm.hnsw import NO_NODE, BATCH_SIZE, HnswGraph, sample_levels
from terrasift.llm.scratch import materialise, store_step
from terrasift.llm.workers import to_list_array, ship_library
from terrasift.operators.ordering import get_top_rows

_NODE_SCHEMA = "dims int, shard int, node int, level int, vec_ids array<long>, embedding array<double>, neighbours array<int>"
_RESULT_SCHEMA = "query_id long, vec_id long, score double"
# Target shard size is this factor times sqrt(row count), so both shard count and shard size grow with the table.
_SHARD_ROWS_PER_ROOT = 32
_MIN_BEAM, _BEAM_PER_ROOT = 128, 1.5


@dataclass(frozen=True)
class GraphSettings:
    """HNSW build settings. Each inserted node gets ``degree`` edges, chosen from ``build_beam`` candidates.

    Every query searches every shard, so fewer shards are better. Shard size grows with the table, up to ``shard_rows``.
    For each row in a shard, a task needs about 1 KB of memory plus 40 bytes per dimension.
    """

    degree: int = 16
    build_beam: int = 64
    shard_rows: int = 50_000

    def __post_init__(self):
        if not 2 <= self.degree <= self.build_beam or self.shard_rows < 1:
            raise ValueError(
                "degree must be from 2 to build_beam, and shard_rows positive"
            )


@dataclass(frozen=True)
class NeighbourIndex:
    """A sharded HNSW index.

    ``nodes`` has one row per distinct vector in a shard, with its ``vec_ids`` and its ``neighbours`` flattened across
    all layers. It is a plain DataFrame: to reuse the index in another application, save it and pass it to the constructor.
    """

    nodes: DataFrame

    @classmethod
    def build(
        cls, vectors: DataFrame, settings: GraphSettings = GraphSettings()
    ) -> NeighbourIndex:
        """Index all valid rows. Sharding depends only on the data, not on the cluster."""
        ship_library(vectors.sparkSession)
        vectors = _prepare_vectors(vectors)
        n_rows = vectors.count()
        n_shards = max(
            1,
            math.isqrt(n_rows) // _SHARD_ROWS_PER_ROOT,
            math.ceil(n_rows / settings.shard_rows),
        )
        shards = vectors.withColumn(
            "shard", _hash_partition_id(n_shards)
        ).repartitionById(n_shards, "shard")
        nodes = shards.groupBy("shard", "dims").applyInArrow(
            lambda rows: _build_shard(rows, settings), _NODE_SCHEMA
        )
        return cls(materialise(nodes))

    def search(
        self,
        queries: DataFrame,
        k: int,
        beam: int | None = None,
        visits_per_pass: int = 2**26,
    ) -> DataFrame:
        """Return up to ``k`` approximate nearest neighbours per query, excluding the row with the query's own id.

        The result has ``query_id``, a one-based ``rank``, ``vec_id`` and ``score``, the double-precision inner product
        of the input vectors. Ties are broken by the smaller ``vec_id``. A wider ``beam`` improves recall; the default
        scales with shard size, because the same beam width gives lower recall on a larger graph.

        Queries are replicated to every shard, so shards are searched in passes of about ``visits_per_pass`` replicated
        rows, with at least one shard per pass. Only the top results so far are retained between passes.
        """
        spark = queries.sparkSession
        ship_library(spark)
        queries = _prepare_vectors(queries)
        n_shards, n_nodes = (
            (max_id or 0) + 1
            for max_id in self.nodes.agg(F.max("shard"), F.max("node")).first()
        )
        beam = beam or max(_MIN_BEAM, int(_BEAM_PER_ROOT * math.sqrt(n_nodes)))
        shards_per_pass = max(1, visits_per_pass // max(queries.count(), 1))

        def find_top_k(shards: range) -> DataFrame:
            if len(shards) <= shards_per_pass:
                candidates = self._visit(shards, queries, k, max(beam, k + 1))
            else:
                halves = shards[: len(shards) // 2], shards[len(shards) // 2 :]
                candidates = DataFrame.union(
                    *(
                        store_step(spark, partial(find_top_k, half)).drop("rank")
                        for half in halves
                    )
                )
            top_k = get_top_rows(
                candidates, [desc("score"), asc("vec_id")], k, ["query_id"]
            )
            return top_k.select(
                "query_id", col("place").alias("rank"), "vec_id", "score"
            )

        return store_step(spark, partial(find_top_k, range(n_shards)))

    def _visit(self, shards: range, queries: DataFrame, k: int, beam: int) -> DataFrame:
        """Return each shard's top ``k`` per query. Partitions are sorted so a graph's nodes precede its queries."""
        replicated_queries = queries.withColumn(
            "shard", explode(sequence(lit(shards[0]), lit(shards[-1])))
        )
        return (
            self.nodes.where(col("shard").between(shards[0], shards[-1]))
            .unionByName(replicated_queries, allowMissingColumns=True)
            .repartitionById(len(shards), col("shard") - shards[0])
            .sortWithinPartitions("shard", "dims", asc_nulls_last("node"))
            .mapInArrow(partial(_search_shards, k, beam), _RESULT_SCHEMA)
        )


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    embedding = col("embedding").cast("array<double>")
    is_finite = forall(embedding, lambda value: F.abs(value) < math.inf)
    valid_vectors = vectors.where(
        col("vec_id").isNotNull()
        & is_finite
        & exists(embedding, lambda value: value != 0)
    )
    deduplicated = valid_vectors.groupBy(
        col("vec_id").cast("bigint").alias("vec_id")
    ).agg(F.max(embedding).alias("embedding"))
    return materialise(deduplicated.withColumn("dims", size("embedding")))


def _hash_partition_id(n_partitions: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(n_partitions)).cast("int")


def _to_ragged(table: pa.Table, column_name: str) -> RaggedArray:
    list_array = table[column_name].combine_chunks()
    return RaggedArray(
        list_array.flatten().to_numpy(), list_array.value_lengths().to_numpy()
    )


def _to_embedding_matrix(table: pa.Table) -> np.ndarray:
    return _to_ragged(table, "embedding").values.reshape(len(table), -1)


def _build_shard(rows: pa.Table, settings: GraphSettings) -> pa.Table:
    """Build one shard's graph. Identical vectors share a node so they do not fill each other's neighbour slots."""
    rows = rows.sort_by("vec_id")
    vectors, row_to_vector = np.unique(
        _to_embedding_matrix(rows), axis=0, return_inverse=True
    )
    order = np.random.default_rng(0).permutation(len(vectors))
    vectors = vectors[order]
    row_to_node = np.argsort(order)[row_to_vector.ravel()]
    n_nodes, dims = vectors.shape
    graph = HnswGraph(vectors, sample_levels(n_nodes, settings.degree), settings.degree)
    graph.build(settings.build_beam)
    vec_ids = rows["vec_id"].to_numpy()[np.argsort(row_to_node, kind="stable")]
    return pa.table(
        {
            "dims": rows["dims"][:n_nodes],
            "shard": rows["shard"][:n_nodes],
            "node": np.arange(n_nodes, dtype=np.int32),
            "level": graph.levels.astype(np.int32),
            "vec_ids": to_list_array(vec_ids, np.bincount(row_to_node)),
            "embedding": to_list_array(vectors.ravel(), np.full(n_nodes, dims)),
            "neighbours": to_list_array(graph.slots, graph.n_slots),
        }
    )


def _search_shards(
    k: int, beam: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    loaded_key = shard = None
    for (*graph_key, is_query), runs in groupby(_runs(batches), lambda run: run[0]):
        tables = (table for _, table in runs)
        if not is_query:
            loaded_key, shard = graph_key, _Shard(pa.concat_tables(tables))
        elif graph_key == loaded_key:
            for table in tables:
                yield from (
                    shard.answer(table.slice(start, BATCH_SIZE), k, beam)
                    for start in range(0, len(table), BATCH_SIZE)
                )


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int], pa.Table]]:
    """Split each batch wherever the key (shard, dims, is_query) changes, and yield each key with its rows."""
    for batch in batches:
        keys = np.column_stack([batch["shard"], batch["dims"], batch["node"].is_null()])
        starts = np.flatnonzero(np.diff(keys, axis=0, prepend=-1).any(axis=1)).tolist()
        for start, end in pairwise([*starts, len(batch)]):
            yield keys[start].tolist(), pa.Table.from_batches([batch[start:end]])


class _Shard:
    """The in-memory HNSW graph of one shard. ``nodes`` must be sorted by node id."""

    def __init__(self, nodes: pa.Table):
        self._vectors = _to_embedding_matrix(nodes)
        self._ids = _to_ragged(nodes, "vec_ids")
        levels = nodes["level"].to_numpy()
        slots = _to_ragged(nodes, "neighbours")
        self._graph = HnswGraph(
            self._vectors, levels, slots.lengths[0] // (levels[0] + 2), slots.values
        )

    def answer(self, query_batch: pa.Table, k: int, beam: int) -> pa.RecordBatch:
        vectors = self._vectors
        ids = self._ids
        graph = self._graph
        query_vectors = _to_embedding_matrix(query_batch)
        query_ids = query_batch["vec_id"].to_numpy()
        candidates = graph.search(query_vectors, beam)
        query_idx, node_idx = (
            np.nonzero(candidates != NO_NODE)[0],
            candidates[candidates != NO_NODE],
        )
        # Sum one dimension at a time so that identical vectors get exactly the same score in every shard.
        scores = sum(
            query_vectors[query_idx, axis] * vectors[node_idx, axis]
            for axis in range(query_vectors.shape[1])
        )
        # Among identical vectors, only the k smallest ids other than the query's own can reach the top k.
        n_ids = np.minimum(ids.lengths[node_idx], k + 1)
        vec_ids = ids.values[
            np.repeat(ids.starts[node_idx], n_ids) + concat_ranges(n_ids)
        ]
        query_idx, scores = np.repeat(query_idx, n_ids), np.repeat(scores, n_ids)
        order = np.lexsort((vec_ids, -scores, query_idx))
        order = order[(vec_ids != query_ids[query_idx])[order]]
        top_k = order[concat_ranges(np.bincount(query_idx[order])) < k]
        return pa.record_batch(
            {
                "query_id": query_ids[query_idx[top_k]],
                "vec_id": vec_ids[top_k],
                "score": scores[top_k],
            }
        )
