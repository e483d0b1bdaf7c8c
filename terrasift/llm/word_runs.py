"""Find all word n-grams (runs) shared by multiple documents, without shuffling one row per word.

Each run is bucketed by its MinHash: the minimum hash of its shorter windows (winnowing; Schleimer et al., 2003).
Consecutive runs usually share the same minimiser and are shuffled as a single segment (a stretch). Identical runs
always share a bucket, and within a duplicated passage whole segments are identical too. Individual runs are compared
only when a bucket's segments differ, such as at passage boundaries, using one representative document per segment.

Segments and runs are identified by a 128-bit key: their bucket and a digest of all their words.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count

from terrasift.llm.hashing import (
    RaggedArray,
    concat_ranges,
    shingles,
    hash_whitespace_words,
    text_bytes,
)
from terrasift.llm.scratch import materialise, store_step
from terrasift.llm.workers import flat_map_kernel
from terrasift.operators.joins import join_lookup

_SPAN_SCHEMA = pa.schema(
    {"start": pa.int32(), "end": pa.int32(), "bucket": pa.int64(), "digest": pa.int64()}
)


@dataclass(frozen=True)
class RunHasher:
    """Hashes runs of ``run_words`` words. A shorter window produces fewer segments but more bucket collisions."""

    run_words: int
    window_words: int

    def __post_init__(self):
        if not 0 < self.window_words <= self.run_words:
            raise ValueError("a window must have from one word to as many as a run")

    def stretches(self, texts: pa.Array) -> tuple[np.ndarray, list]:
        """Return the input row index, byte offsets, bucket and digest of each segment."""
        row_indices, starts, ends, buckets, digests = self._runs(texts)
        first_runs = digests.starts
        last_runs = digests.starts + digests.lengths - 1
        return row_indices[first_runs], [
            starts[first_runs],
            ends[last_runs],
            buckets[first_runs],
            digests.sums(),
        ]

    def runs_within(
        self, texts: pa.Array, segment_digests: pa.ListArray
    ) -> tuple[np.ndarray, list]:
        """Return the same fields as ``stretches`` for each run in the segments listed per text in ``segment_digests``."""
        row_indices, starts, ends, buckets, digests = self._runs(texts)
        requested_keys = (
            segment_digests.flatten().to_numpy()
            + segment_digests.value_parent_indices().to_numpy()
        )
        mask = np.repeat(
            np.isin(digests.sums() + row_indices[digests.starts], requested_keys),
            digests.lengths,
        )
        return row_indices[mask], [
            column[mask] for column in (starts, ends, buckets, digests.values)
        ]

    def _runs(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, RaggedArray]:
        """Return the input row index, byte offsets, bucket and digest of each run, with digests grouped by segment."""
        words, word_starts, word_ends = hash_whitespace_words(texts)
        windows = shingles(words, self.window_words)
        runs = shingles(words, self.run_words)
        n_runs = np.maximum(words.lengths - self.run_words + 1, 0)
        row_indices = np.repeat(np.arange(len(texts)), n_runs)
        positions = concat_ranges(n_runs)

        min_indices = windows.starts[row_indices] + positions
        if len(row_indices):
            min_indices += _minimiser_offsets(
                windows.values, self.run_words - self.window_words + 1
            )[min_indices]
        segment_sizes = np.diff(
            np.flatnonzero(np.diff(min_indices, prepend=-1)), append=len(row_indices)
        )
        digests = RaggedArray(
            runs.values[runs.starts[row_indices] + positions].view(np.int64),
            segment_sizes,
        )

        first_words = words.starts[row_indices] + positions
        text_starts = text_bytes(texts).starts[row_indices]
        starts = word_starts[first_words] - text_starts
        ends = word_ends[first_words + self.run_words - 1] - text_starts
        return (
            row_indices,
            starts.astype(np.int32),
            ends.astype(np.int32),
            windows.values[min_indices].view(np.int64),
            digests,
        )


def shared_runs(keyed: DataFrame, hasher: RunHasher) -> DataFrame:
    """Find the spans of each document's ``text`` that cover exactly the runs it shares with another ``doc_id``.

    Returns ``doc``, the UTF-8 byte offsets ``start`` and ``end``, and the lowest id found to contain the span as
    ``source_id``. Every run shared with a lower id is covered by a span with a lower ``source_id``. Spans may overlap.
    """
    candidates = store_step(
        keyed.sparkSession, partial(_find_colliding_spans, keyed, hasher)
    )
    segments = materialise(_with_source_ids(candidates, "left"))
    unresolved = segments.where("is_mixed AND doc.id = coalesce(source_id, doc.id)")
    digests_by_doc = materialise(
        unresolved.groupBy("doc").agg(collect_set("digest").alias("wanted"))
    ).hint("shuffle_hash")
    runs = materialise(
        flat_map_kernel(
            keyed.join(digests_by_doc, "doc"),
            hasher.runs_within,
            _SPAN_SCHEMA,
            ["wanted"],
        )
    )
    columns = ["doc", "start", "end", "source_id"]
    return (
        segments.where("source_id IS NOT NULL")
        .select(columns)
        .union(_with_source_ids(runs, "inner").select(columns))
    )


def _find_colliding_spans(keyed: DataFrame, hasher: RunHasher) -> DataFrame:
    """Return segments whose bucket spans multiple document ids. ``is_mixed`` flags buckets with differing digests."""
    segments = materialise(flat_map_kernel(keyed, hasher.stretches, _SPAN_SCHEMA))
    bucket_stats = segments.groupBy("bucket").agg(
        (F.min("doc.id") != F.max("doc.id")).alias("is_shared"),
        (F.min("digest") != F.max("digest")).alias("is_mixed"),
        count("*").alias("size"),
    )
    shared_buckets = materialise(bucket_stats.where("is_shared").drop("is_shared"))
    return join_lookup(
        segments, shared_buckets, ["bucket"], "inner", "size", prefilter=True
    ).drop("size")


def _with_source_ids(spans: DataFrame, how: str) -> DataFrame:
    """Add the lowest matching document id as ``source_id`` to spans that occur under multiple ids."""
    digest_stats = spans.groupBy("bucket", "digest").agg(
        F.min("doc.id").alias("source_id"),
        F.max("doc.id").alias("last_id"),
        count("*").alias("size"),
    )
    shared_digests = materialise(
        digest_stats.where("source_id != last_id").drop("last_id")
    )
    return join_lookup(spans, shared_digests, ["bucket", "digest"], how, "size").drop(
        "size"
    )


def _minimiser_offsets(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the offset of the first minimum in each sliding window of hashes, comparing only the upper 32 bits."""
    indices = np.arange(len(hashes), dtype=np.uint64)
    packed_minima = hashes >> np.uint64(32) << np.uint64(32) | indices
    current_size = 1
    while step := min(current_size, window_size - current_size):
        packed_minima = np.minimum(packed_minima[:-step], packed_minima[step:])
        current_size = current_size + step
    return (packed_minima - indices[: len(packed_minima)]).astype(np.uint32)
