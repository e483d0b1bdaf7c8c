"""Detect near-duplicate passages whose small edits defeat exact paragraph and substring matching.

A hash-based sample of each text's word n-grams serves as seeds. When a seed recurs, its context is aligned with that of
its earliest occurrence, and the match is verified by exact Jaccard similarity. The probability that no seed survives
is about 1 in 10,000 for a 200-word passage with four edits, and 1 in 10 for a 60-word passage with one edit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, floor, inline, struct

from terrasift.llm.documents import excerpts
from terrasift.llm.hashing import (
    RaggedArray,
    shingles,
    hash_whitespace_words,
    text_bytes,
)
from terrasift.llm.minhash import MinHash
from terrasift.llm.scratch import materialise, store_step
from terrasift.llm.workers import flat_map_kernel
from terrasift.operators.joins import join_lookup

SEED_WORDS = 16
RUNS_PER_SEED = 12

# Seeds in the same window of this size that point to the same source have nearly the same context, so only one is kept.
_POSITION_TOLERANCE_BYTES = 256
# The seed's byte offset, the byte range of its context, and the index of its first word within that context.
_SEED_SCHEMA = pa.schema(
    {**dict.fromkeys(["at", "start", "end", "word"], pa.int32()), "bucket": pa.int64()}
)
_MATCH_SCHEMA = pa.schema(
    dict.fromkeys(["copy_start", "copy_end", "source_start", "source_end"], pa.int32())
)


def edited_passages(
    keyed: DataFrame, known: DataFrame, min_words: int, minhash: MinHash
) -> DataFrame:
    """Find near-duplicate spans of at least ``min_words`` words, using seeds outside the ``known`` spans.

    Both ``known`` and the result have ``doc``, the byte offsets ``start`` and ``end``, and the lower id as
    ``source_id``. Each span starts and ends on words that the two texts share.
    """
    seeds = store_step(
        keyed.sparkSession, partial(_find_shared_seeds, keyed, 2 * min_words)
    )
    known_spans = known.select(struct("doc", "start", "end").alias("span"))
    in_known_span = (col("doc") == col("span.doc")) & col("at").between(
        col("span.start"), col("span.end") - 1
    )
    first_seed = F.min(
        struct("doc", "at", "start", "end", "word", "bucket", "source_id")
    ).alias("node")
    copy_seeds = materialise(
        seeds.where("doc.id != source_id")
        .join(known_spans, in_known_span, "left_anti")
        .groupBy("doc", "source_id", floor(col("at") / _POSITION_TOLERANCE_BYTES))
        .agg(first_seed)
        .select("node")
    )
    source_seeds = seeds.where("doc.id = source_id").join(
        copy_seeds.select("node.bucket").distinct(), "bucket"
    )
    candidate_seeds = copy_seeds.union(
        source_seeds.groupBy("bucket").agg(first_seed).select("node")
    )
    contexts = materialise(
        excerpts(keyed, candidate_seeds.withColumn("key", col("node")))
    ).select("node.bucket", "*", "node.word")

    is_source = col("node.doc.id") == col("node.source_id")
    sources = contexts.where(is_source).toDF(
        "bucket", "source", "source_text", "source_word"
    )
    pairs = join_lookup(
        contexts.where(~is_source).withColumnRenamed("node", "copy"),
        sources,
        ["bucket"],
        "inner",
    )
    matches = flat_map_kernel(
        pairs,
        partial(_find_matches, min_words, minhash),
        _MATCH_SCHEMA,
        ["word", "source_text", "source_word"],
    )

    def build_span(side: str) -> Column:
        offsets = (
            (col(f"{side}.start") + col(f"{side}_{bound}")).alias(bound)
            for bound in ("start", "end")
        )
        return struct(f"{side}.doc", *offsets, f"{side}.source_id")

    return matches.select(inline(array(build_span("copy"), build_span("source"))))


def _find_shared_seeds(keyed: DataFrame, reach_words: int) -> DataFrame:
    """Return the seeds that occur under more than one document id, with the lowest id as ``source_id``."""
    seeds = materialise(
        flat_map_kernel(keyed, partial(_extract_seeds, reach_words), _SEED_SCHEMA)
    )
    bucket_stats = seeds.groupBy("bucket").agg(
        F.min("doc.id").alias("source_id"),
        F.max("doc.id").alias("last_id"),
        count("*").alias("size"),
    )
    shared_buckets = materialise(
        bucket_stats.where("source_id != last_id").drop("last_id")
    )
    return join_lookup(
        seeds, shared_buckets, ["bucket"], "inner", "size", prefilter=True
    ).drop("size")


def _extract_seeds(reach_words: int, texts: pa.Array) -> tuple[np.ndarray, list]:
    words, starts, ends = hash_whitespace_words(texts)
    ngrams = shingles(words, SEED_WORDS)
    sampled = np.flatnonzero(ngrams.values < 2**64 // RUNS_PER_SEED)
    rows = np.searchsorted(np.cumsum(ngrams.lengths), sampled, side="right")
    is_full_length = words.lengths[rows] >= SEED_WORDS
    sampled = sampled[is_full_length]
    rows = rows[is_full_length]
    position = sampled - ngrams.starts[rows]
    first_word = words.starts[rows]
    text_start = text_bytes(texts).starts[rows]
    low = np.maximum(position - reach_words, 0)
    high = np.minimum(position + SEED_WORDS + reach_words, words.lengths[rows])
    offsets = (
        np.array(
            [
                starts[first_word + position],
                starts[first_word + low],
                ends[first_word + high - 1],
            ]
        )
        - text_start
    )
    return rows, [*offsets, position - low, ngrams.values[sampled].view(np.int64)]


class _SeedContext(NamedTuple):
    """The text around a seed: its shingles, the byte offsets of its words, and the index of the seed's first word."""

    shingles: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    seed: int

    @classmethod
    def of(
        cls, texts: pa.Array, seeds: pa.Array, shingle_words: int
    ) -> Iterator[_SeedContext]:
        words, starts, ends = hash_whitespace_words(texts)
        text_starts = text_bytes(texts).starts[words.owners]
        offsets = (
            RaggedArray(bounds - text_starts, words.lengths).lists()
            for bounds in (starts, ends)
        )
        return map(
            cls, shingles(words, shingle_words).lists(), *offsets, seeds.to_pylist()
        )

    def lined_up_with(self, other: _SeedContext) -> _SeedContext:
        """Align with ``other``: return the window around the seed that maximises shared minus unshared shingles."""
        other_shingles = np.sort(other.shingles)
        match_scores = (
            2
            * (
                other_shingles.take(
                    other_shingles.searchsorted(self.shingles), mode="clip"
                )
                == self.shingles
            )
            - 1
        )
        low = self.seed - np.cumsum(match_scores[self.seed :: -1]).argmax()
        high = self.seed + np.cumsum(match_scores[self.seed :]).argmax() + 1
        word_range = slice(low, high + len(self.starts) - len(self.shingles))
        return _SeedContext(
            self.shingles[low:high],
            self.starts[word_range],
            self.ends[word_range],
            self.seed - low,
        )


def _find_matches(
    min_words: int,
    minhash: MinHash,
    copies: pa.Array,
    copy_seeds: pa.Array,
    sources: pa.Array,
    source_seeds: pa.Array,
) -> tuple[np.ndarray, list]:
    shingle_words = min(minhash.shingle_words, SEED_WORDS)
    matches = []
    pairs = zip(
        _SeedContext.of(copies, copy_seeds, shingle_words),
        _SeedContext.of(sources, source_seeds, shingle_words),
    )
    for row, (copy_context, source_context) in enumerate(pairs):
        copy = copy_context.lined_up_with(source_context)
        if len(copy.starts) < min_words:
            continue
        source = source_context.lined_up_with(copy)
        n_intersection, n_union = (
            len(set_op(copy.shingles, source.shingles))
            for set_op in (np.intersect1d, np.union1d)
        )
        if 100 * n_intersection >= minhash.min_percent * n_union:
            matches.append(
                [row, copy.starts[0], copy.ends[-1], source.starts[0], source.ends[-1]]
            )
    rows, *columns = np.reshape(matches, (-1, 1 + len(_MATCH_SCHEMA))).T.astype(
        np.int32
    )
    return rows, columns
