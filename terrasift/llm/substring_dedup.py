"""Substring deduplication: remove passages that are exact or near duplicates of text in an earlier document.

Paragraphs are clustered using MinHash LSH, exact Jaccard similarity and connected components, with consecutive short
lines grouped into paragraphs. This misses passages embedded in a much longer paragraph, so every word n-gram of the
minimum paragraph length is also bucketed by MinHash, regardless of line breaks, and compared within its bucket
(``word_runs``). Passages that are both embedded and edited are handled by ``edited_passages``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count_if,
    floor,
    length,
    lit,
    size,
    sort_array,
    struct,
    when,
    zip_with,
)

from terrasift.llm.documents import (
    bind,
    slice_bytes,
    document_key,
    excerpts,
    join_derived_columns,
)
from terrasift.llm.edited_passages import edited_passages
from terrasift.llm.minhash import SIGNATURE_TYPE, MinHash
from terrasift.llm.scratch import materialise, store_step
from terrasift.llm.similarity import cluster_similar_texts
from terrasift.llm.word_runs import RunHasher, shared_runs
from terrasift.llm.workers import flat_map_kernel

MIN_WORDS = 50
WINDOW_WORDS = 36
# Short bands favour recall: the false negative rate is 1 in 6,000 at the threshold and 1 in 4 million at 0.85.
PARAGRAPH_MINHASH = MinHash(n_bands=16, band_rows=3)

_CELL_BYTES = 256
_PARAGRAPH_SCHEMA = pa.schema(
    {
        "start": pa.int32(),
        "end": pa.int32(),
        **{field.name: field.type for field in SIGNATURE_TYPE},
    }
)


def find_repeated_passages(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    window_words: int = WINDOW_WORDS,
    minhash: MinHash = PARAGRAPH_MINHASH,
) -> DataFrame:
    """Find paragraphs and passages whose cluster spans multiple ``doc_id``s, merging overlapping spans.

    Returns ``doc``, the UTF-8 byte offsets ``start`` and ``end``, and the cluster's lowest id as ``source_id``.
    """
    hasher = RunHasher(min_words, min(window_words, min_words))
    keyed = docs.select(document_key().alias("doc"), "text")
    run_step = partial(store_step, docs.sparkSession)
    paragraph_spans = run_step(
        partial(_find_similar_paragraphs, keyed, min_words, minhash)
    )
    known_spans = run_step(
        lambda: _merged(
            paragraph_spans.unionByName(run_step(partial(shared_runs, keyed, hasher)))
        )
    )
    edited_spans = run_step(
        partial(
            edited_passages,
            keyed,
            known_spans.where("doc.id != source_id"),
            min_words,
            minhash,
        )
    )
    return _merged(known_spans.unionByName(edited_spans))


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    window_words: int = WINDOW_WORDS,
    minhash: MinHash = PARAGRAPH_MINHASH,
) -> DataFrame:
    """Remove passages from ``text`` that also appear in an earlier document, meaning one with a lower ``doc_id``.

    - A whole paragraph is removed if a chain of near duplicates links it to an earlier document. A paragraph has at
      least ``min_words`` words and is a single line, a maximal sequence of shorter lines, or a block of shorter
      lines delimited by blank lines.
    - Any sequence of at least ``min_words`` words found in an earlier document is removed, from its first word to
      its last. ``window_words`` affects only the cost of the search.
    - A passage of that length is also removed if it is a near duplicate of one in an earlier document. Shorter
      matches outside these spans are never removed.

    Duplicates within a single ``doc_id`` are kept. Adds ``shares_passage`` (also true for the earliest document),
    ``n_bytes_removed`` and ``removed_spans``. Each span has ``start`` and ``end`` as UTF-8 byte offsets into the
    original text, and the ``source_doc_id`` of an earlier document containing it. Text with nothing to remove,
    including null, is unchanged.
    """
    passages = find_repeated_passages(docs, min_words, window_words, minhash)
    span_struct = struct("start", "end", col("source_id").alias("source_doc_id"))
    duplicate_spans = collect_list(when(col("doc.id") != col("source_id"), span_struct))
    spans_by_doc = materialise(
        passages.groupBy("doc").agg(sort_array(duplicate_spans).alias("spans"))
    )

    def build_output_columns(row: Column) -> dict[str, Column]:
        spans = coalesce(row["spans"], array())
        return {
            "text": _remove_spans(spans),
            "shares_passage": row.isNotNull(),
            "n_bytes_removed": aggregate(
                spans, lit(0), lambda acc, span: acc + span["end"] - span["start"]
            ),
            "removed_spans": spans,
        }

    return join_derived_columns(docs, spans_by_doc, build_output_columns)


def _merged(spans: DataFrame) -> DataFrame:
    """Merge overlapping spans within each document, treating source spans and duplicate spans separately."""
    span_window = Window.partitionBy("doc", "is_copy").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    span_aggs = (
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.min("source_id").alias("source_id"),
    )
    # Spans that start in the same cell and reach its end must overlap, so most can be pre-aggregated before the sort.
    cell = floor(col("start") / _CELL_BYTES)
    reaches_cell_end = col("end") >= (cell + 1) * _CELL_BYTES
    return (
        spans.withColumn("is_copy", col("doc.id") != col("source_id"))
        .groupBy(
            "doc", "is_copy", when(reaches_cell_end, cell).otherwise(-1 - col("start"))
        )
        .agg(*span_aggs)
        .repartition("doc")
        .withColumn("opens", coalesce(col("start") > prev_max_end, lit(True)))
        .withColumn("number", count_if("opens").over(span_window))
        .groupBy("doc", "is_copy", "number")
        .agg(*span_aggs)
        .drop("is_copy", "number")
    )


def _find_similar_paragraphs(
    keyed: DataFrame, min_words: int, minhash: MinHash
) -> DataFrame:
    signatures = flat_map_kernel(
        keyed,
        partial(_compute_paragraph_signatures, min_words, minhash),
        _PARAGRAPH_SCHEMA,
    )
    signatures = signatures.select(
        struct("doc", "start", "end").alias("key"), *SIGNATURE_TYPE.names
    )
    clusters = cluster_similar_texts(
        signatures, partial(excerpts, keyed), minhash, prefilter=True
    )
    return clusters.where("first.doc.id != last.doc.id").select(
        "key.*", col("first.doc.id").alias("source_id")
    )


def _remove_spans(spans: Column) -> Column:
    def slice_between_spans(data: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], length(data))
        return zip_with(starts, ends, lambda start, end: slice_bytes(data, start, end))

    remaining_text = array_join(
        bind(col("text").cast("binary"), slice_between_spans), ""
    )
    return when(size(spans) > 0, remaining_text).otherwise(col("text"))


class _Line(NamedTuple):
    start: int
    end: int
    n_words: int


def _iter_paragraph_offsets(data: bytes, min_words: int) -> Iterator[tuple[int, int]]:
    """Yield each paragraph's byte offsets, including its trailing newline but excluding surrounding blank lines."""
    lines, start = [], 0
    for line in data.split(b"\n"):
        lines.append(
            _Line(
                start,
                min(start + len(line) + 1, len(data)),
                len(line.split(None, min_words)),
            )
        )
        start += len(line) + 1
    for is_long, line_group in groupby(lines, lambda line: line.n_words >= min_words):
        if is_long:
            yield from ((line.start, line.end) for line in line_group)
            continue
        blocks = [
            list(block)
            for has_words, block in groupby(line_group, lambda line: line.n_words > 0)
            if has_words
        ]
        if len(blocks) > 1:
            blocks.append([line for block in blocks for line in block])
        yield from (
            (block[0].start, block[-1].end)
            for block in blocks
            if sum(line.n_words for line in block) >= min_words
        )


def _compute_paragraph_signatures(
    min_words: int, minhash: MinHash, texts: pa.Array
) -> tuple[Sequence[int], list]:
    """Return the input row index, byte offsets and MinHash signature of each paragraph."""
    records = [
        (row_index, start, end, data[start:end])
        for row_index, data in enumerate(
            texts.cast(pa.binary()).fill_null(b"").to_pylist()
        )
        for start, end in _iter_paragraph_offsets(data, min_words)
    ]
    row_indices, starts, ends, paragraphs = zip(*records) if records else [()] * 4
    return row_indices, [
        starts,
        ends,
        *minhash.signatures(pa.array(paragraphs, pa.string())).flatten(),
    ]
