"""Deduplicate and decontaminate documents after line removal, based on their original text.

Removing repeated lines also removes the overlap used to detect near-duplicates and benchmark items, leaving only a
duplicate's edited paragraphs, or an answer without its question. A row of ``docs`` is the *remainder* of a row of
``originals`` if it has the same ``doc_id`` and its lines are a subset of the original's. All other rows, such as those
with a null id or text, are always kept, and the schema is preserved. Matching joins only ids and line hashes.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    col,
    explode,
    size,
    split,
    struct,
    transform,
    xxhash64,
)

from terrasift.llm.decontamination import LeakCriteria, find_leaks
from terrasift.llm.documents import document_key
from terrasift.llm.near_dedup import find_near_duplicate_groups
from terrasift.llm.scratch import materialise, store_step
from terrasift.operators.joins import join_lookup

# Lower than the weight of any single shingle in any benchmark item, so any overlap counts as a match.
_ANY_OVERLAP_THRESHOLD = 1e-12


def drop_near_duplicate_remainders(docs: DataFrame, originals: DataFrame) -> DataFrame:
    """Deduplicate remainders whose originals are near-duplicates, keeping those with the lowest ``doc_id`` per group."""

    def find_duplicate_keys() -> DataFrame:
        duplicates = find_near_duplicate_groups(originals).where(~col("kept"))
        members = duplicates.select(
            explode(array("doc_id", "component_id")).alias("doc_id"), "component_id"
        )
        original_lines = materialise(
            _to_distinct_line_arrays(originals).join(members.distinct(), "doc_id")
        )
        remainders = materialise(_find_remainders(docs, original_lines))
        min_ids = materialise(
            remainders.groupBy("component_id").agg(F.min("doc_id").alias("first_id"))
        )
        return (
            join_lookup(remainders, min_ids, ["component_id"])
            .where("doc_id > first_id")
            .select("doc")
        )

    return _exclude_documents(docs, store_step(docs.sparkSession, find_duplicate_keys))


def drop_contaminated_remainders(
    docs: DataFrame,
    originals: DataFrame,
    benchmark: DataFrame,
    criteria: LeakCriteria = LeakCriteria(),
) -> DataFrame:
    """Drop remainders that still contain any shingle of a benchmark item leaked by their original."""

    def find_contaminated_keys() -> DataFrame:
        contaminated = find_leaks(
            originals.select("doc_id", "text"), benchmark, criteria
        ).where(size("leaks") > 0)
        candidates = materialise(
            _find_remainders(
                docs,
                materialise(
                    _to_distinct_line_arrays(
                        contaminated, col("leaks.item_id").alias("item_ids")
                    )
                ),
            )
        )
        keyed_docs = docs.select(document_key().alias("doc"), "text")
        candidate_texts = materialise(
            join_lookup(keyed_docs, candidates, ["doc"], "inner", prefilter=True)
        )
        overlaps = find_leaks(
            candidate_texts,
            benchmark,
            replace(criteria, min_similarity=_ANY_OVERLAP_THRESHOLD),
        )
        return overlaps.where(
            size(array_intersect("item_ids", "leaks.item_id")) > 0
        ).select("doc")

    return _exclude_documents(
        docs, store_step(docs.sparkSession, find_contaminated_keys)
    )


def _to_distinct_line_arrays(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    line_hashes = transform(split("text", "\n"), lambda line: xxhash64(line))
    return (
        docs.select("doc_id", line_hashes.alias("lines"), *extra_cols)
        .dropna()
        .distinct()
    )


def _find_remainders(docs: DataFrame, original_lines: DataFrame) -> DataFrame:
    """The key ``doc`` of each remainder of ``original_lines``, with that table's other columns."""
    remaining_lines = _to_distinct_line_arrays(
        docs, document_key().alias("doc")
    ).withColumnRenamed("lines", "lines_left")
    is_remainder = size(array_except("lines_left", "lines")) == 0
    return (
        remaining_lines.join(original_lines, "doc_id")
        .where(is_remainder)
        .drop("lines", "lines_left")
    )


def _exclude_documents(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    keyed_docs = docs.select(document_key().alias("doc"), struct("*").alias("row"))
    return join_lookup(
        keyed_docs, excluded_keys, ["doc"], "left_anti", prefilter=True
    ).select("row.*")
