"""Column expressions and joins shared by the document operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    nullif,
    struct,
    substring,
    transform,
    xxhash64,
)

from terrasift.llm.scratch import materialise

_MAX_DOC_ID = 2**63 - 1


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def document_key() -> Column:
    """Return a null-free key that identifies and orders documents even if ``doc_id`` is null or duplicated."""
    return struct(
        coalesce(col("doc_id").cast("bigint"), lit(_MAX_DOC_ID)).alias("id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def document_id(key: Column) -> Column:
    """Extract the ``doc_id`` from a ``document_key``."""
    return nullif(key["id"], lit(_MAX_DOC_ID))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_derived_columns(
    df: DataFrame, value: Column, derive_fn: Callable[[Column], dict[str, Column]]
) -> DataFrame:
    """Compute ``value`` once per row, and add the columns that ``derive_fn`` derives from it."""
    temp_col = unique_column_name(df, "_value")
    return (
        df.withColumn(temp_col, value)
        .withColumns(derive_fn(col(temp_col)))
        .drop(temp_col)
    )


def join_derived_columns(
    docs: DataFrame,
    lookup_df: DataFrame,
    derive_fn: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join ``lookup_df`` and add the columns that ``derive_fn`` derives from the matched row (null if unmatched).

    ``lookup_df`` must be materialised, with one row per ``doc``, a ``document_key``. Both sides of the join are then
    plain shuffles, so adaptive query execution can split partitions skewed by a heavily duplicated document. A shuffle
    hash join avoids sorting the texts.
    """
    temp_col = unique_column_name(docs, "_found")
    lookup_df = lookup_df.select(struct("*").alias(temp_col)).hint("shuffle_hash")
    joined_df = docs.join(lookup_df, document_key() == col(temp_col)["doc"], "left")
    return joined_df.withColumns(derive_fn(col(temp_col))).drop(temp_col)


def excerpts(keyed: DataFrame, wanted: DataFrame) -> DataFrame:
    """Return ``node`` and excerpt ``text`` for each row of ``wanted``, whose ``key`` holds a ``doc`` and byte range."""

    def extract_spans(data: Column) -> Column:
        return transform(
            "wanted",
            lambda span: span.withField(
                "text", slice_bytes(data, span["start"], span["end"])
            ),
        )

    spans = collect_list(struct("node", "key.start", "key.end")).alias("wanted")
    spans_by_doc = materialise(wanted.groupBy("key.doc").agg(spans)).hint(
        "shuffle_hash"
    )
    excerpts_df = keyed.join(spans_by_doc, "doc").select(
        inline(bind(col("text").cast("binary"), extract_spans))
    )
    return excerpts_df.select("node", "text")


def slice_bytes(data: Column, start: Column, end: Column) -> Column:
    return substring(data, start + 1, end - start).cast("string")


def hash_sample(df: DataFrame, sample_size: int, by: str | None = None) -> DataFrame:
    """Sample up to ``sample_size`` distinct rows with the lowest hashes, independent of row order and partitioning.

    ``by`` optionally names an existing 64-bit hash column. Rows are prefiltered to slightly more than ``sample_size``.
    """
    unit_hash = (col(by) if by else xxhash64(*df.columns)) / 2.0**64 + 0.5
    candidates_df = df.where(unit_hash <= 1.25 * sample_size / max(df.count(), 1))
    return (
        candidates_df.withColumn("_draw", unit_hash)
        .distinct()
        .orderBy("_draw")
        .limit(sample_size)
        .drop("_draw")
    )


def bind(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Return ``fn(value)``, evaluating ``value`` once. Used directly in a lambda, it would be evaluated per element."""
    return transform(array(value), lambda bound: fn(bound))[0]
