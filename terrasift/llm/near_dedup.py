"""Near-duplicate detection using fast similarity sketches, LSH banding, exact verification and connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, min_by, struct

from terrasift.llm.documents import document_id, document_key, unique_column_name
from terrasift.llm.minhash import SIGNATURE_TYPE, MinHash
from terrasift.llm.scratch import materialise
from terrasift.llm.similarity import cluster_similar_texts
from terrasift.llm.workers import kernel_column

# The false negative rate for a pair exactly at the threshold is about one in four million.
DOCUMENT_MINHASH = MinHash(n_bands=40, band_rows=4)


def find_near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = DOCUMENT_MINHASH
) -> DataFrame:
    """For each row: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``; other columns are not returned.

    ``component_id`` is the smallest ``doc_id`` that a chain of links reaches, and ``kept`` says that it is the row's
    own. A text without words, or none, has no shingles and no links. A group whose ids are all null has a null
    ``component_id``.
    """
    doc_id = document_id(col("key"))
    component_id = document_id(col("first"))
    return _cluster_documents(docs, minhash).select(
        doc_id.alias("doc_id"),
        "n_shingles",
        component_id.alias("component_id"),
        doc_id.eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHash = DOCUMENT_MINHASH
) -> DataFrame:
    """Keep one row per near-duplicate group, taken from the group's first document, with all its columns.

    If that document has several rows, keep the one that sorts first when cast to a string.
    """
    key_counts = _cluster_documents(docs, minhash).groupBy("key", "first").count()
    duplicate_keys = materialise(key_counts.where("key != first OR count > 1"))
    key_col = unique_column_name(docs, "_key")
    join_condition = document_key() == col(key_col)
    unique_docs = docs.join(
        duplicate_keys.select(col("key").alias(key_col)), join_condition, "left_anti"
    )
    tied_keys = duplicate_keys.where("key = first").select(col("key").alias(key_col))
    if tied_keys.isEmpty():
        return unique_docs
    tied_rows = docs.join(tied_keys, join_condition, "left_semi").select(
        document_key().alias("key"), struct("*").alias("row")
    )
    min_row = min_by("row", col("row").cast("string"))
    return unique_docs.union(
        tied_rows.groupBy("key").agg(min_row.alias("row")).select("row.*")
    )


def _cluster_documents(docs: DataFrame, minhash: MinHash) -> DataFrame:
    keyed_texts = docs.select(document_key().alias("key"), "text")
    signature = kernel_column(
        docs.sparkSession, minhash.signatures, "text", SIGNATURE_TYPE
    )
    signatures = keyed_texts.select("key", signature.alias("signature")).select(
        "key", "signature.*"
    )
    # Use a shuffle hash join regardless of input size, so the texts are shuffled but never sorted.
    return cluster_similar_texts(
        signatures,
        lambda candidates: keyed_texts.join(
            materialise(candidates).hint("shuffle_hash"), "key"
        ),
        minhash,
    )
