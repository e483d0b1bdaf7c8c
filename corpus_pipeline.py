"""Tokenised training corpus pipeline: ``python corpus_pipeline.py prepare_corpus --data FOLDER --output FOLDER``.

Each stage takes a session, the previous stage's output, and the directory containing the other input tables. All
stages except the last preserve the input columns. Null ids and duplicate rows are handled as described in
``terrasift.llm``, and every stage accepts an empty table.

Line deduplication can mask a near-duplicate or a benchmark match, so the two stages that follow it check both the
current text and the original text from the ``documents`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from terrasift.cli import main
from terrasift.llm import bpe
from terrasift.llm.decontamination import drop_contaminated
from terrasift.llm.documents import unique_column_name, text_or_empty
from terrasift.llm.jobs import fit_on_labels
from terrasift.llm.line_dedup import strip_repeated_lines
from terrasift.llm.near_dedup import drop_near_duplicates
from terrasift.llm.quality import filter_by_quality
from terrasift.llm.remainders import (
    drop_near_duplicate_remainders,
    drop_contaminated_remainders,
)
from terrasift.llm.scratch import store_step
from terrasift.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from terrasift.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the trusted ``docs``, then drop rejected documents and null or blank texts."""
    return filter_by_quality(
        docs, fit_on_labels(docs, read_table(spark, sf_dir, LABELS))
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate line sequences, drop fully duplicated documents and recompute ``n_chars`` (0 for null text)."""
    return strip_repeated_lines(docs).withColumn(
        "n_chars", length(text_or_empty()).cast("bigint")
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster. Texts with no words are not treated as duplicates."""
    return drop_near_duplicate_remainders(
        drop_near_duplicates(docs), read_table(spark, sf_dir, DOCUMENTS)
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts never match."""
    original_docs, benchmark = (
        read_table(spark, sf_dir, table) for table in (DOCUMENTS, BENCHMARK)
    )
    return drop_contaminated(
        drop_contaminated_remainders(docs, original_docs, benchmark), benchmark
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` (empty if null) with ``token_ids``, ``n_tokens`` and the decoding check ``round_trips``."""
    # Temporarily rename any existing ``decoded`` column so it does not collide with the round-trip output.
    renames = {
        name: unique_column_name(docs, "_decoded")
        for name in docs.columns
        if name.lower() == "decoded"
    }
    tokens_df = bpe.round_trip(docs.withColumnsRenamed(renames), bpe.Vocabulary())
    stats = {
        "n_tokens": size("token_ids").cast("bigint"),
        "round_trips": col("decoded") == text_or_empty(),
    }
    return (
        tokens_df.withColumns(stats)
        .drop("text", "decoded")
        .withColumnsRenamed(dict(map(reversed, renames.items())))
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("minhash_near_dedup", dedup_documents),
    ("benchmark_decontamination", decontaminate),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filter, deduplicate, decontaminate and tokenise ``documents``.

    Each stage's output is materialised as Parquet in the shared directory and read back by the next stage. It is
    deleted once the next stage has written its output, so at most two versions of the corpus are stored at a time.
    """

    def run_stages(n_stages: int) -> DataFrame:
        if not n_stages:
            return read_table(spark, sf_dir, DOCUMENTS, keep_extra=True)
        _, stage = STAGES[n_stages - 1]
        return store_step(spark, lambda: stage(spark, run_stages(n_stages - 1), sf_dir))

    return run_stages(len(STAGES))


if __name__ == "__main__":
    main(jobs={"prepare_corpus": run})
