"""Jobs that run each corpus operator on its full table with production settings. See ``python -m terrasift.llm --help``.

Jobs with a ``model_path`` option load the model from that file, or fit and save one if the file does not exist.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    get,
    length,
    lit,
    posexplode,
    sha2,
    size,
    transform,
)

from terrasift.llm import (
    bpe,
    html_extraction,
    line_dedup,
    quality,
    secret_scan,
    spelling,
    substring_dedup,
    whitening,
)
from terrasift.llm.decontamination import LeakCriteria, find_leaks
from terrasift.llm.fingerprints import fingerprint_documents, locate_edits
from terrasift.llm.license_scan import scan_licenses
from terrasift.llm.minhash import MinHash
from terrasift.llm.near_dedup import DOCUMENT_MINHASH, find_near_duplicate_groups
from terrasift.llm.neighbours import GraphSettings, NeighbourIndex
from terrasift.llm.part_enum import PartEnum
from terrasift.llm.saved_models import load_or_fit
from terrasift.llm.scratch import materialise
from terrasift.llm.tables import BENCHMARK, DOCUMENTS, EMBEDDINGS, LABELS, PAGES
from terrasift.sources.tables import read_table

__all__ = [
    "extract_pages",
    "classify_quality",
    "dedup_lines",
    "dedup_passages",
    "group_near_duplicates",
    "flag_contaminated",
    "list_licenses",
    "list_secrets",
    "group_spellings",
    "list_fingerprints",
    "list_edits",
    "digest_tokens",
    "search_embeddings",
    "whiten_embeddings",
]


def extract_pages(
    spark: SparkSession,
    data_dir: str,
    sample_pages: int = html_extraction.SAMPLE_PAGES,
    model_path: str | None = None,
) -> DataFrame:
    """Extract each page's main text, using a model trained on built-in layouts and pages labelled from their markup."""
    pages = read_table(spark, data_dir, PAGES)

    def fit_model() -> html_extraction.ContentModel:
        return html_extraction.fit_content_model(
            html_extraction.label_by_markup(pages, sample_pages), sample_pages
        )

    model = load_or_fit(spark, model_path, html_extraction.ContentModel, fit_model)
    extracted = html_extraction.extract_main_text(pages, model)
    return extracted.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def classify_quality(
    spark: SparkSession,
    data_dir: str,
    sample_rows: int = quality.SAMPLE_ROWS,
    model_path: str | None = None,
) -> DataFrame:
    """Score every document for quality. A third of the labels are held out for model evaluation."""
    docs = read_table(spark, data_dir, DOCUMENTS)

    def fit_model() -> quality.QualityModel:
        return fit_on_labels(docs, read_table(spark, data_dir, LABELS), sample_rows)

    model = load_or_fit(spark, model_path, quality.QualityModel, fit_model)
    predicted = (col("score") >= quality.THRESHOLD).cast("int")
    scored = quality.score_quality(docs, model)
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def dedup_lines(
    spark: SparkSession,
    data_dir: str,
    min_lines: int = line_dedup.MIN_LINES,
    min_chars: int = line_dedup.MIN_CHARS,
    spare_own_repeats: bool = False,
) -> DataFrame:
    """Remove runs of lines that occur earlier in the corpus, and report what was removed from each document."""
    return line_dedup.remove_repeated_lines(
        _read_texts(spark, data_dir), min_lines, min_chars, spare_own_repeats
    )


def dedup_passages(
    spark: SparkSession,
    data_dir: str,
    min_words: int = substring_dedup.MIN_WORDS,
    window_words: int = substring_dedup.WINDOW_WORDS,
) -> DataFrame:
    """Remove paragraphs and passages that occur in an earlier document, and report what was removed from each one."""
    return substring_dedup.remove_repeated_passages(
        _read_texts(spark, data_dir), min_words, window_words
    )


def group_near_duplicates(
    spark: SparkSession, data_dir: str, minhash: MinHash = DOCUMENT_MINHASH
) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep from each group."""
    return find_near_duplicate_groups(_read_texts(spark, data_dir), minhash)


def flag_contaminated(
    spark: SparkSession, data_dir: str, test: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Flag documents that contain benchmark items, and list the leaked items."""
    docs_with_leaks = find_leaks(
        _read_texts(spark, data_dir), read_table(spark, data_dir, BENCHMARK), test
    )
    n_leaks = size("leaks")
    return docs_with_leaks.select(
        "doc_id", (n_leaks > 0).alias("contaminated"), n_leaks.alias("n_leaks"), "leaks"
    )


def list_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licences declared in each document."""
    return scan_licenses(_read_texts(spark, data_dir)).select(
        "doc_id", "licenses", "license_sentences", "needs_review"
    )


def list_secrets(
    spark: SparkSession, data_dir: str, min_owners: int = secret_scan.MIN_OWNERS
) -> DataFrame:
    """List the credentials in each document, treating the document as a repository and its source as the owner.

    ``spans`` lists ``kind:start:end`` for all base detector matches and for live matches of the extended detectors.
    ``base_sha256`` is the hash of that list restricted to base matches.
    """
    scanned = secret_scan.scan_secrets(
        read_table(spark, data_dir, DOCUMENTS), "doc_id", "source", min_owners
    )

    def count_findings(field: str, value: str) -> Column:
        return (
            size(F.filter("findings", lambda finding: finding[field] == value))
            .cast("bigint")
            .alias(f"n_{value}")
        )

    def format_spans(predicate: Callable[[Column], Column]) -> Column:
        matches = F.filter("findings", predicate)
        return array_join(
            transform(
                matches, lambda m: concat_ws(":", m["kind"], m["start"], m["end"])
            ),
            ",",
        )

    return scanned.select(
        "doc_id",
        *(
            count_findings("kind", detector.kind)
            for detector in secret_scan.BASE_DETECTORS
        ),
        sha2(format_spans(secret_scan.is_base), 256).alias("base_sha256"),
        format_spans(secret_scan.is_secret).alias("spans"),
        *(
            count_findings("verdict", verdict)
            for verdict in ("live", "example", "placeholder")
        ),
        "findings",
    )


def group_spellings(
    spark: SparkSession,
    data_dir: str,
    rule: spelling.VariantRule = spelling.VariantRule(),
    scheme: PartEnum = PartEnum(),
) -> DataFrame:
    """Group spelling variants, returning each word with its count, its more frequent spelling and its group."""
    return spelling.group_variants(
        spelling.extract_word_occurrences(_read_texts(spark, data_dir)), rule, scheme
    )


def list_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's Merkle tree and root hash. Save the result to diff it against a later crawl."""
    return fingerprint_documents(_read_texts(spark, data_dir)).drop("text")


def list_edits(
    spark: SparkSession, data_dir: str, earlier: str | None = None
) -> DataFrame:
    """List the sentences added or removed since ``earlier``, the path of a saved ``list_fingerprints`` result."""
    if earlier is None:
        raise ValueError(
            "set the option earlier to the path of the fingerprints to compare with"
        )
    return locate_edits(spark.read.parquet(earlier), list_fingerprints(spark, data_dir))


def digest_tokens(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Audit a tokenizer by returning each document's token count and hashes of its token ids and decoded text."""
    tokenised = bpe.round_trip(_read_texts(spark, data_dir), bpe.Vocabulary(vocabulary))
    return tokenised.select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def search_embeddings(
    spark: SparkSession,
    data_dir: str,
    k: int = 20,
    query_every: int = 20,
    graph: GraphSettings = GraphSettings(),
) -> DataFrame:
    """Find the ``k`` nearest neighbours by inner product of each vector whose id is divisible by ``query_every``."""
    vectors = read_table(spark, data_dir, EMBEDDINGS)
    return NeighbourIndex.build(vectors, graph).search(
        vectors.where(col("vec_id") % query_every == 0), k
    )


def whiten_embeddings(
    spark: SparkSession,
    data_dir: str,
    n_components: int = whitening.N_COMPONENTS,
    grid: whitening.QuantisationGrid = whitening.QuantisationGrid(),
    model_path: str | None = None,
) -> DataFrame:
    """Whiten embeddings, returning one row per valid vector and principal component (1-based), with fit metrics.

    ``explained`` is the component's explained variance ratio. ``identity_error`` measures how far the output covariance
    is from the identity matrix. ``deviation`` is null if it overflows 64 bits; ``wide_deviation`` keeps the full value.
    """
    vectors = read_table(spark, data_dir, EMBEDDINGS)
    fit_model = partial(whitening.fit_whitening, vectors, n_components, grid)
    model = load_or_fit(spark, model_path, whitening.WhiteningModel, fit_model)
    whitened = materialise(whitening.whiten(vectors, model).drop("embedding"))
    return whitened.select(
        "vec_id", "deviation", posexplode("whitened").alias("index", "whitened")
    ).select(
        "vec_id",
        (col("index") + 1).alias("component"),
        lit(model.n).cast("bigint").alias("n"),
        col("deviation").try_cast("bigint").alias("deviation"),
        "whitened",
        get(lit(model.explained).cast("array<double>"), "index").alias("explained"),
        lit(whitening.identity_error(whitened)).alias("identity_error"),
        col("deviation").alias("wide_deviation"),
    )


def fit_on_labels(
    docs: DataFrame, labels: DataFrame, sample_rows: int = quality.SAMPLE_ROWS
) -> quality.QualityModel:
    """Fit a quality model, using documents labelled 1 and not held out as positives, and ``docs`` as unlabelled data."""
    trusted_ids = labels.where((col("quality") == 1) & ~_is_held_out())
    return quality.fit_quality_model(
        quality.sample_trusted_documents(docs, trusted_ids, sample_rows),
        docs,
        sample_rows,
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, DOCUMENTS).select("doc_id", "text")
