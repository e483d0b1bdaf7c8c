"""A quality classifier trained on trusted documents and unlabelled web text, without negative examples.

Features are document-level surface statistics, which apply to any whitespace-delimited language, and the fraction of
hashed letter trigrams that are foreign to (rare or unseen in) the trusted texts. Only the trusted texts are sampled.
The class prior and the risk use all unlabelled texts, whose features are materialised once. Scoring needs no shuffle.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from terrasift.llm.documents import hash_sample, unique_column_name
from terrasift.llm.hashing import (
    RaggedArray,
    hash_spans,
    is_space,
    shingles,
    hash_whitespace_words,
    text_bytes,
)
from terrasift.llm.pu_learning import PriorEstimator, PuModel
from terrasift.llm.scratch import materialise
from terrasift.llm.workers import kernel_column, to_list_array, sum_batches
from terrasift.workspace import scratch_scope

# Maximum number of trusted texts used for training.
SAMPLE_ROWS = 20_000
# Number of passes over the features of all unlabelled texts. Each pass refines the fit using their exact loss.
RISK_PASSES = 3
THRESHOLD = 0.5
# Word count at which sampling noise doubles the variance of a text's statistics.
SHRINKAGE_WORDS = 50
# The rarest trigrams, which together make up this fraction of the occurrences in trusted texts, count as foreign.
RARE_TRIGRAM_SHARE = 0.002

# Byte classes whose frequencies are used as features. All remaining bytes form one additional class.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" ",
    b"\n",
    b".",
    b",;:",
    b"!?",
    b"\"'()-",
    b"|/\\\t",
    b"<>{}[]=_",
)
_BYTE_TO_CLASS = np.array(
    [
        [*(byte in byte_class for byte_class in _BYTE_CLASSES), True].index(True)
        for byte in range(256)
    ],
    np.uint8,
)
N_FEATURES = len(_BYTE_CLASSES) + 11

_TRIGRAM_BITS = 18
# Knuth's multiplicative hash constant, and a lookup table that lowercases letter bytes and maps all others to 0.
_TRIGRAM_MULTIPLIER = np.uint32(2654435761)
_BYTE_TO_LETTER = np.frombuffer(bytes(range(256)).lower(), np.uint8) * (
    _BYTE_TO_CLASS <= 1
)


def extract_text_features(texts: pa.Array, is_foreign: np.ndarray) -> np.ndarray:
    """Compute per-text features: log word count, byte class ratios, line and word lengths, repetition, foreign trigrams."""
    text = text_bytes(texts)
    byte_classes = RaggedArray(_BYTE_TO_CLASS.take(text.values), text.lengths)
    byte_ratios = np.array(
        [
            np.bincount(row, minlength=len(_BYTE_CLASSES) + 1) / len(row)
            for row in byte_classes.lists()
        ]
    )

    words, starts, ends = hash_whitespace_words(texts)
    lines = hash_spans(text, text.values != ord("\n")).hashes
    n_words = np.maximum(words.lengths, 1)
    repeats_previous = np.append(False, words.values[1:] == words.values[:-1])[
        : len(words.values)
    ]
    repeats_previous[words.starts[words.lengths > 0]] = False

    def mean(per_word: np.ndarray) -> np.ndarray:
        return RaggedArray(per_word, words.lengths).sums() / n_words

    def duplicate_ratio(items: RaggedArray) -> np.ndarray:
        return (items.lengths - items.distinct().lengths) / np.maximum(items.lengths, 1)

    word_lengths = ends - starts
    trigrams, in_word = _hash_trigrams(text)
    n_foreign, n_trigrams = (
        RaggedArray(mask, text.lengths).sums()
        for mask in (is_foreign[trigrams] & in_word, in_word)
    )
    return np.column_stack(
        [
            np.log(n_words),
            byte_ratios,
            np.log(n_words / np.maximum(lines.lengths, 1)),
            np.log1p(mean(word_lengths)),
            mean(word_lengths <= 3),
            mean(word_lengths >= 20),
            mean(repeats_previous),
            duplicate_ratio(words),
            duplicate_ratio(shingles(words, 3)),
            duplicate_ratio(lines),
            n_foreign / np.maximum(n_trigrams, 1),
        ]
    ).astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    """A classifier, the median features of the trusted texts, and a mask of foreign trigram hashes."""

    classifier: PuModel
    typical: np.ndarray
    is_foreign: np.ndarray

    def scores(self, texts: pa.Array) -> pa.Array:
        text = text_bytes(texts)
        is_blank = np.logical_and.reduceat(is_space(text.values), text.starts)
        probabilities = self.classifier.probabilities(
            _shrink_features(
                extract_text_features(texts, self.is_foreign), self.typical
            )
        )
        return pa.array(np.where(is_blank, 0.0, probabilities))


def sample_trusted_documents(
    docs: DataFrame, trusted_ids: DataFrame, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Return the documents for at most ``sample_rows`` trusted ``doc_id``s. The limit keeps the ids safe to broadcast."""
    sampled_ids = materialise(
        hash_sample(trusted_ids.select("doc_id").dropna(), sample_rows)
    )
    return docs.join(broadcast(sampled_ids), "doc_id", "left_semi")


def fit_quality_model(
    trusted: DataFrame,
    unlabelled: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    prior: float | None = None,
) -> QualityModel:
    """Fit a model on the ``text`` of at most ``sample_rows`` trusted rows and all unlabelled rows.

    If not given, ``prior`` is estimated from all unlabelled texts. Row order does not matter, duplicate texts count
    once, and texts without words are ignored. With no training data, the model scores every text 0.5.
    """
    with scratch_scope(trusted.sparkSession):
        hashed = trusted.select("text", xxhash64("text").alias("hash"))
        sampled_hashes = materialise(
            hash_sample(
                materialise(hashed.select("hash").distinct()), sample_rows, by="hash"
            )
        )
        trusted = materialise(
            hashed.join(broadcast(sampled_hashes), "hash").select("text").distinct()
        )
        is_foreign = _rare_trigram_mask(
            sum_batches(trusted, _count_trigrams, 1 << _TRIGRAM_BITS)
        )
        positive = _to_feature_matrix(
            _build_feature_table(trusted, is_foreign).toArrow().sort_by("hash")
        )
        typical = (
            np.median(positive, axis=0)
            if len(positive)
            else np.zeros(N_FEATURES, np.float32)
        )
        corpus = materialise(_build_feature_table(unlabelled, is_foreign).distinct())
        classifier = _fit_classifier(
            _shrink_features(positive, typical), corpus, typical, sample_rows, prior
        )
    return QualityModel(classifier, typical, is_foreign)


def score_quality(
    docs: DataFrame, model: QualityModel, output_col: str = "score"
) -> DataFrame:
    """Add a column with the probability that ``text`` resembles the trusted texts. Null or blank texts score 0."""
    return docs.withColumn(
        output_col, kernel_column(docs.sparkSession, model.scores, "text", pa.float64())
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score at least ``threshold``, preserving the schema of ``docs``."""
    score_col = unique_column_name(docs, "_score")
    return (
        score_quality(docs, model, score_col)
        .where(col(score_col) >= threshold)
        .drop(score_col)
    )


def _shrink_features(features: np.ndarray, typical: np.ndarray) -> np.ndarray:
    """Shrink the features of short texts towards ``typical``, so sampling noise alone does not make them outliers."""
    log_words = features[:, :1]
    reliability = 1 / np.sqrt(1 + SHRINKAGE_WORDS / np.exp(log_words))
    return np.hstack([log_words, (typical + reliability * (features - typical))[:, 1:]])


def _hash_trigrams(text: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of the trigram starting at each byte, and a mask of the trigrams that contain only letter bytes."""
    letters = np.pad(_BYTE_TO_LETTER.take(text.values), (0, 3))
    trigrams = np.ndarray(len(text.values), "<u4", letters, strides=(1,)) & np.uint32(
        0xFFFFFF
    )
    is_letter = letters > 0
    hashes = trigrams * _TRIGRAM_MULTIPLIER >> np.uint32(32 - _TRIGRAM_BITS)
    return hashes, is_letter[:-3] & is_letter[1:-2] & is_letter[2:-1]


def _count_trigrams(batch: pa.RecordBatch) -> np.ndarray:
    hashes, in_word = _hash_trigrams(text_bytes(batch["text"]))
    return np.bincount(hashes[in_word])


def _rare_trigram_mask(counts: np.ndarray) -> np.ndarray:
    sorted_counts = np.sort(counts)
    return counts < max(
        sorted_counts[
            np.searchsorted(np.cumsum(sorted_counts), RARE_TRIGRAM_SHARE * counts.sum())
        ],
        1,
    )


def _build_feature_table(docs: DataFrame, is_foreign: np.ndarray) -> DataFrame:
    """Return the ``hash`` and ``features`` of each non-blank text."""
    features = kernel_column(
        docs.sparkSession,
        partial(_extract_feature_lists, is_foreign),
        "text",
        pa.list_(pa.float32()),
    )
    return docs.where(col("text").rlike(r"\S")).select(
        xxhash64("text").alias("hash"), features.alias("features")
    )


def _extract_feature_lists(is_foreign: np.ndarray, texts: pa.Array) -> pa.ListArray:
    return to_list_array(
        extract_text_features(texts, is_foreign).ravel(),
        np.full(len(texts), N_FEATURES),
    )


def _to_feature_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.asarray(pc.list_flatten(rows["features"]), np.float32).reshape(
        -1, N_FEATURES
    )


def _assign_folds(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Assign fold 0 or 1 by content hash, so a text gets the same fold in a sample as in the full corpus."""
    return rows["hash"].to_numpy() % 2


def _fit_classifier(
    positive: np.ndarray,
    corpus: DataFrame,
    typical: np.ndarray,
    sample_rows: int,
    prior: float | None,
) -> PuModel:
    """Fit an initial model on ``sample_rows`` rows of ``corpus``, then minimise the risk over the full corpus."""
    sample_table = hash_sample(corpus, sample_rows, by="hash").toArrow()
    sample = _shrink_features(_to_feature_matrix(sample_table), typical)
    folds = _assign_folds(sample_table)
    if prior is None and len(positive) > 1 and 0 < folds.sum() < len(folds):
        estimator = PriorEstimator(positive, sample, folds)
        counts = sum_batches(
            corpus, partial(_score_histogram, estimator, typical), len(positive) + 1
        )
        prior = estimator.estimate(np.arange(len(counts)), counts)
    model = PuModel.fit(positive, sample, prior)
    n_rows = corpus.count()
    for _ in range(RISK_PASSES if len(positive) and len(sample) else 0):
        totals = sum_batches(
            corpus, partial(_loss_totals, model, typical), 1 + len(model.weights)
        )
        model = model.refined(positive, sample, totals / n_rows)
    return model


def _score_histogram(
    estimator: PriorEstimator, typical: np.ndarray, batch: pa.RecordBatch
) -> np.ndarray:
    return np.bincount(
        estimator.bins(
            _shrink_features(_to_feature_matrix(batch), typical), _assign_folds(batch)
        )
    )


def _loss_totals(
    model: PuModel, typical: np.ndarray, batch: pa.RecordBatch
) -> np.ndarray:
    return model.loss_totals(_shrink_features(_to_feature_matrix(batch), typical))
