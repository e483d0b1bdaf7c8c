"""Test the positive-unlabelled (PU) quality classifier on rows whose labels were held out from training."""

import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit, xxhash64

from terrasift.llm import jobs, quality
from terrasift.llm.documents import hash_sample
from terrasift.llm.pu_learning import PuModel, risk_gradient
from terrasift.llm.tables import DOCUMENTS
from tests.helpers import write_rows
from tests.llm.corpora import (
    TextGenerator,
    assert_input_columns_preserved,
    documents,
    stored,
    with_clashing_columns,
)


@pytest.mark.parametrize("prior", [0.3, 0.6, 0.9])
def test_estimates_lower_bound_on_prior_and_detects_unlabelled_negatives(prior):
    rng = np.random.default_rng(0)
    is_positive = rng.random(6000) < prior
    positive = rng.normal(size=(3000, 3))
    unlabelled = rng.normal(size=(6000, 3)) + np.outer(~is_positive, [7, 0, 0])
    model = PuModel.fit(positive, unlabelled[:3000])
    assert 0.85 * prior <= model.prior <= prior
    assert (
        np.mean((model.probabilities(unlabelled[3000:]) >= 0.5) == is_positive[3000:])
        >= 0.98
    )


@pytest.mark.parametrize(("shift", "is_negative"), [(0, False), (6, True)])
def test_risk_gradient_matches_finite_differences_with_non_negative_correction(
    shift, is_negative
):
    rng = np.random.default_rng(1)
    positive = rng.normal(shift, 1, (50, 2))
    unlabelled = rng.normal(size=(80, 2))
    weights = np.array([0.5, 0.2])

    def negative_risk(w):
        return (
            np.logaddexp(0, unlabelled @ w).mean()
            - 0.6 * np.logaddexp(0, positive @ w).mean()
        )

    def objective(w):
        return (
            -negative_risk(w)
            if is_negative
            else negative_risk(w) + 0.6 * np.logaddexp(0, -positive @ w).mean()
        )

    numerical_gradient = [
        (objective(weights + step) - objective(weights - step)) / 2e-6
        for step in 1e-6 * np.eye(2)
    ]
    assert (negative_risk(weights) < 0) == is_negative
    assert risk_gradient(weights, positive, unlabelled, 0.6) == pytest.approx(
        numerical_gradient, abs=1e-6
    )


def test_scores_full_text_and_handles_edge_cases(spark):
    generator = TextGenerator(8)

    def make_junk(text):
        """Convert text to synthetic low-quality text."""
        return text.upper().replace(" ", "!! ")

    good_texts = [generator.prose(generator.rng.randint(3, 60)) for _ in range(900)]
    web_texts = [
        *good_texts[400:],
        *map(make_junk, good_texts[:100]),
        None,
        "",
        *[good_texts[-1]] * 400,
    ]
    model = quality.fit_quality_model(
        *(
            documents(spark, [(1, text) for text in texts])
            for texts in (good_texts[:400], web_texts)
        )
    )

    long_good_text = generator.prose(5000)
    junk_tail_text = generator.prose(100) + make_junk(generator.prose(5000))
    rows = [
        (1, good_texts[-1]),
        (1, good_texts[-1]),
        (None, long_good_text),
        (2, junk_tail_text),
        (3, None),
        (4, ""),
        (5, " \n"),
    ]
    docs = with_clashing_columns(documents(spark, rows)).withColumn(
        "score", lit("mine")
    )
    scores = [row.score for row in quality.score_quality(docs, model).collect()]
    assert scores[0] == scores[1] and scores[4:] == [0, 0, 0]
    filtered_rows = quality.filter_by_quality(docs, model).collect()
    assert [(row.doc_id, row.score) for row in filtered_rows] == [
        (1, "mine"),
        (1, "mine"),
        (None, "mine"),
    ]
    assert_input_columns_preserved(filtered_rows)


def test_prior_counts_each_distinct_out_of_sample_text_once(spark):
    generator = TextGenerator(9)
    good_texts = [generator.prose(10) for _ in range(700)]
    # Synthetic low-quality texts.
    junk_texts = [generator.prose(10).upper().replace(" ", "!! ") for _ in range(2100)]
    splits = good_texts[:300], good_texts[300:] + junk_texts[:100], junk_texts[100:]
    trusted_df, web_df, extra_junk_df = (
        documents(spark, list(enumerate(texts))) for texts in splits
    )
    # Hash sampling selects the lowest hashes, so these rows stay out of the sample.
    added_rows = extra_junk_df.orderBy(xxhash64("text").desc()).limit(500).collect()
    corpus = web_df.union(documents(spark, added_rows))
    assert not {
        row.text for row in hash_sample(corpus.select("text"), 400).collect()
    } & {row.text for row in added_rows}
    assert (
        0.3
        <= quality.fit_quality_model(
            trusted_df, corpus.union(web_df), 400
        ).classifier.prior
        <= 0.4
    )


def test_refined_sample_fit_converges_to_full_fit():
    rng = np.random.default_rng(2)
    positive = rng.normal(size=(1000, 3))
    unlabelled = rng.normal(size=(5000, 3))
    # The second cluster of negatives is entirely outside the sample.
    unlabelled[::5, 0] += 7
    unlabelled[4500:, 1] += 7
    sample = unlabelled[:1000]
    full_model = PuModel.fit(positive, unlabelled, 0.6)
    model = PuModel.fit(positive, sample, 0.6)
    assert (
        np.abs(
            model.probabilities(unlabelled) - full_model.probabilities(unlabelled)
        ).max()
        > 0.5
    )
    for _ in range(quality.RISK_PASSES):
        model = model.refined(
            positive, sample, model.loss_totals(unlabelled) / len(unlabelled)
        )
    assert (
        np.abs(
            model.probabilities(unlabelled) - full_model.probabilities(unlabelled)
        ).max()
        < 0.1
    )


def test_single_out_of_sample_text_changes_weights(spark):
    generator = TextGenerator(13)
    docs = documents(spark, enumerate(generator.prose(5) for _ in range(200)))
    *base_rows, extra_row = docs.orderBy(xxhash64("text")).collect()
    corpora = documents(spark, base_rows), documents(spark, [*base_rows, extra_row])
    base_weights, new_weights = (
        quality.fit_quality_model(docs, corpus, 50, prior=0.8).classifier.weights
        for corpus in corpora
    )
    assert base_weights.tolist() != new_weights.tolist()


def test_rejects_gibberish_not_seen_in_training(spark, learning_dir, tmp_path):
    texts = stored(learning_dir, "documents", "doc_id", "text")
    labels = stored(learning_dir, "labels", "doc_id", "quality")
    good_texts = [
        texts[doc_id]
        for doc_id, label in labels.items()
        if label and len(texts[doc_id].split()) >= 20
    ]
    # Generate gibberish with the same word lengths and punctuation as the good texts.
    rng = random.Random(0)
    gibberish = [
        re.sub("[a-z]", lambda _: rng.choice("bcdfghjklmnpqrstvwxz"), text)
        for text in good_texts
    ]
    write_rows(
        tmp_path,
        DOCUMENTS,
        [
            {"doc_id": doc_id, "text": text}
            for doc_id, text in enumerate(good_texts + gibberish)
        ],
    )
    jobs.classify_quality(spark, learning_dir, model_path=f"{tmp_path}/model.json")
    predicted = (
        jobs.classify_quality(spark, str(tmp_path), model_path=f"{tmp_path}/model.json")
        .toPandas()
        .predicted
    )
    assert (
        predicted[: len(good_texts)].mean() >= 0.99
        and predicted[len(good_texts) :].sum() == 0
    )


def test_model_fitted_on_empty_data_keeps_non_empty_texts(spark):
    empty_df = documents(spark, [])
    model = quality.fit_quality_model(empty_df, empty_df)
    scored_df = quality.score_quality(documents(spark, [(1, "a"), (2, "")]), model)
    assert [row.score for row in scored_df.collect()] == [0.5, 0]
    assert quality.score_quality(empty_df, model).collect() == []


def test_job_is_accurate_on_held_out_labels(spark, learning_dir):
    labels = stored(learning_dir, "labels", "doc_id", "quality")
    rows = jobs.classify_quality(spark, learning_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    for label in (0, 1):
        held_out_rows = [
            row for row in rows if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) >= 0.9


def test_model_is_independent_of_held_out_labels_and_row_order(spark, sample_dir):
    docs, labels = (
        spark.read.parquet(f"{sample_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    flipped_labels = labels.withColumn(
        "quality", expr("if(crc32(string(doc_id)) % 3 = 1, 1 - quality, quality)")
    )
    base_model = jobs.fit_on_labels(docs, labels, 100)
    perturbed_model = jobs.fit_on_labels(docs.repartition(3), flipped_labels, 100)
    assert (
        base_model.classifier.weights.tolist()
        == perturbed_model.classifier.weights.tolist()
    )
