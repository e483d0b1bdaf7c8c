"""Approximate jobs match brute-force results within their documented error bounds."""

import numpy as np
import pandas as pd
import pytest

from terrasift.operators import coarse_curves
from terrasift.plans import catalog, enrichment, evaluation, features, thresholds
from tests.helpers import assert_same_rows, average_precision, best_f1, collect_tuples

RUN = list(evaluation.RUN_KEYS)


def assert_near_quantile(estimate, values, probability, relative_error):
    values = values[np.isfinite(values)]
    if not len(values):
        assert pd.isna(estimate)
        return
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).sum() <= (probability + relative_error) * len(values) + 1
    assert (values > estimate).sum() <= (1 - probability + relative_error) * len(
        values
    ) + 1


@pytest.fixture(params=["learning_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_class_medians(spark, data_dir):
    classes = pd.read_parquet(f"{data_dir}/planet_export.parquet").groupby(
        "st_spectype_group_en"
    )
    estimates = collect_tuples(features.approx_class_medians(spark, data_dir))
    assert len(estimates) == 6 * len(classes)
    for star_class, name, n_known, estimate in estimates:
        values = classes.get_group(star_class)[name]
        assert n_known == np.isfinite(values).sum()
        assert_near_quantile(estimate, values, 0.5, 0.001)


def test_catalog_profile(spark, data_dir):
    planets = pd.read_parquet(f"{data_dir}/planet_catalog.parquet")
    profile = catalog.approx_catalog_profile(spark, data_dir).collect()
    assert sum(row.n_rows for row in profile) == len(planets)
    for row in profile:
        method_planets = planets[
            [method == row.discoverymethod for method in planets.discoverymethod]
        ]
        assert row.approx_planets == pytest.approx(
            method_planets.pl_name.nunique(), rel=0.05
        )
        assert row.approx_hosts == pytest.approx(
            method_planets.hostname.nunique(), rel=0.05
        )
        for name, probability in catalog.RADIUS_QUANTILES.items():
            assert_near_quantile(row[name], method_planets.pl_rade, probability, 0.01)


def test_enrichment_differs_only_where_luminosity_was_imputed(spark, awkward_dir):
    approx_df = enrichment.approx_enrich_catalog(spark, awkward_dir)
    exact_df = enrichment.enriched_planets(spark, awkward_dir).select(
        *approx_df.columns
    )
    assert approx_df.count() == exact_df.count()
    assert_same_rows(
        *(
            collect_tuples(df.where("st_lum_lin IS NOT NULL"))
            for df in (approx_df, exact_df)
        )
    )
    for _, rows in approx_df.toPandas().groupby("st_spectype_group_en"):
        (estimate,) = rows.st_lum_lin_calc[rows.st_lum_lin.isna()].unique()
        assert_near_quantile(estimate, rows.st_lum_lin, 0.5, 0.001)


def assert_ranking_estimates(scores, group_cols, ap_rows, best_f1_rows):
    by_group = dict(iter(scores.groupby(group_cols)))
    assert {row[: len(group_cols)] for row in ap_rows} == set(by_group)
    for *group, n_rows, n_positive, estimate in ap_rows:
        rows = by_group[tuple(group)]
        assert (n_rows, n_positive) == (len(rows), rows.pt_habitable.sum())
        assert estimate == pytest.approx(
            average_precision(rows), abs=coarse_curves.DEFAULT_TOLERANCE
        )

    assert {row[: len(group_cols)] for row in best_f1_rows} == {
        key for key, rows in by_group.items() if rows.pt_habitable.any()
    }
    for *group, n_positive, threshold, tp, fp, f1 in best_f1_rows:
        rows = by_group[tuple(group)]
        flagged = rows.pt_habitable[rows.score >= threshold]
        assert (tp, tp + fp, n_positive) == (
            flagged.sum(),
            len(flagged),
            rows.pt_habitable.sum(),
        )
        assert (
            f1
            == 2 * tp / (tp + fp + n_positive)
            >= best_f1(rows)[1] - coarse_curves.DEFAULT_TOLERANCE
        )


def test_ranking_estimates_on_logged_scores(spark, data_dir):
    scores = pd.read_parquet(f"{data_dir}/model_scores.parquet").dropna(subset="score")
    ap_rows = collect_tuples(evaluation.approx_average_precision(spark, data_dir))
    assert_ranking_estimates(
        scores,
        RUN,
        ap_rows,
        collect_tuples(thresholds.approx_best_f1_threshold(spark, data_dir)),
    )


@pytest.mark.usefixtures("large_table_plans")
def test_ranking_estimates_on_skewed_score_distributions(spark):
    rng = np.random.default_rng(3)
    uniform = rng.random(20_000)
    labels = (rng.random(uniform.size) < uniform**6).astype("int32")
    distributions = {
        "smooth": uniform,
        "tied": uniform.round(1),
        "one bin": 0.3 + uniform * 1e-11,
        "near zero": 10.0 ** (-300 * (1 - uniform)),
        "near one": 1 - (1 - uniform) * 1e-13,
        "half crowded": np.where(uniform > 0.8, 0.9 + uniform * 1e-9, uniform),
    }
    scores = pd.DataFrame({**distributions, "pt_habitable": labels}).melt(
        "pt_habitable", var_name="shape", value_name="score"
    )
    scores_df = spark.createDataFrame(scores)
    ap_rows = collect_tuples(
        coarse_curves.approx_average_precision(scores_df, ["shape"])
    )
    assert_ranking_estimates(
        scores,
        ["shape"],
        ap_rows,
        collect_tuples(coarse_curves.approx_best_f1(scores_df, ["shape"])),
    )
