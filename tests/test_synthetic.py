"""Tests that synthetic tables follow their sampling ranges and formulas."""

import numpy as np
import pytest
from numpy.testing import assert_allclose

from terrasift.operators import synthetic
from terrasift.plans import sampling
from tests.helpers import collect_tuples

# Sampling domain per column: a tuple is a continuous range, a list holds discrete choices.
RULE_LABELLED_RANGES = {
    "pl_orbsmax_calc": (0.05, 5),
    "pl_rade": (0.3, 3),
    "pl_bmasse_calc": (0.05, 10),
    "pl_dens_calc": (2, 8),
    "pl_orbeccen": (0, 0.6),
    "st_teff": [3000, 4000, 5000, 5778, 6500],
    "st_rad": (0.2, 1.5),
    "st_mass": (0.2, 1.5),
    "st_met": (-1, 0.5),
    "st_lum_calc": (-3, 1),
    "st_dens": (0.5, 5),
    "st_spectype_group_en": ["M", "G", "K", "F"],
}
# Sampling domains for the stress tables, as (positive class, negative class) pairs.
STRESS_RANGES = {
    "pl_orbsmax_calc": ((0.8, 1.5), (0.05, 5)),
    "pl_rade": ((0.8, 1.7), (0.2, 3.5)),
    "pl_bmasse_calc": ((0.6, 4), (0.05, 15)),
    "pl_dens_calc": ((4.5, 6.5), (0.5, 8.5)),
    "pl_orbeccen": ((0, 0.2), (0, 0.8)),
    "st_teff": ([5000, 5778, 6000], [3000, 4000, 5000, 6000, 6500]),
    "st_rad": ((0.8, 1.2), (0.2, 2)),
    "st_mass": ((0.8, 1.2), (0.2, 2)),
    "st_met": ((-0.2, 0.3), (-1, 0.5)),
    "st_lum_calc": ((-0.3, 0.2), (-3, 1)),
    "st_dens": ((1, 2), (0.5, 5)),
    "st_spectype_group_en": (["G", "K", "F"], ["M", "G", "K", "F"]),
    "score_roch": ([3], (0, 2.5)),
    "pl_type": (["Rocheuse"], ["Rocheuse", "Gazeuse/Mixte"]),
    "eau_possible": ([1], [0]),
    "pt_habitable": ([1], [0]),
}
POSITIVES, NEGATIVES = (
    {name: class_ranges[index] for name, class_ranges in STRESS_RANGES.items()}
    for index in (0, 1)
)
TINY_NEGATIVE_RANGES = {
    **NEGATIVES,
    "pl_rade": (0.2, 0.3),
    "pl_bmasse_calc": (0.05, 0.5),
    "pl_dens_calc": (0.5, 3),
}
ROCKY_TEMPERATE_RANGES = {"spare_density": (0, 1.5), "pl_insol_calc": (0.5, 1.5)}


@pytest.fixture(scope="module")
def n_rows(spark, learning_dir):
    return spark.read.parquet(f"{learning_dir}/planet_export.parquet").count()


@pytest.fixture(scope="module")
def stress_tables(spark, learning_dir):
    return dict(
        iter(
            sampling.generate_class_controlled(spark, learning_dir)
            .toPandas()
            .groupby("profile")
        )
    )


def assert_sampled_from_ranges(pdf, ranges):
    for name, values in ranges.items():
        if isinstance(values, tuple):
            assert pdf[name].between(*values).all(), name
            frequencies = np.histogram(pdf[name], bins=4, range=values)[0] / len(pdf)
        else:
            assert set(pdf[name]) == set(values), name
            frequencies = pdf[name].value_counts(normalize=True)
        assert_allclose(frequencies, 1 / len(frequencies), atol=0.06, err_msg=name)


def assert_temperature_and_similarity(pdf):
    def compute_similarity(values, earth_value):
        return 2 * np.minimum(values, earth_value) / (values + earth_value)

    assert_allclose(pdf.pl_eqt_calc, 255 * pdf.pl_insol_calc**0.25)
    terms = [
        ("pl_rade", 1, 0.57),
        ("pl_dens_calc", 5.51, 1.07),
        ("gravity_g_earth_calc", 1, 0.7),
        ("pl_eqt_calc", 288, 5.58),
    ]
    log_similarity = (
        sum(
            weight * np.log(compute_similarity(pdf[name], earth_value))
            for name, earth_value, weight in terms
        )
        / 4
    )
    assert_allclose(pdf.sim_earth, np.exp(log_similarity))


def test_rule_labelled_planets_match_habitability_rule(spark, learning_dir, n_rows):
    pdf = sampling.generate_rule_labelled(spark, learning_dir).toPandas()
    assert sorted(pdf.sample_id) == list(range(n_rows))
    assert_sampled_from_ranges(pdf, RULE_LABELLED_RANGES)
    correlations = pdf[list(RULE_LABELLED_RANGES)].corr(numeric_only=True)
    assert_allclose(correlations, np.eye(len(correlations)), atol=0.06)

    flux = pdf.pl_insol_calc
    gravity = pdf.gravity_g_earth_calc
    mass = pdf.pl_bmasse_calc
    assert_allclose(
        flux * (pdf.pl_orbsmax_calc**2 + 1e-6), 10**pdf.st_lum_calc, rtol=1e-12
    )
    assert_allclose(gravity * (pdf.pl_rade**2 + 1e-6), mass, rtol=1e-12)
    assert_temperature_and_similarity(pdf)
    is_rocky = (pdf.pl_dens_calc > 2.2 * pdf.pl_rade**3) & (pdf.pl_rade <= 1.7)
    atmosphere_stripped = (pdf.st_spectype_group_en == "M") & (gravity <= 0.96 * flux)
    is_habitable = (
        is_rocky
        & flux.between(0.5, 1.5)
        & (gravity >= 0.8)
        & mass.between(0.6, 4)
        & ~atmosphere_stripped
    )
    assert (pdf.pl_type == "Rocheuse").equals(is_rocky)
    assert is_habitable.any() and (pdf.pt_habitable == 1).equals(is_habitable)


@pytest.mark.parametrize("profile", ["base", "wide", "compact"])
def test_stress_tables_have_exact_positive_fraction_and_per_class_ranges(
    stress_tables, n_rows, profile
):
    pdf = stress_tables[profile]
    assert sorted(pdf.sample_id) == list(range(n_rows))
    positives = pdf[pdf.sample_id < n_rows // 5]
    negatives = pdf[pdf.sample_id >= n_rows // 5]
    assert_sampled_from_ranges(
        negatives, TINY_NEGATIVE_RANGES if profile == "compact" else NEGATIVES
    )
    assert_allclose(
        pdf.gravity_g_earth_calc * pdf.pl_rade**2, pdf.pl_bmasse_calc, rtol=1e-12
    )
    assert_temperature_and_similarity(pdf)

    ranges, derived_flux_pdf = dict(POSITIVES), pdf
    if profile != "base":
        positives = positives.assign(
            spare_density=positives.pl_dens_calc - 2.2 * positives.pl_rade**3
        )
        ranges = {**ranges, **ROCKY_TEMPERATE_RANGES}
        derived_flux_pdf = negatives
        del ranges["pl_dens_calc"]
    if profile == "wide":
        assert_allclose(
            positives.score_roch * positives.pl_rade**3, positives.pl_dens_calc
        )
        del ranges["score_roch"]
    assert_sampled_from_ranges(positives, ranges)
    assert_allclose(
        derived_flux_pdf.pl_insol_calc * derived_flux_pdf.pl_orbsmax_calc**2,
        10**derived_flux_pdf.st_lum_calc,
        rtol=1e-12,
    )


def test_generated_rows_depend_only_on_id_and_seed(spark):
    small_sample = collect_tuples(synthetic.rule_labelled(spark, 10))
    assert small_sample == collect_tuples(synthetic.rule_labelled(spark, 100))[:10]
    assert not set(small_sample) & set(
        collect_tuples(synthetic.rule_labelled(spark, 10, seed=1))
    )


def test_positive_count_is_unaffected_by_float_rounding(spark):
    assert (
        synthetic.class_controlled(spark, 100, positive_share=0.29)
        .where("pt_habitable = 1")
        .count()
        == 29
    )
