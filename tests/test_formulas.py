"""Tests for the enrichment rules against hand-computed expected values."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from terrasift.functions import habitability
from terrasift.operators import enrichment
from terrasift.operators.features import FillValues, complete_probe_features
from tests.helpers import assert_same_rows, frame, session_settings, collect_tuples
from tests.solar_system import SOLAR_SYSTEM

MEASURES = [name for name in enrichment.MEASURED_COLUMNS if name != "st_spectype"]
PLANET_SCHEMA = "st_spectype string, " + ", ".join(
    f"{name} double" for name in MEASURES
)


def test_star_class_uses_first_match_in_priority_order(spark):
    expected = [
        (None, "Unknown", "M"),
        ("G2 V", "G", "G"),
        ("m4", "M", "M"),
        ("G0/F9", "F", "F"),
        ("K0 IIIb", "B", "B"),
        ("M dwarf", "A", "A"),
        ("DA", "A", "A"),
        ("O dq", "White Dwarf", "White Dwarf"),
        ("L2", "Other", "Other"),
        ("", "Other", "Other"),
        ("Ｇ4", "Other", "Other"),
    ]
    spectral_types = frame(spark, "st_spectype string", [row[:1] for row in expected])
    assert collect_tuples(enrichment.with_star_class(spectral_types)) == expected


def test_orbit_is_completed_from_any_single_measurement(spark):
    cases = {
        (2, None, None): (2, 1, 255),
        (None, 16, None): (0.5, 16, 510),
        (None, None, 510): (0.5, 16, 510),
        (2, None, 510): (2, 1, 510),
        (None, 1, 510): (2, 1, 510),
        (None, -1, 510): (0.5, -1, 510),
        (None, 0, None): (None, 0, 0),
        (0, None, None): (0, None, None),
        (None, None, None): (None, None, None),
    }
    planets = frame(spark, "pl_orbsmax double, pl_insol double, pl_eqt double", cases)
    completed = enrichment.complete_orbit(planets, lit(4.0))
    assert collect_tuples(
        completed.select("pl_orbsmax_calc", "pl_insol_calc", "pl_eqt_calc")
    ) == list(cases.values())


def test_bulk_properties_are_completed_using_supplied_gravity_when_present(spark):
    cases = {
        (2, 8, None, None): (8, 5.51, 2),
        (2, None, 5.51, None): (8, 5.51, 2),
        (2, None, None, 2): (8, 5.51, 2),
        (2, None, 5.51, 1): (8, 5.51, 1),
        (None, 8, None, None): (8, None, None),
        (0, None, 3, None): (0, 3, None),
    }
    planets = frame(
        spark,
        "pl_rade double, pl_bmasse double, pl_dens double, Gravity_G_earth_calc double",
        cases,
    )
    completed = enrichment.complete_bulk_properties(planets)
    assert collect_tuples(
        completed.select("pl_bmasse_calc", "pl_dens_calc", "gravity_g_earth_calc")
    ) == list(cases.values())


def test_planet_type_water_and_atmosphere_boundary_values(spark):
    results = spark.range(1).select(
        habitability.classify_planet_type(lit(2.21), lit(1.7)),
        habitability.classify_planet_type(lit(2.2), lit(1.0)),
        habitability.classify_planet_type(lit(None), lit(None)),
        *(habitability.water_flag(lit(flux)) for flux in (0.49, 0.5, 1.5, 1.51, None)),
        *(habitability.retains_atmosphere(lit(score)) for score in (0.8, 0.81, None)),
    )
    assert collect_tuples(results) == [
        (
            "Rocheuse",
            "Gazeuse/Mixte",
            "Gazeuse/Mixte",
            0,
            1,
            1,
            0,
            0,
            False,
            True,
            False,
        )
    ]


def test_habitable_flag_and_first_failed_condition(spark):
    cases = {
        ("Rocheuse", 1, 0.8, 0.6, "G", False): (1, None),
        ("Rocheuse", 1, 0.8, 4.0, "M", True): (1, None),
        ("rocheuse", 0, 0.8, 1.0, "G", True): (0, "rocky"),
        ("Rocheuse", 0, None, 1.0, "G", True): (0, "water"),
        ("Rocheuse", 1, None, 1.0, "G", True): (0, "gravity"),
        ("Rocheuse", 1, 1.0, 4.01, "A", True): (0, "mass"),
        ("Rocheuse", 1, 1.0, 1.0, "A", True): (0, "star"),
        ("Rocheuse", 1, 1.0, 1.0, "M", False): (0, "atmosphere"),
    }
    schema = (
        "pl_type string, eau_possible int, gravity_g_earth_calc double, pl_bmasse_calc double, "
        "st_spectype_group_en string, atm_ok boolean"
    )
    results = frame(spark, schema, cases).select(
        habitability.habitable_flag(), habitability.first_failed_condition()
    )
    assert collect_tuples(results) == list(cases.values())


def test_earth_is_habitable_with_similarity_of_one(spark):
    earth = frame(spark, PLANET_SCHEMA, [("G2 V", None, 1, None, 288, 1, 1, None)])
    row = enrichment.derive_columns(earth, {"G": 1.0}).first()
    assert (row.sim_earth, row.pl_insol_calc, row.masse_10_24kg, row.pt_habitable) == (
        1,
        1,
        5.972,
        1,
    )


def test_habitability_rule_matches_manual_solar_system_labels(spark):
    planets = complete_probe_features(spark.createDataFrame(SOLAR_SYSTEM))
    planets = planets.withColumn("st_spectype_group_en", lit("G"))
    enriched = enrichment.with_atmosphere(enrichment.with_planet_type(planets))
    assert enriched.count() == 8
    assert collect_tuples(
        enriched.where(habitability.habitable_flag() == 1).select("pl_name")
    ) == [("Earth",)]
    assert collect_tuples(enriched.where("pt_habitable = 1").select("pl_name")) == [
        ("Earth",)
    ]


measure_strategy = st.one_of(
    st.none(),
    st.sampled_from([0.0, -1.0, 1.0]),
    st.floats(allow_nan=False, allow_infinity=False),
)


@settings(max_examples=4, deadline=None, derandomize=True)
@given(
    rows=st.lists(
        st.tuples(st.just("K"), *[measure_strategy] * len(MEASURES)),
        min_size=40,
        max_size=40,
    )
)
@pytest.mark.parametrize("ansi", ["true", "false"])
def test_imputation_preserves_known_values_and_yields_only_finite_numbers(
    spark, ansi, rows
):
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        derived = enrichment.derive_columns(
            frame(spark, PLANET_SCHEMA, rows), {"K": 0.3}
        ).collect()
    for row in derived:
        assert all(math.isfinite(value) for value in row if isinstance(value, float))
        assert row.sim_earth is None or 0 <= row.sim_earth <= 1
        for name in ("pl_orbsmax", "pl_insol", "pl_eqt", "pl_bmasse", "pl_dens"):
            assert row[name] is None or row[f"{name}_calc"] == row[name]


def test_imputation_is_idempotent(spark, sample_dir):
    input_cols = ["pl_orbsmax", "pl_insol", "pl_eqt", "pl_bmasse", "pl_dens"]
    output_cols = [f"{name}_calc" for name in (*input_cols, "gravity_g_earth")]
    catalog = spark.read.parquet(f"{sample_dir}/planet_catalog.parquet").replace(
        math.nan, None
    )
    once = enrichment.derive_columns(catalog, {"M": 0.02})
    imputed = once.withColumns(
        {name: col(f"{name}_calc") for name in input_cols}
    ).select(*catalog.columns)
    twice = enrichment.derive_columns(imputed, {"M": 0.02})
    assert_same_rows(
        collect_tuples(twice.select(*output_cols)),
        collect_tuples(once.select(*output_cols)),
    )


def test_global_median_is_computed_after_per_class_imputation(spark):
    stars = frame(
        spark,
        "st_spectype_group_en string, st_teff double",
        [("A", 1), ("A", None), ("A", None), ("B", 10), ("B", 20), ("C", None)],
    )
    other_cols = ("st_mass", "st_rad", "st_met", "st_dens", "st_lum", "pl_orbeccen")
    stars = stars.withColumns({name: col("st_teff") for name in other_cols})
    fill_values = FillValues.from_table(FillValues.fit(stars).to_table())
    imputed = fill_values.apply(stars).where("st_teff_missing = 1")
    assert_same_rows(
        collect_tuples(
            imputed.select(
                "st_spectype_group_en",
                "st_teff",
                "st_lum",
                "st_lum_calc",
                "pl_orbeccen",
            )
        ),
        [("A", 1, None, 1, 10), ("A", 1, None, 1, 10), ("C", 1, None, None, 10)],
    )
