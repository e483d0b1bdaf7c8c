"""Tests for catalogue, CSV and reporting jobs against hand-computed results. All rows are synthetic."""

import math

import pandas as pd
import pytest

from terrasift.plans import (
    catalog,
    enrichment,
    features,
    habitability,
    ingestion,
    reporting,
)
from terrasift.sources import schemas
from tests.helpers import EARTH, assert_same_rows, collect_tuples, write_rows

# Earth similarity of an otherwise Earth-identical planet at 864 K, where the temperature term is 0.5.
HOT_SIMILARITY = 0.5 ** (5.58 / 4)
HOT_PLANET = {**EARTH, "pl_insol": 9.0, "pl_eqt": 864.0}
PLANETS = [
    {"pl_name": "a", "hostname": "Sun", **EARTH},
    {"pl_name": "a", "hostname": "Sun", **EARTH, "pl_orbeccen": math.nan},
    {"pl_name": "a", "hostname": "Sun", **HOT_PLANET},
    {"pl_name": "b", "hostname": "Sun", **HOT_PLANET, "disc_refname": "first paper"},
    {"pl_name": "b", "hostname": "Sun", **HOT_PLANET, "disc_refname": "second paper"},
    {
        "pl_name": "c",
        "hostname": "Twin",
        **EARTH,
        "st_spectype": None,
        "pl_dens": None,
        "pl_insol": 1.4,
    },
    {"pl_name": "d", "st_spectype": "G8", "pl_rade": 11.0},
]
SPECTYPE_LOOKUP = [("Twin", "K1"), ("Twin", "M3"), ("Twin", "M3"), ("Sun", "F5")]
CATALOG_FILES = [
    [
        "pl_name,pl_rade,pl_bmasse,pl_insol,pl_eqt,hostname",
        "c,1,1,1.4,288,Twin",
        "d,12,NA,,hot",
        "gone,2,8",
    ]
]
# (source field, value, fact view column) for each field of the report file.
FACTS = [
    ("pl_name", "p", "nom_planete"),
    ("hostname", "h", "nom_etoile_hote"),
    ("discoverymethod", "Transit", "methode_decouverte"),
    ("pl_orbper", 1, "periode_orbitale"),
    ("pl_orbperlim", 2, "periode_orbitale_ind_limite"),
    ("pl_orbsmax", 3, "demi_grand_axe_orbite"),
    ("pl_rade", 4, "rayon_planete_terre"),
    ("pl_radj", 5, "rayon_planete_jupiter"),
    ("pl_bmasse", 6, "masse_planete_terre_ou_msin_i"),
    ("pl_bmassj", 7, "masse_planete_jupiter_ou_msin_i"),
    ("pl_bmassprov", "Mass", "provenance_masse_planete"),
    ("pl_dens", 8, "densite_planete"),
    ("pl_orbeccen", 9, "excentricite_orbite"),
    ("pl_eqt", 10, "temperature_equilibre"),
    ("pl_tranmid", 11, "milieu_transit"),
    ("ttv_flag", 12, "ind_variations_temps_transit"),
    ("pl_occdep", 13, "profondeur_occultation"),
    ("Masse_(10^24kg)", 14, "masse_10_24kg"),
    ("Gravity_(G_earth)", 15, "gravite_terre"),
    ("Score_roch", 16, "score_roch"),
    ("pl_type", "Rocheuse", "type_planete"),
]
REPORT_FILES = [
    [",".join(str(fact[index]) for fact in FACTS) for index in (0, 1)],
    [
        "pl_name,discoverymethod,pl_rade,Masse_10^24kg",
        "q,Transit,2,20",
        "",
        'r,"cut',
        "s,Imaging,9,100",
    ],
    ["<html>", "Service unavailable"],
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("worked_catalogs")
    write_rows(input_dir, schemas.PLANET_CATALOG, PLANETS)
    write_rows(
        input_dir,
        schemas.HOST_SPECTYPES,
        [
            {"hostname": host, "st_spectype": spectype}
            for host, spectype in SPECTYPE_LOOKUP
        ],
    )
    for table, files in (
        (schemas.CATALOG_CSV_LINES, CATALOG_FILES * 2),
        (schemas.REPORT_CSV_LINES, REPORT_FILES),
    ):
        rows = [
            (file_id, line_no, text)
            for file_id, lines in enumerate(files)
            for line_no, text in enumerate(lines, 1)
        ]
        write_rows(input_dir, table, [dict(zip(table.columns, row)) for row in rows])
    columns = ["row_id", "st_spectype_group_en", "st_teff", "sim_earth", "pt_habitable"]
    export_rows = [
        (1, "G", 5000, 0.9, 1),
        (2, "G", None, 0.5, 0),
        (3, "G", 6000, None, 0),
        (4, "M", None, 0.1, 0),
    ]
    defaults = {"pl_type": "Rocheuse", "eau_possible": 1}
    write_rows(
        input_dir,
        schemas.PLANET_EXPORT,
        [dict(zip(columns, row)) | defaults for row in export_rows],
    )
    return str(input_dir)


@pytest.fixture
def assert_result(spark, data_dir):
    def assert_job_output(job, columns, expected, where="true"):
        assert_same_rows(
            collect_tuples(job(spark, data_dir).where(where).select(*columns.split())),
            expected,
        )

    return assert_job_output


def test_backfill_preserves_existing_type_and_emits_one_row_per_lookup_match(
    assert_result,
):
    expected = (
        [("b", "G2", "catalog")] * 2
        + [("c", "K1", "lookup")]
        + [("c", "M3", "lookup")] * 2
    )
    columns = "pl_name st_spectype type_source"
    assert_result(
        enrichment.backfill_spectral_type, columns, expected, "pl_name IN ('b', 'c')"
    )


def test_lookup_conflicts(assert_result):
    assert_result(catalog.lookup_conflicts, "*", [("Twin", 3, 2, 2, 1)])


def test_duplicate_counts_treat_nan_as_null(assert_result):
    expected = [("a", 2), ("a", 1), ("b", 1), ("b", 1), ("c", 1), ("d", 1)]
    assert_result(catalog.drop_duplicate_rows, "pl_name n_copies", expected)


def test_column_profile_counts_nan_as_missing(spark, data_dir):
    profile = {
        row.column_name: row
        for row in catalog.profile_catalog_columns(spark, data_dir).collect()
    }
    actual = [
        (profile[name].n_present, profile[name].n_missing)
        for name in ("pl_name", "pl_dens", "pl_orbeccen")
    ]
    assert len(profile) == 26 and actual == [(7, 0), (5, 2), (0, 7)]


def test_preview_is_sorted_by_name(assert_result):
    assert_result(catalog.preview_catalog, "place pl_name", list(enumerate("aaabb", 1)))


def test_value_counts(assert_result):
    expected = [("0", 3), ("1", 1), ("G", 3), ("M", 1)]
    where = "column_name IN ('pt_habitable', 'st_spectype_group_en')"
    assert_result(features.label_value_counts, "column_value n_rows", expected, where)


def test_funnel_counts_distinct_rows_per_class(assert_result):
    expected = [
        ("G", 5, 4, 1, 1, 1, 1),
        ("K", 1, 1, 1, 1, 1, 1),
        ("M", 1, 1, 1, 1, 1, 0),
    ]
    assert_result(habitability.habitability_funnel, "*", expected)


def test_fill_coverage_counts_labels_that_depend_on_imputed_values(assert_result):
    expected = [
        ("G", "pl_dens", 4, 0, 1, 0),
        ("K", "pl_dens", 0, 1, 0, 1),
        ("M", "pl_dens", 0, 1, 0, 0),
    ]
    assert_result(
        habitability.fill_coverage_report, "*", expected, "quantity = 'pl_dens'"
    )


def test_host_system_summary_counts_distinct_planets(assert_result):
    assert_result(
        habitability.host_system_summary,
        "*",
        [("Sun", 2, 2, 1, "a", 1), ("Twin", 1, 1, 1, "c", 1)],
    )


def test_planets_are_ranked_once_per_class_by_max_similarity(assert_result):
    expected = [
        ("G", 1, "a", 1),
        ("G", 2, "b", HOT_SIMILARITY),
        ("K", 1, "c", 1),
        ("M", 1, "c", 1),
    ]
    assert_result(habitability.top_similarity_per_class, "*", expected)


def test_near_misses_are_deduplicated_and_exclude_planets_with_any_habitable_row(
    assert_result,
):
    expected = [("b", "water", HOT_SIMILARITY)]
    assert_result(
        habitability.near_miss_planets, "pl_name failed_condition sim_earth", expected
    )


def test_schema_inference_selects_narrowest_type(assert_result):
    expected = [("pl_rade", "bigint", 3), ("pl_bmasse", "double", 2)]
    expected += [("pl_insol", "double", 1), ("pl_eqt", "string", 2)]
    where = "file_id = 0 AND column_no BETWEEN 2 AND 5"
    assert_result(
        ingestion.infer_csv_schema,
        "column_name inferred_type n_non_null",
        expected,
        where,
    )


def test_old_export_comparison_uses_distinct_measurements(assert_result):
    expected = [
        ("a", "added", 0, 3),
        ("b", "added", 0, 2),
        ("c", "unchanged", 2, 1),
        ("d", "changed", 2, 1),
    ]
    assert_result(
        ingestion.compare_old_export, "*", [*expected, ("gone", "removed", 2, 0)]
    )


def test_report_load_accounts_for_every_line(assert_result):
    assert_result(
        reporting.load_report_table,
        "*",
        [(0, True, 1, 0, 0), (1, True, 2, 1, 1), (2, False, 0, 1, 0)],
    )


def test_fact_view_maps_source_fields_to_columns(spark, data_dir):
    row = (
        reporting.publish_fact_view(spark, data_dir).where("nom_planete = 'p'").first()
    )
    assert list(row.asDict().items()) == [(name, value) for _, value, name in FACTS]


def test_load_without_valid_records_publishes_empty_view(spark, tmp_path):
    write_rows(
        tmp_path,
        schemas.REPORT_CSV_LINES,
        [{"file_id": 0, "line_no": 1, "line_text": "<html>"}],
    )
    assert reporting.publish_fact_view(spark, str(tmp_path)).isEmpty()


def test_rollup_computes_method_subtotals_and_grand_total(assert_result):
    expected = [
        (1, "Imaging", 1, 9, None, 100),
        (1, "Transit", 2, 3, 15, 17),
        (2, None, 3, 5, 15, 20),
    ]
    columns = (
        "rollup_level methode_decouverte n_rows mean_radius mean_gravity median_mass"
    )
    assert_result(reporting.fact_method_rollup, columns, expected, "rollup_level > 0")


def test_duplicate_download_is_published_once_per_lookup_type(assert_result):
    rocky_row = ("c", None, 5.972, 1, 5.51, "Rocheuse")
    other_rows = [
        ("d", None, None, None, None, "Gazeuse/Mixte"),
        ("gone", None, 8 * 5.972, 2, 5.51 / 8, "Gazeuse/Mixte"),
    ]
    columns = "nom_planete densite_planete masse_10_24kg gravite_terre score_roch type_planete"
    assert_result(
        reporting.download_to_fact_view, columns, [rocky_row, rocky_row, *other_rows]
    )


def test_prepare_feature_sets_writes_all_candidate_sets_and_profile(
    spark, data_dir, tmp_path
):
    result_df = features.prepare_feature_sets(spark, data_dir, str(tmp_path))
    temperatures_df = result_df.select("row_id", "st_teff", "st_teff_missing")
    assert sorted(collect_tuples(temperatures_df)) == [
        (1, 5000, 0),
        (2, 5500, 1),
        (4, 5500, 1),
    ]
    physical_columns = (
        "row_id pl_orbsmax_calc pl_rade pl_bmasse_calc pl_dens_calc pl_orbeccen "
        "st_teff st_rad st_mass st_met st_lum_lin_calc st_dens sim_earth"
    )
    flag_columns = "st_teff_missing st_mass_missing st_rad_missing st_met_missing"
    extra_columns = {"physical": "", "forest": "pl_insol_calc"}
    extra_columns |= {
        "physical_flags": flag_columns,
        "forest_flags": f"pl_insol_calc {flag_columns}",
    }
    for name, columns in extra_columns.items():
        feature_set_df = features.read_candidate_feature_set(spark, str(tmp_path), name)
        assert feature_set_df.columns == f"{physical_columns} {columns}".split()
        assert feature_set_df.count() == (3 if name == "forest_flags" else 4)
    counts = (
        pd.read_parquet(tmp_path / "forest_flags_profile")
        .set_index("column_name")
        .n_present
    )
    assert (len(counts), counts["st_teff"], counts["pl_rade"]) == (17, 3, 0)
