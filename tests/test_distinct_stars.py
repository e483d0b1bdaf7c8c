"""Stars of deduplicated planets are selected without comparing every row in full. Uses synthetic data."""

import math
from collections import Counter

import pytest

from terrasift.operators import enrichment


@pytest.mark.parametrize("is_large", [False, True])
def test_only_duplicate_candidates_are_compared_on_all_columns(
    spark, request, monkeypatch, is_large
):
    if is_large:
        request.getfixturevalue("large_table_plans")
    planets = [
        *[("copy", "a", "G2", 0.5, "x", 1.0)] * 3,
        *[("cited twice", "a", "G2", 0.6, source, 1.0) for source in ("x", "y", None)],
        *[
            ("equal once typed", "b", spectral_type, 0.7, "x", 1.0)
            for spectral_type in ("K1", None)
        ],
        *[("signed zero", "a", "F0", zero, "x", zero) for zero in (0.0, -0.0)],
        *[
            (None, None, None, missing, None, missing)
            for missing in (None, math.nan, math.inf)
        ],
        *[(f"lone {i}", "b", None, 0.8, "x", 1.0) for i in range(50)],
    ]
    schema = "pl_name string, hostname string, st_spectype string, st_lum double, `cited.in` string, extra double"
    null_columns = [
        f"double(NULL) AS {name}" for name in enrichment.MEASURED_COLUMNS[2:]
    ]
    catalog_df = spark.createDataFrame(planets, schema).selectExpr("*", *null_columns)
    lookup_df = spark.createDataFrame(
        [("b", "K1"), ("b", "K1"), ("b", "M0")], "hostname string, st_spectype string"
    )
    deduplicate = enrichment.distinct_planets
    dedup_inputs = []
    expected = Counter(
        deduplicate(catalog_df, lookup_df).select("st_spectype", "st_lum").collect()
    )
    monkeypatch.setattr(
        enrichment,
        "distinct_planets",
        lambda *args: dedup_inputs.append(args[0]) or deduplicate(*args),
    )
    assert (
        Counter(
            enrichment.select_distinct_planet_stars(catalog_df, lookup_df).collect()
        )
        == expected
    )
    assert (
        expected.total() == 108
        and dedup_inputs[0].where("_rest IS NOT NULL").count() == 13
    )
