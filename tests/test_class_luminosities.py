"""Median luminosity per spectral class is exact and computed in a single scan of the planets."""

import math
import random
import statistics

import pytest

from terrasift.operators.enrichment import class_luminosities
from tests.helpers import frame, with_read_count

STAR_SCHEMA = "st_spectype string, st_lum double"


@pytest.fixture(params=["small", "large"], autouse=True)
def table_size(request):
    if request.param == "large":
        request.getfixturevalue("large_table_plans")


@pytest.mark.parametrize("decimals", [1, 15])
def test_scans_planets_once_regardless_of_luminosity_cardinality(spark, decimals):
    rng = random.Random(3)
    rows = [(rng.choice("GGGKM"), round(rng.gauss(0, 1), decimals)) for _ in range(500)]
    planets_df, n_read = with_read_count(frame(spark, STAR_SCHEMA, rows))
    expected = {
        name: statistics.median(
            10**log_lum for star_class, log_lum in rows if star_class == name
        )
        for name in "GKM"
    }
    assert class_luminosities(planets_df) == pytest.approx(expected, rel=1e-12)
    assert n_read.value == len(rows)


def test_medians_include_duplicates_and_ignore_null_or_non_finite_values(spark):
    duplicates = [("G2", 0.0)] * 3 + [("G8", 1.0), ("G8", 2.0)]
    untyped = [(None, 0.0), (None, -0.0), ("M1", 1.0), ("M5", 1.0), (None, None)]
    with_invalid = [
        ("", 1.0),
        ("", 400.0),
        ("", math.nan),
        ("", math.inf),
        ("K1", None),
        ("F0", 400.0),
    ]
    assert class_luminosities(
        frame(spark, STAR_SCHEMA, duplicates + untyped + with_invalid)
    ) == {"G": 1.0, "M": 5.5, "Other": 10.0}
    assert class_luminosities(frame(spark, STAR_SCHEMA, [])) == {}
