"""Rule-based classification of potentially habitable planets."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, when

from terrasift.columns import STAR_CLASS
from terrasift.functions.numeric import flag, holds, safe_divide

# Planet type labels, as stored in existing tables and dashboards.
ROCKY = "Rocheuse"
GASEOUS_OR_MIXED = "Gazeuse/Mixte"

# Rule thresholds, in Earth units. Ranges are inclusive.
ROCK_SCORE_THRESHOLD = 2.2
MAX_ROCKY_RADIUS = 1.7
LIQUID_WATER_FLUX = (0.5, 1.5)
MIN_GRAVITY = 0.8
MASS_RANGE = (0.6, 4.0)
ATMOSPHERE_SCORE_THRESHOLD = 0.8

# Star classes that can host life. Red dwarf flares are modelled as 20% extra flux in the atmosphere score.
LOW_ACTIVITY_CLASSES = ("G", "K", "F")
FLARING_CLASS = "M"
FLARE_FACTOR = 1.2


def classify_planet_type(rock_score: Column, radius: Column) -> Column:
    """Classify small, dense planets as rocky and all others, including those with null inputs, as gaseous or mixed."""
    return when(
        (rock_score > ROCK_SCORE_THRESHOLD) & (radius <= MAX_ROCKY_RADIUS), ROCKY
    ).otherwise(GASEOUS_OR_MIXED)


def encode_planet_type(planet_type: Column) -> Column:
    """Encode rocky as 1, gaseous or mixed as 0, and any other value as null."""
    return when(planet_type == ROCKY, 1).when(planet_type == GASEOUS_OR_MIXED, 0)


def water_flag(flux: Column) -> Column:
    return flag(flux.between(*LIQUID_WATER_FLUX))


def atmosphere_score(gravity: Column, flux: Column, star_class: Column) -> Column:
    """Score atmosphere retention as the ratio of surface gravity to flare-adjusted stellar flux."""
    return safe_divide(
        gravity, flux * when(star_class == FLARING_CLASS, FLARE_FACTOR).otherwise(1.0)
    )


def retains_atmosphere(score: Column) -> Column:
    return holds(score > ATMOSPHERE_SCORE_THRESHOLD)


def habitability_conditions() -> dict[str, Column]:
    """Return the named conditions on the enriched columns, in reporting order. They never evaluate to null."""
    star_class = col(STAR_CLASS)
    conditions = {
        "rocky": col("pl_type") == ROCKY,
        "water": col("eau_possible") == 1,
        "gravity": col("gravity_g_earth_calc") >= MIN_GRAVITY,
        "mass": col("pl_bmasse_calc").between(*MASS_RANGE),
        "star": star_class.isin(*LOW_ACTIVITY_CLASSES, FLARING_CLASS),
        "atmosphere": (star_class != FLARING_CLASS) | col("atm_ok"),
    }
    return {name: holds(condition) for name, condition in conditions.items()}


def habitable_flag() -> Column:
    """Return 1 if all habitability conditions are met, otherwise 0."""
    return reduce(and_, habitability_conditions().values()).cast("int")


def first_failed_condition() -> Column:
    """Return the name of the first failed condition, or null for a habitable planet."""
    return coalesce(
        *(
            when(~condition, name)
            for name, condition in habitability_conditions().items()
        )
    )
