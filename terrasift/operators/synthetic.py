"""Generate labelled synthetic planet datasets of any size for out-of-distribution model testing.

A row's values depend only on the seed and its ``sample_id``, so any partition can be recomputed deterministically.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from terrasift.columns import LABEL, STAR_CLASS
from terrasift.functions import habitability, physics
from terrasift.functions.randomness import DEFAULT_SEED, choice, random_bits, uniform
from terrasift.operators import enrichment

SAMPLE_ID = "sample_id"
_ROWS_PER_TASK = 2_000_000


class UniformRange(NamedTuple):
    """Bounds of a uniform distribution. In ``ColumnRanges``, use a list instead to sample from discrete values."""

    low: float
    high: float


ColumnRanges = Mapping[str, UniformRange | list]

# Sampling ranges for planets labelled by the habitability rule.
RULE_LABELLED_RANGES: ColumnRanges = {
    "pl_orbsmax_calc": UniformRange(0.05, 5),
    "pl_rade": UniformRange(0.3, 3),
    "pl_bmasse_calc": UniformRange(0.05, 10),
    "pl_dens_calc": UniformRange(2, 8),
    "pl_orbeccen": UniformRange(0, 0.6),
    "st_teff": [3000.0, 4000.0, 5000.0, 5778.0, 6500.0],
    "st_rad": UniformRange(0.2, 1.5),
    "st_mass": UniformRange(0.2, 1.5),
    "st_met": UniformRange(-1, 0.5),
    "st_lum_calc": UniformRange(-3, 1),
    "st_dens": UniformRange(0.5, 5),
    STAR_CLASS: ["M", "G", "K", "F"],
}
# Added to the squared distance and squared radius denominators for rule-labelled planets.
DENOMINATOR_EPSILON = 1e-6

# Sampling ranges for planets with a preassigned label: positive (habitable) or negative (not habitable).
POSITIVE_RANGES: ColumnRanges = {
    "pl_orbsmax_calc": UniformRange(0.8, 1.5),
    "pl_rade": UniformRange(0.8, 1.7),
    "pl_bmasse_calc": UniformRange(0.6, 4),
    "pl_dens_calc": UniformRange(4.5, 6.5),
    "pl_orbeccen": UniformRange(0, 0.2),
    "st_teff": [5000.0, 5778.0, 6000.0],
    "st_rad": UniformRange(0.8, 1.2),
    "st_mass": UniformRange(0.8, 1.2),
    "st_met": UniformRange(-0.2, 0.3),
    "st_lum_calc": UniformRange(-0.3, 0.2),
    "st_dens": UniformRange(1, 2),
    STAR_CLASS: ["G", "K", "F"],
    "pl_type": [habitability.ROCKY],
    "score_roch": [3.0],
    "eau_possible": [1],
    LABEL: [1],
}
NEGATIVE_RANGES: ColumnRanges = {
    "pl_orbsmax_calc": UniformRange(0.05, 5),
    "pl_rade": UniformRange(0.2, 3.5),
    "pl_bmasse_calc": UniformRange(0.05, 15),
    "pl_dens_calc": UniformRange(0.5, 8.5),
    "pl_orbeccen": UniformRange(0, 0.8),
    "st_teff": [3000.0, 4000.0, 5000.0, 6000.0, 6500.0],
    "st_rad": UniformRange(0.2, 2),
    "st_mass": UniformRange(0.2, 2),
    "st_met": UniformRange(-1, 0.5),
    "st_lum_calc": UniformRange(-3, 1),
    "st_dens": UniformRange(0.5, 5),
    STAR_CLASS: ["M", "G", "K", "F"],
    "pl_type": [habitability.ROCKY, habitability.GASEOUS_OR_MIXED],
    "score_roch": UniformRange(0, 2.5),
    "eau_possible": [0],
    LABEL: [0],
}
TINY_NEGATIVE_RANGES: ColumnRanges = {
    **NEGATIVE_RANGES,
    "pl_rade": UniformRange(0.2, 0.3),
    "pl_bmasse_calc": UniformRange(0.05, 0.5),
    "pl_dens_calc": UniformRange(0.5, 3),
}
# Ranges for positives that must pass the rule's rock and water checks: density above the rocky minimum, and flux.
ROCKY_TEMPERATE_RANGES: ColumnRanges = {
    "spare_density": UniformRange(0, 1.5),
    "pl_insol_calc": UniformRange(*habitability.LIQUID_WATER_FLUX),
}


class GeneratorProfile(NamedTuple):
    negatives: ColumnRanges = NEGATIVE_RANGES
    positives_are_rocky_and_temperate: bool = False
    positives_have_true_rock_score: bool = False


PROFILES = {
    "base": GeneratorProfile(),
    "wide": GeneratorProfile(
        positives_are_rocky_and_temperate=True, positives_have_true_rock_score=True
    ),
    "compact": GeneratorProfile(
        negatives=TINY_NEGATIVE_RANGES, positives_are_rocky_and_temperate=True
    ),
}

_SHARED_COLUMNS = (
    SAMPLE_ID,
    *RULE_LABELLED_RANGES,
    "pl_insol_calc",
    "gravity_g_earth_calc",
    "eau_possible",
    "pl_type",
    "pl_eqt_calc",
)


def rule_labelled(
    spark: SparkSession, n_rows: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate ``n_rows`` planets, deriving type, Earth similarity and label from the sampled values."""
    return (
        _generate_sample_ids(spark, 0, n_rows)
        .withColumns(_random_columns(RULE_LABELLED_RANGES, "rule", seed))
        .withColumns(_flux_and_gravity(DENOMINATOR_EPSILON))
        .transform(_with_temperature_and_similarity)
        .transform(enrichment.with_planet_type)
        .transform(enrichment.with_water_flag)
        .transform(enrichment.with_atmosphere)
        .select(
            *_SHARED_COLUMNS, "sim_earth", habitability.habitable_flag().alias(LABEL)
        )
    )


def class_controlled(
    spark: SparkSession,
    n_rows: int,
    profile: str = "base",
    positive_share: float = 0.2,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate ``n_rows`` planets, labelling the first ``positive_share`` of them (rounded down) as habitable.

    The label determines which ranges a row is sampled from; it is not validated against the habitability rule.
    """
    if not 0 <= positive_share <= 1:
        raise ValueError(
            f"the share of positives must lie from 0 to 1, not {positive_share}"
        )
    config = PROFILES[profile]
    n_positive = math.floor(n_rows * Fraction(str(positive_share)))

    def generate_samples(start: int, end: int, ranges: ColumnRanges) -> DataFrame:
        samples = _generate_sample_ids(spark, start, end).withColumns(
            _random_columns(ranges, profile, seed)
        )
        return samples.withColumns(_flux_and_gravity())

    positives = generate_samples(0, n_positive, POSITIVE_RANGES)
    if config.positives_are_rocky_and_temperate:
        min_rocky_density = habitability.ROCK_SCORE_THRESHOLD * F.pow("pl_rade", 3.0)
        positives = positives.withColumns(
            _random_columns(ROCKY_TEMPERATE_RANGES, profile, seed)
        )
        positives = positives.withColumn(
            "pl_dens_calc", min_rocky_density + col("spare_density")
        )
    if config.positives_have_true_rock_score:
        positives = positives.withColumn(
            "score_roch", physics.rock_score(col("pl_dens_calc"), col("pl_rade"))
        )
    return (
        positives.drop("spare_density")
        .unionByName(generate_samples(n_positive, n_rows, config.negatives))
        .transform(_with_temperature_and_similarity)
        .select(*_SHARED_COLUMNS, "score_roch", "sim_earth", LABEL)
    )


def _generate_sample_ids(spark: SparkSession, start: int, end: int) -> DataFrame:
    n_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil((end - start) / _ROWS_PER_TASK)
    )
    return spark.range(start, end, numPartitions=n_partitions).toDF(SAMPLE_ID)


def _random_columns(
    ranges: ColumnRanges, salt_prefix: str, seed: int
) -> dict[str, Column]:
    sample_id = col(SAMPLE_ID)

    def sample_column(name: str, values: UniformRange | list) -> Column:
        bits = random_bits(sample_id, f"{salt_prefix}.{name}", seed)
        return (
            uniform(bits, *values)
            if isinstance(values, UniformRange)
            else choice(bits, values)
        )

    return {name: sample_column(name, values) for name, values in ranges.items()}


def _flux_and_gravity(epsilon: float = 0.0) -> dict[str, Column]:
    distance = col("pl_orbsmax_calc")
    radius = col("pl_rade")
    return {
        "pl_insol_calc": F.pow(10.0, "st_lum_calc") / (distance * distance + epsilon),
        "gravity_g_earth_calc": col("pl_bmasse_calc") / (radius * radius + epsilon),
    }


def _with_temperature_and_similarity(planets: DataFrame) -> DataFrame:
    temperature = physics.equilibrium_temperature(col("pl_insol_calc"))
    return enrichment.with_earth_similarity(
        planets.withColumn("pl_eqt_calc", temperature)
    )
