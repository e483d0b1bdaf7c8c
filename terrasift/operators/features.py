"""Model features for enriched planets: missing-value flags, median imputation, type encoding and feature sets."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from terrasift.columns import STAR_CLASS
from terrasift.functions import habitability, physics
from terrasift.operators import enrichment
from terrasift.operators.cleaning import deduplicate_with_counts, nullify_non_finite
from terrasift.operators.joins import join_dimension
from terrasift.operators.medians import exact_medians
from terrasift.workspace import materialize

# Imputed, respectively, with the class median then the overall median, the class median only, or the overall only.
STAR_MEASURES = ("st_teff", "st_mass", "st_rad", "st_met", "st_dens")
LOG_LUMINOSITY = "st_lum"
ECCENTRICITY = "pl_orbeccen"
CLASS_IMPUTED_COLUMNS = (*STAR_MEASURES, LOG_LUMINOSITY)

_PHYSICAL_FEATURES = (
    "pl_orbsmax_calc",
    "pl_rade",
    "pl_bmasse_calc",
    "pl_dens_calc",
    "pl_orbeccen",
    "st_teff",
    "st_rad",
    "st_mass",
    "st_met",
    "st_lum_lin_calc",
    "st_dens",
    "sim_earth",
)
_MISSING_FLAGS = (
    "st_teff_missing",
    "st_mass_missing",
    "st_rad_missing",
    "st_met_missing",
)
_FOREST_FEATURES = (*_PHYSICAL_FEATURES, "pl_insol_calc")
_BOOSTED_FEATURES = tuple(
    "st_lum_calc" if name == "st_lum_lin_calc" else name for name in _FOREST_FEATURES
)

# Named feature sets, with columns listed in model input order.
FEATURE_SETS = {
    "physical": _PHYSICAL_FEATURES,
    "forest": _FOREST_FEATURES,
    "physical_flags": (*_PHYSICAL_FEATURES, *_MISSING_FLAGS),
    "forest_flags": (*_FOREST_FEATURES, *_MISSING_FLAGS),
    "boosted": _BOOSTED_FEATURES,
    "wide": (
        *_BOOSTED_FEATURES,
        "pl_type",
        "eau_possible",
        "gravity_g_earth_calc",
        "pl_eqt_calc",
    ),
    "compact": (
        "pl_rade",
        "pl_bmasse_calc",
        "pl_dens_calc",
        "sim_earth",
        "pl_insol_calc",
    ),
}


def get_feature_columns(feature_set: str) -> tuple[str, ...]:
    if feature_set not in FEATURE_SETS:
        raise ValueError(
            f"unknown feature set {feature_set!r}; choose from {', '.join(FEATURE_SETS)}"
        )
    return FEATURE_SETS[feature_set]


@dataclass(frozen=True)
class FillValues:
    """Exact medians fitted on one table, used to impute missing values in that table or any other.

    ``by_class`` has one row per star class and column, with ``n_known``, ``n_missing`` and ``class_median``.
    ``overall`` maps a column to the fallback median used when there is no class median.
    """

    by_class: DataFrame
    overall: Mapping[str, float | None]

    @classmethod
    def fit(cls, planets: DataFrame) -> FillValues:
        """Fit the medians in one pass over ``planets``; all later steps run on its value counts.

        The overall median of a stellar measurement is computed after class-level imputation. It covers the measured
        values plus each class median, weighted by the number of nulls it fills.
        """
        columns = [*CLASS_IMPUTED_COLUMNS, ECCENTRICITY]
        unpivoted = planets.unpivot([STAR_CLASS], columns, "column_name", "value")
        counts = materialize(
            deduplicate_with_counts(nullify_non_finite(unpivoted), "n")
        )
        by_class = materialize(
            exact_medians(
                counts, [STAR_CLASS, "column_name"], "value", "n"
            ).withColumnRenamed("median", "class_median")
        )
        measured = counts.where(col("column_name") != LOG_LUMINOSITY).select(
            "column_name", "value", "n"
        )
        imputed = by_class.where(col("column_name").isin(*STAR_MEASURES)).select(
            "column_name",
            col("class_median").alias("value"),
            col("n_missing").alias("n"),
        )
        overall = exact_medians(
            measured.unionByName(imputed), ["column_name"], "value", "n"
        )
        return cls(by_class, dict(overall.select("column_name", "median").collect()))

    @classmethod
    def from_table(cls, table: DataFrame) -> FillValues:
        """Reconstruct the fill values from the output of ``to_table``."""
        overall = dict(table.select("column_name", "table_median").distinct().collect())
        return cls(table.drop("table_median", "fill_value"), overall)

    def to_table(self) -> DataFrame:
        """Return ``by_class`` with each column's ``table_median`` and the ``fill_value`` used for imputation."""
        name = col("column_name")
        medians = [
            when(name == column, median) for column, median in self.overall.items()
        ]
        table_median = coalesce(*medians, lit(None).cast("double"))
        fill_value = coalesce(
            when(name != ECCENTRICITY, col("class_median")), table_median
        )
        return self.by_class.withColumns(
            {"table_median": table_median, "fill_value": fill_value}
        )

    def apply(self, planets: DataFrame) -> DataFrame:
        """Flag and impute missing values. Log luminosity is imputed into ``st_lum_calc`` rather than in place."""
        median_cols = {name: f"_median_{name}" for name in CLASS_IMPUTED_COLUMNS}
        column = col("column_name")
        median = col("class_median")
        medians = self.by_class.groupBy(STAR_CLASS).agg(
            *(
                F.max(when(column == name, median)).alias(alias)
                for name, alias in median_cols.items()
            )
        )
        imputation_exprs = {
            **{f"{name}_missing": isnull(name).cast("int") for name in STAR_MEASURES},
            **{
                name: coalesce(name, median_cols[name], lit(self.overall.get(name)))
                for name in STAR_MEASURES
            },
            ECCENTRICITY: coalesce(ECCENTRICITY, lit(self.overall.get(ECCENTRICITY))),
            "st_lum_calc": coalesce(LOG_LUMINOSITY, median_cols[LOG_LUMINOSITY]),
        }
        with_medians = join_dimension(nullify_non_finite(planets), medians, STAR_CLASS)
        return with_medians.withColumns(imputation_exprs).drop(*median_cols.values())


def prepare_features(
    planets: DataFrame, fill_values: FillValues | None = None
) -> DataFrame:
    """Add the columns of every feature set to enriched ``planets``, fitting the medians on them by default."""
    return with_encoded_type((fill_values or FillValues.fit(planets)).apply(planets))


def complete_probe_features(probe: DataFrame) -> DataFrame:
    """Derive the four ``wide`` features missing from a hand-built probe table, without recomputing the others."""
    derived = nullify_non_finite(probe).withColumns(
        {
            "gravity_g_earth_calc": physics.surface_gravity(
                col("pl_bmasse_calc"), col("pl_rade")
            ),
            "pl_eqt_calc": physics.equilibrium_temperature(col("pl_insol_calc")),
        }
    )
    return with_encoded_type(
        enrichment.with_water_flag(enrichment.with_planet_type(derived))
    )


def with_encoded_type(planets: DataFrame) -> DataFrame:
    return planets.withColumn(
        "pl_type", habitability.encode_planet_type(col("pl_type"))
    )
