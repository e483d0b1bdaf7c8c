"""Enrich the raw catalogue into scored and labelled planets. Measured values are never overwritten."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from terrasift.columns import LABEL, STAR_CLASS
from terrasift.functions import habitability, physics, spectral
from terrasift.operators import sketches
from terrasift.operators.cleaning import (
    compute_once,
    deduplicate_with_counts,
    nullify_non_finite,
    quoted,
)
from terrasift.operators.joins import join_lookup, split_by_bloom_filter, repeat_rows
from terrasift.operators.medians import exact_medians
from terrasift.sizing import is_broadcastable, with_accurate_size_stats
from terrasift.workspace import materialize

# The catalogue columns that the formulas read, and the columns that enrichment adds.
MEASURED_COLUMNS = (
    "st_spectype",
    "st_lum",
    "pl_orbsmax",
    "pl_insol",
    "pl_eqt",
    "pl_rade",
    "pl_bmasse",
    "pl_dens",
)
DERIVED_COLUMNS = (
    "st_spectype_group",
    STAR_CLASS,
    "st_lum_lin",
    "st_lum_lin_calc",
    "pl_insol_calc",
    "pl_eqt_calc",
    "pl_orbsmax_calc",
    "gravity_g_earth",
    "pl_bmasse_calc",
    "gravity_g_earth_calc",
    "pl_dens_calc",
    "masse_10_24kg",
    "masse_10_24kg_calc",
    "score_roch",
    "pl_type",
    "sim_earth",
    "eau_possible",
    "atm_survival_score",
    "atm_ok",
    LABEL,
)
_RULE_INPUTS = (
    STAR_CLASS,
    "pl_insol_calc",
    "pl_eqt_calc",
    "pl_bmasse_calc",
    "gravity_g_earth_calc",
    "pl_dens_calc",
)


def enrich(
    catalog: DataFrame,
    lookup: DataFrame,
    carry: Sequence[str] | None = None,
    approximate: bool = False,
) -> DataFrame:
    """Fill in spectral types, deduplicate, impute missing values, then score and label every planet.

    The distinct rows are materialized once because the class medians must be computed before the formulas can run.
    ``carry`` lists the columns to pass through in addition to the formula inputs; by default all are kept.
    """
    if carry is None:
        planets = materialize(distinct_planets(catalog, lookup))
    else:
        cols = list(dict.fromkeys([*carry, *MEASURED_COLUMNS]))
        planets = materialize(
            distinct_planets(
                _hash_text_columns(catalog, [*cols, "hostname"]), lookup
            ).select(*cols)
        )
    return derive_columns(planets, class_luminosities(planets, approximate))


def distinct_planets(catalog: DataFrame, lookup: DataFrame) -> DataFrame:
    """Deduplicate the catalogue after nullifying non-finite values and looking up missing spectral types."""
    return complete_spectral_types(
        nullify_non_finite(catalog), with_accurate_size_stats(lookup.distinct())
    ).distinct()


def select_distinct_planet_stars(catalog: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return ``st_spectype`` and ``st_lum`` for each ``distinct_planets`` row without shuffling the whole catalogue.

    If the hash of a row's name and measurements is unique, the row is not a duplicate and the hash alone identifies
    it. Only rows with a repeated hash keep their other columns for a full comparison.
    """
    cols = ["hostname", "st_spectype", "st_lum", "_mark"]
    measurement_cols = (name for name in MEASURED_COLUMNS if name != "st_spectype")
    hashed = nullify_non_finite(catalog).withColumn(
        "_mark", xxhash64("pl_name", *measurement_cols)
    )
    duplicate_hashes = materialize(
        deduplicate_with_counts(hashed.select("_mark")).where(col("n_copies") > 1)
    )
    candidates, unique_rows = split_by_bloom_filter(hashed, duplicate_hashes, ["_mark"])
    full_rows = candidates.select(
        *cols, struct(*map(quoted, hashed.drop(*cols).columns)).alias("_rest")
    )
    pruned = materialize(
        full_rows.unionByName(unique_rows.select(*cols), allowMissingColumns=True)
    )
    return distinct_planets(pruned, lookup).select("st_spectype", "st_lum")


def complete_spectral_types(planets: DataFrame, host_types: DataFrame) -> DataFrame:
    """Fill null spectral types from ``host_types``, producing one row per lookup row that matches the host.

    A small lookup is joined to all planets in one scan. A large one requires a shuffle, which is skipped for planets
    that already have a type and for nearly all whose host is not in the lookup.
    """
    needs_type = col("st_spectype").isNull()
    if is_broadcastable(host_types):
        lookup = host_types.select(
            "hostname",
            lit(True).alias("_untyped"),
            col("st_spectype").alias("_offered"),
        )
        joined = join_lookup(
            planets.withColumn("_untyped", needs_type), lookup, ["hostname", "_untyped"]
        )
        return joined.withColumn(
            "st_spectype", coalesce("st_spectype", "_offered")
        ).drop("_untyped", "_offered")
    candidates, passthrough = split_by_bloom_filter(
        planets, host_types, ["hostname"], among=needs_type
    )
    return passthrough.unionByName(
        join_lookup(candidates.drop("st_spectype"), host_types, ["hostname"])
    )


def trace_spectral_types(catalog: DataFrame, lookup: DataFrame) -> DataFrame:
    """Join each catalogue row to every lookup row for its host and record the source of the resulting spectral type.

    Duplicate lookup rows are collapsed into a count before the join and expanded afterwards.
    """
    counts = with_accurate_size_stats(
        deduplicate_with_counts(
            lookup.withColumnRenamed("st_spectype", "st_spectype_new")
        )
    )
    max_copies = counts.agg(F.max("n_copies")).first()[0] or 1
    current = col("st_spectype")
    fallback = col("st_spectype_new")
    joined = join_lookup(catalog, counts, ["hostname"], prefilter=True).withColumns(
        {
            "st_spectype": coalesce(current, fallback),
            "type_source": when(current.isNotNull(), "catalog")
            .when(fallback.isNotNull(), "lookup")
            .otherwise("none"),
            "n_copies": coalesce("n_copies", lit(1)),
        }
    )
    return repeat_rows(joined, "n_copies", max_copies)


def class_luminosities(
    planets: DataFrame, approximate: bool = False
) -> dict[str, float]:
    """Return the median linear luminosity over planet rows for each star class that has one (at most nine classes).

    ``planets`` is scanned once. Planets share their star's luminosity and archives round it, so the multi-pass exact
    median runs on a much smaller table of value counts.
    """
    stars = with_linear_luminosity(
        with_star_class(planets.where(col("st_lum").isNotNull()))
    )
    if approximate:
        medians = sketches.estimate(
            stars, [STAR_CLASS], {"median": sketches.quantiles(col("st_lum_lin"), 0.5)}
        )
    else:
        counts = materialize(
            deduplicate_with_counts(stars.select(STAR_CLASS, "st_lum_lin"), "n")
        )
        medians = exact_medians(counts, [STAR_CLASS], "st_lum_lin", "n").select(
            STAR_CLASS, "median"
        )
    return {
        star_class: median
        for star_class, median in medians.collect()
        if median is not None
    }


def derive_columns(planets: DataFrame, luminosities: Mapping[str, float]) -> DataFrame:
    """Add ``DERIVED_COLUMNS`` as a projection, with no shuffle. Numeric inputs must be finite or null."""
    return (
        planets.transform(with_star_class)
        .transform(with_linear_luminosity)
        .transform(fill_luminosity, luminosities)
        .transform(complete_orbit, col("st_lum_lin_calc"))
        .transform(complete_bulk_properties)
        .transform(compute_once, _RULE_INPUTS)
        .transform(with_planet_type)
        .transform(with_earth_similarity)
        .transform(with_water_flag)
        .transform(with_atmosphere)
        .withColumn(LABEL, habitability.habitable_flag())
        .select(*map(quoted, planets.drop(*DERIVED_COLUMNS).columns), *DERIVED_COLUMNS)
    )


def with_star_class(df: DataFrame) -> DataFrame:
    with_group = df.withColumn(
        "st_spectype_group", spectral.spectral_group(col("st_spectype"))
    )
    return with_group.withColumn(
        STAR_CLASS, spectral.impute_star_class(col("st_spectype_group"))
    )


def with_linear_luminosity(df: DataFrame) -> DataFrame:
    return df.withColumn("st_lum_lin", physics.linear_luminosity(col("st_lum")))


def fill_luminosity(df: DataFrame, luminosities: Mapping[str, float]) -> DataFrame:
    """Impute ``st_lum_lin`` by star class into ``st_lum_lin_calc``. Nulls remain for classes without a value."""
    class_defaults = (
        when(col(STAR_CLASS) == name, value)
        for name, value in sorted(luminosities.items())
    )
    return df.withColumn("st_lum_lin_calc", coalesce("st_lum_lin", *class_defaults))


def find_luminosity_mismatches(
    enriched: DataFrame, luminosities: Mapping[str, float]
) -> DataFrame:
    """Re-impute luminosity from ``luminosities`` and return the rows that changed, with their new values."""
    recomputed = fill_luminosity(
        enriched.withColumn("_stored", col("st_lum_lin_calc")), luminosities
    )
    return recomputed.where(~col("st_lum_lin_calc").eqNullSafe(col("_stored"))).drop(
        "_stored"
    )


def complete_orbit(df: DataFrame, luminosity: Column) -> DataFrame:
    """Derive missing distance, flux and temperature values from each other.

    Distance is resolved first, from whichever of the three is available, followed by flux and then temperature.
    A single pass is sufficient.
    """
    distance = coalesce(
        "pl_orbsmax",
        physics.distance_for_flux(col("pl_insol"), luminosity),
        physics.distance_for_temperature(col("pl_eqt"), luminosity),
    )
    return (
        df.withColumn("pl_orbsmax_calc", distance)
        .withColumn(
            "pl_insol_calc",
            coalesce("pl_insol", physics.flux_at(col("pl_orbsmax_calc"), luminosity)),
        )
        .withColumn(
            "pl_eqt_calc",
            coalesce("pl_eqt", physics.equilibrium_temperature(col("pl_insol_calc"))),
        )
    )


def complete_bulk_properties(df: DataFrame) -> DataFrame:
    """Derive missing mass, gravity and density from each other and the radius, and add the mass in 10^24 kg.

    Mass is resolved first, preferring density over gravity, and the other two are derived from it, so no iteration
    is needed. Existing ``_calc`` columns in ``df`` are treated as known values.
    """
    existing_cols = {name.lower() for name in df.columns}

    def resolve(name: str) -> Column:
        return (
            coalesce(f"{name}_calc", name)
            if f"{name}_calc" in existing_cols
            else col(name)
        )

    radius = col("pl_rade")
    mass = col("pl_bmasse_calc")
    density = resolve("pl_dens")
    gravity = resolve("gravity_g_earth")
    resolved_mass = coalesce(
        resolve("pl_bmasse"),
        physics.mass_from_density(density, radius),
        physics.mass_from_gravity(gravity, radius),
    )
    return (
        df.withColumn(
            "gravity_g_earth", physics.surface_gravity(col("pl_bmasse"), radius)
        )
        .withColumn("pl_bmasse_calc", resolved_mass)
        .withColumns(
            {
                "gravity_g_earth_calc": coalesce(
                    gravity, physics.surface_gravity(mass, radius)
                ),
                "pl_dens_calc": coalesce(
                    density, physics.density_from_mass(mass, radius)
                ),
                "masse_10_24kg": physics.mass_in_1e24_kg(col("pl_bmasse")),
                "masse_10_24kg_calc": physics.mass_in_1e24_kg(mass),
            }
        )
    )


def with_planet_type(df: DataFrame) -> DataFrame:
    scored = df.withColumn(
        "score_roch", physics.rock_score(col("pl_dens_calc"), col("pl_rade"))
    )
    return scored.withColumn(
        "pl_type", habitability.classify_planet_type(col("score_roch"), col("pl_rade"))
    )


def with_earth_similarity(df: DataFrame) -> DataFrame:
    components = physics.similarity_components(
        col("pl_rade"),
        col("pl_dens_calc"),
        col("gravity_g_earth_calc"),
        col("pl_eqt_calc"),
    )
    return df.withColumn("sim_earth", physics.similarity_index(components))


def with_water_flag(df: DataFrame) -> DataFrame:
    return df.withColumn("eau_possible", habitability.water_flag(col("pl_insol_calc")))


def with_atmosphere(df: DataFrame) -> DataFrame:
    score = habitability.atmosphere_score(
        col("gravity_g_earth_calc"), col("pl_insol_calc"), col(STAR_CLASS)
    )
    scored = df.withColumn("atm_survival_score", score)
    return scored.withColumn(
        "atm_ok", habitability.retains_atmosphere(col("atm_survival_score"))
    )


def _hash_text_columns(catalog: DataFrame, required_cols: Sequence[str]) -> DataFrame:
    """Replace string columns needed only for deduplication, such as long citations, with a single hash."""
    text_cols = [
        name for name, dtype in catalog.drop(*required_cols).dtypes if dtype == "string"
    ]
    digest = unhex(sha2(to_json(struct(*map(quoted, text_cols))), 256))
    return (
        catalog.withColumn("_digest", digest).drop(*text_cols) if text_cols else catalog
    )
