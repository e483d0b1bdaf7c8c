"""DuckDB reference queries for the ``enrichment`` jobs, plus SQL fragments shared with other queries."""

from __future__ import annotations

from terrasift.operators.enrichment import DERIVED_COLUMNS
from terrasift.plans.enrichment import LEARNING_COLUMNS
from terrasift.sources.schemas import DOUBLE, PLANET_CATALOG, TableSpec


def finite_or_null(expression: str) -> str:
    return f"CASE WHEN isfinite({expression}) THEN {expression} END"


def finite_rows(table: TableSpec) -> str:
    """Build a subquery over ``table`` that replaces non-finite numbers with null."""
    replace_exprs = ", ".join(
        f"{finite_or_null(name)} AS {name}"
        for name, data_type in table.types.items()
        if data_type == DOUBLE
    )
    return f"(SELECT * REPLACE ({replace_exprs}) FROM {table.name})"


def star_class(if_null: str = "M") -> str:
    when_clauses = " ".join(
        f"WHEN contains(upper(st_spectype), '{letter}') THEN '{letter}'"
        for letter in "OBAFGKM"
    )
    return f"""CASE WHEN st_spectype IS NULL THEN '{if_null}'
        WHEN regexp_matches(upper(st_spectype), 'WD|DQ|DC') THEN 'White Dwarf' {when_clauses} ELSE 'Other' END"""


def backfill_and_deduplicate(planets_sql: str) -> str:
    """Build a subquery that backfills missing spectral types from the host lookup, then deduplicates the rows."""
    return f"""(
        SELECT DISTINCT p.* REPLACE (coalesce(p.st_spectype, h.st_spectype) AS st_spectype)
        FROM {planets_sql} p LEFT JOIN host_spectypes h ON p.hostname IS NOT DISTINCT FROM h.hostname
    )"""


def with_derived_columns(
    planets_sql: str,
    medians_from: str | None = None,
    luminosity: str = "st_lum_lin_calc",
) -> str:
    """Build a subquery that adds the derived columns to ``planets_sql``.

    Star class medians are computed from ``medians_from``, which defaults to ``planets_sql``.
    """
    star_select = f"""SELECT *, {star_class("Unknown")} AS st_spectype_group, {star_class()} AS st_spectype_group_en,
        {finite_or_null("pow(10, st_lum)")} AS st_lum_lin"""
    return f"""(
        WITH medians AS (
            SELECT st_spectype_group_en, median(st_lum_lin) AS class_median
            FROM ({star_select} FROM {medians_from or planets_sql}) GROUP BY ALL
        ), lit AS (
            SELECT * EXCLUDE (class_median), coalesce(st_lum_lin, class_median) AS st_lum_lin_calc
            FROM ({star_select} FROM {planets_sql}) LEFT JOIN medians USING (st_spectype_group_en)
        ), distance_and_mass AS (
            SELECT *,
                coalesce(
                    pl_orbsmax, {_safe_sqrt(f"{luminosity} / pl_insol")}, {_safe_sqrt(f"{luminosity} / pow(pl_eqt / 255, 4)")}
                ) AS pl_orbsmax_calc,
                {finite_or_null("pl_bmasse / pow(pl_rade, 2)")} AS gravity_g_earth,
                coalesce(pl_bmasse, {finite_or_null("pl_dens / 5.51 * pow(pl_rade, 3)")}) AS pl_bmasse_calc
            FROM lit
        ), flux_and_bulk AS (
            SELECT *,
                coalesce(pl_insol, {finite_or_null(f"{luminosity} / pow(pl_orbsmax_calc, 2)")}) AS pl_insol_calc,
                {finite_or_null("pl_bmasse_calc / pow(pl_rade, 2)")} AS gravity_g_earth_calc,
                coalesce(pl_dens, {finite_or_null("5.51 * pl_bmasse_calc / pow(pl_rade, 3)")}) AS pl_dens_calc,
                {finite_or_null("5.972 * pl_bmasse")} AS masse_10_24kg,
                {finite_or_null("5.972 * pl_bmasse_calc")} AS masse_10_24kg_calc
            FROM distance_and_mass
        ), scored AS (
            SELECT *,
                coalesce(pl_eqt, {finite_or_null("255 * pow(pl_insol_calc, 0.25)")}) AS pl_eqt_calc,
                {finite_or_null("pl_dens_calc / pow(pl_rade, 3)")} AS score_roch,
                if(pl_insol_calc BETWEEN 0.5 AND 1.5, 1, 0) AS eau_possible,
                {ATMOSPHERE_SCORE} AS atm_survival_score
            FROM flux_and_bulk
        ), labelled AS (
            SELECT *,
                if(score_roch > 2.2 AND pl_rade <= 1.7, 'Rocheuse', 'Gazeuse/Mixte') AS pl_type,
                {_earth_similarity_index("pl_dens_calc", "gravity_g_earth_calc", "pl_eqt_calc")} AS sim_earth,
                coalesce(atm_survival_score > 0.8, false) AS atm_ok,
                if(
                    pl_type = 'Rocheuse' AND eau_possible = 1 AND gravity_g_earth_calc >= 0.8
                    AND pl_bmasse_calc BETWEEN 0.6 AND 4
                    AND (st_spectype_group_en IN ('G', 'K', 'F') OR st_spectype_group_en = 'M' AND atm_ok), 1, 0
                ) AS pt_habitable
            FROM scored
        )
        SELECT * EXCLUDE ({", ".join(DERIVED_COLUMNS)}), {", ".join(DERIVED_COLUMNS)} FROM labelled
    )"""


def _safe_sqrt(expression: str) -> str:
    return f"CASE WHEN isfinite({expression}) AND {expression} >= 0 THEN sqrt({expression}) END"


def _similarity_component(measure: str, earth_value: float) -> str:
    return (
        f"(1 - abs(({measure} - {earth_value}) / nullif({measure} + {earth_value}, 0)))"
    )


def _earth_similarity_index(density: str, gravity: str, temperature: str) -> str:
    return finite_or_null(
        f"""pow(pow({_similarity_component("pl_rade", 1)}, 0.57) * pow({_similarity_component(density, 5.51)}, 1.07)
            * pow({_similarity_component(gravity, 1)}, 0.7) * pow({_similarity_component(temperature, 288)}, 5.58), 0.25)"""
    )


ATMOSPHERE_SCORE = finite_or_null(
    "gravity_g_earth_calc / (pl_insol_calc * if(st_spectype_group_en = 'M', 1.2, 1))"
)
CATALOG = finite_rows(PLANET_CATALOG)
ENRICHED = with_derived_columns(backfill_and_deduplicate(CATALOG))

ENRICHED_CATALOG = f"FROM {ENRICHED}"

EXPORTED_LEARNING_COLUMNS = f"""
SELECT * REPLACE (nullif(pl_name, '') AS pl_name, nullif(hostname, '') AS hostname)
FROM (SELECT {", ".join(LEARNING_COLUMNS)} FROM {ENRICHED})
"""

LEARNING_EXPORT = f"""
SELECT row_number() OVER (ORDER BY {", ".join(f"{name} NULLS LAST" for name in LEARNING_COLUMNS)}) AS row_id,
    {", ".join(LEARNING_COLUMNS)}
FROM {ENRICHED}
"""

BACKFILLED_SPECTRAL_TYPES = """
SELECT p.pl_name, p.hostname, coalesce(p.st_spectype, h.st_spectype) AS st_spectype, h.st_spectype AS st_spectype_new,
    CASE WHEN p.st_spectype NOT NULL THEN 'catalog' WHEN h.st_spectype NOT NULL THEN 'lookup' ELSE 'none' END
        AS type_source
FROM planet_catalog p LEFT JOIN host_spectypes h ON p.hostname IS NOT DISTINCT FROM h.hostname
"""

FILLED_LUMINOSITIES = f"""
SELECT pl_name, st_spectype_group_en, st_lum_lin, st_lum_lin_calc FROM {with_derived_columns(CATALOG)}
"""

COMPLETED_ORBITS = f"""
SELECT pl_name, pl_orbsmax_calc, pl_insol_calc, pl_eqt_calc,
    (list_count([pl_orbsmax_calc, pl_insol_calc, pl_eqt_calc]) - list_count([pl_orbsmax, pl_insol, pl_eqt]))::INT
        AS n_filled
FROM {with_derived_columns(CATALOG, luminosity="st_lum_lin")}
"""

COMPLETED_BULK_PROPERTIES = f"""
SELECT pl_name, pl_rade, gravity_g_earth, pl_bmasse_calc, gravity_g_earth_calc, pl_dens_calc,
    masse_10_24kg, masse_10_24kg_calc
FROM {with_derived_columns(CATALOG)}
"""

PLANET_TYPES = f"SELECT pl_name, pl_rade, pl_dens_calc, score_roch, pl_type FROM {with_derived_columns(CATALOG)}"

SIMILARITY_COMPONENTS = f"""
SELECT pl_name, {_similarity_component("pl_rade", 1)} AS sim_radius, {_similarity_component("pl_dens", 5.51)} AS sim_density,
    {_similarity_component("gravity", 1)} AS sim_gravity, {_similarity_component("pl_eqt", 288)} AS sim_temperature,
    {_earth_similarity_index("pl_dens", "gravity", "pl_eqt")} AS sim_earth
FROM (SELECT *, {finite_or_null("pl_bmasse / pow(pl_rade, 2)")} AS gravity FROM {CATALOG})
"""
