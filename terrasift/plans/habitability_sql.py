"""DuckDB reference queries for the ``habitability`` jobs."""

from terrasift.plans.enrichment_sql import ENRICHED
from terrasift.plans.habitability import IMPUTED_QUANTITIES, SHORTLIST_COLUMNS

HABITABLE_SHORTLIST = f"""
SELECT rank() OVER (ORDER BY sim_earth DESC NULLS LAST) AS earth_rank, pl_name, hostname, st_spectype_group_en,
    pl_rade, pl_bmasse_calc, gravity_g_earth_calc, pl_insol_calc, pl_eqt_calc, sim_earth
FROM {ENRICHED} WHERE pt_habitable = 1
"""

HABITABILITY_FUNNEL = f"""
SELECT st_spectype_group_en, count(*) AS n_rows, count(*) FILTER (rocky) AS n_rocky, count(*) FILTER (wet) AS n_water,
    count(*) FILTER (holding) AS n_gravity, count(*) FILTER (sized) AS n_mass,
    count(*) FILTER (pt_habitable = 1) AS n_habitable
FROM (
    SELECT *, pl_type = 'Rocheuse' AS rocky, rocky AND eau_possible = 1 AS wet,
        wet AND gravity_g_earth_calc >= 0.8 AS holding, holding AND pl_bmasse_calc BETWEEN 0.6 AND 4 AS sized
    FROM {ENRICHED}
)
GROUP BY ALL
"""

NEAR_MISSES = f"""
SELECT failed[1] AS failed_condition, {", ".join(SHORTLIST_COLUMNS)}
FROM (
    SELECT *, list_distinct([
        if(pl_type = 'Rocheuse', NULL, 'rocky'),
        if(eau_possible = 1, NULL, 'water'),
        if(gravity_g_earth_calc >= 0.8, NULL, 'gravity'),
        if(pl_bmasse_calc BETWEEN 0.6 AND 4, NULL, 'mass'),
        if(st_spectype_group_en IN ('G', 'K', 'F', 'M'), NULL, 'star'),
        if(st_spectype_group_en <> 'M' OR atm_ok, NULL, 'atmosphere')
    ]) AS failed, max(pt_habitable) OVER (PARTITION BY pl_name) AS best_verdict
    FROM {ENRICHED}
)
WHERE len(failed) = 1 AND best_verdict = 0
QUALIFY row_number() OVER (
    PARTITION BY pl_name, failed[1]
    ORDER BY sim_earth DESC NULLS LAST, {", ".join(f"{name} DESC NULLS LAST" for name in SHORTLIST_COLUMNS)}
) = 1
"""

_UNPIVOTED_QUANTITIES = " UNION ALL ".join(
    f"SELECT *, '{name}' AS quantity, {name} AS raw, {name}_calc AS filled FROM planets"
    for name in IMPUTED_QUANTITIES
)
IMPUTATION_COVERAGE = f"""
WITH planets AS {ENRICHED}
SELECT st_spectype_group_en, quantity, count(raw) AS n_measured, count(filled) - count(raw) AS n_filled,
    count(*) - count(filled) AS n_missing, count(filled) FILTER (raw IS NULL AND pt_habitable = 1) AS n_filled_habitable
FROM ({_UNPIVOTED_QUANTITIES}) GROUP BY ALL
"""

HOST_SYSTEMS = f"""
SELECT hostname, count(DISTINCT pl_name) AS n_planets,
    count(DISTINCT pl_name) FILTER (pl_type = 'Rocheuse') AS n_rocky,
    count(DISTINCT pl_name) FILTER (pt_habitable = 1) AS n_habitable,
    first(pl_name ORDER BY sim_earth DESC, pl_name) FILTER (sim_earth NOT NULL) AS best_planet,
    max(sim_earth) AS best_sim_earth
FROM {ENRICHED} WHERE hostname NOT NULL GROUP BY ALL
"""

MOST_EARTH_LIKE_PER_CLASS = f"""
SELECT st_spectype_group_en,
    row_number() OVER (PARTITION BY st_spectype_group_en ORDER BY sim_earth DESC, pl_name)::INT AS place,
    pl_name, sim_earth
FROM (SELECT st_spectype_group_en, pl_name, max(sim_earth) AS sim_earth FROM {ENRICHED} GROUP BY ALL)
WHERE sim_earth NOT NULL QUALIFY place <= 5
"""
