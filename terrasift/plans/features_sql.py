"""DuckDB reference queries for the ``features`` jobs."""

from terrasift.operators.features import FEATURE_SETS, STAR_MEASURES
from terrasift.plans.enrichment_sql import (
    ATMOSPHERE_SCORE,
    CATALOG,
    ENRICHED,
    finite_rows,
    star_class,
)
from terrasift.plans.features import (
    CATEGORICAL_COLUMNS,
    CORRELATED_COLUMNS,
    PRE_IMPUTATION_FEATURES,
)
from terrasift.sources.schemas import PLANET_EXPORT


def _format_star_measures(template: str) -> str:
    return ", ".join(template.format(name) for name in STAR_MEASURES)


_EXPORT = finite_rows(PLANET_EXPORT)

_IMPUTED_BY_CLASS = f"""(
    SELECT * REPLACE ({_format_star_measures("coalesce({0}, median({0}) OVER star_class) AS {0}")}),
        {_format_star_measures("({0} IS NULL)::INT AS {0}_missing")},
        coalesce(st_lum, median(st_lum) OVER star_class) AS st_lum_calc
    FROM {_EXPORT} WINDOW star_class AS (PARTITION BY st_spectype_group_en)
)"""

FEATURE_TABLE = f"""
SELECT * REPLACE (
    {_format_star_measures("coalesce({0}, median({0}) OVER ()) AS {0}")},
    coalesce(pl_orbeccen, median(pl_orbeccen) OVER ()) AS pl_orbeccen,
    CASE pl_type WHEN 'Rocheuse' THEN 1 WHEN 'Gazeuse/Mixte' THEN 0 END AS pl_type
)
FROM {_IMPUTED_BY_CLASS}
"""

FOREST_FLAGS_SET = f"""
SELECT row_id, {", ".join(FEATURE_SETS["forest_flags"])} FROM ({FEATURE_TABLE}) WHERE sim_earth NOT NULL
"""

_IMPUTATION_RULES = {
    **{
        name: f"coalesce(class_median, (SELECT median({name}) FROM {_IMPUTED_BY_CLASS}))"
        for name in STAR_MEASURES
    },
    "st_lum": "class_median",
    "pl_orbeccen": f"(SELECT median(pl_orbeccen) FROM {_EXPORT})",
}
IMPUTATION_VALUES = " UNION ALL ".join(
    f"""SELECT st_spectype_group_en, '{name}' AS column_name, count({name}) AS n_known, count(*) - n_known AS n_missing,
        median({name}) AS class_median, {rule} AS fill_value
    FROM {_EXPORT} GROUP BY st_spectype_group_en"""
    for name, rule in _IMPUTATION_RULES.items()
)

IMPUTED_CATALOG = f"""
WITH by_class AS (
    SELECT st_spectype_group_en, {_format_star_measures("median({0}) AS {0}")} FROM {_EXPORT} GROUP BY ALL
), overall AS (
    SELECT median(pl_orbeccen) AS pl_orbeccen, {_format_star_measures("median({0}) AS {0}")} FROM {_IMPUTED_BY_CLASS}
)
SELECT pl_name, st_spectype_group_en, coalesce(p.pl_orbeccen, (SELECT pl_orbeccen FROM overall)) AS pl_orbeccen,
    {_format_star_measures("coalesce(p.{0}, by_class.{0}, (SELECT {0} FROM overall)) AS {0}")}
FROM (SELECT *, {star_class()} AS st_spectype_group_en FROM {CATALOG}) p LEFT JOIN by_class USING (st_spectype_group_en)
"""

# Append an all-null row so every column pair appears in the result even when the export is empty.
CORRELATIONS = f"""
WITH cells AS (
    SELECT row_id, unnest({list(CORRELATED_COLUMNS)}) AS name, unnest([{", ".join(CORRELATED_COLUMNS)}]) AS value
    FROM ({FEATURE_TABLE} UNION ALL BY NAME SELECT NULL AS row_id)
), pairs AS (
    SELECT a.name AS col_a, b.name AS col_b,
        if(b.value IS NULL, NULL, a.value) AS x, if(a.value IS NULL, NULL, b.value) AS y
    FROM cells a JOIN cells b ON a.row_id IS NOT DISTINCT FROM b.row_id
)
SELECT col_a, col_b, count(x) AS n_pairs, if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM pairs GROUP BY ALL
"""

VALUE_COUNTS = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, {name}::VARCHAR AS column_value, count(*) AS n_rows,
        n_rows / sum(n_rows) OVER () AS share, row_number() OVER (ORDER BY n_rows DESC, column_value)::INT AS place
    FROM planet_export WHERE {name} NOT NULL GROUP BY {name}"""
    for name in CATEGORICAL_COLUMNS
)

MOST_EARTH_LIKE = f"""
SELECT row_number() OVER (ORDER BY sim_earth DESC NULLS LAST, row_id)::INT AS place,
    row_id, pl_name, sim_earth, pt_habitable
FROM {_EXPORT} QUALIFY place <= 5
"""

LABEL_MISMATCHES = f"""
SELECT row_id, pl_name, pt_habitable, (first_failed IS NULL)::INT AS rule_label, first_failed, atm_survival_score
FROM (
    SELECT *, {ATMOSPHERE_SCORE} AS atm_survival_score, CASE
        WHEN pl_type <> 'Rocheuse' THEN 'rocky'
        WHEN eau_possible <> 1 THEN 'water'
        WHEN (gravity_g_earth_calc >= 0.8) IS NOT TRUE THEN 'gravity'
        WHEN (pl_bmasse_calc BETWEEN 0.6 AND 4) IS NOT TRUE THEN 'mass'
        WHEN st_spectype_group_en NOT IN ('G', 'K', 'F', 'M') THEN 'star'
        WHEN st_spectype_group_en = 'M' AND (atm_survival_score > 0.8) IS NOT TRUE THEN 'atmosphere'
    END AS first_failed
    FROM {_EXPORT}
)
WHERE pt_habitable <> rule_label
"""

_UNPIVOTED_FEATURES = f"unnest({list(PRE_IMPUTATION_FEATURES)}) AS feature, unnest([{', '.join(PRE_IMPUTATION_FEATURES)}]) AS x"
FEATURE_DRIFT = f"""
WITH cells AS (
    SELECT true AS is_export, {_UNPIVOTED_FEATURES} FROM {_EXPORT}
    UNION ALL SELECT false, {_UNPIVOTED_FEATURES} FROM {ENRICHED}
    UNION ALL SELECT NULL, unnest({list(PRE_IMPUTATION_FEATURES)}), NULL
), sides AS (
    SELECT *, if(is_export, x, NULL) AS e, if(NOT is_export, x, NULL) AS c FROM cells
), steps AS (
    SELECT *, c < min(e) OVER whole OR c > max(e) OVER whole AS is_outside,
        count(e) OVER so_far / nullif(count(e) OVER whole, 0) AS e_share,
        count(c) OVER so_far / nullif(count(c) OVER whole, 0) AS c_share
    FROM sides WINDOW whole AS (PARTITION BY feature), so_far AS (PARTITION BY feature ORDER BY x)
)
SELECT feature, count(e) AS n_export, count(c) AS n_catalog,
    avg((x IS NULL)::INT) FILTER (is_export) AS export_missing_share,
    avg((x IS NULL)::INT) FILTER (NOT is_export) AS catalog_missing_share,
    max(abs(e_share - c_share)) AS distance, sum(is_outside::INT)::BIGINT AS n_outside
FROM steps GROUP BY feature
"""
