"""DuckDB reference queries for the ``catalog`` jobs."""

from terrasift.plans.catalog import POSITIVE_MEASURES, PREVIEW_COLUMNS
from terrasift.plans.enrichment_sql import CATALOG, star_class
from terrasift.sources.schemas import DOUBLE, PLANET_CATALOG

_NON_NULL_COUNTS = " UNION ALL ".join(
    f"""SELECT {position} AS column_no, '{name}' AS column_name, '{data_type.simpleString()}' AS data_type,
        count({name}) {f"FILTER (NOT isnan({name}))" if data_type == DOUBLE else ""} AS n_present, count(*) AS n_rows
    FROM planet_catalog"""
    for position, (name, data_type) in enumerate(PLANET_CATALOG.types.items(), start=1)
)
COLUMN_PROFILE = f"""
SELECT * EXCLUDE (n_rows), n_rows - n_present AS n_missing, n_missing / nullif(n_rows, 0) AS missing_share,
    sum(n_missing) OVER ()::BIGINT AS total_missing
FROM ({_NON_NULL_COUNTS})
"""

FIRST_ROWS = f"""
SELECT row_number() OVER (ORDER BY {", ".join(f"{name} NULLS LAST" for name in PREVIEW_COLUMNS)})::INT AS place,
    {", ".join(PREVIEW_COLUMNS)}
FROM {CATALOG} QUALIFY place <= 5
"""

DISTINCT_ROWS = f"SELECT *, count(*) AS n_copies FROM {CATALOG} GROUP BY ALL"

SPECTRAL_TYPE_CLASSES = f"""
SELECT st_spectype, {star_class("Unknown")} AS st_spectype_group, {star_class()} AS st_spectype_group_en,
    count(pl_name) AS n_catalog, count(*) - count(pl_name) AS n_lookup
FROM (SELECT st_spectype, pl_name FROM planet_catalog UNION ALL SELECT st_spectype, NULL FROM host_spectypes)
GROUP BY st_spectype
"""

LOOKUP_CONFLICTS = f"""
SELECT *, (
    SELECT count(DISTINCT pl_name) FROM planet_catalog p
    WHERE p.hostname IS NOT DISTINCT FROM hosts.hostname AND p.st_spectype IS NULL
) AS n_planets_affected
FROM (
    SELECT hostname, count(*) AS n_lookup_rows, count(DISTINCT [st_spectype]) AS n_types,
        count(DISTINCT {star_class()}) AS n_classes
    FROM host_spectypes GROUP BY ALL
) hosts
WHERE n_types > 1
"""

_FAILURE_CONDITIONS = {
    "hostname_null": "hostname IS NULL",
    "discoverymethod_null": "discoverymethod IS NULL",
    **{f"{name}_range": f"{name} <= 0 OR isinf({name})" for name in POSITIVE_MEASURES},
    "pl_orbeccen_range": "NOT isnan(pl_orbeccen) AND (pl_orbeccen < 0 OR pl_orbeccen >= 1)",
}
FAILED_CHECKS = " UNION ALL ".join(
    f"""SELECT '{name}' AS check_name, count(*) AS n_rows, count(DISTINCT pl_name) AS n_planets
    FROM planet_catalog WHERE {condition}"""
    for name, condition in {
        **_FAILURE_CONDITIONS,
        "any_check": " OR ".join(_FAILURE_CONDITIONS.values()),
    }.items()
)
