"""DuckDB reference queries for ``reporting``."""

from terrasift.plans.enrichment_sql import (
    backfill_and_deduplicate,
    with_derived_columns,
)
from terrasift.plans.ingestion_sql import (
    CATALOG_RECORDS,
    build_parsed_lines_ctes,
    build_typed_records_sql,
)
from terrasift.plans.reporting import FACT_COLUMNS, REQUIRED_FACT_COLUMNS
from terrasift.sources.schemas import REPORT_TABLE

LINE_COUNTS_BY_OUTCOME = f"""
WITH {build_parsed_lines_ctes("report_csv_lines")}
SELECT file_id, file_id IN (SELECT file_id FROM headers) AS file_accepted,
    count(*) FILTER (outcome = 'loaded') AS n_loaded, count(*) FILTER (outcome = 'rejected') AS n_rejected,
    count(*) FILTER (outcome = 'empty') AS n_empty
FROM (SELECT DISTINCT file_id FROM report_csv_lines) LEFT JOIN body USING (file_id)
GROUP BY file_id
"""

_FACT_SELECT_LIST = ", ".join(
    f"{source} AS {name}" for name, source in FACT_COLUMNS.items()
)
FACT_VIEW_ROWS = f"SELECT {_FACT_SELECT_LIST} FROM {build_typed_records_sql('report_csv_lines', REPORT_TABLE)}"

_DOWNLOAD = f"(SELECT * EXCLUDE (file_id, line_no) {CATALOG_RECORDS})"
ENRICHED_FACT_VIEW_ROWS = f"SELECT {_FACT_SELECT_LIST} FROM {with_derived_columns(backfill_and_deduplicate(_DOWNLOAD))}"

NOT_NULL_RESULTS = f"WITH facts AS ({FACT_VIEW_ROWS}) " + " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) AS n_rows, n_rows - count({name}) AS failures, failures = 0 AS passed
    FROM facts"""
    for name in REQUIRED_FACT_COLUMNS
)

METHOD_ROLLUP = f"""
SELECT (grouping(methode_decouverte) + grouping(type_planete))::INT AS rollup_level, methode_decouverte, type_planete,
    count(*) AS n_rows, avg(rayon_planete_terre) AS mean_radius, avg(gravite_terre) AS mean_gravity,
    median(masse_10_24kg) AS median_mass
FROM ({FACT_VIEW_ROWS}) GROUP BY ROLLUP (methode_decouverte, type_planete)
"""
