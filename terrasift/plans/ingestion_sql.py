"""DuckDB reference queries for ``ingestion``, and SQL fragments for parsing any table of CSV lines."""

from __future__ import annotations

from terrasift.plans.enrichment_sql import CATALOG, finite_or_null
from terrasift.plans.ingestion import COMPARED_MEASURES
from terrasift.sources.schemas import DOUBLE, INT, PLANET_CATALOG, TableSpec

_DECIMAL_PATTERN = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"


def build_parsed_lines_ctes(line_table: str) -> str:
    """Build the CTEs ``headers`` (accepted files' headers), ``body`` (all data lines) and ``accepted`` (valid ones)."""
    return rf"""
    tokens AS (
        SELECT *, regexp_extract_all(
            ',' || if(line_no = 1, regexp_replace(line_text, '^\x{{FEFF}}', ''), line_text),
            ',((?:"(?:[^"]|"")*)?[^,]*)', 1
        ) AS written
        FROM {line_table}
    ), split AS (
        SELECT *, regexp_full_match(written[-1], '"([^"]|"")*') AS is_cut, [
            if(field LIKE '"%', replace(regexp_replace(field, '^"((?:[^"]|"")*)"', '\1'), '""', '"'), field)
            FOR field IN written
        ] AS fields
        FROM tokens
    ), headers AS (
        SELECT file_id, fields AS header FROM split WHERE line_no = 1 AND NOT is_cut AND 'pl_name' IN fields
    ), body AS (
        SELECT *, CASE WHEN line_text = '' THEN 'empty'
            WHEN header IS NULL OR is_cut OR len(fields) > len(header) THEN 'rejected' ELSE 'loaded' END AS outcome
        FROM split LEFT JOIN headers USING (file_id) WHERE line_no <> 1
    ), accepted AS (
        SELECT file_id, line_no, header, [
            if(field IN ('', 'NA', 'N/A', 'NaN', 'nan', 'None', 'null', 'NULL'), NULL, field) FOR field IN fields
        ] AS cells
        FROM body WHERE outcome = 'loaded'
    )"""


def build_typed_records_sql(line_table: str, table_spec: TableSpec) -> str:
    """Build a subquery that casts the accepted lines of ``line_table`` to the schema of ``table_spec``."""

    def build_column_expr(name: str) -> str:
        positions = ", ".join(
            f"list_position(header, '{alias}')"
            for alias in table_spec.spellings_of(name)
        )
        text_expr = f"cells[coalesce({positions})]"
        double_expr = f"if(regexp_full_match({text_expr}, '{_DECIMAL_PATTERN}'), {finite_or_null(f'try_cast({text_expr} AS DOUBLE)')}, NULL)"
        int_expr = f"if({double_expr} = floor({double_expr}), try_cast({double_expr} AS INT), NULL)"
        return {DOUBLE: double_expr, INT: int_expr}.get(
            table_spec.types[name], text_expr
        )

    select_list = ", ".join(
        f"{build_column_expr(name)} AS {name}" for name in table_spec.columns
    )
    return f"(WITH {build_parsed_lines_ctes(line_table)} SELECT file_id, line_no, {select_list} FROM accepted)"


CATALOG_RECORDS = f"FROM {build_typed_records_sql('catalog_csv_lines', PLANET_CATALOG)}"

REJECTED_LINES = f"""
WITH {build_parsed_lines_ctes("catalog_csv_lines")}
SELECT file_id, line_no, line_text,
    CASE WHEN header IS NULL THEN 'no_usable_header' WHEN is_cut THEN 'unclosed_quote'
        WHEN len(fields) > len(header) THEN 'too_many_fields' END AS reason
FROM split LEFT JOIN headers USING (file_id)
WHERE reason NOT NULL AND (line_text <> '' OR line_no = 1)
"""

INFERRED_COLUMN_TYPES = f"""
WITH {build_parsed_lines_ctes("catalog_csv_lines")}
SELECT file_id, column_no::INT AS column_no, column_name,
    CASE WHEN bool_and(coalesce(regexp_full_match(cells[column_no], ' *[+-]?[0-9]+ *'), false)) THEN 'bigint'
        WHEN bool_and(coalesce(regexp_full_match(cells[column_no], '{_DECIMAL_PATTERN}'), true)) THEN 'double'
        ELSE 'string' END AS inferred_type,
    count(line_no) AS n_records, count(cells[column_no]) AS n_non_null
FROM (SELECT file_id, generate_subscripts(header, 1) AS column_no, unnest(header) AS column_name FROM headers)
LEFT JOIN accepted USING (file_id)
GROUP BY file_id, column_no, column_name
"""

_TEXT_AS_DOUBLE = finite_or_null("try_cast(text AS DOUBLE)")
TYPED_CELLS = f"""
WITH {build_parsed_lines_ctes("catalog_csv_lines")}, texts AS (
    SELECT file_id, line_no, column_name, column_name IN header AS is_named,
        cells[list_position(header, column_name)] AS text
    FROM accepted, (SELECT DISTINCT unnest(header) AS column_name FROM headers)
), types AS (
    SELECT column_name,
        CASE WHEN bool_or(NOT regexp_full_match(text, '{_DECIMAL_PATTERN}')) THEN 'string'
            WHEN bool_and(try_cast(text AS BIGINT) NOT NULL AND regexp_full_match(text, ' *[+-]?[0-9]+ *'))
                FILTER (is_named) THEN 'bigint'
            ELSE 'double' END AS inferred_type
    FROM texts GROUP BY column_name
)
SELECT file_id, line_no, column_name, inferred_type,
    if(inferred_type = 'bigint', try_cast(text AS BIGINT), NULL) AS bigint_value,
    if(inferred_type = 'double', {_TEXT_AS_DOUBLE}, NULL) AS double_value,
    if(inferred_type = 'string', text, NULL) AS string_value
FROM texts JOIN types USING (column_name)
"""

_VERSION_AGGREGATES = f"pl_name, count(*) AS n, list_sort(list(DISTINCT [{', '.join(COMPARED_MEASURES)}])) AS measures"
PLANET_CHANGES = f"""
SELECT pl_name,
    CASE WHEN earlier.n IS NULL THEN 'added' WHEN later.n IS NULL THEN 'removed'
        WHEN earlier.measures IS NOT DISTINCT FROM later.measures THEN 'unchanged' ELSE 'changed' END AS status,
    coalesce(earlier.n, 0) AS n_old, coalesce(later.n, 0) AS n_new
FROM (SELECT {_VERSION_AGGREGATES} {CATALOG_RECORDS} WHERE pl_name NOT NULL GROUP BY ALL) earlier
FULL JOIN (SELECT {_VERSION_AGGREGATES} FROM {CATALOG} GROUP BY ALL) later USING (pl_name)
"""
