"""DuckDB reference queries for ``revisions``."""

from terrasift.plans.enrichment_sql import (
    CATALOG,
    ENRICHED,
    finite_rows,
    backfill_and_deduplicate,
    with_derived_columns,
)
from terrasift.sources.schemas import CATALOG_REVISIONS, PLANET_CATALOG

REVISIONS = finite_rows(CATALOG_REVISIONS)

WINNING_REVISIONS = f"""(
    FROM {REVISIONS} QUALIFY row_number() OVER (PARTITION BY pl_name ORDER BY revised_at DESC, revision_id DESC) = 1
)"""

REVISED_CATALOG = f"""
SELECT *, NULL::BIGINT AS revision_id FROM {CATALOG} ANTI JOIN catalog_revisions USING (pl_name)
UNION ALL
SELECT {", ".join(PLANET_CATALOG.columns)}, revision_id FROM {WINNING_REVISIONS} WHERE NOT is_retracted
"""

_REVISED_PLANETS = f"(SELECT * EXCLUDE (revision_id) FROM ({REVISED_CATALOG}))"
REBUILT_ENRICHED_CATALOG = (
    f"FROM {with_derived_columns(backfill_and_deduplicate(_REVISED_PLANETS))}"
)

HABITABILITY_CHANGES = f"""
SELECT pl_name,
    CASE WHEN habitable_before IS NULL THEN 'added' WHEN habitable_after IS NULL THEN 'removed'
        WHEN habitable_after = 1 THEN 'gained' ELSE 'lost' END AS change_kind,
    habitable_before, habitable_after
FROM (SELECT pl_name, max(pt_habitable) AS habitable_before FROM {ENRICHED} GROUP BY ALL)
FULL JOIN (SELECT pl_name, max(pt_habitable) AS habitable_after {REBUILT_ENRICHED_CATALOG} GROUP BY ALL) USING (pl_name)
WHERE habitable_before IS DISTINCT FROM habitable_after
"""
