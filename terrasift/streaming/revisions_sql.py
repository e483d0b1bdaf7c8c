"""DuckDB reference queries for the outputs of the ``revisions`` streams once all input is processed."""

from terrasift.plans.enrichment_sql import (
    CATALOG,
    backfill_and_deduplicate,
    with_derived_columns,
)
from terrasift.plans.revisions_sql import REVISIONS, WINNING_REVISIONS
from terrasift.streaming.revisions import ENRICHED_COLUMNS

_ACTIVE_REVISIONS = f"(SELECT DISTINCT * FROM {REVISIONS} WHERE NOT is_retracted)"

REVISION_HISTORY = """
SELECT DISTINCT revision_id, pl_name, is_retracted,
    make_timestamp(epoch_us(revised_at)) AS revised_at, make_timestamp(epoch_us(received_at)) AS received_at,
    floor((epoch_us(received_at) - epoch_us(revised_at)) / 1000000)::BIGINT AS delay_seconds
FROM catalog_revisions
"""

LATEST_REVISIONS = f"""
SELECT pl_name, revision_id, make_timestamp(epoch_us(revised_at)) AS revised_at, is_retracted,
    hostname, pl_rade, pl_bmasse, pl_insol
FROM {WINNING_REVISIONS}
"""

DAILY_NOT_NULL_RESULTS = f"""
SELECT make_timestamp(epoch_us(revised_at))::DATE AS revised_day, count(*) AS n_revisions,
    n_revisions - count(hostname) AS null_hostname, n_revisions - count(discoverymethod) AS null_discoverymethod,
    null_hostname + null_discoverymethod = 0 AS passed
FROM {_ACTIVE_REVISIONS} GROUP BY revised_day
"""

ENRICHED_REVISIONS = f"""
SELECT {", ".join(ENRICHED_COLUMNS)}
FROM {with_derived_columns(backfill_and_deduplicate(_ACTIVE_REVISIONS), medians_from=backfill_and_deduplicate(CATALOG))}
"""
