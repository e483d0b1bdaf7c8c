"""Apply archive revisions. Each revision is either a full-row upsert or a retraction (delete) of a planet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count_if, lit, struct, when

from terrasift.columns import LABEL
from terrasift.functions.numeric import holds
from terrasift.operators.joins import join_lookup
from terrasift.operators.ordering import get_latest_rows

_PRECEDENCE_COLUMNS = ("revised_at", "revision_id")


def winning_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision per planet, breaking ties by highest id. Retractions are kept as tombstones."""
    return get_latest_rows(revisions, ["pl_name"], _PRECEDENCE_COLUMNS)


def filter_superseding_revisions(revisions: DataFrame, winners: DataFrame) -> DataFrame:
    """Return the ``revisions`` that supersede their planet's row in ``winners``, or whose planet has no such row."""
    precedence = struct(*_PRECEDENCE_COLUMNS)
    current = winners.select("pl_name", precedence.alias("_held"))
    return (
        join_lookup(revisions, current, ["pl_name"])
        .where(~holds(precedence <= col("_held")))
        .drop("_held")
    )


def without_revised(
    planets: DataFrame, winners: DataFrame, reread: bool = False
) -> DataFrame:
    """Return the rows of planets with no revision in ``winners``. See ``join_lookup`` for ``reread``."""
    return join_lookup(
        planets,
        winners.select("pl_name"),
        ["pl_name"],
        "left_anti",
        prefilter=True,
        reread=reread,
    )


def find_verdict_changes(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return planets added, removed or whose maximum habitability label changed between two enriched catalogues."""
    old_label = col("habitable_before")
    new_label = col("habitable_after")
    change_kind = (
        when(old_label.isNull(), "added")
        .when(new_label.isNull(), "removed")
        .when(new_label > old_label, "gained")
        .otherwise("lost")
    )
    return (
        old_df.select("pl_name", col(LABEL).alias("before"))
        .unionByName(
            new_df.select("pl_name", col(LABEL).alias("after")),
            allowMissingColumns=True,
        )
        .groupBy("pl_name")
        .agg(
            F.max("before").alias("habitable_before"),
            F.max("after").alias("habitable_after"),
        )
        .where(~old_label.eqNullSafe(new_label))
        .select("pl_name", change_kind.alias("change_kind"), old_label, new_label)
    )


def compare_versions(
    old_df: DataFrame, new_df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return each non-null key's old and new row counts and whether its set of distinct ``columns`` values changed."""
    n_old, n_new = col("n_old"), col("n_new")
    status = (
        when(n_old == 0, "added")
        .when(n_new == 0, "removed")
        .when(col("is_same"), "unchanged")
        .otherwise("changed")
    )
    return (
        old_df.select(key, *columns, lit(True).alias("is_old"))
        .unionByName(new_df.select(key, *columns, lit(False).alias("is_old")))
        .groupBy(key, *columns)
        .agg(count_if("is_old").alias("n_old"), count_if(~col("is_old")).alias("n_new"))
        .groupBy(key)
        .agg(
            bool_and((n_old > 0) & (n_new > 0)).alias("is_same"),
            F.sum(n_old).alias("n_old"),
            F.sum(n_new).alias("n_new"),
        )
        .where(col(key).isNotNull())
        .select(key, status.alias("status"), n_old, n_new)
    )
