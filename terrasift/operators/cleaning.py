"""Row-level data cleaning helpers shared across jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, inline, struct
from pyspark.sql.types import DoubleType, FloatType, NumericType

from terrasift.functions.numeric import finite


def quoted(name: str) -> str:
    """Backtick-quote a column name so Spark treats dots and other special characters literally."""
    return "`" + name.replace("`", "``") + "`"


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every floating-point column."""
    float_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, (DoubleType, FloatType))
    ]
    return df.withColumns({name: finite(df[quoted(name)]) for name in float_cols})


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns, excluding booleans."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def deduplicate_with_counts(df: DataFrame, name: str = "n_copies") -> DataFrame:
    """Deduplicate rows and add an occurrence count. Partial aggregation combines duplicates before the shuffle."""
    return df.groupBy(*map(quoted, df.columns)).agg(count("*").alias(name))


def compute_once(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Move ``columns`` to the end and ensure they are evaluated once per row, regardless of downstream filters.

    Predicate pushdown inlines the expression of every column a filter references, which grows exponentially for
    chained expressions. A single-row generator acts as an optimiser barrier that blocks the pushdown.
    """
    return df.select(
        *map(quoted, df.drop(*columns).columns), inline(array(struct(*columns)))
    )
