"""Single-pass profiling and data quality checks for any table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_remove,
    asc,
    col,
    count_distinct,
    count_if,
    desc,
    get,
    isnull,
    lit,
    posexplode,
    try_divide,
    when,
    zeroifnull,
)

from terrasift.functions.numeric import nan_to_null
from terrasift.functions.reshape import explode_records, record
from terrasift.operators.cleaning import quoted
from terrasift.operators.joins import join_lookup
from terrasift.operators.ordering import with_row_number
from terrasift.sizing import with_accurate_size_stats

FAILED_CHECKS = "failed_checks"


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's position, type and counts of present and missing values. Null and NaN count as missing."""
    names, types = zip(*df.dtypes)
    present_counts = [
        F.count(
            nan_to_null(df[quoted(name)])
            if data_type in ("double", "float")
            else quoted(name)
        )
        for name, data_type in df.dtypes
    ]
    counts = df.agg(
        F.count("*").alias("n_rows"), array(*present_counts).alias("present")
    )
    index, n_rows = col("index"), col("n_rows")
    n_missing = n_rows - col("n_present")
    total_missing = aggregate(
        "present", lit(0).cast("bigint"), lambda acc, count: acc + n_rows - count
    )
    return counts.select("*", posexplode("present").alias("index", "n_present")).select(
        (index + 1).alias("column_no"),
        get(lit(list(names)), index).alias("column_name"),
        get(lit(list(types)), index).alias("data_type"),
        "n_present",
        n_missing.alias("n_missing"),
        try_divide(n_missing, n_rows).alias("missing_share"),
        total_missing.alias("total_missing"),
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows per non-null value of each column, with the value's share and rank (1 is the most frequent)."""
    counts = with_accurate_size_stats(
        df.select(*(col(name).cast("string") for name in columns))
        .unpivot([], list(columns), "column_name", "column_value")
        .where(col("column_value").isNotNull())
        .groupBy("column_name", "column_value")
        .agg(F.count("*").alias("n_rows"))
    )
    ranked = with_row_number(
        counts, ["column_name"], [desc("n_rows"), asc("column_value")]
    )
    totals = counts.groupBy("column_name").agg(F.sum("n_rows").alias("n_values"))
    return join_lookup(ranked, totals, ["column_name"]).select(
        *counts.columns,
        (col("n_rows") / col("n_values")).alias("share"),
        col("place").cast("int"),
    )


def run_not_null_checks(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with the row count, the null count and whether the not-null check passed."""
    results = (
        record(
            column_name=name, n_rows=F.count("*"), failures=count_if(col(name).isNull())
        )
        for name in columns
    )
    return df.agg(explode_records(results)).withColumn("passed", col("failures") == 0)


class NullCountObserver:
    """Count nulls while ``rows`` is written, giving the results of ``run_not_null_checks`` without an extra scan.

    ``columns`` maps report names to source columns, and only rows matching ``among`` are counted. Write
    ``self.rows`` with no intervening shuffle, so that retried tasks are not double-counted.
    """

    def __init__(
        self, rows: DataFrame, columns: Mapping[str, str], among: Column | bool = True
    ):
        row_filter = lit(among)
        null_counts = (
            count_if(row_filter & isnull(column)).alias(f"null {name}")
            for name, column in columns.items()
        )
        self._names = list(columns)
        self._observation = Observation()
        self.rows = rows.observe(
            self._observation, count_if(row_filter).alias("n_rows"), *null_counts
        )

    def checks(self) -> DataFrame:
        """Return the check result for each column. Call this after ``self.rows`` has been written."""
        metrics = {
            name: lit(count).cast("bigint")
            for name, count in self._observation.get.items()
        }
        n_rows = metrics["n_rows"]
        results = (
            record(column_name=name, n_rows=n_rows, failures=metrics[f"null {name}"])
            for name in self._names
        )
        single_row_df = self.rows.sparkSession.range(1, numPartitions=1)
        return single_row_df.select(explode_records(results)).withColumn(
            "passed", col("failures") == 0
        )


def audit_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the results of ``run_not_null_checks`` plus each column's exact distinct count."""
    results = (
        record(
            column_name=name,
            n_rows=F.count("*"),
            n_distinct=count_distinct(name),
            failures=count_if(is_null),
        )
        for name, is_null in zip(columns, map(isnull, columns))
    )
    return df.agg(explode_records(results)).withColumn("passed", col("failures") == 0)


def with_failed_checks(df: DataFrame, failures: Mapping[str, Column]) -> DataFrame:
    """Add ``failed_checks``, an array with the names of the ``failures`` conditions that the row matches."""
    check_names = (
        when(condition, name).otherwise("") for name, condition in failures.items()
    )
    return df.withColumn(FAILED_CHECKS, array_remove(array(*check_names), ""))


def summarise_failed_checks(
    failed_df: DataFrame, checks: Sequence[str], key: str
) -> DataFrame:
    """Count the failing rows and their distinct keys, per check and overall (``any_check``)."""
    counts_by_key = failed_df.groupBy(key).agg(
        *(count_if(array_contains(FAILED_CHECKS, name)).alias(name) for name in checks),
        F.count("*").alias("any_check"),
    )
    return counts_by_key.agg(
        explode_records(
            record(
                check_name=name,
                n_rows=zeroifnull(F.sum(name)),
                n_keys=count_if(col(name) > 0),
            )
            for name in (*checks, "any_check")
        )
    )
