"""Read input tables using their declared schemas, and write unversioned result tables.

A table is stored in the data folder as ``<name>.parquet`` or ``<name>.csv``, either one file or a folder of files.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.types import DataType, StructField

from terrasift import filesystem
from terrasift.functions import csv_text
from terrasift.operators.cleaning import quoted
from terrasift.sources.schemas import STRING, TableSpec


class MissingColumnsError(ValueError):
    """Raised when an input is missing columns required by its declared schema."""


def locate_table(spark: SparkSession, data_dir: str, table: TableSpec) -> str:
    """Return the table's path, preferring Parquet over CSV."""
    for extension in ("parquet", "csv"):
        path = f"{data_dir}/{table.name}.{extension}"
        if filesystem.exists(spark, path):
            return path
    raise FileNotFoundError(
        f"{data_dir} holds neither {table.name}.parquet nor {table.name}.csv"
    )


def read_table(
    spark: SparkSession, data_dir: str, table: TableSpec, keep_extra: bool = False
) -> DataFrame:
    """Read a table with its declared column order and types. ``keep_extra`` appends any undeclared columns."""
    path = locate_table(spark, data_dir, table)
    if path.endswith(".csv"):
        return read_csv(spark, path, table, keep_extra)
    return conform_to_schema(spark.read.parquet(path), table, keep_extra)


def read_csv(
    spark: SparkSession, path: str, table: TableSpec, keep_extra: bool = False
) -> DataFrame:
    """Read well-formed CSV files that share one header, matching columns by name. Unparseable numbers become null.

    Extra columns are inferred as the narrowest type that fits all their values, which costs a scan of the files. For
    files with differing layouts or malformed lines, use ``terrasift.sources.landed_csv`` instead.
    """
    raw_df = spark.read.csv(
        path, header=True, escape='"', enforceSchema=False, mode="FAILFAST"
    )
    conformed_df = conform_to_schema(
        raw_df.replace(list(csv_text.MISSING_VALUES), None), table, keep_extra
    )
    return with_inferred_types(conformed_df, conformed_df.columns[len(table.columns) :])


def with_inferred_types(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast string ``columns`` to bigint or double where all their values can be parsed as that type."""

    def infer_column_type(column: Column) -> Column:
        numeric_counts = count_if(csv_text.is_bigint(column)), count_if(
            csv_text.is_decimal(column)
        )
        return csv_text.infer_type_name(count("*"), count(column), *numeric_counts)

    type_names = (
        df.agg(*(infer_column_type(col(quoted(name))) for name in columns)).first()
        if columns
        else ()
    )
    types = {
        column: csv_text.INFERRED_TYPES[type_name]
        for column, type_name in zip(columns, type_names)
    }
    return df.withColumns(
        {
            column: _cast_field(df.schema[column], data_type)
            for column, data_type in types.items()
        }
    )


def conform_to_schema(
    df: DataFrame, table: TableSpec, keep_extra: bool = False
) -> DataFrame:
    """Rename, reorder and cast columns to match ``table``. Name matching is case-insensitive, as elsewhere in Spark."""
    unmatched_fields = {field.name.lower(): field for field in df.schema}
    declared_columns, missing_columns = [], []
    for name, data_type in table.types.items():
        source_name = next(
            (
                alias.lower()
                for alias in table.spellings_of(name)
                if alias.lower() in unmatched_fields
            ),
            None,
        )
        if source_name is None:
            missing_columns.append(name)
            continue
        source_field = unmatched_fields.pop(source_name)
        matches_spec = (source_field.name, source_field.dataType) == (name, data_type)
        declared_columns.append(
            name if matches_spec else _cast_field(source_field, data_type).alias(name)
        )
    if missing_columns:
        raise MissingColumnsError(
            f"{table.name} lacks required columns: {', '.join(missing_columns)}"
        )
    extra_columns = (
        [quoted(field.name) for field in unmatched_fields.values()]
        if keep_extra
        else []
    )
    return df.select(*declared_columns, *extra_columns)


def write_table(
    df: DataFrame, output_dir: str, name: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``df`` as Parquet to ``<output_dir>/<name>``, overwriting any existing table, and read it back."""
    path = f"{output_dir}/{name}"
    df.write.parquet(path, mode="overwrite", partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _cast_field(field: StructField, data_type: DataType) -> Column:
    column = col(quoted(field.name))
    if field.dataType != STRING:
        return column.cast(data_type)
    return reduce(
        lambda value, step: step(value), csv_text.get_parsing_steps(data_type), column
    )
