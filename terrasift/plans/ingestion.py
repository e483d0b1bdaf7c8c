"""Ingestion and inspection of landed catalogue CSV files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline

from terrasift.functions.csv_text import INFERRED_TYPES
from terrasift.functions.reshape import record
from terrasift.operators.cleaning import nullify_non_finite, quoted
from terrasift.operators.revisions import compare_versions
from terrasift.sources.landed_csv import (
    OUTCOME,
    LandedCsv,
    get_loaded_records,
    read_lines,
)
from terrasift.sources.schemas import CATALOG_CSV_LINES, PLANET_CATALOG, TableSpec
from terrasift.sources.tables import read_table, write_table
from terrasift.workspace import resolve_output_folder

__all__ = [
    "ingest_catalog_csv",
    "load_csv_inferred_types",
    "rejected_catalog_lines",
    "infer_csv_schema",
    "compare_old_export",
]

COMPARED_MEASURES = (
    "pl_rade",
    "pl_bmasse",
    "pl_dens",
    "pl_orbsmax",
    "pl_insol",
    "pl_eqt",
)

_CELL_SCHEMA = "struct<column_name:string,inferred_type:string,bigint_value:bigint,double_value:double,string_value:string>"


def ingest_catalog_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest landed catalogue CSV files with differing schemas into one typed table.

    A single pass writes valid records to ``catalog_records/outcome=loaded``, and malformed lines and invalid files to
    ``catalog_records/outcome=rejected`` with a rejection reason. A rerun overwrites both, so the load is idempotent.
    """
    parsed_df = _read_landed_catalog(spark, data_dir).parsed()
    return get_loaded_records(
        write_table(
            parsed_df,
            resolve_output_folder(spark, output_dir),
            "catalog_records",
            OUTCOME,
        )
    )


def load_csv_inferred_types(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load every column of the landed files, using a schema inferred across all files.

    Each column gets the widest type any file requires (bigint, double or string), so one unparseable number makes it
    a string. Valid records go to ``inferred_records/outcome=loaded`` and quarantined lines to ``outcome=rejected``.
    A rerun overwrites both, regardless of their previous schema. Because the schema varies, the stored records are
    returned in long format, with one row per cell.
    """
    landed_csv = LandedCsv(read_lines(spark, data_dir, CATALOG_CSV_LINES))
    stored_df = write_table(
        landed_csv.parsed(),
        resolve_output_folder(spark, output_dir),
        "inferred_records",
        OUTCOME,
    )
    return _unpivot_to_cells(get_loaded_records(stored_df), landed_csv.table)


def rejected_catalog_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines a load would reject, with reasons, to validate a download before loading it."""
    return _read_landed_catalog(spark, data_dir).rejected()


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each landed file's column types from all its lines to detect schema drift and text in numeric columns."""
    return _read_landed_catalog(spark, data_dir).inferred_types()


def compare_old_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the landed download with the current catalogue to identify added, removed and changed planets."""
    columns = ["pl_name", *COMPARED_MEASURES]
    old_df = _read_landed_catalog(spark, data_dir).records(columns)
    new_df = nullify_non_finite(
        read_table(spark, data_dir, PLANET_CATALOG).select(*columns)
    )
    return compare_versions(old_df, new_df, "pl_name", COMPARED_MEASURES)


def _read_landed_catalog(spark: SparkSession, data_dir: str) -> LandedCsv:
    return LandedCsv(read_lines(spark, data_dir, CATALOG_CSV_LINES), PLANET_CATALOG)


def _unpivot_to_cells(records_df: DataFrame, table_spec: TableSpec) -> DataFrame:
    """Unpivot to one row per record and column, with each value in the matching ``<type>_value`` column."""

    def build_cell_struct(name: str, type_name: str) -> Column:
        values = {
            f"{candidate}_value": col(quoted(name)) if candidate == type_name else None
            for candidate in INFERRED_TYPES
        }
        return record(
            column_name=table_spec.spellings_of(name)[0],
            inferred_type=type_name,
            **values,
        ).cast(_CELL_SCHEMA)

    cells = array(
        *(
            build_cell_struct(name, dtype.simpleString())
            for name, dtype in table_spec.types.items()
        )
    )
    return records_df.select(
        "file_id", "line_no", inline(cells.cast(f"array<{_CELL_SCHEMA}>"))
    )
