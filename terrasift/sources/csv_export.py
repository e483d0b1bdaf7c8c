"""CSV exports that round-trip exactly, except that empty strings are read back as null."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Values may contain line breaks, so files are not splittable and each must be small enough for a single task.
ROWS_PER_FILE = 500_000


def export_csv(df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Overwrite ``output_dir/name`` with CSV files with headers, verify the row count, and return the data read back.

    ``df`` is computed only once, because an ``Observation`` counts its rows during the write.
    """
    path = f"{output_dir}/{name}"
    observation = Observation()
    observed_df = df.observe(observation, count("*").alias("n_rows"))
    observed_df.write.mode("overwrite").options(
        **_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE
    ).csv(path)
    exported_df = read_csv_export(df.sparkSession, path, df.schema)
    n_written = observation.get["n_rows"]
    n_read = exported_df.count()
    if n_written != n_read:
        raise RuntimeError(
            f"{n_written} rows were written to {path}, but {n_read} were read back"
        )
    return exported_df


def read_csv_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV export, failing on any header or value that does not match ``schema``."""
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST")
        .csv(path)
    )
