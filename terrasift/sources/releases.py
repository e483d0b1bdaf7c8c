"""Atomic replacement of warehouse tables, so readers never see partial or missing data.

Each release is written to its own folder and registered as a staging table, where it can be validated. Publishing is
then a single catalog operation. Files from earlier releases are retained for queries that are still reading them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from terrasift import filesystem


@dataclass(frozen=True)
class Release:
    """A possibly empty ``folder`` of Parquet files to be published as ``table``."""

    spark: SparkSession
    table: str
    folder: str
    schema: StructType

    @classmethod
    def stage(cls, table: str, stored_df: DataFrame, folder: str) -> Release:
        """Register ``stored_df``, fully written to ``folder``, as ``<table>_staged``, replacing any stale release."""
        release = cls(
            stored_df.sparkSession,
            table,
            filesystem.ensure_directory(stored_df.sparkSession, folder),
            stored_df.schema,
        )
        release._unregister(release.staging_name)
        release._point(release.staging_name)
        return release

    @property
    def staging_name(self) -> str:
        return f"{self.table}_staged"

    def go_live(self) -> None:
        """Publish this release as the live table. The schemas must match, since views depend on the columns."""
        self._point(self.table)
        self._unregister(self.staging_name)

    def _point(self, name: str) -> None:
        if not self._exists(name):
            self.spark.catalog.createTable(name, self.folder, "parquet", self.schema)
        elif self.spark.table(name).schema.simpleString() != self.schema.simpleString():
            raise ValueError(f"the release has other columns than the table {name}")
        else:
            location = self.folder.replace("\\", "\\\\").replace("'", "\\'")
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")

    def _unregister(self, name: str) -> None:
        if self._exists(name):
            self.spark.sql(f"DROP TABLE {name}")

    def _exists(self, name: str) -> bool:
        exists = self.spark.catalog.tableExists(name)
        if exists and self.spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(
                f"{name} exists and is not an external table; replacing it would lose its data"
            )
        return exists


def create_or_alter_view(spark: SparkSession, name: str, query: str) -> None:
    """Create the view or alter it atomically. Spark's ``CREATE OR REPLACE`` would drop it first."""
    spark.sql(
        f"{'ALTER' if spark.catalog.tableExists(name) else 'CREATE'} VIEW {name} AS {query}"
    )
