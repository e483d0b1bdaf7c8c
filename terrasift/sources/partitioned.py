"""A table that is hash-partitioned by key, so that an update rewrites only the affected partitions."""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from terrasift import filesystem
from terrasift.sizing import estimate_size_bytes
from terrasift.sources.stores import SnapshotTable, create_empty_df

TARGET_PARTITION_BYTES = 128 * 1024 * 1024
MIN_PARTITIONS, MAX_PARTITIONS = 16, 100_000

_PARTITION_COLUMN = "key_partition"


class PartitionedTable:
    """A versioned Parquet table where each version stores only its changed partitions and references the rest.

    Overwriting partitions in place would write just as much data, and a failed job would leave a mix of old and new
    partitions. Instead, each version is committed atomically, as in ``SnapshotTable``.
    """

    def __init__(self, spark: SparkSession, path: str, key: str):
        self.spark = spark
        self.key = key
        self._versions = SnapshotTable(spark, path)

    def version(self) -> int:
        """Return the current version number, or -1 if nothing has been committed."""
        return self._versions.version()

    def exists(self) -> bool:
        return self._versions.exists()

    def note(self) -> dict:
        """Return the commit metadata of the current version."""
        return self._state()["note"]

    def read(self) -> DataFrame:
        state = self._state()
        return self._read(state, range(len(state["written_in"])))

    def replace(
        self, rows: DataFrame, n_partitions: int = 1, note: dict | None = None
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and read it back. A single partition of any size needs no shuffle."""
        self._write(rows, [None] * n_partitions, lambda _: note or {})
        return self.read()

    def update(
        self,
        keys_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        pre_commit: Callable[[DataFrame, DataFrame], dict] = lambda old_df, new_df: {},
        n_partitions: int | None = None,
    ) -> DataFrame:
        """Rewrite the partitions for the keys in ``keys_df`` with ``transform``, and read the full table back.

        ``transform`` may only add rows whose key is in ``keys_df``. ``pre_commit`` receives those partitions' old and
        new rows before the commit and returns the commit metadata. If the partition count changes, or the table is not
        yet partitioned, all rows are transformed and repartitioned.
        """
        state = self._state()
        partition_versions = list(state["written_in"])
        if n_partitions is None:
            n_partitions = (
                len(partition_versions)
                if len(partition_versions) > 1
                else estimate_partition_count(self.read())
            )
        if n_partitions == len(partition_versions):
            affected_partitions = [
                row[0]
                for row in keys_df.select(self._partition(n_partitions))
                .distinct()
                .collect()
            ]
            for partition in affected_partitions:
                partition_versions[partition] = None
        else:
            affected_partitions = range(len(partition_versions))
            partition_versions = [None] * n_partitions
        old_df = self._read(state, affected_partitions)
        self._write(
            transform(old_df),
            partition_versions,
            lambda new_df: pre_commit(old_df, new_df),
        )
        return self.read()

    def _partition(self, n_partitions: int) -> Column:
        return (
            pmod(xxhash64(self.key), lit(n_partitions)).cast("int")
            if n_partitions > 1
            else lit(0)
        )

    def _state(self) -> dict:
        """Load the table state: ``schema``, ``note`` and ``written_in`` (each partition's version, null if empty)."""
        if not self.exists():
            raise FileNotFoundError(
                f"no table has been written to {self._versions.path}"
            )
        return json.loads(self._versions.note())

    def _read(self, state: dict, partitions: Iterable[int]) -> DataFrame:
        schema = StructType.fromJson(state["schema"])
        partition_versions = state["written_in"]
        folders = [
            self._folder(partition_versions[p], p)
            for p in partitions
            if partition_versions[p] is not None
        ]
        return (
            self.spark.read.schema(schema).parquet(*folders)
            if folders
            else create_empty_df(self.spark, schema)
        )

    def _write(
        self,
        rows: DataFrame,
        partition_versions: list[int | None],
        pre_commit: Callable[[DataFrame], dict],
    ) -> None:
        """Write ``rows`` as the next version. Their partitions must be None in ``partition_versions``."""
        version = self.version() + 1

        def build_state_json(written_df: DataFrame) -> str:
            for folder in filesystem.glob(self.spark, self._folder(version, "*")):
                partition = int(folder.rpartition("=")[2])
                if partition_versions[partition] is not None:
                    raise ValueError(
                        f"an update added a {self.key} that it had not named"
                    )
                partition_versions[partition] = version
            note = pre_commit(written_df.drop(_PARTITION_COLUMN))
            return json.dumps(
                {
                    "schema": rows.schema.jsonValue(),
                    "written_in": partition_versions,
                    "note": note,
                }
            )

        partitioned_df = rows.withColumn(
            _PARTITION_COLUMN, self._partition(len(partition_versions))
        )
        # Rebalancing keeps the file count per partition low while splitting skewed partitions across tasks.
        rebalanced_df = (
            partitioned_df.hint("rebalance", _PARTITION_COLUMN)
            if len(partition_versions) > 1
            else partitioned_df
        )
        self._versions.replace(
            rebalanced_df, version, build_state_json, _PARTITION_COLUMN
        )

    def _folder(self, version: int, partition: int | str) -> str:
        return f"{self._versions.folder(version)}/{_PARTITION_COLUMN}={partition}"


def estimate_partition_count(stored_df: DataFrame) -> int:
    """Return a partition count based on the estimated size of ``stored_df``."""
    return min(
        max(
            math.ceil(estimate_size_bytes(stored_df) / TARGET_PARTITION_BYTES),
            MIN_PARTITIONS,
        ),
        MAX_PARTITIONS,
    )
