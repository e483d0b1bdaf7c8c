"""Parquet tables with atomic, idempotent writes that stay readable during updates.

Each write goes to a new numbered subfolder and is committed by creating a marker file. An interrupted write
therefore leaves the previous state intact, on file systems with or without atomic renames.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor
from pyspark.sql.types import LongType, StructType

from terrasift import filesystem

Preparation = Callable[[DataFrame], str]

_COMMIT_MARKER = "_COMMITTED"
_NUM_KEY_RANGES = 32


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimiser can prune from unions and joins."""
    return spark.createDataFrame([], schema).limit(0)


class _VersionedStore:
    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ):
        """If ``schema`` is given, reads before the first write return an empty DataFrame."""
        self.spark = spark
        self.path = path
        self.schema = schema

    def committed(self) -> list[int]:
        """Return the committed version numbers in ascending order."""
        return sorted(
            int(marker.split("/")[-2])
            for marker in filesystem.glob(self.spark, f"{self.path}/*/{_COMMIT_MARKER}")
        )

    def holds(self, version: int) -> bool:
        return filesystem.exists(self.spark, self._marker(version))

    def folder(self, version: int) -> str:
        return f"{self.path}/{version:010d}"

    def _marker(self, version: int) -> str:
        return f"{self.folder(version)}/{_COMMIT_MARKER}"

    def _write(
        self,
        df: DataFrame,
        version: int,
        pre_commit: Preparation | None = None,
        partition_by: str | None = None,
    ) -> DataFrame:
        is_new = not self.holds(version)
        if is_new:
            df.write.parquet(
                self.folder(version), mode="overwrite", partitionBy=partition_by
            )
        written_df = self.spark.read.schema(df.schema).parquet(self.folder(version))
        if is_new:
            filesystem.write_text(
                self.spark,
                self._marker(version),
                pre_commit(written_df) if pre_commit else "",
            )
        return written_df

    def _read(self, versions: Iterable[int]) -> DataFrame:
        folders = [self.folder(version) for version in versions]
        if self.schema is None:
            if not folders:
                raise FileNotFoundError(f"no table has been written to {self.path}")
            return self.spark.read.parquet(*folders)
        if not folders:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)


class SnapshotTable(_VersionedStore):
    """A table where each write is a full snapshot. Earlier versions are retained for active readers."""

    def version(self) -> int:
        """Return the current version number, or -1 if nothing has been committed."""
        return max(self.committed(), default=-1)

    def exists(self) -> bool:
        return self.version() >= 0

    def read(self, version: int | None = None) -> DataFrame:
        """Read the given version, or the current one by default."""
        target_version = self.version() if version is None else version
        return self._read([target_version] if target_version >= 0 else [])

    def replace(
        self,
        df: DataFrame,
        version: int | None = None,
        pre_commit: Preparation | None = None,
        partition_by: str | None = None,
    ) -> DataFrame:
        """Write ``df``, which may be derived from this table, as the current version and read it back.

        ``pre_commit`` receives the written rows before the commit and returns the commit metadata.
        """
        return self._write(
            df,
            self.version() + 1 if version is None else version,
            pre_commit,
            partition_by,
        )

    def note(self) -> str:
        """Return the commit metadata of the current version."""
        return filesystem.read_text(self.spark, self._marker(self.version()))


class AppendTable(_VersionedStore):
    """An append-only table of batches. Appending an already committed batch ID is a no-op."""

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write the batch and read it back."""
        return self._write(df, batch_id)

    def read(self, batch_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        return self._read(self.committed() if batch_ids is None else batch_ids)


class SeenKeyIndex(_VersionedStore):
    """An index for fast lookups of the integer keys seen in batches numbered consecutively from 0.

    Keys are stored in sorted runs that are compacted using a binary-counter scheme. After n batches there is one run
    per set bit of n (at most 20 after a million), and run IDs can be derived from n without a directory listing.
    """

    def __init__(self, spark: SparkSession, path: str, key: str):
        super().__init__(spark, path, StructType().add(key, LongType()))
        self.key = key

    def before(self, batch_id: int) -> DataFrame:
        """Return the keys of all earlier batches. A batch replayed after a restart gets the same result."""
        return self._read(self._runs(batch_id))

    def unseen(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Return the rows whose key does not appear in any earlier batch.

        The index is filtered to narrow ranges around the incoming keys, so Parquet statistics can skip the rest of
        each run even if one key is very old.
        """
        key_col = col(self.key)
        min_key, max_key = (
            df.agg(F.min(key_col), F.max(key_col)).first() if batch_id else (None, None)
        )
        if min_key is None:
            return df
        bucket = floor(key_col / ((max_key - min_key + 1) / _NUM_KEY_RANGES))
        key_ranges = df.groupBy(bucket).agg(F.min(key_col), F.max(key_col)).collect()
        range_filter = reduce(
            or_, (key_col.between(low, high) for _, low, high in key_ranges)
        )
        return df.join(self.before(batch_id).where(range_filter), self.key, "left_anti")

    def add(self, df: DataFrame, batch_id: int) -> None:
        keys_to_compact_df = self._read(
            set(self._runs(batch_id)) - set(self._runs(batch_id + 1))
        )
        merged_df = df.select(self.key).union(keys_to_compact_df)
        self._write(
            merged_df.repartitionByRange(self.key).sortWithinPartitions(self.key),
            batch_id,
        )

    @staticmethod
    def _runs(n_batches: int) -> Iterator[int]:
        """Yield the IDs of the runs covering the first ``n_batches``. Each run uses the ID of its last batch."""
        while n_batches:
            yield n_batches - 1
            n_batches &= n_batches - 1


class UpsertTable:
    """A keyed merge-on-read table that upserts batches without a full rewrite for each one.

    ``merge`` must reduce its input to one row per key, regardless of order or grouping. Each batch is merged
    on its own and stored as a change set. Reads merge recent changes into the latest snapshot, and every
    ``snapshot_every`` batches that result is written as a new snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        merge: Callable[[DataFrame], DataFrame],
        snapshot_every: int = 20,
    ):
        self._snapshot = SnapshotTable(spark, f"{path}/snapshots", schema)
        self._changes = AppendTable(spark, f"{path}/changes", schema)
        self._merge = merge
        self._snapshot_every = snapshot_every

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert the next batch. Only batches since the latest snapshot are inspected."""
        self._changes.append(self._merge(df), batch_id)
        version = next(filter(self._snapshot.holds, range(batch_id, -1, -1)), -1)
        if batch_id - version >= self._snapshot_every:
            self._snapshot.replace(
                self._merged(version, range(version + 1, batch_id + 1)),
                version=batch_id,
            )

    def read(self) -> DataFrame:
        version = self._snapshot.version()
        return self._merged(
            version,
            [batch_id for batch_id in self._changes.committed() if batch_id > version],
        )

    def _merged(self, version: int, batch_ids: Sequence[int]) -> DataFrame:
        combined_df = self._snapshot.read(version).unionByName(
            self._changes.read(batch_ids)
        )
        return (
            self._merge(combined_df)
            if (version >= 0) + len(batch_ids) > 1
            else combined_df
        )
