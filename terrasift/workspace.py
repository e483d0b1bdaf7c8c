"""Shared scratch storage for truncating lineage, so that intermediate results survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from terrasift import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_tables_in_scope: ContextVar[list[str] | None] = ContextVar(
    "tables_in_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, made ready for Spark's own checkpoints too.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="terrasift-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's subfolder of the shared folder."""
    return f"{get_shared_folder(spark)}/terrasift-{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if provided, otherwise a new scratch path."""
    return output_dir.rstrip("/") if output_dir else new_scratch_path(spark, "output")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a Parquet table in the shared folder and read it back.

    Unlike a checkpoint, the result supports column pruning and gives Spark accurate size statistics for choosing a
    join strategy. The table is deleted when the enclosing ``scratch_scope`` exits, or otherwise on application exit.
    """
    return _write_and_read_back(df, _new_scratch_table_path(df.sparkSession))


def materialize_step(spark: SparkSession, step: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``step()``, then delete the intermediate tables that ``step`` created."""
    path = _new_scratch_table_path(spark)
    with scratch_scope(spark):
        return _write_and_read_back(step(), path)


@contextmanager
def checkpointed(df: DataFrame) -> Iterator[DataFrame]:
    """Checkpoint ``df`` to the shared folder, preserving partitions and row order. Delete the checkpoint on exit."""
    get_shared_folder(df.sparkSession)
    checkpoint_df = df.checkpoint()
    try:
        yield checkpoint_df
    finally:
        fs, hadoop_path = filesystem.resolve_hadoop_path(
            df.sparkSession,
            checkpoint_df._jdf.logicalPlan().rdd().getCheckpointFile().get(),
        )
        fs.delete(hadoop_path, True)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that ``materialize`` created inside the block. They must not be read afterwards."""
    table_paths: list[str] = []
    token = _tables_in_scope.set(table_paths)
    try:
        yield
    finally:
        _tables_in_scope.reset(token)
        for path in table_paths:
            fs, hadoop_path = filesystem.resolve_hadoop_path(spark, path)
            fs.delete(hadoop_path, True)
            fs.cancelDeleteOnExit(hadoop_path)


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a unique path in the shared folder and delete anything written to it on exit."""
    with scratch_scope(spark):
        yield _new_scratch_table_path(spark)


def _new_scratch_table_path(spark: SparkSession) -> str:
    path = new_scratch_path(spark, "table")
    scoped_paths = _tables_in_scope.get()
    if scoped_paths is not None:
        scoped_paths.append(path)
    return path


def _write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    fs, hadoop_path = filesystem.resolve_hadoop_path(df.sparkSession, path)
    fs.deleteOnExit(hadoop_path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
