"""Materialise intermediate tables for the corpus operators, whose shuffles can be as large as the corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from terrasift.workspace import materialize, materialize_step

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared directory and read it back, deleting its shuffle files as they are no longer needed."""
    with _shuffle_cleanup_enabled(df.sparkSession):
        return materialize(df)


def store_step(spark: SparkSession, step: Callable[[], DataFrame]) -> DataFrame:
    """Like ``materialise(step())``, but also delete the intermediate tables that ``step`` created."""
    with _shuffle_cleanup_enabled(spark):
        return materialize_step(spark, step)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable eager shuffle file cleanup. By default, Spark keeps the files until garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)
