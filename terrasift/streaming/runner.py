"""Read an input table as a stream and process it with a micro-batch handler."""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import DataStreamReader

from terrasift import filesystem
from terrasift.sources.schemas import TableSpec
from terrasift.sources.tables import MissingColumnsError
from terrasift.workspace import scratch_scope

BatchHandler = Callable[[DataFrame, int], None]

_FILE_COLUMN = "_file"
_STREAM_ID_MARKER = "_STREAM_ID"
_RECOVERY_HINT = "restore both from one backup, or start again in a new output folder"


class CheckpointMismatchError(ValueError):
    """Raised when a stream's output does not match its checkpoint, so resuming would lose rows."""


@dataclass(frozen=True)
class Pace:
    """Trigger and batch size settings for a streaming query.

    Without an ``interval``, the query processes available data and stops, which suits scheduled jobs. With one, such
    as ``"5 minutes"``, it keeps running. ``files_per_batch`` splits a backlog into separately checkpointed batches.
    """

    interval: str | None = None
    files_per_batch: int | None = 10_000


def create_stream_reader(spark: SparkSession, trigger_config: Pace) -> DataStreamReader:
    reader = spark.readStream
    # By default Spark ignores files a week older than the newest one seen. Raise the limit to process all late files.
    reader = reader.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", trigger_config.files_per_batch)
        if trigger_config.files_per_batch
        else reader
    )


def run_table_stream(
    spark: SparkSession,
    data_dir: str,
    table: TableSpec,
    batch_handler: BatchHandler,
    result_path: str,
    trigger_config: Pace,
) -> None:
    """Stream the Parquet files of ``table`` through ``run_stream`` as they arrive, using its declared schema.

    A file with a missing column, or a null in a non-nullable column, fails the stream before its batch is written.
    """
    name = f"{table.name}.parquet"
    if not filesystem.exists(spark, f"{data_dir}/{name}"):
        raise FileNotFoundError(f"{data_dir} holds no {name} to watch")
    if filesystem.is_file(spark, f"{data_dir}/{name}"):
        # The file source requires a folder or a glob pattern, so express a single-file table as a glob.
        name = f"{{{name}}}"
    stream_df = (
        create_stream_reader(spark, trigger_config)
        .schema(table.schema)
        .parquet(f"{data_dir}/{name}")
    )

    def validate_and_write(batch_df: DataFrame, batch_id: int) -> None:
        _validate_batch_files(batch_df, table)
        batch_handler(batch_df.drop(_FILE_COLUMN), batch_id)

    run_stream(
        stream_df.withColumn(_FILE_COLUMN, col("_metadata.file_path")),
        validate_and_write,
        result_path,
        trigger_config,
    )


def run_stream(
    stream_df: DataFrame,
    batch_handler: BatchHandler,
    result_path: str,
    trigger_config: Pace,
) -> None:
    """Pass each micro-batch and its ID to ``batch_handler``, which writes under ``result_path``, until the stream ends.

    After a restart, Spark replays the unfinished batch with the same ID. The tables in ``sources.stores`` skip
    batch IDs they have already committed, which gives exactly-once semantics. Batch IDs are scoped to a single
    checkpoint, here ``<result_path>_checkpoint``, so the output and the checkpoint must be kept together.
    """
    spark = stream_df.sparkSession
    checkpoint = f"{result_path}_checkpoint"
    query_id_file = f"{result_path}/{_STREAM_ID_MARKER}"
    result_query_id = (
        filesystem.read_text(spark, query_id_file)
        if filesystem.exists(spark, query_id_file)
        else None
    )
    query_id = _read_query_id(spark, checkpoint)
    if filesystem.exists(spark, result_path) and (
        not query_id or result_query_id not in (None, query_id)
    ):
        raise CheckpointMismatchError(
            f"{result_path} was not written from {checkpoint}; {_RECOVERY_HINT}"
        )
    if not filesystem.exists(spark, result_path) and filesystem.glob(
        spark, f"{checkpoint}/commits/[0-9]*"
    ):
        raise CheckpointMismatchError(
            f"{checkpoint} has delivered batches, but {result_path} is gone; {_RECOVERY_HINT}"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not filesystem.exists(spark, query_id_file):
            filesystem.write_text(
                spark, query_id_file, _read_query_id(spark, checkpoint)
            )
        with scratch_scope(spark):
            batch_handler(batch_df, batch_id)

    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(process_batch).trigger(**trigger)
    query = writer.option("checkpointLocation", checkpoint).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _read_query_id(spark: SparkSession, checkpoint: str) -> str:
    """Return the query ID, which is stable across restarts, or an empty string before the first run."""
    metadata_path = f"{checkpoint}/metadata"
    return (
        json.loads(filesystem.read_text(spark, metadata_path))["id"]
        if filesystem.exists(spark, metadata_path)
        else ""
    )


def _validate_batch_files(batch_df: DataFrame, table: TableSpec) -> None:
    """Check each file in the batch for missing columns and not-null violations.

    A missing column reads as null, so only files with an all-null column need to be reopened to check their schema.
    """
    file_counts_df = batch_df.groupBy(_FILE_COLUMN).agg(
        count("*"), *(count(name) for name in table.columns)
    )
    for path, n_rows, *counts in file_counts_df.toLocalIterator():
        non_null_counts = dict(zip(table.columns, counts))
        if 0 in counts:
            file_columns = {
                name.lower()
                for name in batch_df.sparkSession.read.parquet(unquote(path)).columns
            }
            if missing_columns := [
                name for name in table.columns if name.lower() not in file_columns
            ]:
                raise MissingColumnsError(
                    f"{path} lacks required columns: {', '.join(missing_columns)}"
                )
        if columns_with_nulls := [
            name for name in table.never_null if non_null_counts[name] < n_rows
        ]:
            raise ValueError(f"{path} has nulls in {', '.join(columns_with_nulls)}")
