"""Helpers for running NumPy and Arrow kernels on executors in chunks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type
from pyspark.sql.types import StructType

from terrasift.shipping import ship_source

# Kernels allocate temporary arrays tens of times larger than their input. This size keeps them in the CPU cache.
CHUNK_SIZE = 256 * 1024
BATCH_BYTES = 8 * 1000 * 1000

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def ship_library(spark: SparkSession) -> None:
    """Distribute this library's source to the executors once per application, so it need not be installed there.

    Also caps subsequent Arrow batches at ``BATCH_BYTES`` unless the session already sets a limit, because each worker
    keeps several copies of a batch and its results outside the executor heap.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(BATCH_BYTES))
    ship_source(spark)


def kernel_column(
    spark: SparkSession,
    kernel: Callable[[pa.Array], pa.Array],
    column: Column | str,
    return_type: pa.DataType,
    chunk_size: int = CHUNK_SIZE,
) -> Column:
    """Apply ``kernel`` to a column of strings or lists as an Arrow UDF. It must return one result per input value.

    The kernel is broadcast, so each Python worker deserialises it once regardless of how many tasks it runs.
    """
    ship_library(spark)
    broadcast_kernel = spark.sparkContext.broadcast(kernel)

    def apply_kernel(batch: pa.Array) -> pa.Array:
        results = (
            broadcast_kernel.value(chunk).cast(return_type)
            for chunk in iter_chunks(batch, chunk_size)
        )
        return pa.concat_arrays([pa.array([], return_type), *results])

    # Mark the UDF nondeterministic, or Spark would inline it into every filter on its result and rerun it for each.
    return arrow_udf(apply_kernel, from_arrow_type(return_type)).asNondeterministic()(
        column
    )


def flat_map_kernel(
    df: DataFrame,
    kernel: Callable[..., tuple[Sequence, list]],
    result_schema: pa.Schema,
    arg_cols: Sequence[str] = (),
) -> DataFrame:
    """Replace the column ``text`` by any number of rows with the columns of ``result``; other columns are repeated.

    For an array of texts, ``kernel`` returns the number of the text behind each new row, and the new columns. The
    columns named in ``arguments`` are handed to it after the texts, and are not repeated.
    """
    ship_library(df.sparkSession)

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            remaining = batch.drop_columns("text")
            for chunk in iter_chunks(batch["text"]):
                chunk_rows, remaining = remaining[: len(chunk)], remaining[len(chunk) :]
                row_indices, columns = kernel(
                    chunk, *(chunk_rows[name] for name in arg_cols)
                )
                passthrough = chunk_rows.drop_columns(arg_cols).take(
                    pa.array(row_indices, pa.int64())
                )
                new_columns = [
                    pa.array(column, data_type)
                    for column, data_type in zip(columns, result_schema.types)
                ]
                yield pa.record_batch(
                    [*passthrough.columns, *new_columns],
                    names=[*passthrough.schema.names, *result_schema.names],
                )

    output_schema = StructType(
        [*df.drop("text", *arg_cols).schema, *from_arrow_schema(result_schema)]
    )
    return df.mapInArrow(apply_kernel, output_schema)


def sum_batches(
    df: DataFrame, kernel: Callable[[pa.RecordBatch], np.ndarray], size: int
) -> np.ndarray:
    """Sum the per-batch results of ``kernel`` element-wise into an array of ``size`` doubles.

    The kernel returns at most ``size`` integers. They are summed exactly, so the result is independent of batching.
    """
    ship_library(df.sparkSession)

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for counts in map(kernel, batches):
            yield pa.record_batch(
                {"place": np.flatnonzero(counts), "count": counts[counts != 0]}
            )

    partial_sums = df.mapInArrow(apply_kernel, "place long, count long")
    sums = (
        partial_sums.groupBy("place")
        .agg(F.sum(col("count").cast("decimal(38)")).cast("double"))
        .toArrow()
    )
    return np.bincount(sums[0].to_numpy(), sums[1].to_numpy(), size)


def parallel_map_range(
    spark: SparkSession,
    n_tasks: int,
    compute: Callable[[int], np.ndarray],
    element: pa.DataType,
) -> list[np.ndarray]:
    """Run ``compute`` in a separate task for each index in ``range(n_tasks)`` and flatten each result.

    Intended for expensive computations with small results.
    """
    kernel = partial(_compute_each, compute, element)
    result_col = kernel_column(spark, kernel, array("id"), pa.list_(element)).alias(
        "result"
    )
    results = (
        spark.range(n_tasks, numPartitions=max(n_tasks, 1))
        .select("id", result_col)
        .toArrow()
        .sort_by("id")
    )
    return [result.values.to_numpy() for result in results["result"]]


def iter_chunks(values: pa.Array, chunk_size: int = CHUNK_SIZE) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``chunk_size`` bytes or list elements. Oversized values are never split."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    # Add a fixed per-row overhead so the number of rows per chunk is also bounded.
    chunk_ids = (
        np.cumsum(lengths.fill_null(0).to_numpy() + 64, dtype=np.int64) // chunk_size
    )
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    for start, end in zip(starts, [*starts[1:], len(values)]):
        yield values[start:end]


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(lengths, dtype=np.int64)), pa.int32()), values
    )


def _compute_each(
    compute: Callable[[int], np.ndarray], element: pa.DataType, numbers: pa.ListArray
) -> pa.ListArray:
    return pa.array(
        [compute(index).ravel() for (index,) in numbers.to_pylist()], pa.list_(element)
    )
