"""Running totals, ranks and top-N rows without sorting a large group in a single task."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from terrasift.operators.joins import join_lookup
from terrasift.sizing import (
    fits_single_task,
    with_accurate_size_stats,
    get_shuffle_partitions,
)
from terrasift.workspace import materialize

SLICES_PER_TASK = 8
MAX_SLICES = 16_384

SLICE_COLUMN = "_slice"
_SLICE_OFFSET_COLUMN = "_opening"
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


def build_quantile_slicer(
    df: DataFrame, value_column: str
) -> Callable[[DataFrame], DataFrame]:
    """Scan ``df`` once to split ``value_column`` into quantile slices, each much smaller than a shuffle partition.

    Returns a transform that adds each row's slice index as ``SLICE_COLUMN``. The boundaries are approximate, but
    they affect only load balancing, never the result.
    """
    n_slices = min(
        SLICES_PER_TASK * get_shuffle_partitions(df.sparkSession), MAX_SLICES
    )
    boundaries = df.approxQuantile(
        value_column, [i / n_slices for i in range(1, n_slices)], 0.5 / n_slices
    )
    # Always include zero: Bucketizer needs at least one interior split, even for an empty table.
    bucketizer = Bucketizer(
        splits=[-math.inf, *sorted({0.0, *boundaries}), math.inf],
        inputCol=value_column,
        outputCol=SLICE_COLUMN,
    )
    return lambda input_df: bucketizer.transform(input_df).withColumn(
        SLICE_COLUMN, col(SLICE_COLUMN).cast("int")
    )


def running_totals(
    df: DataFrame,
    groups: Sequence[str],
    value_column: str,
    weights: Mapping[str, Column],
    descending: bool = False,
) -> DataFrame:
    """Sum ``weights`` per group and distinct value of ``value_column``, then compute running totals in value order.

    For each weight ``w`` the result has ``w`` (the sum at this value), ``w_running`` (up to and including this
    value) and ``w_total`` (over the group). ``value_column`` must contain finite doubles.

    Tied values are aggregated before the shuffle. Unless the table fits in a single task, a first pass splits the
    value range into quantile slices much smaller than a shuffle partition, and each slice of a group gets an offset
    row holding the totals of the preceding slices. The row-level window then never spans more than one slice,
    regardless of group size, and the result is still exact.
    """
    direction = desc if descending else asc
    value_sums = df.groupBy(*groups, value_column).agg(
        *(F.sum(weight).alias(name) for name, weight in weights.items())
    )
    if fits_single_task(value_sums):
        group_window = Window.partitionBy(*groups).orderBy(direction(value_column))
        return value_sums.select(
            "*",
            *(
                F.sum(name)
                .over(group_window.rowsBetween(*_CUMULATIVE_FRAME))
                .alias(f"{name}_running")
                for name in weights
            ),
            *(
                F.sum(name)
                .over(group_window.rowsBetween(*_UNBOUNDED_FRAME))
                .alias(f"{name}_total")
                for name in weights
            ),
        )

    value_sums = build_quantile_slicer(df, value_column)(value_sums)
    offset_window = Window.partitionBy(*groups).orderBy(direction(SLICE_COLUMN))
    slice_offsets = (
        value_sums.groupBy(*groups, SLICE_COLUMN)
        .agg(*(F.sum(name).alias(name) for name in weights))
        .select(
            *groups,
            SLICE_COLUMN,
            lit(True).alias(_SLICE_OFFSET_COLUMN),
            *(
                F.sum(name)
                .over(offset_window.rowsBetween(*_UNBOUNDED_FRAME))
                .alias(f"{name}_total")
                for name in weights
            ),
            *(
                F.sum(name)
                .over(offset_window.rowsBetween(*_PRECEDING_FRAME))
                .alias(name)
                for name in weights
            ),
        )
    )
    slice_window = (
        Window.partitionBy(*groups, SLICE_COLUMN)
        .orderBy(desc(_SLICE_OFFSET_COLUMN), direction(value_column))
        .rowsBetween(*_CUMULATIVE_FRAME)
    )
    return (
        value_sums.withColumn(_SLICE_OFFSET_COLUMN, lit(False))
        .unionByName(slice_offsets, allowMissingColumns=True)
        .select(
            *groups,
            value_column,
            _SLICE_OFFSET_COLUMN,
            *weights,
            *(
                F.sum(name).over(slice_window).alias(f"{name}_running")
                for name in weights
            ),
            *(
                F.max(f"{name}_total").over(slice_window).alias(f"{name}_total")
                for name in weights
            ),
        )
        .where(~col(_SLICE_OFFSET_COLUMN))
        .drop(_SLICE_OFFSET_COLUMN)
    )


def with_rank(df: DataFrame, value: Column, output_column: str) -> DataFrame:
    """Add the descending rank (as in SQL ``RANK``) of ``value``, a finite double. Scans ``df`` multiple times."""
    keyed = df.withColumn("_ranked", value)
    ranks = running_totals(keyed, [], "_ranked", {"n": lit(1)}, descending=True).select(
        "_ranked", (col("n_running") - col("n") + 1).alias(output_column)
    )
    return join_lookup(keyed, ranks, ["_ranked"]).drop("_ranked")


def with_row_number(
    df: DataFrame, groups: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Add a 1-based row number per group as ``place``. Uses a distributed sort unless the table fits in one task."""
    if fits_single_task(df):
        return df.withColumn(
            "place",
            F.row_number()
            .over(Window.partitionBy(*groups).orderBy(*order_by))
            .cast("bigint"),
        )
    sorted_df = df.orderBy(*groups, *order_by).withColumn(
        "_block", spark_partition_id()
    )
    return with_row_number_from_blocks(sorted_df, groups, "_block", "place").drop(
        "_block"
    )


def with_row_number_from_blocks(
    df: DataFrame, groups: Sequence[str], block_column: str, output_column: str
) -> DataFrame:
    """Add a 1-based row number per group. Each block must already be sorted and lie within a single partition.

    The row number is the row's position within its block plus the row count of the group's preceding blocks.
    """
    # Materialize so that both reads below see the same positions even if tasks are retried.
    df = materialize(df.withColumn("_position", monotonically_increasing_id()))
    n_preceding = F.sum("n").over(
        Window.partitionBy(*groups).orderBy(block_column)
    ) - col("n")
    offsets = (
        df.groupBy(*groups, block_column)
        .agg(count("*").alias("n"), F.min("_position").alias("first"))
        .select(
            *groups, block_column, (n_preceding + 1 - col("first")).alias("_offset")
        )
    )
    joined = join_lookup(df, with_accurate_size_stats(offsets), [*groups, block_column])
    return joined.withColumn(output_column, col("_position") + col("_offset")).drop(
        "_position", "_offset"
    )


def get_top_rows(
    df: DataFrame, order_by: Sequence[Column], limit: int, groups: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``limit`` rows overall or per group, with a 1-based row number in ``place``.

    In both cases Spark applies the limit within each partition before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*groups).orderBy(*order_by))
    if not groups:
        return df.orderBy(*order_by).limit(limit).select(row_number.alias("place"), "*")
    return df.select(row_number.alias("place"), "*").where(col("place") <= limit)


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` values per key, using partial aggregation before the shuffle."""
    other_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    latest = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *other_columns)).alias("_latest")
    )
    return latest.select(*keys, "_latest.*").select(*df.columns)
