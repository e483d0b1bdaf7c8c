"""Size checks for choosing between a cheap plan for small tables and a distributed plan for large ones."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, spark_partition_id, struct

from terrasift.workspace import materialize

# Tables estimated at no more than this many bytes are sorted per group, without splitting groups across tasks.
SINGLE_TASK_SETTING = "spark.terrasift.singleTaskBytes"
DEFAULT_SINGLE_TASK_BYTES = 2 * 1024 * 1024

_BYTES_PER_FIELD = 16


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, which also determines how finely skewed groups are split."""
    return int(
        spark.conf.get(
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
        )
        or spark.conf.get("spark.sql.shuffle.partitions")
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's estimate, based on file sizes, without running a job. It is very large if the size is unknown."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(df: DataFrame) -> bool:
    """Whether the estimate is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", threshold.strip().lower()
    ).groups()
    return estimate_size_bytes(df) <= int(number) * 1024 ** ["", *"kmgtp"].index(unit)


def measure_uncompressed_bytes(df: DataFrame) -> int:
    """Scan ``df`` to approximate its in-memory size, which estimates based on compressed files can understate."""
    row_bytes = octet_length(struct("*").cast("string")) + _BYTES_PER_FIELD * len(
        df.columns
    )
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def fits_single_task(df: DataFrame) -> bool:
    return estimate_size_bytes(df) <= int(
        df.sparkSession.conf.get(SINGLE_TASK_SETTING, str(DEFAULT_SINGLE_TASK_BYTES))
    )


def with_accurate_size_stats(df: DataFrame) -> DataFrame:
    """Return ``df`` with size statistics that are reliable for join planning.

    Spark estimates a filter or aggregation of a large table to be about as large as its input, and would needlessly
    shuffle the other side of a join. Materializing the result gives the optimizer its actual size.
    """
    return df if is_broadcastable(df) else materialize(df)


def sketch_merge_key(spark: SparkSession) -> Column:
    """Return a grouping key for merging sketches in two stages.

    Each input split produces its own sketch, so merging them all in one task would not scale with table size.
    """
    return pmod(spark_partition_id(), lit(get_shuffle_partitions(spark)))
