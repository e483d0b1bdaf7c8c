"""Joins that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    coalesce,
    col,
    concat,
    desc,
    explode,
    expr,
    get,
    inline,
    least,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    try_element_at,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from terrasift.operators.bloom import BloomFilter
from terrasift.operators.cleaning import quoted
from terrasift.sizing import (
    is_broadcastable,
    sketch_merge_key,
    get_shuffle_partitions,
    measure_uncompressed_bytes,
)
from terrasift.workspace import materialize

MAX_BROADCAST_BYTES = 64 * 1024 * 1024
# Maximum number of keys to salt. Any other key has under 1/256 of the rows and is left to AQE skew handling.
MAX_HOT_KEYS = 256
# Hot keys are split into salt buckets of about 1/8 of an average task's rows, so they hash evenly across partitions.
SALT_BUCKETS_PER_TASK = 8
# Maximum number of dimension rows that ``join_dimension`` inlines into the query as literals.
MAX_INLINED_ROWS = 100
# Maximum number of copies of a row that ``repeat_rows`` generates per chunk.
COPIES_PER_CHUNK = 10_000

_SALT_COLUMN = "_salt"


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    size_col: str | None = None,
    prefilter: bool = False,
    reread: bool = False,
) -> DataFrame:
    """Null-safe join ``lookup`` to ``rows`` on ``keys``, which must have the same names and types on both sides.

    The lookup is broadcast if its estimated size is within the session's threshold and a scan confirms that it is
    small. Otherwise, the hot keys of ``rows`` are found in one pass over the key columns and salted: their rows are
    distributed across many tasks, and only their lookup rows are replicated. That pass is skipped if ``size_col``
    names a ``lookup`` column holding each key's row count in ``rows``.

    With ``prefilter``, rows that cannot match bypass the shuffle; see ``split_by_bloom_filter``. This costs an extra
    scan and pays off when ``rows`` is materialized, wide and often unmatched. Also set ``reread`` if the result will
    be read repeatedly: candidate rows are then materialized and joined eagerly, so each read scans ``rows`` only once.

    ``how`` must be ``left``, ``inner``, ``left_semi`` or ``left_anti``.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would keep repeated lookup rows")
    is_estimated_small = is_broadcastable(lookup)
    if is_estimated_small and measure_uncompressed_bytes(lookup) <= MAX_BROADCAST_BYTES:
        return join_null_safe(rows, broadcast(lookup), keys, how)
    if prefilter:
        candidates, unmatched = split_by_bloom_filter(rows, lookup, keys)
        if reread:
            joined = materialize(
                join_lookup(materialize(candidates), lookup, keys, how, size_col)
            )
        else:
            joined = join_lookup(candidates, lookup, keys, how, size_col)
        return (
            joined.unionByName(unmatched, allowMissingColumns=True)
            if how in ("left", "left_anti")
            else joined
        )

    key_hash = xxhash64(*keys)
    total, counts = (
        _find_largest_keys(lookup, key_hash, size_col)
        if size_col
        else _estimate_frequent_keys(rows, key_hash)
    )
    n_buckets = _salt_buckets_per_key(
        key_hash,
        counts,
        total / (get_shuffle_partitions(rows.sparkSession) * SALT_BUCKETS_PER_TASK),
    )
    # The input partition ID separates even exact duplicates and, unlike row order, is stable across retries.
    salt_hash = xxhash64(
        spark_partition_id(), *map(quoted, rows.drop(*keys).columns[:1])
    )
    rows = rows.withColumn(_SALT_COLUMN, pmod(salt_hash, n_buckets).cast("int"))
    lookup = lookup.withColumn(_SALT_COLUMN, explode(sequence(lit(0), n_buckets - 1)))
    if is_estimated_small:
        # Force a sort-merge join; otherwise Spark would broadcast based on the incorrect size estimate.
        lookup = lookup.hint("merge")
    return join_null_safe(rows, lookup, [*keys, _SALT_COLUMN], how).drop(_SALT_COLUMN)


def split_by_bloom_filter(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], among: Column | bool = True
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those that satisfy ``among`` and may have a match in ``lookup``, and all others.

    The ``among`` predicate must never be null. The Bloom filter takes two bytes per key, so it can be broadcast when
    the lookup cannot. If the filter would also be too large, every key is treated as a possible match.
    """
    bloom = BloomFilter.of(lookup, keys)
    among = lit(among)
    return (
        bloom.split(rows, among) if bloom else (rows.where(among), rows.where(~among))
    )


def join_dimension(rows: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Left-join a dimension table with one row per ``key``, such as one per model or star class.

    Small dimensions are inlined as literals, avoiding both a shuffle and a broadcast. Larger dimensions fall back
    to ``join_lookup``.
    """
    dim_rows = dimension.take(MAX_INLINED_ROWS + 1)
    if not 0 < len(dim_rows) <= MAX_INLINED_ROWS or any(
        row[key] is None for row in dim_rows
    ):
        return join_lookup(rows, dimension, [key])
    literals = {
        field.name: lit([row[field.name] for row in dim_rows]).cast(
            ArrayType(field.dataType)
        )
        for field in dimension.schema
    }
    index = (array_position(literals.pop(key), col(key)) - 1).cast("int")
    dim_cols = {name: get(values, "_index") for name, values in literals.items()}
    return rows.withColumn("_index", index).withColumns(dim_cols).drop("_index")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the key columns from ``left``."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def repeat_rows(df: DataFrame, count_col: str, max_copies: int) -> DataFrame:
    """Repeat each row the number of times given by ``count_col``, which must be between 1 and ``max_copies``.

    Large counts are first split into chunks and repartitioned, so no single task has to generate every copy.
    """
    count = col(count_col)
    if max_copies > COPIES_PER_CHUNK:
        offsets = sequence(lit(0), count - 1, lit(COPIES_PER_CHUNK))
        df = df.withColumn("_start", explode(offsets)).repartition(
            get_shuffle_partitions(df.sparkSession)
        )
        count = least(count - col("_start"), lit(COPIES_PER_CHUNK))
    return df.withColumn("_copy", explode(sequence(lit(1), count))).drop(
        count_col, "_start", "_copy"
    )


def _find_largest_keys(
    lookup: DataFrame, key_hash: Column, size_col: str
) -> tuple[int, dict[int, int]]:
    """Return the combined row count of the largest keys, and their row counts by key hash."""
    counts = dict(
        lookup.select(key_hash, size_col).orderBy(desc(size_col)).take(MAX_HOT_KEYS)
    )
    return sum(counts.values()), counts


def _estimate_frequent_keys(
    rows: DataFrame, key_hash: Column
) -> tuple[int, dict[int, int]]:
    """Return the total row count, and the estimated row counts of the most frequent keys by key hash."""
    top_keys = expr(f"approx_top_k(key_hash, {MAX_HOT_KEYS}, {4 * MAX_HOT_KEYS})")
    total_entry = struct(
        lit(None).cast("bigint").alias("item"), F.count("*").alias("count")
    )
    counts = dict(
        rows.select(
            key_hash.alias("key_hash"),
            sketch_merge_key(rows.sparkSession).alias("task"),
        )
        .groupBy("task")
        .agg(inline(concat(top_keys, array(total_entry))))
        .groupBy("item")
        .agg(F.sum("count").alias("count"))
        .orderBy(desc("count"))
        .take(MAX_HOT_KEYS + 1)
    )
    return counts.pop(None, 0), counts


def _salt_buckets_per_key(
    key_hash: Column, key_counts: dict[int, int], bucket_size: float
) -> Column:
    """Return the number of salt buckets for each row's key, which is 1 for all but the hot keys."""
    bucket_size = max(1.0, bucket_size)
    hot_keys = {
        key: math.ceil(count / bucket_size)
        for key, count in key_counts.items()
        if count > bucket_size
    }
    if not hot_keys:
        return lit(1)
    buckets_by_key = map_from_arrays(
        lit(list(hot_keys)).cast("array<bigint>"), lit(list(hot_keys.values()))
    )
    return coalesce(try_element_at(buckets_by_key, key_hash), lit(1))
