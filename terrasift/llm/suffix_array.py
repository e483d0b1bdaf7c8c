"""Generalised suffix array with longest common prefix (LCP) lengths, built by distributed prefix doubling.

Suffixes with the same first h symbols form a group, whose ``rank`` is the array index of its first member. Sorting a
group by the rank of the suffix h positions ahead doubles h (Manber and Myers, 1993). A text segment (``stretch``) is
dropped from later iterations once all its suffixes have unique ranks (Dementiev et al., 2008).

Window partitions are bounded by roughly the square root of the symbol count, or by the length of one sequence,
regardless of skew from repeated symbols or sequences.
"""

from __future__ import annotations

import math
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    lag,
    lead,
    lit,
    pmod,
    rank,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from terrasift.llm.scratch import materialise
from terrasift.operators.joins import join_lookup

_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_PEER_FRAME = (Window.currentRow, Window.currentRow)


def choose_slice_width(n_rows: int) -> int:
    """Return the number of rows per slice that balances slice size against slice count."""
    return math.isqrt(n_rows) + 1


def build_suffix_array(symbols: DataFrame) -> DataFrame:
    """Sort the suffixes of a materialised table of ``doc``, consecutive ``pos``, binary ``symbol`` and ``weight``.

    A symbol that occurs once cannot be part of a common prefix. Like the end of a sequence, it only terminates the
    preceding segment of repeated symbols, and its own suffix is omitted. Duplicate rows count once. Returns ``doc``,
    ``pos``, ``weight``, the unique ``rank`` and ``lcp``, the common prefix length with the previous suffix by rank.
    """
    slice_width = choose_slice_width(symbols.count())
    suffixes = materialise(_rank_by_first_symbol(symbols, slice_width))
    resolved_dfs = [suffixes.where("size = 1")]
    depth, has_large_groups = 1, True
    while not suffixes.where("size > 1").isEmpty():
        has_large_groups = (
            has_large_groups and not suffixes.where(col("size") > slice_width).isEmpty()
        )
        suffixes = materialise(
            _double_prefix_depth(suffixes, depth, slice_width, has_large_groups)
        )
        resolved_dfs.append(suffixes.where("size = 1 AND was_tied").drop("was_tied"))
        depth *= 2
    ranked = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), resolved_dfs
    )
    ranked = materialise(ranked.drop("size", "stretch").hint("rebalance"))
    return materialise(_with_lcp_lengths(ranked).where(col("weight").isNotNull()))


def find_lcp_intervals(suffixes: DataFrame, slice_width: int) -> DataFrame:
    """Find the maximal suffix array intervals sharing at least ``depth`` symbols, where ``depth`` is an input column.

    Returns one row per member of each interval with two or more suffixes: its ``doc`` and ``pos``, the common prefix
    ``length``, the member count ``n_copies``, and ``first``, the ``doc`` and ``pos`` of the earliest member.
    """
    interval_start = when(col("lcp") < col("depth"), col("rank"))
    sliced = suffixes.withColumn("slice", expr(f"rank div {slice_width}"))
    prev_slices_window = (
        Window.partitionBy("depth")
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover_starts = (
        sliced.groupBy("depth", "slice")
        .agg(F.max(interval_start).alias("last_opening"))
        .select(
            "depth",
            "slice",
            F.max("last_opening").over(prev_slices_window).alias("carried"),
        )
    )
    slice_window = Window.partitionBy("depth", "slice").orderBy("rank")
    members = sliced.join(carryover_starts, ["depth", "slice"]).withColumn(
        "interval", coalesce(F.max(interval_start).over(slice_window), "carried")
    )
    intervals = (
        members.groupBy("depth", "interval")
        .agg(
            F.min(struct("doc", "pos")).alias("first"),
            F.min(when(interval_start.isNull(), col("lcp"))).alias("length"),
            count("*").alias("n_copies"),
            sequence(F.min("slice"), F.max("slice")).alias("slice"),
        )
        .where("n_copies > 1")
        .withColumn("slice", explode("slice"))
    )
    return members.join(intervals, ["depth", "slice", "interval"]).select(
        "doc", "pos", "length", "n_copies", "first"
    )


def _rank_by_first_symbol(symbols: DataFrame, slice_width: int) -> DataFrame:
    """Keep repeated symbols, append a unique terminator to each contiguous segment, then group and rank by symbol."""
    repeated_symbols = materialise(
        symbols.groupBy("symbol")
        .agg(count("*").alias("key_size"))
        .where("key_size > 1")
    )
    doc_window = Window.partitionBy("doc").orderBy("pos")
    segments = (
        join_lookup(symbols, repeated_symbols, ["symbol"], "inner", "key_size")
        .distinct()
        .select(
            "*",
            (col("pos") - row_number().over(doc_window)).alias("stretch"),
            lead("pos").over(doc_window).eqNullSafe(col("pos") + 1).alias("goes_on"),
        )
    )
    is_end = col("is_end")
    terminator = concat(
        col("symbol"), struct("doc", "pos").cast("string").cast("binary")
    )
    terminated = segments.withColumn(
        "is_end", explode(array_distinct(array(lit(False), ~col("goes_on"))))
    )
    keyed = terminated.select(
        "doc",
        "stretch",
        (col("pos") + is_end.cast("int")).alias("pos"),
        when(~is_end, col("weight")).alias("weight"),
        when(is_end, terminator).otherwise(col("symbol")).alias("key"),
        when(is_end, 1).otherwise(col("key_size")).alias("key_size"),
        lit(0).cast("bigint").alias("rank"),
    )
    ranked = _split_groups_in_slices(
        materialise(keyed), pmod(xxhash64("key"), lit(slice_width)), slice_width
    )
    initial_columns = {
        "symbol": col("rank"),
        "parted_at": lit(0),
        "before": lit(None).cast("bigint"),
    }
    return ranked.select("doc", "stretch", "pos", "weight", "rank", "size").withColumns(
        initial_columns
    )


def _double_prefix_depth(
    suffixes: DataFrame, depth: int, slice_width: int, has_large_groups: bool
) -> DataFrame:
    """Refine groups that share ``depth`` symbols into groups that share ``2 * depth`` symbols.

    ``parted_at`` is the depth at which a suffix's rank last increased. That step split it from its predecessor in the
    final array, so their LCP is at least ``parted_at`` and less than twice that. ``before`` is the symbol preceding
    the suffix in its segment.
    """
    segment_window = Window.partitionBy("doc", "stretch")
    keyed = suffixes.withColumns(
        {
            "key": lead("rank", depth, 0).over(segment_window.orderBy("pos")),
            "key_size": lead("size", depth, 1).over(segment_window.orderBy("pos")),
            "before": lag("symbol").over(segment_window.orderBy("pos")),
            "is_open": F.max("size").over(segment_window) > 1,
            "was_tied": col("size") > 1,
            "old_rank": col("rank"),
        }
    ).where("is_open")
    if has_large_groups:
        reranked = _split_groups_in_slices(
            keyed,
            when(col("size") > slice_width, expr(f"key div {slice_width}")),
            slice_width,
        )
    else:
        reranked = keyed.withColumns(_split_groups_in_partition("rank"))
    split_depth = when(col("rank") > col("old_rank"), depth).otherwise(col("parted_at"))
    return reranked.select(
        "doc",
        "stretch",
        "pos",
        "weight",
        "symbol",
        "rank",
        "size",
        split_depth.alias("parted_at"),
        "before",
        "was_tied",
    )


def _split_groups_in_partition(*partition_cols: str) -> dict[str, Column]:
    """Return expressions for the new ``rank`` and ``size`` after splitting each group by ``key``."""
    key_window = Window.partitionBy(*partition_cols).orderBy("key")
    return {
        "rank": col("rank") + rank().over(key_window) - 1,
        "size": count("*").over(key_window.rangeBetween(*_PEER_FRAME)),
    }


def _split_groups_in_slices(
    df: DataFrame, key_range: Column, slice_width: int
) -> DataFrame:
    """Split groups by ``key``, partitioning large groups into slices by ``key_range`` (null for small groups).

    Each hot key gets its own slice at the end of its range. Its rows need no ordering, so they are salted.
    """
    is_hot_key = key_range.isNotNull() & (col("key_size") > slice_width)
    salt = pmod(xxhash64("doc", "pos"), ceil(col("key_size") / slice_width))
    df = df.withColumns(
        {
            "slice": struct(
                key_range.alias("range"),
                when(is_hot_key, col("key")).alias("frequent_key"),
            ),
            "salt": when(is_hot_key, salt).otherwise(0),
        }
    )
    partition_cols = ["rank", "slice", "salt"]
    group_window = Window.partitionBy("rank").orderBy("slice")
    slice_size = F.sum("count").over(group_window.rangeBetween(*_PEER_FRAME))
    rows_before = (
        F.sum("count").over(group_window.rangeBetween(*_CUMULATIVE_FRAME)) - slice_size
    )
    offsets = (
        df.where(col("slice.range").isNotNull())
        .groupBy(*partition_cols)
        .count()
        .select(
            *partition_cols,
            slice_size.alias("slice_size"),
            rows_before.alias("rows_before"),
        )
    )
    local_columns = _split_groups_in_partition(*partition_cols)
    return df.join(offsets, partition_cols, "left").withColumns(
        {
            "rank": local_columns["rank"] + coalesce("rows_before", lit(0)),
            "size": when(
                col("slice.frequent_key").isNull(), local_columns["size"]
            ).otherwise(col("slice_size")),
        }
    )


def _with_lcp_lengths(ranked: DataFrame) -> DataFrame:
    """Add ``lcp``, comparing only adjacent suffixes preceded by different symbols (Karkkainen et al., 2009).

    These irreducible LCPs sum to O(n log n). Every other common prefix ends where the previous position's does.
    """
    doc_window = Window.partitionBy("doc").orderBy("pos")
    predecessors = ranked.select(
        (col("rank") + 1).alias("rank"), struct("doc", "pos", "before").alias("other")
    )
    comparisons = (
        ranked.where("parted_at > 1")
        .join(predecessors, "rank")
        .where(coalesce(col("before") != col("other.before"), lit(True)))
        .select(
            "doc",
            "pos",
            "other",
            explode(sequence("parted_at", 2 * col("parted_at") - 1)).alias("offset"),
        )
    )
    for alias, doc_col, pos_col in (
        ("own", "doc", "pos"),
        ("theirs", "other.doc", "other.pos"),
    ):
        join_condition = (col(f"{alias}.doc") == col(doc_col)) & (
            col(f"{alias}.pos") == col(pos_col) + col("offset")
        )
        comparisons = comparisons.join(
            ranked.select(struct("doc", "pos", "symbol").alias(alias)), join_condition
        )
    mismatches = comparisons.where("own.symbol != theirs.symbol")
    first_mismatches = mismatches.groupBy("doc", "pos").agg(
        F.min("offset").alias("shared")
    )
    lcp_bounds = ranked.withColumnRenamed("parted_at", "shared").unionByName(
        first_mismatches, allowMissingColumns=True
    )
    prefix_end = F.max(col("pos") + col("shared")).over(
        doc_window.rangeBetween(*_CUMULATIVE_FRAME)
    )
    return lcp_bounds.select(
        "doc", "pos", "weight", "rank", (prefix_end - col("pos")).alias("lcp")
    )
