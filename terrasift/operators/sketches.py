"""Approximate aggregates per group using mergeable sketches, in a single pass with one task per input split."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    when,
    xxhash64,
)

from terrasift.sizing import sketch_merge_key

# HyperLogLog distinct counts use 2**14 registers, for a standard error of 0.8%.
REGISTERS_LOG2 = 14
# KLL quantiles are exact up to this many values; beyond that the rank error is about 1 in 5,000.
QUANTILE_SKETCH_SIZE = 16_384


class SketchAggregate(NamedTuple):
    """A two-stage aggregate: ``sketch`` builds partial sketches and ``finish`` merges them into an estimate."""

    sketch: Column
    finish: Callable[[Column], Column]


def estimate(
    df: DataFrame, groups: Sequence[str], aggregates: Mapping[str, SketchAggregate]
) -> DataFrame:
    """Compute ``aggregates`` per group. Sketches merge in two stages, so no task receives one from every split."""
    return (
        df.withColumn("_merger", sketch_merge_key(df.sparkSession))
        .groupBy(*groups, "_merger")
        .agg(*(aggregate.sketch.alias(name) for name, aggregate in aggregates.items()))
        .groupBy(*groups)
        .agg(
            *(
                aggregate.finish(col(name)).alias(name)
                for name, aggregate in aggregates.items()
            )
        )
    )


def exact_count(column: Column) -> SketchAggregate:
    return SketchAggregate(count(column), F.sum)


def distinct_count(column: Column) -> SketchAggregate:
    # Hash the values first because the HLL sketch ignores empty strings.
    sketch = hll_sketch_agg(when(column.isNotNull(), xxhash64(column)), REGISTERS_LOG2)
    return SketchAggregate(
        sketch, lambda sketches: hll_sketch_estimate(hll_union_agg(sketches))
    )


def quantiles(column: Column, probabilities: float | list[float]) -> SketchAggregate:
    """Estimate a quantile, or an array of quantiles, of finite or null doubles. All-null groups return null."""

    def merge_and_estimate(sketches: Column) -> Column:
        merged = kll_merge_agg_double(sketches, QUANTILE_SKETCH_SIZE)
        has_values = kll_sketch_get_n_double(merged) > 0
        return when(
            has_values, kll_sketch_get_quantile_double(merged, lit(probabilities))
        )

    return SketchAggregate(
        kll_sketch_agg_double(column, QUANTILE_SKETCH_SIZE), merge_and_estimate
    )
