"""Joins, running totals and medians match brute-force results and distribute skewed keys across tasks."""

import random
import statistics
from collections import Counter

import pytest
from pyspark.sql.functions import (
    col,
    concat,
    desc,
    lit,
    nullif,
    spark_partition_id,
    when,
)

from terrasift.operators import bloom, joins
from terrasift.operators.enrichment import complete_spectral_types
from terrasift.operators.medians import exact_medians
from terrasift.operators.ordering import running_totals, with_row_number, with_rank
from terrasift.workspace import materialize
from tests.helpers import assert_same_rows, frame, session_settings, collect_tuples

pytestmark = pytest.mark.usefixtures("large_table_plans")


def largest_task_share(df):
    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        partition_sizes = Counter(
            row[-1] for row in df.withColumn("task", spark_partition_id()).collect()
        )
    return max(partition_sizes.values()) / sum(partition_sizes.values())


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("prefilter", [False, True])
def test_salted_join_matches_unsalted_null_safe_join(spark, how, prefilter):
    keys = (
        ["hot"] * 300
        + [None] * 200
        + ["hot without match"] * 100
        + [f"k{n}" for n in range(100)]
    )
    df = frame(spark, "n int, key string", [(n % 7, key) for n, key in enumerate(keys)])
    lookup = frame(
        spark,
        "key string, v int",
        [("hot", 1), ("hot", 1), ("hot", 2), (None, 3), ("k1", 4), ("other", 5)],
    )
    expected_df = df.join(
        lookup.toDF("k", "v"), col("key").eqNullSafe(col("k")), how
    ).drop("k")
    assert_same_rows(
        collect_tuples(
            joins.join_lookup(df, lookup, ["key"], how, prefilter=prefilter)
        ),
        collect_tuples(expected_df),
    )


def test_bloom_filter_skips_shuffle_for_unmatched_hosts(spark, monkeypatch):
    host = concat(lit("host "), "id").alias("hostname")
    planets = materialize(
        spark.range(50_000).select(
            "id", host, when(col("id") < 9, "M").alias("st_spectype")
        )
    )
    lookup = materialize(
        spark.range(0, 50_000, 10).select(host, lit("G").alias("st_spectype"))
    )

    def collect_rows_and_shuffle_count():
        with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
            enriched_df = complete_spectral_types(planets, lookup)
            rows, plan_nodes = sorted(collect_tuples(enriched_df)), [
                enriched_df._jdf.queryExecution().executedPlan()
            ]
        for node in plan_nodes:
            if node.nodeName() == "Exchange" and "id" in node.schema().fieldNames():
                return rows, node.metrics().apply("shuffleRecordsWritten").value()
            plan_nodes += map(node.children().apply, range(node.children().size()))

    filtered, n_shuffled_filtered = collect_rows_and_shuffle_count()
    monkeypatch.setattr(bloom, "MAX_FILTER_BYTES", 2048)
    unfiltered, n_shuffled_unfiltered = collect_rows_and_shuffle_count()
    assert filtered == unfiltered and Counter(row[2] for row in filtered) == {
        "M": 9,
        "G": 4999,
        None: 44_992,
    }
    assert n_shuffled_unfiltered == 49_991 and 4999 <= n_shuffled_filtered < 5500


def test_join_distributes_hot_key_with_duplicate_rows(spark):
    df = spark.range(0, 6400, numPartitions=64).select(
        when(col("id") % 10 == 0, col("id")).alias("key")
    )
    lookup = spark.range(6400).select(
        nullif("id", lit(1)).alias("key"), col("id").alias("v")
    )
    assert largest_task_share(joins.join_null_safe(df, lookup, ["key"], "left")) > 0.9
    assert largest_task_share(joins.join_lookup(df, lookup, ["key"])) < 0.3


@pytest.mark.parametrize(
    "keys", [[], [2, 1], [1, None], range(joins.MAX_INLINED_ROWS + 2)], ids=str
)
def test_dimension_join_matches_all_keys_regardless_of_size(spark, keys):
    values = {key: None if key == 2 else float(n) for n, key in enumerate(keys)}
    fact_keys = [1, 1, 2, None, -7, joins.MAX_INLINED_ROWS + 1]
    df = frame(spark, "key bigint", [(key,) for key in fact_keys])
    joined_df = joins.join_dimension(
        df, frame(spark, "key bigint, v double", values.items()), "key"
    )
    assert_same_rows(
        collect_tuples(joined_df), [(key, values.get(key)) for key in fact_keys]
    )


def test_rejects_join_types_incompatible_with_salting(spark):
    with pytest.raises(ValueError, match="full"):
        joins.join_lookup(spark.range(1), spark.range(1), ["id"], "full")


def test_repeat_rows_distributes_large_counts_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(joins, "COPIES_PER_CHUNK", 10)
    repeat_counts = {"one": 1, "full chunk": 10, "just over": 11, "many": 995}
    repeated_df = joins.repeat_rows(
        frame(spark, "name string, n bigint", repeat_counts.items()), "n", 995
    )
    assert Counter(name for (name,) in collect_tuples(repeated_df)) == repeat_counts
    assert largest_task_share(repeated_df) < 0.3


@pytest.mark.parametrize("descending", [False, True])
def test_running_totals_match_brute_force(spark, descending):
    rng = random.Random(1)
    values = (
        [0.5] * 200
        + [0.0, -0.0, 1e-300, -1e300, 1e300]
        + [rng.gauss(0, 1) for _ in range(400)]
    )
    rows = [
        (rng.choice(["a", "a", "b", None]), value, rng.randrange(3)) for value in values
    ]
    sign = -1 if descending else 1
    expected = [
        (
            group,
            value,
            sum(w for g, v, w in rows if g == group and v == value),
            sum(w for g, v, w in rows if g == group and sign * v <= sign * value),
            sum(w for g, _, w in rows if g == group),
        )
        for group, value in {row[:2] for row in rows}
    ]
    totals = running_totals(
        frame(spark, "g string, v double, w int", rows),
        ["g"],
        "v",
        {"w": col("w")},
        descending,
    )
    assert_same_rows(collect_tuples(totals), expected)


def test_running_totals_distribute_single_group_of_clustered_values_across_tasks(spark):
    df = spark.range(20_000).select(
        lit("only").alias("g"), (0.5 + col("id") * 1e-15).alias("v")
    )
    assert largest_task_share(running_totals(df, ["g"], "v", {"n": lit(1)})) < 0.3


def test_ties_share_a_rank_and_leave_a_gap(spark):
    ranked_df = with_rank(
        frame(spark, "v double", [(3,), (1,), (3,), (2,), (1,)]), col("v"), "rank"
    )
    assert sorted(collect_tuples(ranked_df)) == [(1, 4), (1, 4), (2, 3), (3, 1), (3, 1)]


def test_row_numbers_are_consecutive_across_partitions(spark):
    names = [f"name {n}" for n in range(3000)]
    df = frame(
        spark,
        "g string, name string",
        [(group, name) for name in names for group in ("a", None)],
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        numbered_rows = collect_tuples(with_row_number(df, ["g"], [desc("name")]))
    expected = list(enumerate(sorted(names, reverse=True), start=1))
    assert_same_rows(
        numbered_rows,
        [
            (group, name, row_number)
            for row_number, name in expected
            for group in ("a", None)
        ],
    )


def test_weighted_medians_match_brute_force(spark):
    rng = random.Random(2)
    rows = [
        (
            group,
            rng.choice([None, 0.0, rng.randrange(-3, 4), rng.gauss(0, 9)]),
            rng.randrange(4),
        )
        for group in range(60)
        for _ in range(1 + group // 4)
    ]
    expected = []
    for group in range(60):
        values = [
            value for g, value, weight in rows if g == group for _ in range(weight)
        ]
        non_null = [value for value in values if value is not None]
        expected.append(
            (
                group,
                len(non_null),
                len(values) - len(non_null),
                statistics.median(non_null) if non_null else None,
            )
        )
    assert_same_rows(
        collect_tuples(
            exact_medians(frame(spark, "g int, v double, w int", rows), ["g"], "v", "w")
        ),
        expected,
    )


def test_median_of_extreme_values_does_not_overflow_or_underflow(spark):
    df = frame(spark, "g int, v double", [(1, 1.5e308), (1, 1.7e308), (2, 5e-324)])
    assert dict(exact_medians(df, ["g"], "v").select("g", "median").collect()) == {
        1: 1.6e308,
        2: 5e-324,
    }


@pytest.mark.usefixtures("large_table_plans")
@pytest.mark.parametrize("n_rows", [0, 3])
def test_hot_key_detection_handles_empty_partitions(spark, n_rows):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert (
            joins.join_lookup(
                spark.range(3).where(f"id < {n_rows}"), spark.range(2), ["id"]
            ).count()
            == n_rows
        )
