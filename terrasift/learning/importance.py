"""Permutation importance: how much average precision a classifier loses when one feature is shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    desc,
    explode,
    explode_outer,
    lit,
    row_number,
    sequence,
    stddev_pop,
    struct,
    when,
    zeroifnull,
)

from terrasift.columns import LABEL, ROW_ID, SCORE
from terrasift.functions.randomness import DEFAULT_SEED, random_bits
from terrasift.learning.model import Classifier
from terrasift.operators import curves
from terrasift.operators.ordering import with_row_number
from terrasift.sizing import get_shuffle_partitions
from terrasift.workspace import materialize

N_SHUFFLES = 5

_TRIAL_KEY_COLUMNS = ("feature", "shuffle_no")
# Round away floating-point error from summation order, so that an unused feature has an importance of exactly 0.
_LOSS_DECIMALS = 12


def permutation_importance(
    classifier: Classifier,
    df: DataFrame,
    n_shuffles: int = N_SHUFFLES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the mean and population standard deviation of the drop in average precision for each feature.

    ``df`` must be preprocessed and labelled, with a unique ``row_id``. ``place`` ranks the features by descending
    importance. Every result row also includes the input's ``n_rows``, ``n_positive`` and unpermuted ``base_ap``.
    All features and permutations are scored in a single pass and evaluated together.
    """
    if n_shuffles < 1:
        raise ValueError("importance needs at least one shuffle")
    features = classifier.features
    paired_df = with_permuted_rows(
        df.select(ROW_ID, LABEL, *features), n_shuffles, seed
    )
    features_to_permute = when(col("shuffle_no") > 0, lit(list(features)))
    permuted_cols = {
        name: when(col("feature") == name, col("donor")[name]).otherwise(col(name))
        for name in features
    }
    trials_df = paired_df.withColumn(
        "feature", explode_outer(features_to_permute)
    ).withColumns(permuted_cols)
    scores_df = materialize(
        classifier.score(trials_df).select(*_TRIAL_KEY_COLUMNS, LABEL, SCORE)
    )
    metrics_df = materialize(
        curves.compute_average_precision(scores_df, _TRIAL_KEY_COLUMNS)
    )

    n_rows, n_positive, base_ap = metrics_df.where(col("shuffle_no") == 0).drop(
        *_TRIAL_KEY_COLUMNS
    ).first() or (0, 0, 0.0)
    ap_drop = zeroifnull(F.round(base_ap - col("average_precision"), _LOSS_DECIMALS))
    features_df = df.sparkSession.range(1).select(
        explode(lit(list(features))).alias("feature")
    )
    return (
        features_df.join(metrics_df, "feature", "left")
        .groupBy("feature")
        .agg(
            lit(n_rows).cast("bigint").alias("n_rows"),
            lit(n_positive).cast("bigint").alias("n_positive"),
            lit(base_ap).alias("base_ap"),
            avg(ap_drop).alias("importance"),
            stddev_pop(ap_drop).alias("std_importance"),
        )
        .withColumn(
            "place", row_number().over(Window.orderBy(desc("importance"), "feature"))
        )
    )


def with_permuted_rows(
    df: DataFrame, n_shuffles: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Repeat each row for ``shuffle_no`` 0 to ``n_shuffles``, adding the row permuted into its position as ``donor``.

    Shuffle 0 is the identity. The others are independent permutations of the whole table: for each shuffle, rows are
    numbered by a seeded hash of their ``row_id``, then joined to shuffle 0 on that row number.
    """
    replicated_df = materialize(
        df.withColumn("shuffle_no", explode(sequence(lit(0), lit(n_shuffles))))
    )
    sort_keys = [
        random_bits(struct("shuffle_no", ROW_ID), "shuffle", seed),
        col(ROW_ID),
    ]
    # Repartition explicitly: Spark sizes join tasks by bytes, but the cost is in scoring each pair once per feature.
    numbered_df = with_row_number(replicated_df, ["shuffle_no"], sort_keys).repartition(
        get_shuffle_partitions(df.sparkSession), "place"
    )
    donors_df = numbered_df.select(
        "place", "shuffle_no", struct(*df.columns).alias("donor")
    )
    return (
        numbered_df.where(col("shuffle_no") == 0)
        .drop("shuffle_no")
        .join(donors_df, "place")
        .drop("place")
    )
