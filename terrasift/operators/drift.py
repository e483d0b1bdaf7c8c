"""Distribution drift of a table's numeric columns relative to a baseline."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, lit, try_divide, when

from terrasift.functions.numeric import finite
from terrasift.operators.ordering import running_totals
from terrasift.workspace import materialize


def compare_distributions(
    baseline: DataFrame,
    current: DataFrame,
    features: Sequence[str],
    names: tuple[str, str] = ("baseline", "current"),
) -> DataFrame:
    """Return drift metrics per feature, with each side's ``n_<name>`` value count and ``<name>_missing_share``.

    ``distance`` is the exact Kolmogorov-Smirnov statistic: the maximum difference between the two empirical CDFs.
    ``n_outside`` counts current values outside the baseline's range, where a tree model can only extrapolate. Both
    are null if either side has no values. Non-finite values are treated as missing. Each table is scanned once, and
    no feature's values are sorted in a single task.
    """
    old, new = names

    def unpivot_features(df: DataFrame, side: str) -> DataFrame:
        numeric_df = df.select(
            *(finite(col(name).cast("double")).alias(name) for name in features)
        )
        return numeric_df.unpivot([], list(features), "feature", "value").withColumn(
            "side", lit(side)
        )

    all_features = baseline.sparkSession.range(1).select(
        explode(lit(list(features))).alias("feature")
    )
    counts = materialize(
        unpivot_features(baseline, old)
        .union(unpivot_features(current, new))
        .unionByName(all_features, allowMissingColumns=True)
        .groupBy("feature", "value")
        .agg(*(count_if(col("side") == side).alias(side) for side in names))
    )

    is_valid = col("value").isNotNull()
    valid, missing = (
        {side: F.sum(col(side) * mask.cast("int")) for side in names}
        for mask in (is_valid, ~is_valid)
    )
    completeness = counts.groupBy("feature").agg(
        *(valid[side].alias(f"n_{side}") for side in names),
        *(
            try_divide(missing[side], F.sum(side)).alias(f"{side}_missing_share")
            for side in names
        ),
    )

    cumulative = running_totals(
        counts.where(is_valid),
        ["feature"],
        "value",
        {side: col(side) for side in names},
    )
    baseline_cdf, current_cdf = (
        try_divide(f"{side}_running", f"{side}_total") for side in names
    )
    baseline_running = col(f"{old}_running")
    is_out_of_range = (baseline_running == 0) | (
        baseline_running - col(old) == col(f"{old}_total")
    )
    ks_statistic = F.max(F.abs(baseline_cdf - current_cdf))
    n_outside = when(
        ks_statistic.isNotNull(), F.sum(col(new) * is_out_of_range.cast("int"))
    )
    drift_metrics = cumulative.groupBy("feature").agg(
        ks_statistic.alias("distance"), n_outside.alias("n_outside")
    )
    return completeness.join(drift_metrics, "feature", "left")
