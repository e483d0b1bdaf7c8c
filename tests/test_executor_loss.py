"""Job results are unaffected by repeated loss of shuffle files and cached blocks. Small inputs are synthetic."""

import pytest

from terrasift.learning.learners import BoostedTrees, RandomForest
from terrasift.learning.model import Classifier
from terrasift.plans import enrichment, evaluation, reporting, revisions
from terrasift.workspace import materialize
from tests.executor_loss import simulate_executor_loss, losing_executors
from tests.helpers import assert_matches_sql, assert_same_rows, collect_tuples
from tests.test_sql_definitions import SQL_BY_JOB

# These jobs cover salted and Bloom-filtered joins, sliced windows, counts observed on write, and a partitioned merge.
JOBS = [
    enrichment.enrich_catalog,
    evaluation.average_precision,
    reporting.fact_not_null_checks,
    revisions.upsert_catalog_revisions,
]


def test_executor_loss_drops_shuffles_and_caches_but_not_materialized_tables(spark):
    def make_random_df():
        """Return a nondeterministic DataFrame whose rows change on every recomputation."""
        return spark.range(4).selectExpr(
            "reflect('java.util.UUID', 'randomUUID') AS draw"
        )

    shuffled_df = make_random_df().repartition(2)
    cached_df = make_random_df().cache()
    materialized_df = materialize(make_random_df())
    before = {
        df: set(collect_tuples(df)) for df in (shuffled_df, cached_df, materialized_df)
    }
    simulate_executor_loss(spark)
    assert [set(collect_tuples(df)) == rows for df, rows in before.items()] == [
        False,
        False,
        True,
    ]
    cached_df.unpersist()


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
@pytest.mark.usefixtures("large_table_plans")
def test_jobs_match_reference_sql_under_executor_loss(spark, awkward_dir, job):
    with losing_executors(spark):
        assert_matches_sql(job(spark, awkward_dir), SQL_BY_JOB[job], awkward_dir)


@pytest.mark.parametrize(
    "learner",
    [
        BoostedTrees(7, 2, subsample=0.8, n_partitions=2),
        RandomForest(5, 4, n_partitions=2),
    ],
    ids=lambda learner: learner.family,
)
def test_fit_is_deterministic_under_executor_loss(spark, learner):
    label = "int(id % 10 > 6 OR id % 37 = 0) AS pt_habitable"
    df = materialize(
        spark.range(400).selectExpr(
            "id AS row_id", "id % 10 AS x", "hash(id) % 7 AS noise", label
        )
    )

    def fit_and_score():
        return collect_tuples(Classifier.fit(df, ["x", "noise"], learner).score(df))

    baseline = fit_and_score()
    with losing_executors(spark):
        assert_same_rows(fit_and_score(), baseline)
