"""Batch scoring of the full raw catalogue, with classifier predictions alongside the rule-based label."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2, struct, to_json

from terrasift import filesystem
from terrasift.columns import IS_TEST, LABEL, PREDICTED, ROW_ID, SCORE, STAR_CLASS
from terrasift.learning.dataset import LearningSet
from terrasift.learning.learners import BoostedTrees
from terrasift.learning.model import Classifier, HabitabilityModel
from terrasift.operators import curves, metrics
from terrasift.operators.features import (
    ECCENTRICITY,
    FEATURE_SETS,
    STAR_MEASURES,
    FillValues,
)
from terrasift.plans.enrichment import enriched_planets
from terrasift.sources.schemas import HOST_SPECTYPES, PLANET_CATALOG, PLANET_EXPORT
from terrasift.sources.tables import locate_table, read_table, write_table
from terrasift.workspace import materialize, resolve_output_folder, scratch_scope

__all__ = ["score_catalog_with_saved_model", "catalog_to_predictions"]

_STAGE_MARKER = "_FINISHED_FOR"


def fit_and_save_model(
    export_df: DataFrame, learner: BoostedTrees, output_dir: str, test_share: float = 0
) -> Classifier:
    """Fit the 13-feature model on the labelled rows, with no holdout by default, and save it to ``output_dir``."""
    features = FEATURE_SETS["boosted"]

    def materialize_training_rows(df: DataFrame) -> DataFrame:
        """Materialize only the rows and columns needed for training."""
        return materialize(
            df.where(~col(IS_TEST)).select(ROW_ID, LABEL, IS_TEST, *features)
        )

    with scratch_scope(export_df.sparkSession):
        dataset = LearningSet.prepare(
            export_df, learner, test_share=test_share, store=materialize_training_rows
        )
        classifier = dataset.fit(features, learner)
        HabitabilityModel(classifier, dataset.fill_values).save(output_dir)
    return classifier


def score_catalog_with_saved_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    learner: BoostedTrees = BoostedTrees(),
) -> DataFrame:
    """Score the enriched catalogue with a saved model, imputing missing values as in training.

    ``model_dir`` is the output folder of any training job. If omitted, a model is first fitted on the full export
    and saved. Overwrites the table ``catalog_scores``.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    if model_dir is None:
        fit_and_save_model(
            read_table(spark, data_dir, PLANET_EXPORT), learner, output_dir
        )
    model = HabitabilityModel.load(spark, model_dir or output_dir)
    with scratch_scope(spark):
        planets_df = enriched_planets(
            spark, data_dir, carry=["pl_name", ECCENTRICITY, *STAR_MEASURES]
        )
        scores_df = model.predict(planets_df).select(
            "pl_name", STAR_CLASS, LABEL, SCORE, PREDICTED
        )
        return write_table(scores_df, output_dir, "catalog_scores")


def catalog_to_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    learner: BoostedTrees = BoostedTrees(),
) -> DataFrame:
    """Run the full pipeline: enrich the raw catalogue, prepare and split features, train, and score every planet.

    The stages write ``enriched``, ``features`` (with ``fill_values``), ``model`` and ``scores`` (with the holdout
    ``metrics``). A rerun skips the stages that already completed for the same input files and settings.
    """
    output_dir = resolve_output_folder(spark, output_dir)

    def read_stage_output(name: str) -> DataFrame:
        return spark.read.parquet(f"{output_dir}/{name}")

    def enrich() -> None:
        write_table(enriched_planets(spark, data_dir), output_dir, "enriched")

    def prepare_features() -> None:
        # Enriched rows are distinct but have no primary key, so use a row hash as a deterministic surrogate key.
        row_hash = sha2(to_json(struct("*")), 256)
        planets_df = materialize(
            read_stage_output("enriched")
            .withColumn(ROW_ID, row_hash)
            .select(*PLANET_EXPORT.columns)
        )
        dataset = LearningSet.prepare(
            planets_df,
            learner,
            store=lambda df: write_table(df, output_dir, "features"),
        )
        write_table(dataset.fill_values.to_table(), output_dir, "fill_values")

    def train() -> None:
        classifier = Classifier.fit(
            read_stage_output("features").where(~col(IS_TEST)),
            FEATURE_SETS["boosted"],
            learner,
        )
        HabitabilityModel(
            classifier, FillValues.from_table(read_stage_output("fill_values"))
        ).save(output_dir)

    def score() -> None:
        classifier = HabitabilityModel.load(spark, output_dir).classifier
        predictions_df = metrics.with_prediction(
            classifier.score(read_stage_output("features"))
        )
        predictions_df = predictions_df.select(
            "pl_name", STAR_CLASS, LABEL, IS_TEST, SCORE, PREDICTED
        )
        holdout_df = write_table(predictions_df, output_dir, "scores").where(
            col(IS_TEST)
        )
        write_table(
            curves.rate_predictions(metrics.with_prediction(holdout_df)),
            output_dir,
            "metrics",
        )

    input_paths = (
        locate_table(spark, data_dir, table)
        for table in (PLANET_CATALOG, HOST_SPECTYPES)
    )
    input_signature = "\n".join(
        filesystem.get_modification_signature(spark, path) for path in input_paths
    )
    _run_stage_if_stale(spark, f"{output_dir}/enriched", input_signature, enrich)
    _run_stage_if_stale(
        spark, f"{output_dir}/features", input_signature, prepare_features
    )
    _run_stage_if_stale(
        spark, f"{output_dir}/model", f"{input_signature}\n{learner}", train
    )
    _run_stage_if_stale(
        spark, f"{output_dir}/scores", f"{input_signature}\n{learner}", score
    )
    return read_stage_output("scores")


def _run_stage_if_stale(
    spark: SparkSession, folder: str, depends_on: str, build: Callable[[], None]
) -> None:
    """Call ``build`` to overwrite ``folder``, unless the folder's completion marker matches ``depends_on``."""
    marker_path = f"{folder}/{_STAGE_MARKER}"
    if not (
        filesystem.exists(spark, marker_path)
        and filesystem.read_text(spark, marker_path) == depends_on
    ):
        with scratch_scope(spark):
            build()
        filesystem.write_text(spark, marker_path, depends_on)
