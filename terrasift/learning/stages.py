"""Feature preparation and prediction stages for MLlib pipelines, with standard MLlib persistence.

A saved habitability model is a ``PipelineModel`` of these stages and its trees. They also work with other classifiers:

    assembler = FeatureAssembler(FEATURE_SETS["boosted"])
    stages = [MedianImputer(), assembler, GBTClassifier(labelCol=LABEL), ThresholdPredictor(0.3)]
    Pipeline(stages=stages).fit(export).transform(planets)
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasInputCols,
    HasOutputCol,
    HasThreshold,
)
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, transform

from terrasift.columns import SCORE
from terrasift.functions.numeric import finite
from terrasift.operators.features import FillValues, prepare_features
from terrasift.operators.metrics import DEFAULT_THRESHOLD, with_prediction

# MLlib trees do not support missing values. A sentinel below every real value lets a tree split them off if useful.
MISSING_FEATURE = -1e30


class MedianImputer(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Computes exact medians, per star class and overall, for imputing missing values in enriched planet data.

    In a cross-validated pipeline it is fitted on the training rows only, so validation data cannot leak into them.
    """

    def _fit(self, dataset: DataFrame) -> MedianImputerModel:
        return MedianImputerModel(FillValues.fit(dataset))


class MedianImputerModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Flags missing values, imputes them from ``fill_values``, and encodes the planet type."""

    def __init__(self, fill_values: FillValues | None = None):
        super().__init__()
        self.fill_values = fill_values

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return prepare_features(dataset, self.fill_values)

    def write(self) -> DefaultParamsWriter:
        return _FillValuesWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _FillValuesReader(cls)


class FeatureAssembler(
    Transformer,
    HasInputCols,
    HasOutputCol,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Like ``VectorAssembler``, but replaces null and non-finite values with ``MISSING_FEATURE``."""

    def __init__(self, inputCols: Sequence[str] = (), outputCol: str = "features"):
        super().__init__()
        self._set(inputCols=list(inputCols), outputCol=outputCol)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(
            self.getOutputCol(), feature_vector(self.getInputCols())
        )


class ThresholdPredictor(
    Transformer,
    HasThreshold,
    HasFeaturesCol,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Replaces a classifier's vector columns with ``score``, ``threshold`` and ``predicted``."""

    def __init__(
        self, threshold: float = DEFAULT_THRESHOLD, featuresCol: str = "features"
    ):
        super().__init__()
        self._set(threshold=threshold, featuresCol=featuresCol)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return with_prediction(
            with_score(dataset).drop(self.getFeaturesCol()), self.getThreshold()
        )


def feature_vector(feature_cols: Sequence[str]) -> Column:
    values = array(*feature_cols).cast("array<double>")
    return array_to_vector(
        transform(values, lambda value: coalesce(finite(value), lit(MISSING_FEATURE)))
    )


def feature_values(feature_cols: Sequence[str]) -> Column:
    """Return the same values as ``feature_vector``, as an array column."""
    return array(
        *(
            coalesce(finite(col(name).cast("double")), lit(MISSING_FEATURE))
            for name in feature_cols
        )
    )


def with_score(predictions_df: DataFrame, score_col: str = SCORE) -> DataFrame:
    """Replace the three output columns of an MLlib classifier with the positive-class probability."""
    scored_df = predictions_df.withColumn(
        score_col, vector_to_array(col("probability"))[1]
    )
    return scored_df.drop("rawPrediction", "probability", "prediction")


class _FillValuesWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.fill_values.to_table().write.parquet(f"{path}/data")


class _FillValuesReader(DefaultParamsReader):
    def load(self, path: str) -> MedianImputerModel:
        model = super().load(path)
        model.fill_values = FillValues.from_table(
            self.sparkSession.read.parquet(f"{path}/data")
        )
        return model
