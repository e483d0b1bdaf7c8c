"""A persistent cache of fitted models, so that interrupted, rerun or extended jobs do not repeat completed fits."""

from __future__ import annotations

import hashlib
import json
import time
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from terrasift import filesystem
from terrasift.learning.estimators import EnsembleMixin
from terrasift.learning.learners import Learner

_METADATA_FILE = "fit.json"


@dataclass(frozen=True)
class FitKey:
    """Cache key covering every input that determines a fitted model.

    Training data is identified by row count and content checksum, which covers both the input and the split. Moving
    or rewriting a table keeps its cached fits valid, and changing a row invalidates only the fits trained on it.
    """

    n_rows: int
    checksum: str
    features: tuple[str, ...]
    learner: Learner
    seed: int

    def described(self) -> dict:
        # Normalize numbers so that 50 and 50.0 produce the same key.
        params = {
            name: _format_setting(value) for name, value in asdict(self.learner).items()
        }
        return {**asdict(self), "family": self.learner.family, "learner": params}

    def digest(self) -> str:
        return hashlib.sha256(
            json.dumps(self.described(), sort_keys=True).encode()
        ).hexdigest()[:32]


@dataclass(frozen=True)
class FitCache:
    """A directory of fitted ensembles that any number of jobs can share, including concurrently.

    Each attempt saves its model to a new subdirectory under its key and is committed by writing its metadata file.
    Nothing is overwritten, so completed fits remain usable if a job is interrupted at any point.
    """

    spark: SparkSession
    path: str

    @classmethod
    def of_output(cls, spark: SparkSession, output_dir: str | None) -> FitCache | None:
        """Return the cache at ``output_dir/fits``, or ``None`` if the job has no output directory to resume from."""
        return cls(spark, f"{output_dir.rstrip('/')}/fits") if output_dir else None

    def recall_or_fit(
        self, key: FitKey, fit_fn: Callable[[], EnsembleMixin]
    ) -> EnsembleMixin:
        """Return the cached model for ``key``. On a cache miss, call ``fit_fn`` and cache the result immediately."""
        if model_path := self.find(key):
            return key.learner.model_type.restore(model_path)

        start = time.monotonic()
        ensemble = fit_fn()
        self.record(key, ensemble, start)
        return ensemble

    def find(self, key: FitKey) -> str | None:
        """Return the path of the cached model for ``key``, or ``None`` if there is none."""
        metadata_paths = filesystem.glob(
            self.spark, f"{self.path}/{key.digest()}/*/{_METADATA_FILE}"
        )
        return (
            f"{min(metadata_paths).removesuffix(_METADATA_FILE)}ensemble"
            if metadata_paths
            else None
        )

    def record(self, key: FitKey, ensemble: EnsembleMixin, start: float) -> None:
        """Save a model and its metadata. ``start`` is the ``time.monotonic`` value from when the fit began."""
        attempt_dir = f"{self.path}/{key.digest()}/{uuid.uuid4().hex}"
        ensemble.save(f"{attempt_dir}/ensemble")
        metadata = {**key.described(), "seconds": round(time.monotonic() - start, 1)}
        filesystem.write_text(
            self.spark, f"{attempt_dir}/{_METADATA_FILE}", json.dumps(metadata)
        )

    def records(self) -> DataFrame:
        """Return one row per completed fit, with its key fields and duration in ``seconds``. Requires at least one fit."""
        return self.spark.read.json(f"{self.path}/*/*/{_METADATA_FILE}")


def _format_setting(value: float | str) -> str:
    return value if isinstance(value, str) else repr(float(value)).removesuffix(".0")
