"""Persist fitted models as JSON, so that later crawls are processed with exactly the same model as the first."""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import asdict, is_dataclass
from typing import Any, TypeVar, get_type_hints

import numpy as np
from pyspark.sql import SparkSession

from terrasift import filesystem

Model = TypeVar("Model")


def load_or_fit(
    spark: SparkSession,
    path: str | None,
    model_class: type[Model],
    fit: Callable[[], Model],
) -> Model:
    """Load the model from ``path`` if the file exists; otherwise call ``fit`` and save the result there.

    ``model_class`` is a dataclass of plain values, arrays and nested dataclasses. Without a path, nothing is saved.
    """
    if path and filesystem.exists(spark, path):
        return _deserialise(model_class, json.loads(filesystem.read_text(spark, path)))
    model = fit()
    if path:
        model_json = json.dumps(
            asdict(model),
            default=lambda array: {"object": array.tolist(), "dtype": str(array.dtype)},
        )
        filesystem.write_text(spark, path, model_json)
    return model


def _deserialise(target_type: type, data: Any) -> Any:
    if is_dataclass(target_type):
        return target_type(
            **{
                name: _deserialise(hint, data[name])
                for name, hint in get_type_hints(target_type).items()
            }
        )
    return np.array(**data) if target_type is np.ndarray else data
