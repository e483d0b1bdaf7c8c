"""Distribute this library to the executors so that their Python workers can import it."""

from __future__ import annotations

import io
import threading
import zipfile
from importlib import resources
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from terrasift import filesystem
from terrasift.workspace import new_scratch_path

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_shipping_lock = threading.Lock()


def ship_source(spark: SparkSession) -> None:
    """Send this library's source to the executors, once per application, so that it need not be installed there."""
    with _shipping_lock:
        if spark.sparkContext in _shipped_contexts:
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            pending = [("terrasift", resources.files("terrasift"))]
            while pending:
                name, entry = pending.pop()
                if entry.is_dir():
                    pending += [
                        (f"{name}/{child.name}", child) for child in entry.iterdir()
                    ]
                elif name.endswith(".py"):
                    archive.writestr(name, entry.read_bytes())
        zip_path = f"{new_scratch_path(spark, 'library')}.zip"
        filesystem.write_bytes(spark, zip_path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(filesystem.glob(spark, zip_path)[0])
        _shipped_contexts.add(spark.sparkContext)
