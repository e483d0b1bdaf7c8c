"""Spark session configuration tuned for these jobs. The jobs also run on any other session."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_BLOCKING_CLEANUP_SETTING = "spark.cleaner.referenceTracking.blocking"

# Boosting runs thousands of tiny stages, each allocating a full block to broadcast its task. A blocking ContextCleaner
# cannot keep up, and because each removal scans all blocks, every job slows down as the backlog grows.
MANY_JOBS_SETTINGS = {
    "spark.broadcast.blockSize": "256k",
    _BLOCKING_CLEANUP_SETTING: "false",
}

DEFAULT_SETTINGS = {
    **MANY_JOBS_SETTINGS,
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # The JVM does not JIT-compile larger methods, which codegen would emit for a catalogue with many extra columns.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording a Python call site for every column expression makes wide projections slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "terrasift",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def tuned_for_many_jobs(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply any ``MANY_JOBS_SETTINGS`` that the application has not set. They do not affect results.

    This is a no-op for sessions from ``build_session``, which already sets them all.
    """
    jvm_context = spark.sparkContext._jsc.sc()
    conf = jvm_context.conf()
    cleaner = jvm_context.cleaner()
    unset_keys = [key for key in MANY_JOBS_SETTINGS if not conf.contains(key)]

    def sync_cleaner_setting() -> None:
        """Update the ContextCleaner via reflection, since it only reads its setting at application startup."""
        if _BLOCKING_CLEANUP_SETTING in unset_keys and cleaner.isDefined():
            field = cleaner.get().getClass().getDeclaredField("blockOnCleanupTasks")
            field.setAccessible(True)
            field.setBoolean(
                cleaner.get(), conf.getBoolean(_BLOCKING_CLEANUP_SETTING, True)
            )

    try:
        for key in unset_keys:
            conf.set(key, MANY_JOBS_SETTINGS[key])
        sync_cleaner_setting()
        yield
    finally:
        for key in unset_keys:
            conf.remove(key)
        sync_cleaner_setting()
