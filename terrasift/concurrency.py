"""Concurrent execution of independent Spark actions with fail-fast cancellation."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor, as_completed, wait
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

_CANCEL_INTERVAL_SECONDS = 0.01


def run_together(
    spark: SparkSession, tasks: Sequence[Callable[[], Result]], at_once: int
) -> list[Result]:
    """Run ``tasks`` on up to ``at_once`` threads, starting them and returning their results in input order.

    The tasks' Spark jobs share a job tag. If a task fails or the caller is interrupted, pending tasks and tagged jobs
    are cancelled; other jobs in the session are unaffected. The first exception is raised once all tasks have stopped.
    """
    sc = spark.sparkContext
    tag = f"terrasift-{uuid.uuid4().hex}"

    def run_tagged(task: Callable[[], Result]) -> Result:
        sc.addJobTag(tag)
        return task()

    pool = ThreadPoolExecutor(at_once)
    futures = list[Future]()
    try:
        for task in tasks:
            # Each task needs its own copy of the local properties, which Spark uses to track the running query.
            futures.append(
                pool.submit(
                    copy_context().run,
                    inheritable_thread_target(spark)(run_tagged),
                    task,
                )
            )
        for future in as_completed(futures):
            future.result()
        return [future.result() for future in futures]
    finally:
        pool.shutdown(wait=False, cancel_futures=True)
        # Cancel repeatedly: cancellation only affects active jobs, and a model fit submits many short ones.
        while running := [future for future in futures if not future.done()]:
            sc.cancelJobsWithTag(tag)
            wait(running, _CANCEL_INTERVAL_SECONDS)
