"""Simulate executor loss in a local session by dropping shuffle outputs and cached blocks."""

import threading
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

_POLL_SECONDS = 0.005


def simulate_executor_loss(spark):
    """Drop all shuffle outputs and cached blocks (local mode has one executor). Inputs and the shared folder remain."""
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, False)


@contextmanager
def losing_executors(spark, every_jobs=3):
    """While the block runs, simulate executor loss each time another ``every_jobs`` Spark jobs have started."""
    get_job_count = spark.sparkContext._jsc.sc().dagScheduler().numTotalJobs
    stop_event = threading.Event()

    def inject_failures():
        next_failure_at = get_job_count() + every_jobs
        n_failures = 0
        while not stop_event.wait(_POLL_SECONDS):
            if get_job_count() >= next_failure_at:
                simulate_executor_loss(spark)
                next_failure_at = get_job_count() + every_jobs
                n_failures = n_failures + 1
        return n_failures

    with ThreadPoolExecutor(1) as pool:
        failure_count_future = pool.submit(inject_failures)
        try:
            yield
        finally:
            stop_event.set()
    assert failure_count_future.result(), "the block ended before any executor was lost"
