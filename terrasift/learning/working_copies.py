"""Executor-local, mutable copies of partitions that keep rows and per-row state across Spark jobs.

Spark caches Python data immutably in the JVM and resends all of it to the worker for every task. Over the many short
jobs of a boosted fit, that costs as much as building the histograms. Instead, tasks write their partition to the
executor's scratch directory and memory-map it. A copy is only a cache and is rebuilt if it is missing.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid
from collections.abc import Iterable
from contextlib import suppress
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np

# Maximum number of memory-mapped records a worker caches between tasks. Each one holds a file descriptor.
MAX_CACHED_MMAPS = 256


class WorkingCopy(NamedTuple):
    """A directory of NumPy records to which ``n_steps`` steps of a run have been applied.

    A task acquires the directory by renaming it, and releases it under its new step count. Another attempt of the same
    task therefore never sees a partially updated copy.
    """

    folder: Path
    n_steps: int

    @classmethod
    def create(
        cls, run_id: str, partition_id: int, records: Iterable[np.ndarray]
    ) -> WorkingCopy:
        copy_dir = _get_partition_dir(run_id, partition_id) / uuid.uuid4().hex
        copy_dir.mkdir(parents=True)
        for index, record in enumerate(records):
            np.save(copy_dir / f"{index}.npy", record)
        return cls(copy_dir, 0)

    @classmethod
    def take(
        cls, run_id: str, partition_id: int, valid_steps: range
    ) -> WorkingCopy | None:
        """Acquire this executor's copy, or return None if it has none with a step count in ``valid_steps``."""
        partition_dir = _get_partition_dir(run_id, partition_id)
        for n_steps in reversed(valid_steps):
            try:
                return cls(
                    (partition_dir / f"after-{n_steps}").rename(
                        partition_dir / uuid.uuid4().hex
                    ),
                    n_steps,
                )
            except FileNotFoundError:
                continue
        return None

    def records(self) -> list[np.ndarray]:
        """Return the records as memory-mapped arrays. Writes to them persist in the copy."""
        mmap_cache = _get_mmap_cache(self.folder.parents[1].name)
        return [_mmap_record(path, mmap_cache) for path in self.folder.iterdir()]

    def hand_on(self, n_steps: int) -> None:
        """Release this copy for the next step, replacing any stale copies."""
        for stale_dir in self.folder.parent.glob("after-*"):
            _delete_copy(stale_dir)
        self.folder.rename(self.folder.with_name(f"after-{n_steps}"))


def new_run_id() -> str:
    return uuid.uuid4().hex


def discard(run_id: str) -> None:
    """Delete a run's copies on this executor. Copies that no task cleans up are removed when the application ends."""
    for run_dir in _get_run_dirs(run_id):
        with suppress(FileNotFoundError):
            acquired_dir = run_dir.rename(
                run_dir.with_name(f"{run_dir.name}-{uuid.uuid4().hex}")
            )
            for released_dir in list(acquired_dir.glob("*/after-*")):
                _delete_copy(released_dir)
            shutil.rmtree(acquired_dir, ignore_errors=True)
    _get_mmap_cache.cache_clear()


@lru_cache(maxsize=1)
def _get_mmap_cache(run_folder: str) -> dict[tuple[int, int], np.ndarray]:
    """Return this worker's cache of memory-mapped records. Only the latest run's cache is retained."""
    return {}


def _mmap_record(
    path: Path, mmap_cache: dict[tuple[int, int], np.ndarray]
) -> np.ndarray:
    """Memory-map a record. New mappings fault on every page, so they are cached by inode, which survives renames."""
    file_stat = path.stat()
    if (cache_key := (file_stat.st_dev, file_stat.st_ino)) in mmap_cache:
        return mmap_cache[cache_key]
    record = np.asarray(np.load(path, mmap_mode="r+"))
    if len(mmap_cache) < MAX_CACHED_MMAPS:
        mmap_cache[cache_key] = record
    return record


def _delete_copy(released_dir: Path) -> None:
    """Acquire and delete a copy. Files are truncated first to free their disk space even if they are still mapped."""
    with suppress(FileNotFoundError):
        acquired_dir = released_dir.rename(released_dir.with_name(uuid.uuid4().hex))
        for path in acquired_dir.iterdir():
            os.truncate(path, 0)
        shutil.rmtree(acquired_dir)


def _get_run_dirs(run_id: str) -> list[Path]:
    local_dirs = os.environ.get("SPARK_LOCAL_DIRS") or tempfile.gettempdir()
    return [
        Path(local_dir, f"terrasift-rows-{run_id}")
        for local_dir in local_dirs.split(",")
    ]


def _get_partition_dir(run_id: str, partition_id: int) -> Path:
    run_dirs = _get_run_dirs(run_id)
    return run_dirs[partition_id % len(run_dirs)] / str(partition_id)
