"""Tests that boosting caches rows on executors and fits the same model after cache loss. All rows are synthetic."""

import shutil
from pathlib import Path

import numpy as np
import pytest

from terrasift.learning import growth
from terrasift.learning.learners import BoostedTrees
from terrasift.learning.model import Classifier
from terrasift.learning.working_copies import WorkingCopy, discard
from tests.large_fits import FEATURES, collect_ordered_scores, make_large_dataset


def test_boosting_sends_rows_once_and_recovers_from_lost_or_stale_copies(
    spark, monkeypatch, tmp_path
):
    df = make_large_dataset(spark, monkeypatch)
    learner = BoostedTrees(5, 3, 0.3, subsample=0.8, n_partitions=3)
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    original_total = growth._total
    jobs = []
    faults_by_job = {}

    def list_copy_dirs():
        return [
            copy_dir
            for local_dir in local_dirs
            for copy_dir in Path(local_dir).glob("terrasift-rows-*/*")
        ]

    def back_up_copy():
        shutil.copytree(min(list_copy_dirs()), tmp_path / "earlier")

    def restore_stale_copy():
        shutil.rmtree(copy_dir := min(list_copy_dirs()))
        shutil.copytree(tmp_path / "earlier", copy_dir)

    def aggregate_with_faults(partial_sums):
        jobs.append(partial_sums)
        faults_by_job.get(len(jobs), list)()
        return original_total(partial_sums)

    initial_copy_dirs = list_copy_dirs()
    monkeypatch.setattr(growth, "_total", aggregate_with_faults)
    expected = collect_ordered_scores(Classifier.fit(df, FEATURES, learner).score(df))
    assert len(jobs) == 5 * 3 + 1

    jobs.clear()
    faults_by_job.update(
        {
            4: back_up_copy,
            9: restore_stale_copy,
            13: lambda: shutil.rmtree(min(list_copy_dirs())),
        }
    )
    monkeypatch.setattr(growth, "MIN_TASK_ROWS", 1)
    monkeypatch.setattr(growth, "MAX_DIRECT_RESULTS", 1)
    assert (
        collect_ordered_scores(Classifier.fit(df, FEATURES, learner).score(df))
        == expected
    )
    assert len(jobs) == 5 * 3 + 2 and list_copy_dirs() == initial_copy_dirs


def test_working_copy_access_is_exclusive(monkeypatch, tmp_path):
    monkeypatch.setenv("SPARK_LOCAL_DIRS", str(tmp_path))
    WorkingCopy.create("run", 0, [np.zeros(3)]).hand_on(1)
    acquired_copy = WorkingCopy.take("run", 0, range(2))
    acquired_copy.records()[0][:] = 7
    assert WorkingCopy.take("run", 0, range(2)) is None
    acquired_copy.hand_on(2)
    assert WorkingCopy.take("run", 0, range(2)) is None
    assert WorkingCopy.take("run", 0, range(3)).records()[0].tolist() == [7, 7, 7]


@pytest.mark.parametrize("n_bins", [32, 128])
def test_paired_feature_histograms_match_per_feature_histograms(n_bins):
    rng = np.random.default_rng(0)
    cells = (
        2 * rng.integers(n_bins, size=(3, 70_000)) + rng.integers(2, size=70_000)
    ).astype(np.uint8)
    weights = rng.integers(-9, 9, 70_000) / 4
    assert np.array_equal(
        growth._build_cell_histograms(cells, weights, n_bins),
        [np.bincount(feature_cells, weights) for feature_cells in cells],
    )


def test_many_split_and_few_split_paths_route_rows_identically(monkeypatch):
    rng = np.random.default_rng(0)
    cells = rng.integers(256, size=(2, 5000), dtype=np.uint8)
    slots = rng.integers(4, size=5000, dtype=np.uint8)
    step = growth._BoostingStep(0, 4, [(2, 0, 99, 0), (1, 1, 201, 1)], None)
    expected_slots = slots.copy()
    expected = growth._apply_splits(cells, expected_slots, step)
    monkeypatch.setattr(growth, "_MAX_COMPARED_CUTS", 0)
    assert np.array_equal(
        growth._apply_splits(cells, slots, step), expected
    ) and np.array_equal(slots, expected_slots)


def test_working_copy_is_memory_mapped_once_and_discard_truncates_open_files(
    monkeypatch, tmp_path
):
    monkeypatch.setenv("SPARK_LOCAL_DIRS", str(tmp_path))
    original_copy = WorkingCopy.create("mapped", 0, [np.zeros(3)])
    original_copy.records()[0][:] = 7
    original_copy.hand_on(1)
    monkeypatch.setattr(np, "load", None)
    reacquired_copy = WorkingCopy.take("mapped", 0, range(2))
    assert reacquired_copy.records()[0].tolist() == [7, 7, 7]
    with (reacquired_copy.folder / "0.npy").open("rb") as open_file:
        reacquired_copy.hand_on(2)
        discard("mapped")
        assert open_file.read() == b"" and not list(tmp_path.iterdir())
