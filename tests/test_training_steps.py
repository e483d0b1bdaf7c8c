"""Tests that a training job runs its independent final steps concurrently."""

from threading import Barrier

from terrasift.learning import reports
from terrasift.learning.learners import BoostedTrees
from terrasift.learning.model import HabitabilityModel
from terrasift.plans import training


def test_model_and_reports_are_written_concurrently(
    spark, sample_dir, tmp_path, monkeypatch
):
    start_barrier = Barrier(3, timeout=60)

    def wrap_with_barrier(step):
        return lambda *args: (start_barrier.wait(), step(*args))[1]

    for target, name in [
        (HabitabilityModel, "save"),
        (reports, "metrics_report"),
        (reports, "class_report"),
    ]:
        monkeypatch.setattr(target, name, wrap_with_barrier(getattr(target, name)))
    assert (
        training.train_compact_model(
            spark, sample_dir, str(tmp_path), BoostedTrees(1, 1)
        ).count()
        == 400
    )
    output_names = {path.name for path in tmp_path.iterdir()}
    assert {
        "model",
        "thresholds",
        "metrics",
        "classification_report",
        "fold_summary",
    } <= output_names
