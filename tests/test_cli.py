"""Tests for the command-line interface."""

import pytest

from terrasift import cli
from terrasift.learning.learners import BoostedTrees
from terrasift.plans.validation import evaluate_probe_set

pytestmark = pytest.mark.usefixtures("shared_session")


@pytest.fixture
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)


def test_report_is_printed_and_saved(spark, sample_dir, tmp_path, capsys):
    cli.main(
        [
            "top_similarity",
            "--data",
            sample_dir,
            "--output",
            str(tmp_path),
            "--set",
            "count=3",
        ]
    )
    assert "sim_earth" in capsys.readouterr().out
    assert spark.read.parquet(f"{tmp_path}/top_similarity").count() == 3


def test_job_preserves_unrelated_files_in_output_dir(sample_dir, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    cli.main(
        [
            "validate_catalog",
            "--data",
            sample_dir,
            "--output",
            str(tmp_path),
            "--show",
            "0",
        ]
    )
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "notes.txt",
        "validated_catalog",
    ]


def test_parses_options_as_json_and_merges_objects_into_defaults():
    options = cli.parse_job_options(
        evaluate_probe_set, ["threshold=0.3", 'learner={"max_depth": 3}']
    )
    assert options == {"threshold": 0.3, "learner": BoostedTrees(max_depth=3)}


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["--set", "size=3"], "no option 'size'; it has: count"),
        ([], "neither planet_export.parquet"),
    ],
)
def test_invalid_input_exits_with_error_message(tmp_path, capsys, arguments, message):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(["top_similarity", "--data", str(tmp_path), *arguments])
    assert exc_info.value.code != 0 and message in capsys.readouterr().err


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_tokens = capsys.readouterr().out.split()
    assert all(name in help_tokens for name in cli.find_jobs())
