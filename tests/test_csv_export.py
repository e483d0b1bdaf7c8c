"""CSV export evaluates its input once and still detects rows missing on read-back."""

import pytest

from terrasift.sources import csv_export
from tests.helpers import assert_same_rows, frame, collect_tuples, with_read_count

SCHEMA = "t string, x double"
ROWS = [("twice", 1.0), ("twice", 1.0), ("two\nlines", None), (None, None)]


def test_export_evaluates_input_once(spark, tmp_path):
    df, n_read = with_read_count(frame(spark, SCHEMA, ROWS))
    assert_same_rows(
        collect_tuples(csv_export.export_csv(df, str(tmp_path), "csv")), ROWS
    )
    assert n_read.value == len(ROWS)


def test_empty_export_overwrites_previous_export(spark, tmp_path):
    df = frame(spark, SCHEMA, ROWS)
    for empty_df in (
        frame(spark, SCHEMA, []),
        df.limit(0),
        df.repartition(2).where("x > rand() + 1").distinct(),
    ):
        csv_export.export_csv(df, str(tmp_path), "csv")
        assert csv_export.export_csv(empty_df, str(tmp_path), "csv").isEmpty()


def test_raises_on_read_back_row_count_mismatch(spark, tmp_path, monkeypatch):
    original_read = csv_export.read_csv_export
    monkeypatch.setattr(
        csv_export, "read_csv_export", lambda *args: original_read(*args).limit(3)
    )
    with pytest.raises(
        RuntimeError, match="4 rows were written .* but 3 were read back"
    ):
        csv_export.export_csv(frame(spark, SCHEMA, ROWS), str(tmp_path), "csv")
