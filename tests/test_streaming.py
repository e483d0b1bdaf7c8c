"""Streaming jobs produce the same result regardless of batching, late files, restarts or a mid-batch crash."""

import os
import random
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from terrasift import filesystem
from terrasift.plans import ingestion_sql
from terrasift.sources.landed_csv import get_rejected_lines
from terrasift.sources.schemas import (
    CATALOG_CSV_LINES,
    CATALOG_REVISIONS,
    MODEL_RUNS,
    MODEL_SCORES,
)
from terrasift.sources.stores import AppendTable, SeenKeyIndex
from terrasift.streaming import (
    ingestion,
    monitoring,
    monitoring_sql,
    revisions,
    revisions_sql,
)
from terrasift.streaming.runner import CheckpointMismatchError, Pace
from tests.awkward_tables import START_TIME
from tests.helpers import assert_matches_sql, collect_tuples, write_rows

STREAMS = {
    revisions.stream_distinct_revisions: (
        CATALOG_REVISIONS,
        revisions_sql.REVISION_HISTORY,
    ),
    revisions.stream_latest_revisions: (
        CATALOG_REVISIONS,
        revisions_sql.LATEST_REVISIONS,
    ),
    revisions.stream_not_null_checks: (
        CATALOG_REVISIONS,
        revisions_sql.DAILY_NOT_NULL_RESULTS,
    ),
    revisions.stream_enrich_revisions: (
        CATALOG_REVISIONS,
        revisions_sql.ENRICHED_REVISIONS,
    ),
    monitoring.stream_daily_metrics: (MODEL_SCORES, monitoring_sql.DAILY_METRICS),
    ingestion.stream_ingest_catalog_csv: (
        CATALOG_CSV_LINES,
        ingestion_sql.CATALOG_RECORDS,
    ),
}


def split_into_deliveries(rows):
    """Split rows into three random batches, keeping the lines of each CSV file together."""
    rng = random.Random(4)
    batches = [[], [], []]
    for row in rows:
        batches[row.get("file_id", rng.randrange(3)) % 3].append(row)
    return batches


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_stream_resumes_without_data_loss_or_duplicates(
    spark, awkward_dir, tmp_path, monkeypatch, job
):
    table, expected_sql = STREAMS[job]
    data_dir = f"{tmp_path}/data"
    output_dir = f"{tmp_path}/out"
    shutil.copytree(
        awkward_dir, data_dir, ignore=shutil.ignore_patterns(f"{table.name}.parquet")
    )
    first_batch, second_batch, late_batch = split_into_deliveries(
        pq.read_table(f"{awkward_dir}/{table.name}.parquet").to_pylist()
    )

    write_rows(data_dir, table, first_batch, part=0)
    job(spark, data_dir, output_dir)

    original_write_text = filesystem.write_text

    def crash_after_first_commit(*args):
        original_write_text(*args)
        raise OSError("power cut")

    write_rows(data_dir, table, second_batch, part=1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(filesystem, "write_text", crash_after_first_commit)
        job(spark, data_dir, output_dir)

    write_rows(data_dir, table, late_batch, part=2)
    os.utime(f"{data_dir}/{table.name}.parquet/part-2.parquet", (1e9, 1e9))
    write_rows(data_dir, table, [], part=3)
    assert_matches_sql(
        job(spark, data_dir, output_dir, Pace(files_per_batch=1)),
        expected_sql,
        data_dir,
    )


def test_raw_csv_files_are_ingested_incrementally(spark, tmp_path):
    landing_dir = tmp_path / "catalog_csv_lines"
    landing_dir.mkdir()

    def ingest_and_collect():
        records = ingestion.stream_ingest_catalog_csv(
            spark, str(tmp_path), f"{tmp_path}/out"
        )
        return sorted(collect_tuples(records.select("pl_name", "pl_rade", "line_no")))

    assert ingest_and_collect() == []
    (landing_dir / "one.csv").write_text("pl_name,pl_rade\na,1\n\nb,2\n")
    assert ingest_and_collect() == [("a", 1, 2), ("b", 2, 4)]
    # The truncated line is synthetic test data.
    (landing_dir / "two.csv").write_text('pl_rade,pl_name\n4,"cut\n3,c\n')
    assert ingest_and_collect() == [("a", 1, 2), ("b", 2, 4), ("c", 3, 3)]
    rejected_df = get_rejected_lines(
        AppendTable(spark, f"{tmp_path}/out/streamed_records").read()
    )
    assert collect_tuples(rejected_df.select("line_text", "reason")) == [
        ('4,"cut', "unclosed_quote")
    ]


def test_stream_without_input_files_returns_empty_table(spark, tmp_path):
    (tmp_path / "catalog_revisions.parquet").mkdir()
    assert revisions.stream_distinct_revisions(spark, str(tmp_path)).isEmpty()


def make_revision(revision_id, **overrides):
    defaults = {
        "revised_at": START_TIME,
        "received_at": START_TIME,
        "is_retracted": False,
        "pl_name": "P",
    }
    return {"revision_id": revision_id, **defaults, **overrides}


def test_restart_fails_when_only_output_or_only_checkpoint_exists(spark, tmp_path):
    write_rows(tmp_path, CATALOG_REVISIONS, [make_revision(1)], part=0)
    revisions.stream_distinct_revisions(spark, str(tmp_path), f"{tmp_path}/out")
    write_rows(tmp_path, CATALOG_REVISIONS, [make_revision(2)], part=1)
    for subdir, message in (
        ("revision_history", "was not written from"),
        ("revision_history_checkpoint", "is gone"),
    ):
        shutil.copytree(
            f"{tmp_path}/out/{subdir}", f"{tmp_path}/only_{subdir}/{subdir}"
        )
        with pytest.raises(CheckpointMismatchError, match=message):
            revisions.stream_distinct_revisions(
                spark, str(tmp_path), f"{tmp_path}/only_{subdir}"
            )


@pytest.mark.parametrize("column", ["is_retracted", "hostname"])
def test_stream_fails_on_file_with_missing_column(spark, tmp_path, column):
    write_rows(tmp_path, CATALOG_REVISIONS, [make_revision(1)], part=0)
    source_dir = tmp_path / "catalog_revisions.parquet"
    pq.write_table(
        pq.read_table(source_dir).drop_columns(column), source_dir / "part 1.parquet"
    )
    with pytest.raises(
        StreamingQueryException, match=f"1.parquet lacks required columns: {column}"
    ):
        revisions.stream_not_null_checks(spark, str(tmp_path))


def test_stream_fails_on_null_in_non_nullable_column(spark, tmp_path):
    write_rows(
        tmp_path,
        CATALOG_REVISIONS,
        [make_revision(1), make_revision(2, is_retracted=None)],
    )
    with pytest.raises(StreamingQueryException, match="has nulls in is_retracted"):
        revisions.stream_latest_revisions(spark, str(tmp_path))


def test_seen_key_index_reads_few_files_and_detects_late_duplicates(spark, tmp_path):
    index = SeenKeyIndex(spark, str(tmp_path), "id")
    for batch_id in range(17):
        assert len(index.before(batch_id).inputFiles()) == batch_id.bit_count()
        index.add(spark.range(10 * batch_id, 10 * batch_id + 10), batch_id)
    assert sorted(collect_tuples(index.before(17))) == [(key,) for key in range(170)]
    late_df = spark.range(-1, 1).union(spark.range(169, 171))
    assert sorted(collect_tuples(index.unseen(late_df, 17))) == [(-1,), (170,)]
    assert sorted(collect_tuples(index.unseen(late_df, 16))) == [(-1,), (169,), (170,)]


def test_daily_metrics_batch_writes_only_affected_days(spark, tmp_path):
    def make_score(day):
        defaults = {
            "model_id": 1,
            "stage": "test",
            "repeat_no": 0,
            "row_id": 1,
            "pt_habitable": 1,
            "score": 0.9,
        }
        return {"score_id": day, "scored_at": START_TIME.replace(day=day), **defaults}

    write_rows(tmp_path, MODEL_RUNS, [])
    for part, days in enumerate([(1, 2, 3), (2,)]):
        write_rows(tmp_path, MODEL_SCORES, map(make_score, days), part)
        daily_metrics = monitoring.stream_daily_metrics(
            spark, str(tmp_path), f"{tmp_path}/out"
        )
    assert sorted(
        collect_tuples(daily_metrics.selectExpr("day(scored_day)", "tp"))
    ) == [(1, 1), (2, 2), (3, 1)]
    assert (
        AppendTable(spark, f"{tmp_path}/out/daily_metrics/changes").read([1]).count()
        == 1
    )
