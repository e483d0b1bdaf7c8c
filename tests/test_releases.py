"""Fact view releases are atomic for readers, even when a load fails. The planet data is synthetic."""

import threading

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from terrasift.operators.profiling import NullCountObserver, run_not_null_checks
from terrasift.plans import reporting
from terrasift.sources.landed_csv import LandedCsv
from terrasift.sources.releases import Release, create_or_alter_view
from terrasift.sources.schemas import HOST_SPECTYPES, PLANET_CATALOG, REPORT_CSV_LINES
from terrasift.sources.tables import write_table
from tests.helpers import EARTH, assert_same_rows, frame, collect_tuples, write_rows


def write_report_lines(data_dir, *names):
    lines = enumerate(["pl_name,hostname", *(f"{name},Sun" for name in names)], start=1)
    write_rows(
        data_dir,
        REPORT_CSV_LINES,
        [
            {"file_id": 1, "line_no": line_no, "line_text": text}
            for line_no, text in lines
        ],
    )


def get_published_planets(spark):
    return sorted(row.nom_planete for row in spark.table(reporting.FACT_VIEW).collect())


def test_failed_load_keeps_previous_release_and_retry_succeeds(
    spark, tmp_path, monkeypatch
):
    data_dir = str(tmp_path)
    output_dir = f"{tmp_path}/the team's mart"
    write_report_lines(tmp_path, "old")
    previous_df = reporting.publish_fact_view(spark, data_dir, output_dir)
    write_report_lines(tmp_path, "a", "b")
    original_parsed = LandedCsv.parsed
    failing_col = when(col("pl_name") == "b", raise_error("disk full")).otherwise(
        col("pl_name")
    )

    with monkeypatch.context() as patch, pytest.raises(
        PySparkException, match="disk full"
    ):
        patch.setattr(
            LandedCsv,
            "parsed",
            lambda self: original_parsed(self).withColumn("pl_name", failing_col),
        )
        reporting.publish_fact_view(spark, data_dir, output_dir)
    assert get_published_planets(spark) == ["old"]
    with monkeypatch.context() as patch, pytest.raises(AttributeError, match="go_live"):
        patch.delattr(Release, "go_live")
        reporting.switch_fact_release(spark, data_dir, output_dir, "reports")
    assert (
        get_published_planets(spark) == ["old"]
        and spark.table("dataframefinal_staged").count() == 2
    )

    reporting.switch_fact_release(spark, data_dir, output_dir, "reports")
    assert get_published_planets(spark) == ["a", "b"] and not spark.catalog.tableExists(
        "dataframefinal_staged"
    )
    assert previous_df.first().nom_planete == "old"


def test_audit_reports_staged_and_live_counts_before_and_after_switch(spark, tmp_path):
    def switch_release(*planets):
        write_rows(
            tmp_path,
            PLANET_CATALOG,
            [{**EARTH, "pl_name": name, "hostname": host} for name, host in planets],
        )
        audit = reporting.switch_fact_release(spark, str(tmp_path), f"{tmp_path}/out")
        assert audit.count() == 12
        return {
            row[0]: row[2:]
            for row in collect_tuples(audit.where("column_name = 'nom_etoile_hote'"))
        }

    write_rows(tmp_path, HOST_SPECTYPES, [])
    spark.sql(f"DROP VIEW IF EXISTS {reporting.FACT_VIEW}")
    empty_stats = (0, 0, 0, True)
    first_stats = (1, 1, 0, True)
    second_stats = (4, 2, 1, False)
    assert switch_release(("old", "Sun")) == {
        "staged": first_stats,
        "live_before": empty_stats,
        "live_after": first_stats,
    }
    audit = switch_release(("a", "Sun"), ("b", "Sun"), ("c", "sun "), ("d", None))
    assert audit == {
        "staged": second_stats,
        "live_before": first_stats,
        "live_after": second_stats,
    }
    assert get_published_planets(spark) == ["a", "b", "c", "d"]
    observed_df = spark.read.parquet(f"{tmp_path}/out/fact_null_counts")
    expected_df = run_not_null_checks(
        spark.table(reporting.FACT_VIEW), reporting.FACT_COLUMNS
    ).drop("passed")
    assert_same_rows(collect_tuples(observed_df), collect_tuples(expected_df))
    with pytest.raises(ValueError, match="unknown source"):
        reporting.switch_fact_release(spark, str(tmp_path), source="elsewhere")


def test_release_switch_is_atomic_for_concurrent_readers(spark, tmp_path):
    def publish_release(version):
        stored_df = write_table(
            spark.range(0, 40, 1, 4).select(lit(version).alias("n")),
            str(tmp_path),
            str(version),
        )
        Release.stage("counted", stored_df, f"{tmp_path}/{version}").go_live()
        create_or_alter_view(spark, "counted_view", "SELECT n FROM counted")

    publish_release(0)
    publisher = threading.Thread(
        target=lambda: [publish_release(version) for version in range(1, 6)]
    )
    publisher.start()
    snapshots = []
    while publisher.is_alive():
        snapshots.append(collect_tuples(spark.table("counted_view")))
    assert snapshots and all(rows == rows[:1] * 40 and rows for rows in snapshots)
    spark.catalog.refreshTable("counted")
    assert spark.table("counted_view").first().n == 5


def test_release_rejects_schema_mismatch_and_managed_tables(spark, tmp_path):
    df = write_table(spark.range(3), str(tmp_path), "numbers")
    Release.stage("numbers", df, f"{tmp_path}/numbers").go_live()
    with pytest.raises(ValueError, match="other columns"):
        Release.stage("numbers", df.toDF("other"), f"{tmp_path}/other").go_live()
    df.write.saveAsTable("managed_numbers")
    with pytest.raises(ValueError, match="not an external table"):
        Release.stage("managed_numbers", df, f"{tmp_path}/other").go_live()
    assert spark.table("numbers").count() == spark.table("managed_numbers").count() == 3


def test_publish_runs_not_null_checks_without_rereading_output(
    spark, tmp_path, monkeypatch
):
    original_stage = Release.stage
    monkeypatch.setattr(
        Release,
        "stage",
        lambda table, df, path: original_stage(table, df, f"{tmp_path}/nothing"),
    )
    for names in ([], ["a", "", 'too,"many"']):
        write_report_lines(tmp_path, *names)
        assert reporting.publish_fact_view(
            spark, str(tmp_path), f"{tmp_path}/out"
        ).isEmpty()
        results = spark.read.parquet(f"{tmp_path}/out/fact_test_results")
        assert_same_rows(
            collect_tuples(results),
            collect_tuples(reporting.fact_not_null_checks(spark, str(tmp_path))),
        )
    assert ("nom_planete", 2, 1, False) in collect_tuples(results)


@pytest.mark.parametrize(
    "rows", [[], [(1,), (None,), (None,), (2,)]], ids=["empty", "gaps"]
)
def test_observed_null_counts_match_full_scan_after_shuffle(spark, tmp_path, rows):
    distinct_df = write_table(
        frame(spark, "x int", rows), str(tmp_path), "in"
    ).distinct()
    observer = NullCountObserver(distinct_df, {"x": "x"})
    stored_df = write_table(observer.rows, str(tmp_path), "out")
    assert collect_tuples(observer.checks()) == collect_tuples(
        run_not_null_checks(stored_df, ["x"])
    )
