"""Tests for parsing and loading landed CSV files. The malformed lines and HTML error page are synthetic."""

import csv
import io

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, transform

from terrasift.functions import csv_text
from terrasift.plans import ingestion, ingestion_sql, reporting
from terrasift.sources.landed_csv import LandedCsv, read_lines
from terrasift.sources.schemas import CATALOG_CSV_LINES, PLANET_CATALOG
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    frame,
    session_settings,
    collect_tuples,
    write_rows,
)


def make_landed_csv(spark, *files):
    rows = [
        (file_id, line_no, text)
        for file_id, lines in enumerate(files)
        for line_no, text in enumerate(lines, start=1)
    ]
    return LandedCsv(
        frame(spark, "file_id bigint, line_no bigint, line_text string", rows),
        PLANET_CATALOG,
    )


def format_csv_line(fields, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
    return buffer.getvalue()


@settings(max_examples=6, deadline=None, derandomize=True)
@given(
    records=st.lists(
        st.lists(st.text('a,"" \\$1é\u2028', max_size=6), min_size=1, max_size=5),
        min_size=40,
    )
)
def test_fields_round_trip_through_stdlib_csv_writer(spark, records):
    lines = [
        (format_csv_line(record, quoting),)
        for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL)
        for record in records
    ]
    fields = csv_text.split_fields(col("line"))
    parsed = frame(spark, "line string", lines).select(
        transform(fields, csv_text.unquote), csv_text.has_unclosed_quote(fields)
    )
    assert collect_tuples(parsed) == [(record, False) for record in records * 2]


def test_values_are_cast_by_column_name(spark):
    landed_csv = make_landed_csv(
        spark,
        [
            "\ufeffttv_flag,other,pl_name,pl_rade",
            '1.0,x," a, ""b""", 2e0 ',
            "1.5,x,NA,1d",
            '"-0",x,"",1e999',
            "7",
        ],
        ["pl_name", '5" disc'],
    )
    assert sorted(
        collect_tuples(landed_csv.records(["pl_name", "pl_rade", "ttv_flag"]))
    ) == [
        (0, 2, ' a, "b"', 2.0, 1),
        (0, 3, None, None, None),
        (0, 4, None, None, 0),
        (0, 5, None, None, 7),
        (1, 2, '5" disc', None, None),
    ]


def test_malformed_lines_and_files_are_rejected_with_reason(spark):
    landed_csv = make_landed_csv(
        spark,
        ["pl_name,hostname", "a,b,", 'a,"b""', "", "a,b"],
        ["<html>", "", "Try later"],
    )
    assert sorted(collect_tuples(landed_csv.rejected())) == [
        (0, 2, "a,b,", "too_many_fields"),
        (0, 3, 'a,"b""', "unclosed_quote"),
        (1, 1, "<html>", "no_usable_header"),
        (1, 3, "Try later", "no_usable_header"),
    ]
    assert collect_tuples(landed_csv.records(["pl_name"])) == [(0, 5, "a")]


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    files = {
        "a.csv": ["pl_name", *(f"a{n}" if n % 9 else "" for n in range(3000))],
        "b.csv": ["pl_name,x", "b,1"],
    }
    (tmp_path / "catalog_csv_lines").mkdir()
    for name, lines in files.items():
        (tmp_path / "catalog_csv_lines" / name).write_bytes("\r\n".join(lines).encode())
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        rows = sorted(
            collect_tuples(read_lines(spark, str(tmp_path), CATALOG_CSV_LINES))
        )
    lines_by_file = [
        [row[1:] for row in rows if row[0] == file_id]
        for file_id in {row[0] for row in rows}
    ]
    assert sorted(lines_by_file) == [
        list(enumerate(lines, start=1)) for lines in files.values()
    ]


def test_ingestion_is_idempotent_and_loads_or_rejects_every_data_line(
    spark, sample_dir, tmp_path
):
    ingestion.ingest_catalog_csv(spark, sample_dir, str(tmp_path))
    records = ingestion.ingest_catalog_csv(spark, sample_dir, str(tmp_path))
    rejects = spark.read.parquet(f"{tmp_path}/catalog_records/outcome=rejected").where(
        "line_no > 1"
    )
    lines = read_lines(spark, sample_dir, CATALOG_CSV_LINES).where(
        "line_no > 1 AND line_text <> ''"
    )
    actual, expected = (
        collect_tuples(df.select("file_id", "line_no"))
        for df in (records.unionByName(rejects, True), lines)
    )
    assert_same_rows(actual, expected)


def load_with_inferred_schema(spark, data_dir, *files):
    rows = [
        (file_id, line_no, text)
        for file_id, lines in enumerate(files)
        for line_no, text in enumerate(lines, start=1)
    ]
    write_rows(
        data_dir,
        CATALOG_CSV_LINES,
        (dict(zip(CATALOG_CSV_LINES.columns, row)) for row in rows),
    )
    cells = ingestion.load_csv_inferred_types(spark, str(data_dir), f"{data_dir}/out")
    assert_matches_sql(cells, ingestion_sql.TYPED_CELLS, data_dir)
    return spark.read.parquet(f"{data_dir}/out/inferred_records").orderBy(
        "file_id", "line_no"
    )


def test_types_widen_across_files_and_are_reinferred_on_rerun(spark, tmp_path):
    integer_file = [
        "pl_name,whole,real,text,gap,huge,own,whole",
        'a, +7 ,1,007,1,1,"9007199254740993",ignored',
    ]
    double_file = [
        "text,real,pl_name,whole,gap,huge",
        "1.50,2.5,b,-8,NA,9223372036854775808",
        "2,1e999,c,9",
    ]
    string_file = ["pl_name,text", "d, <0.5", 'e,"cut']
    files_without_records = [["pl_name,whole,unseen"], ["whole,other", "words,words"]]
    output = load_with_inferred_schema(
        spark, tmp_path, integer_file, double_file, string_file, *files_without_records
    )
    records = output.where("outcome = 'loaded'").select(
        "whole", "real", "text", "gap", "huge", "own", "unseen"
    )
    assert (
        " ".join(dtype for _, dtype in records.dtypes)
        == "bigint double string double double bigint double"
    )
    assert collect_tuples(records) == [
        (7, 1.0, "007", 1.0, 1.0, 2**53 + 1, None),
        (-8, 2.5, "1.50", None, 2.0**63, None, None),
        (9, None, "2", None, None, None, None),
        (None, None, " <0.5", None, None, None, None),
    ]
    reasons = [row.reason for row in output.where("outcome = 'rejected'").collect()]
    assert (
        reasons == ["unclosed_quote", "no_usable_header", "no_usable_header"]
        and "other" not in output.columns
    )

    rerun = load_with_inferred_schema(spark, tmp_path, ["pl_name,text", "a,1"])
    assert rerun.drop("line_text", "reason", "outcome").dtypes[2:] == [
        ("pl_name", "string"),
        ("text", "bigint"),
    ]
    assert load_with_inferred_schema(spark, tmp_path, ["<html>"]).count() == 1


def test_schema_inference_handles_conflicting_and_special_column_names(spark, tmp_path):
    output = load_with_inferred_schema(
        spark, tmp_path, ["pl_name,PL_NAME,file_id,Outcome,,a.b `c`", "1,2,3,4,5,6"]
    )
    assert output.columns[2:8] == [
        "pl_name",
        "PL_NAME_2",
        "file_id_2",
        "Outcome_2",
        "_2",
        "a.b `c`",
    ]
    assert output.first()[:8] == (0, 2, 1, 2, 3, 4, 5, 6)


def test_republishing_overwrites_table_and_writes_quality_check_results(
    spark, sample_dir, awkward_dir, tmp_path
):
    reporting.publish_fact_view(spark, awkward_dir, str(tmp_path))
    n_facts = reporting.publish_fact_view(spark, sample_dir, str(tmp_path)).count()
    assert spark.catalog.getTable("fact_mesures_planet").tableType == "VIEW"
    assert (
        spark.table("dataframefinal").count()
        == spark.table("fact_mesures_planet").count()
        == n_facts
    )
    assert_same_rows(
        collect_tuples(spark.read.parquet(f"{tmp_path}/fact_test_results")),
        collect_tuples(reporting.fact_not_null_checks(spark, sample_dir)),
    )
