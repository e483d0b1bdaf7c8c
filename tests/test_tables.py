"""Tests for input readers, result table storage and scratch space."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    raise_error,
    spark_partition_id,
    when,
)

from terrasift import workspace
from terrasift.plans.catalog import validate_catalog
from terrasift.plans.enrichment import (
    build_learning_export,
    enrich_catalog,
    get_enriched_table,
)
from terrasift.plans.features import build_feature_table
from terrasift.sources.csv_export import export_csv
from terrasift.sources.schemas import (
    DOUBLE,
    HOST_SPECTYPES,
    INT,
    PLANET_CATALOG,
    STRING,
    TableSpec,
)
from terrasift.sources.stores import AppendTable, SnapshotTable, UpsertTable
from terrasift.sources.tables import MissingColumnsError, read_table
from tests.helpers import assert_same_rows, frame, collect_tuples, write_rows

STARS_TABLE = TableSpec(
    "stars",
    {"name": STRING, "mass": DOUBLE, "planets": INT},
    {"mass": ("mass", "Mass_(kg)")},
)


def test_csv_columns_are_resolved_by_name_and_cast(spark, tmp_path):
    (tmp_path / "stars.csv").write_text(
        'PLANETS,Mass_(kg),name,a.note\n2.0,1e3,"a, ""b""",x\nNA,<0.5,None,N/A\n'
    )
    stars_df = read_table(spark, str(tmp_path), STARS_TABLE, keep_extra=True)
    assert stars_df.dtypes == [
        ("name", "string"),
        ("mass", "double"),
        ("planets", "int"),
        ("a.note", "string"),
    ]
    assert collect_tuples(stars_df) == [
        ('a, "b"', 1000.0, 2, "x"),
        (None, None, None, None),
    ]


def test_extra_csv_columns_infer_narrowest_type_across_files(spark, tmp_path):
    (tmp_path / "stars.csv").mkdir()
    for name, line in (("a", "1,1,1,1,1"), ("b", "-2,2.5,x,NA,99999999999999999999")):
        (tmp_path / "stars.csv" / name).write_text(
            f"name,mass,planets,whole,a.real,text,gap,huge\n{name},1,1,{line}\n"
        )
    stars_df = (
        read_table(spark, str(tmp_path), STARS_TABLE, keep_extra=True)
        .orderBy("name")
        .drop(*STARS_TABLE.columns)
    )
    assert [dtype for _, dtype in stars_df.dtypes] == [
        "bigint",
        "double",
        "string",
        "double",
        "double",
    ]
    assert collect_tuples(stars_df) == [
        (1, 1.0, "1", 1.0, 1.0),
        (-2, 2.5, "x", None, 1e20),
    ]


def test_errors_name_missing_tables_and_columns(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="stars.parquet"):
        read_table(spark, str(tmp_path), STARS_TABLE)
    spark.range(1).toDF("mass").write.parquet(f"{tmp_path}/stars.parquet")
    with pytest.raises(
        MissingColumnsError, match="stars lacks required columns: name, planets"
    ):
        read_table(spark, str(tmp_path), STARS_TABLE)


def test_enrichment_preserves_extra_columns_and_overwrites_on_rerun(
    spark, sample_dir, tmp_path
):
    planet_df = read_table(spark, sample_dir, PLANET_CATALOG).limit(1)
    with_notes_df = planet_df.withColumn("sy.note", explode(lit(["x", "x", "y"])))
    with_notes_df.write.parquet(f"{tmp_path}/planet_catalog.parquet")
    write_rows(tmp_path, HOST_SPECTYPES, [])
    enrich_catalog(spark, sample_dir, f"{tmp_path}/out")
    enrich_catalog(spark, str(tmp_path), f"{tmp_path}/out")
    assert sorted(
        collect_tuples(
            get_enriched_table(spark, f"{tmp_path}/out").read().select("`sy.note`")
        )
    ) == [("x",), ("y",)]


def test_validation_routes_each_row_to_exactly_one_partition(
    spark, sample_dir, tmp_path
):
    n_failing = (
        validate_catalog(spark, sample_dir, str(tmp_path))
        .where("check_name = 'any_check'")
        .first()
        .n_rows
    )
    clean_df = spark.read.parquet(f"{tmp_path}/validated_catalog/outcome=clean")
    quarantine_df = spark.read.parquet(
        f"{tmp_path}/validated_catalog/outcome=quarantine"
    )
    assert (
        quarantine_df.count()
        == quarantine_df.where("size(failed_checks) > 0").count()
        == n_failing
    )
    output_df = clean_df.union(quarantine_df).drop("failed_checks")
    catalog_df = read_table(spark, sample_dir, PLANET_CATALOG)
    assert (
        output_df.count() == catalog_df.count()
        and output_df.exceptAll(catalog_df).isEmpty()
    )


def test_learning_export_is_valid_input_for_feature_table(spark, sample_dir, tmp_path):
    export_df = build_learning_export(spark, sample_dir, str(tmp_path))
    assert (
        build_feature_table(spark, str(tmp_path)).select("row_id").distinct().count()
        == export_df.count()
        > 0
    )


def test_csv_export_round_trips(spark, tmp_path):
    texts = [
        'a,"b"',
        '"',
        '""',
        " pad ",
        " ",
        "#hash",
        "back\\",
        '\\"',
        "a\nb",
        "a\r\nb\r",
        "NA",
        "null",
        "ξé𝒜",
        None,
    ]
    rows = [(text, 0.1 + 0.2, True) for text in texts] + [
        (None, None, None),
        ("tiny", 5e-324, False),
    ]
    exported_df = export_csv(
        frame(spark, "t string, x double, b boolean", [*rows, ("", 1, None)]),
        str(tmp_path),
        "csv",
    )
    assert_same_rows(collect_tuples(exported_df), [*rows, (None, 1, None)])
    assert {row.x for row in exported_df.collect()} == {0.1 + 0.2, 5e-324, 1, None}


def test_failed_replace_preserves_previous_snapshot(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    table.replace(spark.range(3))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(9).select(
                when(col("id") < 8, col("id")).otherwise(raise_error("stop"))
            )
        )
    assert table.read().count() == 3
    table.replace(table.read().union(spark.range(1)))
    assert table.read().count() == 4


def test_append_is_idempotent_and_uncommitted_batches_are_ignored(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), spark.range(0).schema)
    assert table.read().count() == 0
    table.append(spark.range(2), 0)
    table.append(spark.range(2), 0)
    spark.range(50).write.parquet(f"{tmp_path}/0000000001")
    assert table.read().count() == 2
    table.append(spark.range(3), 1)
    assert table.read().count() == 5


def test_upsert_reads_are_consistent_before_and_after_snapshot(spark, tmp_path):
    batch_df = spark.range(2).withColumn("n", lit(1).cast("bigint"))
    table = UpsertTable(
        spark,
        str(tmp_path),
        batch_df.schema,
        lambda df: df.groupBy("id").agg(F.sum("n").alias("n")),
        2,
    )
    for batch_id in (0, 1, 1, 2):
        table.upsert(batch_df, batch_id)
        assert sorted(collect_tuples(table.read())) == [
            (0, batch_id + 1),
            (1, batch_id + 1),
        ]


def test_scratch_tables_use_shared_folder_and_cleanup_is_scoped(spark):
    def get_table_dir(df):
        return Path(urlparse(df.inputFiles()[0]).path).parent

    outer_dir = get_table_dir(workspace.materialize(spark.range(1)))
    with workspace.scratch_scope(spark):
        inner_dir = get_table_dir(workspace.materialize(spark.range(1)))
        assert inner_dir.exists()
    assert outer_dir.is_relative_to(urlparse(workspace.get_shared_folder(spark)).path)
    assert outer_dir.exists() and not inner_dir.exists()


def test_checkpoint_preserves_partitioning_and_order_and_is_cleaned_up(spark):
    df = spark.range(50).repartition(3, "id").sortWithinPartitions(desc("id"))
    with workspace.checkpointed(df) as checkpointed_df:
        checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
        paths_before_cleanup = set(checkpoint_dir.iterdir())
        assert collect_tuples(
            checkpointed_df.select("id", spark_partition_id())
        ) == collect_tuples(df.select("id", spark_partition_id()))
    assert len(paths_before_cleanup - set(checkpoint_dir.iterdir())) == 1


def make_session_stub(master, conf):
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=lambda folder: None,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_shared_folder_is_required_outside_local_mode():
    assert (
        workspace.get_shared_folder(
            make_session_stub("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    assert Path(workspace.get_shared_folder(make_session_stub("local[2]", {}))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(make_session_stub("yarn", {}))
