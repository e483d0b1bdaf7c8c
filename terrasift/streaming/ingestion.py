"""Streaming ingestion of catalogue CSV files."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from terrasift.sources import landed_csv
from terrasift.sources.schemas import CATALOG_CSV_LINES, PLANET_CATALOG
from terrasift.sources.stores import AppendTable
from terrasift.streaming.runner import (
    Pace,
    run_stream,
    run_table_stream,
    create_stream_reader,
)
from terrasift.workspace import resolve_output_folder

__all__ = ["stream_ingest_catalog_csv"]


def stream_ingest_catalog_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Ingest each new CSV file exactly once into ``streamed_records``, where ``outcome`` flags rejected lines.

    Each file must arrive atomically: moved into the landing folder, or with all its lines added to the table at once.
    """
    path = f"{resolve_output_folder(spark, output_dir)}/streamed_records"
    table = AppendTable(spark, path, landed_csv.build_parsed_schema(PLANET_CATALOG))

    def parse_and_append(lines_df: DataFrame, batch_id: int) -> None:
        table.append(landed_csv.LandedCsv(lines_df, PLANET_CATALOG).parsed(), batch_id)

    if landing_folder := landed_csv.find_landing_folder(
        spark, data_dir, CATALOG_CSV_LINES
    ):
        stream_df = landed_csv.with_file_position(
            create_stream_reader(spark, pace).text(landing_folder)
        )
        run_stream(
            stream_df,
            lambda df, batch_id: parse_and_append(
                landed_csv.assign_line_numbers(df), batch_id
            ),
            path,
            pace,
        )
    else:
        # One CSV file may span several Parquet files, which must not be split across micro-batches.
        run_table_stream(
            spark,
            data_dir,
            CATALOG_CSV_LINES,
            parse_and_append,
            path,
            replace(pace, files_per_batch=None),
        )
    return landed_csv.get_loaded_records(table.read())
