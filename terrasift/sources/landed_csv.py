"""Parse landed CSV files with varying schemas line by line, so that one large file can be split across many tasks.

The input is a table of lines ``(file_id, line_no, line_text)``, in which line 1 of a file is its header and no
field spans lines.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import chain, count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    coalesce,
    col,
    count_if,
    lit,
    max_by,
    min_by,
    nullifzero,
    posexplode,
    size,
    transform,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, StructType

from terrasift import filesystem
from terrasift.functions import csv_text
from terrasift.operators.cleaning import compute_once, quoted
from terrasift.operators.joins import join_lookup
from terrasift.operators.ordering import with_row_number_from_blocks
from terrasift.sizing import with_accurate_size_stats
from terrasift.sources.schemas import BIGINT, STRING, TableSpec
from terrasift.sources.tables import read_table

# Rejection reasons. NO_USABLE_HEADER applies to every line of the file.
NO_USABLE_HEADER = "no_usable_header"
UNCLOSED_QUOTE = "unclosed_quote"
TOO_MANY_FIELDS = "too_many_fields"

OUTCOME = "outcome"
LOADED = "loaded"
REJECTED = "rejected"

# Files with more distinct column names than this in total are assumed not to belong to one table.
MAX_INFERRED_COLUMNS = 10_000


class LandedCsv:
    """Parse a DataFrame of CSV lines into records that match the schema of ``table``.

    A file is accepted if its header is well-formed and contains ``key_column``. Empty lines are skipped, and fields
    missing from a line or a whole file are null.

    If ``table`` is omitted, the schema is inferred by scanning all records. It includes every column from the accepted
    headers, using the widest type across files with records. Spark column names are case-insensitive, so a name that
    collides with another, including ``file_id`` and the other ``parsed`` columns, gets a numeric suffix;
    ``table.spellings`` preserves the original name.
    """

    def __init__(
        self,
        lines: DataFrame,
        table: TableSpec | None = None,
        key_column: str = "pl_name",
    ):
        self.lines = lines
        self._headers = with_accurate_size_stats(self._accepted_headers(key_column))
        self.table = table or self._inferred_table()

    def records(self, columns: Sequence[str] | None = None) -> DataFrame:
        """Return ``file_id``, ``line_no`` and the typed ``columns`` (all by default) for every accepted line."""
        return get_loaded_records(self.parsed(columns))

    def rejected(self) -> DataFrame:
        """Return the rejected lines with their ``reason``, including the first line of each rejected file."""
        return get_rejected_lines(self.parsed([]))

    def parsed(self, columns: Sequence[str] | None = None) -> DataFrame:
        """Return records and rejected lines in one pass, tagged by ``outcome``; columns that do not apply are null.

        Load jobs write the result partitioned by ``outcome``, and read the partitions with ``get_loaded_records`` and
        ``get_rejected_lines``.
        """
        columns = self.table.columns if columns is None else columns
        columns_by_type: dict[DataType, list[str]] = {}
        for name in columns:
            columns_by_type.setdefault(self.table.types[name], []).append(name)

        # Resolve column positions once per file from its header, as one array of positions per data type.
        is_loaded = col("reason").isNull()
        position_exprs = {}
        value_exprs = {}
        select_exprs = {}
        for data_type, names in columns_by_type.items():
            array_column = f"_{data_type.typeName()}s"
            position_exprs[array_column] = array(
                *(self._position_of(name) for name in names)
            )
            value_exprs[array_column] = when(
                is_loaded, _parse_fields(col(array_column), data_type)
            )
            select_exprs.update(
                {
                    name: f"{array_column}[{index}] AS {quoted(name)}"
                    for index, name in enumerate(names)
                }
            )
        value_exprs["line_text"] = when(~is_loaded, col("line_text"))
        value_exprs[OUTCOME] = when(is_loaded, LOADED).otherwise(REJECTED)

        is_header = col("line_no") == 1
        return (
            self._split_and_check(
                self.lines.where(is_header | (col("line_text") != "")), position_exprs
            )
            .where(~is_header | col("width").isNull())
            .withColumns(value_exprs)
            .selectExpr(
                "file_id",
                "line_no",
                *(select_exprs[name] for name in columns),
                "line_text",
                "reason",
                OUTCOME,
            )
        )

    def account(self, parsed_df: DataFrame) -> DataFrame:
        """Count the loaded, rejected and empty lines after each file's header, using the persisted ``parsed`` table."""
        outcomes = (
            self.lines.select(
                "file_id",
                "line_no",
                when(col("line_text") == "", "empty").alias(OUTCOME),
            )
            .union(parsed_df.select("file_id", "line_no", OUTCOME))
            .union(self._headers.select("file_id", lit(1), lit("header")))
        )
        outcome = col(OUTCOME)
        is_data_line = col("line_no") != 1
        return outcomes.groupBy("file_id").agg(
            (count_if(outcome == "header") > 0).alias("file_accepted"),
            *(
                count_if(is_data_line & (outcome == name)).alias(f"n_{name}")
                for name in (LOADED, REJECTED, "empty")
            ),
        )

    def inferred_types(
        self, is_integer: Callable[[Column], Column] = csv_text.is_integer
    ) -> DataFrame:
        """Infer the narrowest type (bigint, double or string) for each column of each accepted file.

        Integer columns with missing values are inferred as double, as are all-null columns.
        """
        cells = (
            self._accepted_lines()
            .select("file_id", posexplode("fields").alias("index", "text"))
            .withColumn("text", csv_text.unquote(col("text")))
            .withColumn("text", csv_text.null_if_missing(col("text")))
        )
        column_stats = cells.groupBy("file_id", "index").agg(
            F.count("*").alias("n_fields"),
            F.count("text").alias("n_non_null"),
            count_if(is_integer(col("text"))).alias("n_integers"),
            count_if(csv_text.is_decimal(col("text"))).alias("n_decimals"),
        )
        inferred_type = csv_text.infer_type_name(
            *map(col, ["n_records", "n_non_null", "n_integers", "n_decimals"])
        )
        return (
            self._headers.select(
                "file_id", posexplode("header").alias("index", "column_name")
            )
            .join(column_stats, ["file_id", "index"], "left")
            .fillna(0)
            # Every record has a first field, so the largest per-column count equals the record count.
            .withColumn(
                "n_records", F.max("n_fields").over(Window.partitionBy("file_id"))
            )
            .select(
                "file_id",
                (col("index") + 1).alias("column_no"),
                "column_name",
                inferred_type.alias("inferred_type"),
                "n_records",
                "n_non_null",
            )
        )

    def _inferred_table(self) -> TableSpec:
        per_file_type = when(col("n_records") > 0, col("inferred_type"))
        type_rank = array_position(lit(list(csv_text.INFERRED_TYPES)), col("own_type"))
        columns = (
            self.inferred_types(csv_text.is_bigint)
            .groupBy("file_id", "column_name")
            .agg(
                min_by(per_file_type, "column_no").alias("own_type"),
                F.min("column_no").alias("column_no"),
            )
            .groupBy("column_name")
            .agg(max_by("own_type", type_rank), F.min("column_no").alias("column_no"))
            .orderBy("column_no", "column_name")
            .take(MAX_INFERRED_COLUMNS + 1)
        )
        if len(columns) > MAX_INFERRED_COLUMNS:
            raise ValueError(
                f"the files name more than {MAX_INFERRED_COLUMNS} columns; declare the ones to load"
            )
        types = {}
        aliases = {}
        used_names = set(build_parsed_schema(TableSpec("", {})).names)
        for source_name, widest_type, _ in columns:
            candidates = chain(
                [source_name], (f"{source_name}_{suffix}" for suffix in count(2))
            )
            name = next(
                candidate
                for candidate in candidates
                if candidate and candidate.casefold() not in used_names
            )
            used_names.add(name.casefold())
            types[name], aliases[name] = csv_text.INFERRED_TYPES[
                widest_type or "double"
            ], (source_name,)
        return TableSpec("inferred", types, aliases)

    def _accepted_headers(self, key_column: str) -> DataFrame:
        fields = csv_text.split_fields(csv_text.strip_byte_order_mark(col("line_text")))
        return (
            self.lines.where(col("line_no") == 1)
            .select("file_id", fields.alias("fields"))
            .where(~csv_text.has_unclosed_quote(col("fields")))
            .select("file_id", transform("fields", csv_text.unquote).alias("header"))
            .where(array_contains("header", key_column))
        )

    def _position_of(self, column: str) -> Column:
        """Return the 1-based position of ``column`` in the header, or null if it is missing."""
        positions = [
            nullifzero(array_position("header", name))
            for name in self.table.spellings_of(column)
        ]
        return coalesce(*positions).cast("int")

    def _accepted_lines(self) -> DataFrame:
        data_lines = self.lines.where((col("line_no") != 1) & (col("line_text") != ""))
        return self._split_and_check(data_lines, {}).where(col("reason").isNull())

    def _split_and_check(
        self, lines: DataFrame, header_exprs: dict[str, Column]
    ) -> DataFrame:
        """Split ``lines`` into ``fields``, and add any rejection ``reason`` and the columns derived from the header."""
        layouts = self._headers.withColumns(
            {"width": size("header"), **header_exprs}
        ).drop("header")
        reason = (
            when(col("width").isNull(), NO_USABLE_HEADER)
            .when(csv_text.has_unclosed_quote(col("fields")), UNCLOSED_QUOTE)
            .when(size("fields") > col("width"), TOO_MANY_FIELDS)
        )
        return (
            join_lookup(lines, layouts, ["file_id"])
            .withColumn("fields", csv_text.split_fields(col("line_text")))
            .transform(compute_once, ["fields"])
            .withColumn("reason", reason)
        )


def build_parsed_schema(table: TableSpec) -> StructType:
    """Build the output schema of ``LandedCsv.parsed``."""
    rejection_fields = dict.fromkeys(["line_text", "reason", OUTCOME], STRING)
    return TableSpec(
        table.name,
        {"file_id": BIGINT, "line_no": BIGINT, **table.types, **rejection_fields},
    ).schema


def get_loaded_records(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.where(col(OUTCOME) == LOADED).drop("line_text", "reason", OUTCOME)


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.where(col(OUTCOME) == REJECTED).select(
        "file_id", "line_no", "line_text", "reason"
    )


def _parse_fields(positions: Column, data_type: DataType) -> Column:
    """Parse a line's ``fields`` at ``positions`` into an array of ``data_type``."""
    raw_values = transform(
        positions, lambda position: try_element_at("fields", position)
    )
    return reduce(
        transform,
        [csv_text.unquote, *csv_text.get_parsing_steps(data_type)],
        raw_values,
    )


def find_landing_folder(
    spark: SparkSession, data_dir: str, line_table: TableSpec
) -> str | None:
    """Return the raw CSV directory named after the table, or None if it is missing or the Parquet table exists."""
    landing_dir = f"{data_dir}/{line_table.name}"
    use_landing_dir = filesystem.exists(spark, landing_dir) and not filesystem.exists(
        spark, f"{landing_dir}.parquet"
    )
    return landing_dir if use_landing_dir else None


def read_lines(spark: SparkSession, data_dir: str, line_table: TableSpec) -> DataFrame:
    """Read a table of CSV lines, falling back to the raw files in its landing directory."""
    landing_dir = find_landing_folder(spark, data_dir, line_table)
    if landing_dir is None:
        return read_table(spark, data_dir, line_table)
    return assign_line_numbers(with_file_position(spark.read.text(landing_dir)))


def with_file_position(text_df: DataFrame) -> DataFrame:
    """Add a file id (a hash of the path) and the input split offset to each line of a batch or streaming text scan."""
    return text_df.select(
        xxhash64("_metadata.file_path").alias("file_id"),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("line_text"),
    )


def assign_line_numbers(lines: DataFrame) -> DataFrame:
    """Number the lines from ``with_file_position`` without sorting any file. The input must still be in scan order."""
    return with_row_number_from_blocks(
        lines, ["file_id"], "split_start", "line_no"
    ).select("file_id", "line_no", "line_text")
