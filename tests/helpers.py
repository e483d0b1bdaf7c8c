"""Helpers for building small test tables and comparing results."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# A catalogue row that meets every habitability condition, with an Earth similarity of 1.
EARTH = {
    "st_spectype": "G2",
    "pl_rade": 1.0,
    "pl_bmasse": 1.0,
    "pl_dens": 5.51,
    "pl_insol": 1.0,
    "pl_eqt": 288.0,
}


def frame(spark, schema, rows):
    """Create a DataFrame from a DDL schema and tuples, preserving the distinction between NaN and null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def write_rows(folder, table, rows, part=None):
    """Write dicts to Parquet as ``table`` in ``folder``, optionally as a part file. Missing columns are null."""
    path = Path(folder, f"{table.name}.parquet")
    if part is not None:
        path = path / f"part-{part}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    # Parquet statistics exclude NaN, so predicate pushdown could incorrectly skip rows.
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(table.schema)),
        path,
        write_statistics=False,
    )


def collect_tuples(df):
    return [tuple(row) for row in df.collect()]


def with_read_count(df):
    """Return an instrumented ``df`` and an accumulator that counts the rows read from it."""
    n_read = df.sparkSession.sparkContext.accumulator(0)
    count_row_udf = udf(lambda: n_read.add(1) or True, "boolean").asNondeterministic()
    return df.where(count_row_udf()), n_read


@contextmanager
def session_settings(spark, settings):
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_sql(sql, data_dir):
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df, sql, data_dir):
    """Assert that ``df`` has the same column names, types and rows as the DuckDB query result."""
    actual = _normalize_types(df.toArrow())
    expected = _normalize_types(run_sql(sql, data_dir))
    assert actual.schema == expected.schema
    assert_same_rows(
        zip(*actual.to_pydict().values()), zip(*expected.to_pydict().values())
    )


def assert_same_rows(actual, expected):
    """Assert that the rows are equal within floating-point tolerance, ignoring order."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected)


def _normalize_types(table):
    types = (
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    )
    return table.cast(pa.schema(zip(table.column_names, types)))


def _sort_key(row):
    return [
        (
            value is not None,
            float(f"{value:.9e}") if isinstance(value, float) else value,
        )
        for value in row
    ]


def _values_match(found, wanted):
    if isinstance(found, float) and isinstance(wanted, (int, float)):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted


def average_precision(pdf):
    """Compute average precision for a pandas DataFrame as the mean of the precision at each positive's score."""
    labels = pdf.pt_habitable.to_numpy()
    scores = pdf.score.to_numpy()
    return sum(labels[scores >= score].mean() for score in scores[labels == 1]) / max(
        labels.sum(), 1
    )


def best_f1(pdf):
    """Return the best threshold and its F1 for a pandas DataFrame, trying each positive's score as the threshold."""
    labels = pdf.pt_habitable.to_numpy()
    scores = pdf.score.to_numpy()
    f1 = {
        t: 2 * labels[scores >= t].sum() / ((scores >= t).sum() + labels.sum())
        for t in sorted(scores[labels == 1])
    }
    return max(f1.items(), key=lambda item: item[1])
