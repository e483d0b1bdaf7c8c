import pytest

from tests.helpers import session_settings


@pytest.fixture(scope="package", autouse=True)
def narrow_shuffles(spark):
    """Reduce partition counts. These tests run many stages over few rows, so task overhead dominates runtime."""
    with session_settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.leafNodeDefaultParallelism": "2",
        },
    ):
        yield
