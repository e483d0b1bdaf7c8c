"""Safe arithmetic that returns null for undefined results, regardless of the session's ANSI mode."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, nanvl, try_divide, when


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null. Spark orders NaN above infinity, so one comparison covers both."""
    return when(F.abs(value) < math.inf, value)


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null."""
    return nanvl(value, lit(None).cast("double"))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning null on division by zero or overflow."""
    return finite(try_divide(numerator, denominator))


def share(count: Column, total: Column, if_empty: float = 0.0) -> Column:
    """Return ``count / total``, or ``if_empty`` if ``total`` is zero or either input is null."""
    return coalesce(try_divide(count, total), lit(if_empty))


def holds(condition: Column) -> Column:
    """Evaluate ``condition``, treating null as false."""
    return coalesce(condition, lit(False))


def flag(condition: Column) -> Column:
    """Return 1 if ``condition`` is true, or 0 if it is false or null."""
    return holds(condition).cast("int")
