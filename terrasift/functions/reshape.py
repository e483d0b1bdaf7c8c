"""Helpers for unpivoting a wide row of aggregates into a long-format report."""

from __future__ import annotations

from collections.abc import Iterable
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, lit, struct


def record(**fields: Any) -> Column:
    """Build a struct from named columns or literals."""
    return struct(*(lit(value).alias(name) for name, value in fields.items()))


def explode_records(records: Iterable[Column]) -> Column:
    """Explode structs into one row each.

    When used inside ``agg``, all aggregates are computed in a single pass and only the aggregated rows are
    exploded, not the input.
    """
    return inline(array(*records))
