"""Column expressions for parsing individual CSV lines.

Spark's CSV reader applies one schema to all files and silently accepts unclosed quotes. Landed files have varying
schemas and their malformed lines must be quarantined, so they are parsed with these expressions instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    element_at,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    rint,
    split,
    when,
)
from pyspark.sql.types import DataType, DoubleType, IntegerType, LongType, StringType

from terrasift.functions.numeric import finite

# Strings treated as null.
MISSING_VALUES = ("", "NA", "N/A", "NaN", "nan", "None", "null", "NULL")

# Candidate types for schema inference, from narrowest to widest.
INFERRED_TYPES = {"bigint": LongType(), "double": DoubleType(), "string": StringType()}

BYTE_ORDER_MARK = "\ufeff"

# Possessive quantifiers prevent backtracking, so matching takes linear time and constant stack space on long fields.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_COMMA_AND_FIELD_PATTERN = rf',((?:"{_QUOTED_CONTENT_PATTERN})?+[^,]*+)'
_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)


def strip_byte_order_mark(line: Column) -> Column:
    return regexp_replace(line, rf"\A{BYTE_ORDER_MARK}", "")


def split_fields(line: Column) -> Column:
    """Split a line into raw fields, preserving quotes. An unclosed quote consumes the rest of the line."""
    quote_aware_fields = regexp_extract_all(
        concat(lit(","), line), lit(_COMMA_AND_FIELD_PATTERN), 1
    )
    return when(line.contains('"'), quote_aware_fields).otherwise(split(line, ","))


def has_unclosed_quote(fields: Column) -> Column:
    return element_at(fields, -1).rlike(rf'\A"{_QUOTED_CONTENT_PATTERN}\z')


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    stripped = regexp_replace(field, rf'\A"({_QUOTED_CONTENT_PATTERN})"', "$1")
    return when(
        field.startswith('"'), replace(stripped, lit('""'), lit('"'))
    ).otherwise(field)


def null_if_missing(text: Column) -> Column:
    return when(~text.isin(*MISSING_VALUES), text)


def is_integer(text: Column) -> Column:
    return text.rlike(_INTEGER_PATTERN)


def is_bigint(text: Column) -> Column:
    return is_integer(text) & text.try_cast("bigint").isNotNull()


def is_decimal(text: Column) -> Column:
    """Check for a decimal number. Stricter than a cast, which also accepts ``1d``, ``0x1p3`` and ``Infinity``."""
    return text.rlike(_DECIMAL_PATTERN)


def infer_type_name(
    n_records: Column, n_values: Column, n_integers: Column, n_decimals: Column
) -> Column:
    """Infer a column's type name. Integer columns with nulls and columns with no values are inferred as double."""
    all_integers = (n_records > 0) & (n_integers == n_records)
    return (
        when(all_integers, "bigint")
        .when(n_decimals == n_values, "double")
        .otherwise("string")
    )


def get_parsing_steps(data_type: DataType) -> list[Callable[[Column], Column]]:
    """Return the ordered conversions that parse a string field into ``data_type``.

    Missing and invalid values become null; ``1.0`` is a valid int, but ``1.5`` is not. Each step references its
    input more than once, so apply each in a separate projection to avoid repeated parsing.
    """
    if isinstance(data_type, DoubleType):
        return [_parse_decimal, finite]
    if isinstance(data_type, IntegerType):
        return [_parse_decimal, _to_exact_int]
    if isinstance(data_type, StringType):
        return [null_if_missing]
    return [lambda text: text.try_cast(data_type)]


def _parse_decimal(text: Column) -> Column:
    return when(is_decimal(text), text.try_cast("double"))


def _to_exact_int(number: Column) -> Column:
    return when(number == rint(number), number.try_cast("int"))
