"""Column expressions that derive star classes from free-text spectral types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import upper, when

UNKNOWN = "Unknown"
OTHER = "Other"

# (substring, star class) pairs matched against the upper-cased spectral type, in priority order.
CLASS_MARKERS = (
    ("WD", "White Dwarf"),
    ("DQ", "White Dwarf"),
    ("DC", "White Dwarf"),
    ("O", "O"),
    ("B", "B"),
    ("A", "A"),
    ("F", "F"),
    ("G", "G"),
    ("K", "K"),
    ("M", "M"),
)

# Red dwarfs are a conservative default: they are the most common stars and have the strictest habitability criteria.
DEFAULT_STAR_CLASS = "M"


def spectral_group(spectral_type: Column) -> Column:
    """Map a spectral type to its star class, returning ``Unknown`` for null and ``Other`` if no marker matches.

    Markers match at any position, so ``K0 IIIb`` is class B. This is consistent with existing labels.
    """
    upper_type = upper(spectral_type)
    group = when(spectral_type.isNull(), UNKNOWN)
    for marker, star_class in CLASS_MARKERS:
        group = group.when(upper_type.contains(marker), star_class)
    return group.otherwise(OTHER)


def impute_star_class(group: Column) -> Column:
    """Replace an ``Unknown`` spectral group with the default class (red dwarf)."""
    return when(group == UNKNOWN, DEFAULT_STAR_CLASS).otherwise(group)
