"""Parsing numbers from text, and rounding them for comparison.

A valid number is in decimal notation, with an optional exponent and an absolute value below 2^31.
Spark's own cast is more lenient: it also accepts ``NaN``, ``Infinity``, ``1d`` and ``0x1p3``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
_MAX_MAGNITUDE = 2.0**31


def parse_number(text: Column) -> Column:
    """Parse a field as a double, ignoring surrounding whitespace. Return null if it is invalid."""
    value = text.try_cast("double")
    return F.when(
        text.rlike(rf"\A\s*+{_NUMBER_PATTERN}\s*+\z") & (F.abs(value) < _MAX_MAGNITUDE),
        value,
    )


def all_numeric(fields: Column | str, values: Column | str) -> Column:
    """Check whether all ``fields`` are valid numbers. ``values`` holds them cast to doubles."""
    well_formed = F.array_join(fields, " ").rlike(
        rf"\A{_NUMBER_PATTERN}(?: {_NUMBER_PATTERN})*+\z"
    )
    in_range = (F.array_min(values) > -_MAX_MAGNITUDE) & (
        F.array_max(values) < _MAX_MAGNITUDE
    )
    return (F.size(fields) == 0) | (well_formed & in_range)


def round_to_significant_digits(value: Column | str, digits: int) -> Column:
    """Round a double to the given number of significant digits."""
    return F.format_string(f"%.{digits - 1}e", value).cast("double")
