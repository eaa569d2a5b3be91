"""Column expressions shared by several operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.functions.expressions import bind, typed_literal


def to_valid_utf8(column_name: str = "text") -> Column:
    """Return a text column with nulls as empty strings and invalid UTF-8 replaced by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column_name), F.lit("")))


def lower_ascii(word: Column) -> Column:
    """Lowercase A-Z only. Most words are already lowercase and skip the slow ``translate`` call."""
    translated = F.translate(word, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.lower(word) == word, word).otherwise(translated)


def fingerprint(text: Column) -> Column:
    """Return the first 16 bytes of the text's SHA-256 digest."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def null_safe_group_key(*column_names: str) -> Column:
    """Encode columns as a single JSON string, for use as a null-safe join key."""
    return F.to_json(F.struct(*column_names))


def nest_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with working columns."""
    aliased_columns = [column.alias(name) for name, column in columns.items()]
    return df.select(F.struct("*").alias("row"), *aliased_columns)


def unnest_columns(df: DataFrame, *added_columns: str) -> DataFrame:
    """Restore the input columns, followed by the working columns named in ``added_columns``."""
    if not added_columns:
        return df.select("row.*")
    temp_name = "_" * (1 + max(map(len, df.schema["row"].dataType.names)))
    combined_df = df.select("row.*", F.struct(*added_columns).alias(temp_name))
    return (
        combined_df.drop(*added_columns).select("*", f"{temp_name}.*").drop(temp_name)
    )


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array. ``combine`` must be associative.

    Appending to an accumulator would copy the array for each element, so this uses a Hillis-Steele
    scan, which doubles the stride in each of log n passes.
    """

    def scan_step(acc: Column, stride: Column) -> Column:
        def combine_at(value: Column, i: Column) -> Column:
            return F.when(i < stride, value).otherwise(
                combine(F.get(acc, i - stride), value)
            )

        return F.transform(acc, combine_at)

    def scan(array: Column) -> Column:
        strides = typed_literal([2**exponent for exponent in range(31)], "array<int>")
        return F.aggregate(
            F.filter(strides, lambda stride: stride < F.size(array)), array, scan_step
        )

    return bind(values, scan)
