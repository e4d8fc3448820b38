"""Column expression helpers shared across reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtide.functions.lexicon import SENTIMENTS


def with_column_no_pushdown(df: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add an expensive column and block predicate pushdown for later filters on it.

    Catalyst pushes a filter below a projection by inlining the projected expression, which re-evaluates it for
    every reference. It does not push filters on a generator's output below the generator.
    """
    return df.withColumn(name, expression).withColumn(name, F.explode(F.array(name)))


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column's name."""
    return [F.sum(name).alias(name) for name in columns]


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning 0 when the denominator is 0 or either value is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def sentiment_counts(column: str = "sentiment") -> list[Column]:
    """Return a row count aggregate per class, aliased ``positive``, ``negative`` and ``neutral``."""
    return [F.count_if(F.col(column) == name).alias(name) for name in SENTIMENTS]
