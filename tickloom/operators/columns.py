"""Helpers for adding columns that are expensive to compute."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compute_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add new columns whose expressions are not re-evaluated by downstream filters.

    Predicate pushdown through ``withColumn`` inlines the column's expression at every reference
    in the filter. Spark cannot do this with generator output, so a generator acts as a barrier.
    """
    values = F.struct(*(value.alias(name) for name, value in columns.items()))
    return df.select("*", F.inline(F.array(values)))
