"""Numeric expressions that guard against division by zero and floating-point error."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Relative tolerance within which a difference is treated as rounding error.
FLOAT_TOLERANCE = 1e-12


def change_pct(value: Column, base: Column) -> Column:
    """Return the percentage change from ``base``, or null if ``base`` is zero."""
    return F.try_divide(value - base, base) * 100


def exceeds(value: Column, other: Column) -> Column:
    """Check whether ``value`` exceeds ``other`` by more than the floating-point tolerance."""
    return value - other > F.greatest(F.abs(value), F.abs(other)) * FLOAT_TOLERANCE


def stable_mean(column: str) -> Column:
    """Return the aggregate mean, with no rounding error when all values are equal."""
    return F.when(F.min(column) == F.max(column), F.min(column)).otherwise(
        F.avg(column)
    )


def in_leading_fraction(row_number: Column, n_rows: Column, fraction: float) -> Column:
    """Check whether a row is in the first ``floor(n_rows * fraction)`` rows of its series."""
    return row_number <= n_rows * F.lit(Decimal(str(fraction)))


def chronological_split(
    row_number: Column, n_rows: Column, train_fraction: float = 0.8
) -> Column:
    """Label the earliest rows of a series 'train' and the rest 'test'."""
    return F.when(
        in_leading_fraction(row_number, n_rows, train_fraction), "train"
    ).otherwise("test")


def dot(left: str, right: str, length: int) -> Column:
    """Return the dot product of two array columns, unrolled to allow Spark code generation."""
    return F.expr(
        " + ".join(f"{left}[{index}] * {right}[{index}]" for index in range(length))
    )
