"""Descriptive statistics and correlations of several columns per group."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.operators.series import Series

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def compute_summary_statistics(
    df: DataFrame, keys: Sequence[str], row_id: str, metrics: Sequence[str]
) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles per group and metric.

    Quartiles are derived from the ranks of a distributed sort; ``percentile`` would hold all the
    values of a group in one task's memory. ``row_id`` must be unique within a group.
    """
    group_keys = [*keys, "metric"]
    value = F.col("value")
    unpivoted = df.unpivot([*keys, row_id], list(metrics), "metric", "value")
    ranked = Series.of(unpivoted, group_keys, ["value", row_id]).running_sum(
        "rank", value.isNotNull().cast("int"), total="n_ranked"
    )
    is_constant = (F.count(value) > 1) & (F.min(value) == F.max(value))
    return ranked.rows.groupBy(*group_keys).agg(
        F.count(value).alias("n_values"),
        F.avg(value).alias("mean_value"),
        F.when(is_constant, 0.0).otherwise(F.stddev_samp(value)).alias("std_value"),
        F.min(value).alias("min_value"),
        *(
            _exact_quantile(probability).alias(name)
            for name, probability in QUARTILES.items()
        ),
        F.max(value).alias("max_value"),
    )


def _exact_quantile(probability: float) -> Column:
    position = (F.col("n_ranked") - 1) * probability + 1
    lower = F.max(F.when(F.col("rank") == F.floor(position), F.col("value")))
    upper = F.max(F.when(F.col("rank") == F.ceil(position), F.col("value")))
    return lower + (upper - lower) * F.max(position - F.floor(position))


def compute_correlations(
    df: DataFrame, keys: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Compute the Pearson correlation of each ordered metric pair over pairwise-complete rows."""
    agg_exprs, matrix_cells = [], []
    for x, y in combinations_with_replacement(metrics, 2):
        name = f"_pair_{len(agg_exprs)}"
        agg_exprs.append(_pearson(F.col(x), F.col(y)).alias(name))
        for metric_x, metric_y in sorted({(x, y), (y, x)}):
            labels = F.lit(metric_x).alias("metric_x"), F.lit(metric_y).alias(
                "metric_y"
            )
            matrix_cells.append(
                F.struct(*labels, f"{name}.n_pairs", f"{name}.correlation")
            )
    return (
        df.groupBy(*keys)
        .agg(*agg_exprs)
        .select(*keys, F.inline(F.array(*matrix_cells)))
    )


def _pearson(x: Column, y: Column) -> Column:
    """Return the pair count and Pearson correlation, which is null if either input is constant.

    In that case ``corr`` would divide by zero or by rounding noise.
    """
    x, y = F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    coefficient = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    clamped = F.when(F.abs(coefficient) > 1, F.signum(coefficient)).otherwise(
        coefficient
    )
    return F.struct(
        F.count(x).alias("n_pairs"), F.when(both_vary, clamped).alias("correlation")
    )
