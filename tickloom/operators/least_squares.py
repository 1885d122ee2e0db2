"""Fit one linear least-squares model per group, for any number of groups of any size.

MLlib fits one model per call, and ``applyInPandas`` needs a group in one task's memory. This module
uses tall-and-skinny QR (Demmel, Grigori, Hoemmen and Langou, 2012) instead: each task reduces its
rows ``[1, features, target]`` to a small triangular *factor*, and stacking and reducing those
factors gives the factor of the whole group. A factor R satisfies ``|Rw| = |Aw|`` for the group's
rows A and any weights w, so it yields both the best fit and the error of any other model without
a second pass. Unlike the normal equations, QR does not square the condition number, which matters
because lagged prices are nearly collinear.
"""

from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Singular values below this fraction of the feature norm are discarded as rounding noise.
_RANK_TOLERANCE = 1e-12
_ROUNDING_TOLERANCE = 1e-14
_GROUPS_PER_BATCH = 256


def fit_per_group(
    df: DataFrame, keys: Sequence[str], features: str, target: str
) -> DataFrame:
    """Fit ``target`` on the array ``features`` with an intercept, per group of non-null ``keys``.

    Returns the keys, ``n_rows``, ``factor``, ``intercept``, ``coefficients`` and ``rmse``.
    Rank-deficient groups get the minimum-norm coefficients. Input may be in any order, but only
    consecutive rows of a group are reduced before the shuffle, so the output of a window over
    the same keys is ideal.
    """
    matrix_row = F.concat(F.array(F.lit(1.0)), features, F.array(target))
    # A single row is its own factor, so the same reduction works before and after the shuffle.
    factors = df.select(
        *keys,
        F.lit(1).cast("bigint").alias("n_rows"),
        (F.size(features) + 2).alias("width"),
        matrix_row.cast("array<double>").alias("factor"),
    )

    def reduce_factors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _reduce_consecutive_groups(batches, list(keys))

    merged = (
        factors.mapInArrow(reduce_factors, factors.schema)
        .repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(reduce_factors, factors.schema)
    )
    solve_udf = F.arrow_udf(
        _solve_batch, "intercept double, coefficients array<double>, rmse double"
    )
    models = merged.withColumn("model", solve_udf("factor", "width", "n_rows"))
    return models.select(*keys, "n_rows", "factor", "model.*")


def rmse_from_factor(
    factor: Column, n_rows: Column, intercept: Column, coefficients: Column
) -> Column:
    """Compute the RMSE of any linear model on the rows summarised by a QR factor."""
    weights = F.concat(F.array(intercept), coefficients, F.array(F.lit(-1.0)))
    width = F.array_size(weights)

    def squared_residual(start: Column) -> Column:
        terms = F.zip_with(F.slice(factor, start, width), weights, lambda a, b: a * b)
        return F.pow(F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term), 2)

    row_starts = F.sequence(F.lit(1), F.array_size(factor), width)
    sum_squares = F.aggregate(
        row_starts, F.lit(0.0), lambda acc, start: acc + squared_residual(start)
    )
    return F.sqrt(sum_squares / n_rows)


def _reduce_consecutive_groups(
    batches: Iterator[pa.RecordBatch], keys: list[str]
) -> Iterator[pa.RecordBatch]:
    """Reduce consecutive rows with equal keys to one row, keeping one batch in memory at a time."""
    reduced = []
    for key, group_slices in groupby(
        _iter_group_slices(batches, keys), key=itemgetter(0)
    ):
        factor, n_rows = np.empty(0), 0
        for _, group_slice in group_slices:
            width = group_slice["width"][0].as_py()
            stacked = np.concatenate(
                [factor, group_slice["factor"].flatten().to_numpy()]
            )
            factor = np.linalg.qr(stacked.reshape(-1, width), mode="r").ravel()
            n_rows += pc.sum(group_slice["n_rows"]).as_py()
        reduced.append({**key, "n_rows": n_rows, "width": width, "factor": factor})
        if len(reduced) == _GROUPS_PER_BATCH:
            yield pa.RecordBatch.from_pylist(reduced, group_slice.schema)
            reduced = []
    if reduced:
        yield pa.RecordBatch.from_pylist(reduced, group_slice.schema)


def _iter_group_slices(
    batches: Iterator[pa.RecordBatch], keys: list[str]
) -> Iterator[tuple[dict, pa.RecordBatch]]:
    for batch in filter(len, batches):
        key_changes = [pc.not_equal(batch[key][1:], batch[key][:-1]) for key in keys]
        starts = [0, *(np.flatnonzero(np.any(key_changes, axis=0)) + 1)]
        for start, end in zip(starts, [*starts[1:], len(batch)], strict=True):
            yield {key: batch[key][start].as_py() for key in keys}, batch[start:end]


def _solve_batch(factors: pa.Array, widths: pa.Array, counts: pa.Array) -> pa.Array:
    return pa.array(
        [
            _solve_least_squares(
                factor.values.to_numpy().reshape(-1, width.as_py()), n_rows.as_py()
            )
            for factor, width, n_rows in zip(factors, widths, counts, strict=True)
        ]
    )


def _solve_least_squares(factor: np.ndarray, n_rows: int) -> dict:
    """Solve the least-squares problem for a QR factor using SVD.

    The factor's first row gives the column means; the rest is the factor of the centred data.
    """
    means = factor[0, 1:] / factor[0, 0]
    centred = factor[1:, 1:]
    u, singular_values, vt = np.linalg.svd(centred[:, :-1], full_matrices=False)
    rank_mask = singular_values > _RANK_TOLERANCE * np.linalg.norm(factor[:, 1:-1])
    coefficients = vt[rank_mask].T @ (
        u[:, rank_mask].T @ centred[:, -1] / singular_values[rank_mask]
    )
    intercept = means[-1] - means[:-1] @ coefficients
    weights = np.concatenate([[intercept], coefficients, [-1.0]])
    residual_norm = np.linalg.norm(factor @ weights)
    # Perfect fits must tie when models are ranked, rather than be ordered by rounding error.
    is_perfect_fit = residual_norm <= _ROUNDING_TOLERANCE * np.linalg.norm(
        np.abs(factor) @ np.abs(weights)
    )
    rmse = 0.0 if is_perfect_fit else residual_norm / np.sqrt(n_rows)
    return {"intercept": intercept, "coefficients": coefficients, "rmse": rmse}
