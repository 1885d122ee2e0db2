"""Out-of-sample evaluation of the price models.

Test rows are reduced to a matrix factor in the same pass as the training rows, and the test
error is computed from that factor.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.numbers import chronological_split
from tickloom.functions.times import month_start
from tickloom.operators.least_squares import fit_per_group, rmse_from_factor
from tickloom.plans.price_model.features import N_LAGS, build_training_rows
from tickloom.plans.price_model.models import fit_models, save_models
from tickloom.plans.tracking.registry import ModelRegistry
from tickloom.sources.workspace import materialise


def evaluate_holdout(ticks: DataFrame, train_fraction: float = 0.8) -> DataFrame:
    """Evaluate each symbol on a chronological train/test split against a last-price baseline."""
    samples = build_training_rows(ticks).numbered(total="n_usable").rows
    split = chronological_split(F.col("row_no"), F.col("n_usable"), train_fraction)
    fits = fit_per_group(
        samples.withColumn("split", split), ["symbol", "split"], "lags", "target"
    )
    fits_by_symbol = fits.groupBy("symbol").agg(
        *(
            F.first(
                F.when(F.col("split") == split_name, F.struct("*")), ignorenulls=True
            ).alias(split_name)
            for split_name in ("train", "test")
        )
    )
    train_fit = F.col("train")
    test_stats = (F.col("test.factor"), F.col("test.n_rows"))
    naive_coefficients = F.lit([1.0] + [0.0] * (N_LAGS - 1))
    return fits_by_symbol.where(train_fit.isNotNull()).select(
        "symbol",
        train_fit["n_rows"].alias("n_train"),
        F.col("test.n_rows").alias("n_test"),
        train_fit["rmse"].alias("train_rmse"),
        rmse_from_factor(
            *test_stats, train_fit["intercept"], train_fit["coefficients"]
        ).alias("test_rmse"),
        rmse_from_factor(*test_stats, F.lit(0.0), naive_coefficients).alias(
            "naive_rmse"
        ),
    )


def evaluate_walk_forward(ticks: DataFrame, registry: ModelRegistry) -> DataFrame:
    """Backtest monthly refits and promotions, evaluating each deployed model on the next month.

    Refits are independent, so all months are fitted at once; only model selection depends on
    earlier months.
    """
    ticks_with_month = ticks.withColumn("month_start", month_start(F.col("tick_time")))
    fits = materialise(fit_models(ticks_with_month, "month_start"), "monthly-fits")
    save_models(
        fits, registry, "replay", F.substring(F.col("month_start").cast("string"), 1, 7)
    )

    age = F.datediff(F.lit(date.max), "month_start")
    history_window = Window.partitionBy("symbol").orderBy("month_start")
    history_window = history_window.rowsBetween(Window.unboundedPreceding, -1)
    best_model = F.min(
        F.struct("rmse", age, "month_start", "intercept", "coefficients")
    ).over(history_window)
    model = F.col("deployed")
    deployed_rmse = rmse_from_factor(
        F.col("factor"), F.col("n_rows"), model["intercept"], model["coefficients"]
    )
    return fits.withColumn("deployed", best_model).select(
        "symbol",
        "month_start",
        "n_rows",
        F.col("rmse").alias("refit_rmse"),
        model["month_start"].alias("deployed_month"),
        deployed_rmse.alias("deployed_rmse"),
    )
