"""Feature engineering: transform daily history into labelled six-month sequences.

Monthly aggregation leaves twelve rows per symbol and year, so windows partitioned only by symbol
are safe, and all later steps reuse that partitioning.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.numbers import (
    chronological_split,
    exceeds,
    in_leading_fraction,
    stable_mean,
)
from tickloom.functions.rolling import previous_values, rolling

FEATURE_COLUMNS = (
    "open_price",
    "close_price",
    "volume",
    "close_ma3",
    "volume_ma3",
    "close_volatility",
)
RECENT_MONTHS = 3
SEQUENCE_MONTHS = 6
FIT_FRACTION = 0.9


def build_monthly_features(history_df: DataFrame) -> DataFrame:
    """Compute six features per symbol and month, imputing nulls with the symbol's column means."""
    month = F.trunc("bar_date", "month").alias("month_start")
    means_df = history_df.groupBy("symbol", month).agg(
        *(
            stable_mean(column).alias(column)
            for column in ("open_price", "close_price", "volume")
        )
    )
    rolling_df = means_df.withColumns(
        {
            "close_ma3": rolling(
                F.avg, "close_price", _ordered_month_window(), RECENT_MONTHS
            ),
            "volume_ma3": rolling(
                F.avg, "volume", _ordered_month_window(), RECENT_MONTHS
            ),
            "close_volatility": rolling(
                F.stddev_samp, "close_price", _ordered_month_window(), RECENT_MONTHS
            ),
        }
    )
    return rolling_df.withColumns(
        {
            column: F.coalesce(column, F.avg(column).over(_symbol_window()))
            for column in FEATURE_COLUMNS
        }
    )


def add_labels(monthly_df: DataFrame) -> DataFrame:
    """Add ``label`` (1 if the next close is higher, else 0) and drop each symbol's last month."""
    lead_columns = {
        "next_month": F.lead("month_start").over(_ordered_month_window()),
        "next_close": F.lead("close_price").over(_ordered_month_window()),
    }
    is_rising = exceeds(F.col("next_close"), F.col("close_price"))
    return (
        monthly_df.withColumns(lead_columns)
        .where(F.col("next_month").isNotNull())
        .withColumn("label", F.when(is_rising, 1).otherwise(0))
        .drop("next_month")
    )


def add_label_shares(labelled_df: DataFrame) -> DataFrame:
    """Return each month's label with the share of the symbol's months that have the same label."""
    positive_share = F.avg("label").over(_symbol_window())
    share = F.when(F.col("label") == 1, positive_share).otherwise(1 - positive_share)
    return labelled_df.select(
        "symbol",
        "month_start",
        "close_price",
        "next_close",
        "label",
        share.alias("label_share"),
    )


def get_training_months(labelled_df: DataFrame) -> DataFrame:
    """Return the labelled months used as inputs to the training sequences."""
    sequence_number = F.row_number().over(_ordered_month_window()) - SEQUENCE_MONTHS + 1
    n_sequences = F.count("*").over(_symbol_window()) - SEQUENCE_MONTHS
    split_df = labelled_df.withColumn(
        "split", chronological_split(sequence_number, n_sequences)
    )
    return split_df.where(F.col("split") == "train").drop("split")


def fit_scaler(monthly_df: DataFrame) -> DataFrame:
    """Compute the minimum and maximum of every feature per symbol."""
    return monthly_df.groupBy("symbol").agg(
        *(bound.alias(name) for name, bound in _min_max_aggregates().items())
    )


def scale_features(
    monthly_df: DataFrame, scaler_df: DataFrame | None = None
) -> DataFrame:
    """Min-max scale the features using ``scaler_df``, or else to 0..1 using their own bounds."""
    bounds = _min_max_aggregates()
    if scaler_df is None:
        with_bounds_df = monthly_df.withColumns(
            {name: bounds[name].over(_symbol_window()) for name in bounds}
        )
    else:
        with_bounds_df = monthly_df.join(scaler_df, "symbol")

    scaled_columns = {}
    for feature in FEATURE_COLUMNS:
        value = F.col(feature)
        low = F.col(f"min_{feature}")
        high = F.col(f"max_{feature}")
        scaled_value = F.when(exceeds(high, low), (value - low) / (high - low))
        scaled_columns[feature] = scaled_value.when(value.isNotNull(), 0.0)
    return with_bounds_df.withColumns(scaled_columns).drop(*bounds)


def sequences(scaled_df: DataFrame) -> DataFrame:
    """Pair each label with the previous six months' 36 feature values and split chronologically."""
    features = F.flatten(
        previous_values("vector", _ordered_month_window(), SEQUENCE_MONTHS)
    )
    split = chronological_split(
        F.row_number().over(_ordered_month_window()),
        F.count("*").over(_symbol_window()),
    )
    return (
        _assemble_feature_vectors(scaled_df)
        .select("symbol", "month_start", features.alias("features"), "label")
        .where(F.col("features").isNotNull())
        .withColumn("split", split)
    )


def get_latest_sequences(scaled_df: DataFrame) -> DataFrame:
    """Return each symbol's next prediction input: the 36 feature values of its last six months."""
    sorted_months = F.sort_array(F.collect_list(F.struct("month_start", "vector")))
    latest_months = F.slice("months", -SEQUENCE_MONTHS, SEQUENCE_MONTHS)
    return (
        _assemble_feature_vectors(scaled_df)
        .groupBy("symbol")
        .agg(sorted_months.alias("months"))
        .where(F.size("months") >= SEQUENCE_MONTHS)
        .select(
            "symbol",
            F.array_min(latest_months["month_start"]).alias("first_month"),
            F.array_max(latest_months["month_start"]).alias("last_month"),
            F.flatten(latest_months["vector"]).alias("features"),
        )
    )


def compute_class_weights(sequences_df: DataFrame) -> DataFrame:
    """Compute each label's share of the training sequences and its balanced class weight."""
    counts_df = sequences_df.where(F.col("split") == "train").agg(
        F.array(*(F.count_if(F.col("label") == label) for label in (0, 1))).alias(
            "counts"
        ),
        F.count("*").alias("n_all"),
        (F.max("label") - F.min("label") + 1).alias("n_labels"),
    )
    n_sequences = F.col("n_sequences")
    n_all = F.col("n_all")
    return (
        counts_df.select("*", F.posexplode("counts").alias("label", "n_sequences"))
        .where(n_sequences > 0)
        .select(
            "label",
            n_sequences,
            (n_sequences / n_all).alias("share"),
            (n_all / (F.col("n_labels") * n_sequences)).alias("weight"),
        )
    )


def build_training_set(sequences_df: DataFrame) -> DataFrame | None:
    """Return the training sequences with their class ``weight``, or None if there are none.

    ``fits`` is false for the last 10% of each symbol's sequences, which epoch-based learners use
    as the validation set.
    """
    class_weights = {
        row.label: row.weight for row in compute_class_weights(sequences_df).collect()
    }
    if not class_weights:
        return None
    row_number = F.row_number().over(_ordered_month_window())
    n_rows = F.count("*").over(_symbol_window())
    return sequences_df.where(F.col("split") == "train").withColumns(
        {
            "weight": F.when(F.col("label") == 1, class_weights.get(1)).otherwise(
                class_weights.get(0)
            ),
            "fits": in_leading_fraction(row_number, n_rows, FIT_FRACTION),
        }
    )


def _assemble_feature_vectors(scaled_df: DataFrame) -> DataFrame:
    """Drop rows with null features and combine the features into a ``vector`` array column.

    A feature that is null after imputation is null in all of a symbol's months, so the whole
    symbol is dropped.
    """
    return scaled_df.dropna(subset=list(FEATURE_COLUMNS)).withColumn(
        "vector", F.array(*FEATURE_COLUMNS)
    )


def _min_max_aggregates() -> dict[str, Column]:
    return {
        f"{name}_{feature}": agg_func(feature)
        for feature in FEATURE_COLUMNS
        for name, agg_func in (("min", F.min), ("max", F.max))
    }


def _symbol_window() -> WindowSpec:
    return Window.partitionBy("symbol")


def _ordered_month_window() -> WindowSpec:
    return _symbol_window().orderBy("month_start")
