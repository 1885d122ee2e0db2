"""The price model done the plain way, in memory, for the tests to compare with."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pandas as pd

from tickloom.sources.tables import get_table_path


class Samples(NamedTuple):
    """Rows of lags with their targets."""

    lags: np.ndarray
    targets: np.ndarray

    def part(self, rows: slice) -> "Samples":
        return Samples(self.lags[rows], self.targets[rows])

    def fit(self) -> Callable[[np.ndarray], np.ndarray]:
        """The least-squares model with the smallest coefficients."""
        lags = self.lags - self.lags[0]
        targets = self.targets - self.targets[0]
        weights = np.linalg.lstsq(
            lags - lags.mean(axis=0), targets - targets.mean(), 1e-10
        )[0]
        return (
            lambda rows: (rows - self.lags.mean(axis=0)) @ weights + self.targets.mean()
        )

    def rmse(self, model: Callable[[np.ndarray], np.ndarray]) -> float:
        return float(np.sqrt(np.mean((model(self.lags) - self.targets) ** 2)))

    def least_rmse(self) -> float:
        return self.rmse(self.fit())


def read_sorted_ticks(data_dir: str) -> pd.DataFrame:
    ticks = pd.read_parquet(get_table_path(data_dir, "price_ticks")).dropna(
        subset="tick_time"
    )
    ticks["month"] = ticks["tick_time"].dt.strftime("%Y-%m")
    return ticks.sort_values(["tick_time", "tick_id"])


def build_samples_by_symbol(ticks: pd.DataFrame) -> dict[str, Samples]:
    samples = {}
    for symbol, series in ticks.groupby("symbol"):
        price, complete = (
            series["price"].to_numpy(),
            series.notna().all(axis=1).to_numpy(),
        )
        rows = [
            (price[n - 30 : n][::-1], price[n + 30])
            for n in range(30, len(price) - 30)
            if complete[n] and not np.isnan(price[n - 30 : n].sum() + price[n + 30])
        ]
        if rows:
            samples[symbol] = Samples(*map(np.array, zip(*rows, strict=True)))
    return samples
