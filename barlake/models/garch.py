"""Per-symbol GARCH(1,1) model (Bollerslev, 1986) with variance targeting.

The conditional variance is ``v * (1 - alpha - beta) + alpha * r**2 + beta * h``, where ``r`` and ``h`` are the
previous return and variance, and ``v`` is the mean squared return, also used as the initial variance.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    pandas_udf,
    sort_array,
    struct,
)

from barlake.functions.numbers import TRADING_DAYS_PER_YEAR
from barlake.operators.indicators import get_plausible_returns
from barlake.schemas import SYMBOL

# Search grid for alpha and beta. Their sum must not exceed the largest grid value.
_GRID = np.arange(100) / 100

_FIT_COLUMNS = ("alpha", "beta", "log_likelihood", "next_volatility")


def fit_garch(closes: DataFrame, min_returns: int = 200) -> DataFrame:
    """Fit maximum-likelihood parameters and forecast next-session annualised volatility for each symbol.

    A symbol has at most one return per date, so its history is collected into one array and fitted in one task.
    """

    @pandas_udf(", ".join(f"{name} double" for name in _FIT_COLUMNS))
    def fit(histories: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [fit_max_likelihood(returns) for returns in histories],
            columns=list(_FIT_COLUMNS),
        )

    return (
        get_plausible_returns(closes)
        .groupBy(SYMBOL)
        .agg(
            count("*").alias("observations"),
            expr("bool_or(daily_return != 0) AS moves"),
            sort_array(collect_list(struct("date", "daily_return"))).alias("history"),
        )
        .where((col("observations") >= min_returns) & col("moves"))
        .withColumn("fit", fit("history.daily_return"))
        .select(SYMBOL, "observations", "fit.*")
    )


def fit_max_likelihood(returns: np.ndarray) -> tuple[float, float, float, float]:
    """Return ``alpha``, ``beta``, the log-likelihood and the volatility forecast at the best grid point."""
    target_variance = float(np.mean(returns**2))
    shocks = returns**2 / target_variance
    decayed_sums = _decayed_shock_sums(shocks)
    alpha_idx, beta_idx = _find_best_grid_point(
        shocks.astype(np.float32), decayed_sums[:, :-1].astype(np.float32, order="C")
    )
    variance = target_variance * (1 + _GRID[alpha_idx] * decayed_sums[beta_idx])
    log_likelihood = -np.sum(np.log(variance[:-1]) + returns**2 / variance[:-1]) / 2
    return (
        _GRID[alpha_idx],
        _GRID[beta_idx],
        log_likelihood,
        math.sqrt(TRADING_DAYS_PER_YEAR * variance[-1]),
    )


def _decayed_shock_sums(shocks: np.ndarray) -> np.ndarray:
    """Compute the exponentially decayed sum of past excess shocks for each beta and day.

    The result satisfies ``h / v = 1 + alpha * decayed_sums``. Each iteration doubles the lookback.
    """
    decayed_sums = np.zeros((len(shocks) + 1, len(_GRID)))
    decayed_sums[1:] = shocks[:, None] - 1
    lag = 1
    while lag < len(shocks):
        decayed_sums[lag:] += _GRID**lag * decayed_sums[:-lag]
        lag *= 2
    return decayed_sums.T


def _find_best_grid_point(
    shocks: np.ndarray, decayed_sums: np.ndarray
) -> tuple[int, int]:
    """Find the grid indices of the maximum-likelihood alpha and beta using branch and bound.

    The likelihood can have several local maxima, so hill climbing is unreliable. For a fixed beta, the
    negative log-likelihood is the sum of a concave and a convex function of alpha, so the convex term's slopes
    give a lower bound between any two alphas. Intervals that cannot improve on the current best are pruned.
    """
    cost, slope = np.full((2, len(_GRID), len(_GRID)), np.inf)

    def evaluate(alpha_idx: np.ndarray, beta_idx: np.ndarray) -> None:
        inverse_variance = 1 / (
            1
            + _GRID[alpha_idx, None].astype(decayed_sums.dtype) * decayed_sums[beta_idx]
        )
        cost[alpha_idx, beta_idx] = inverse_variance @ shocks - np.log(
            inverse_variance
        ).sum(axis=1)
        slope[alpha_idx, beta_idx] = (
            -(inverse_variance * inverse_variance * decayed_sums[beta_idx]) @ shocks
        )

    beta_idx = np.arange(len(_GRID))
    low = np.zeros_like(beta_idx)
    high = beta_idx[::-1]
    evaluate(low, beta_idx)
    evaluate(high, beta_idx)
    while len(beta_idx):
        max_improvement = (
            (_GRID[high] - _GRID[low])
            * (slope[high, beta_idx] - slope[low, beta_idx])
            / 4
        )
        can_improve = (high - low > 1) & (
            np.minimum(cost[low, beta_idx], cost[high, beta_idx]) - max_improvement
            < cost.min()
        )
        low, high, beta_idx = low[can_improve], high[can_improve], beta_idx[can_improve]
        middle = (low + high) // 2
        evaluate(middle, beta_idx)
        low, high, beta_idx = (
            np.append(low, middle),
            np.append(middle, high),
            np.append(beta_idx, beta_idx),
        )
    return np.unravel_index(cost.argmin(), cost.shape)
