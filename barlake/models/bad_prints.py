"""Estimate the probability that each stored bar is a provider error rather than a real price move.

A real move persists: subsequent closes stay near the new level. An error is an outlier relative to the closes
on both sides. A bar's ``surprise`` is the size of that deviation, in units of the symbol's typical daily
move. A two-component mixture is fitted to the surprises across the market: a power law for real bars and an
approximately log-uniform distribution for errors.
"""

import math
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    exp,
    expr,
    floor,
    isnotnull,
    least,
    lit,
    log,
    nullifzero,
    percentile,
    sort_array,
    when,
)

from barlake.analytics.quality import invalid_bar_conditions
from barlake.functions.windows import (
    previous_positive,
    symbol_window,
    unbounded_symbol_window,
)
from barlake.models.training import save_record
from barlake.schemas import PRICE_COLUMNS, SYMBOL
from barlake.sources.scratch import materialize

# The reference price on each side of a bar is the median close of this many rows, which tolerates a bad neighbour.
_NEIGHBOURS = 5

# Default typical daily move for symbols with no observed price changes.
_FALLBACK_MOVE = 0.01

# Surprises below _TAIL_START are considered normal; the error distribution spans _TAIL_START to _TAIL_END.
_TAIL_START = 3.0
_TAIL_END = 3000.0
_TAIL_WIDTH = math.log(_TAIL_END / _TAIL_START)

_HISTOGRAM_BINS = 500
_FIT_STEPS = 200


@dataclass(frozen=True)
class SurpriseTail:
    """Mixture model for large surprises, with power-law ``exponent`` and error mixture weight ``error_share``."""

    exponent: float = 3.0
    error_share: float = 0.01

    @classmethod
    def fit(cls, surprises: DataFrame) -> "SurpriseTail":
        """Fit by expectation maximisation on a fixed-size histogram, using the defaults as a weak prior."""
        bins = (
            surprises.filter(col("surprise") > _TAIL_START)
            .select(_log_tail_depth(col("surprise")).alias("depth"))
            .groupBy(floor(col("depth") * (_HISTOGRAM_BINS / _TAIL_WIDTH)))
            .agg(avg("depth").alias("depth"), count("*").alias("bars"))
            .toArrow()
        )
        depth = bins["depth"].to_numpy()
        bar_counts = bins["bars"].to_numpy()
        tail = prior = cls()
        for _ in range(_FIT_STEPS):
            error_counts = bar_counts / (1 + np.exp(tail.log_odds_of_real(depth)))
            real_counts = bar_counts - error_counts
            tail = cls(
                exponent=float(
                    (real_counts.sum() + 1) / (real_counts @ depth + 1 / prior.exponent)
                ),
                error_share=float(
                    (error_counts.sum() + prior.error_share) / (bar_counts.sum() + 1)
                ),
            )
        return tail

    def log_odds_of_real(self, depth: np.ndarray | Column) -> np.ndarray | Column:
        odds_at_tail_start = (
            self.exponent * _TAIL_WIDTH * (1 - self.error_share) / self.error_share
        )
        return math.log(odds_at_tail_start) - self.exponent * depth

    def error_probability(self, surprise: Column) -> Column:
        return when(
            surprise > 0,
            1 / (1 + exp(self.log_odds_of_real(_log_tail_depth(surprise)))),
        ).otherwise(0.0)


def compute_bar_surprises(bars: DataFrame) -> DataFrame:
    """Compute each bar's ``surprise`` and its first failed validation rule (``broken_rule``), if any."""
    close = col("close_price")
    log_close = log("close_price")

    def collect_sorted_log_closes(start: int, end: int) -> Column:
        return sort_array(
            collect_list(log_close).over(symbol_window().rowsBetween(start, end))
        )

    log_prices_sql = ", ".join(f"ln({name})" for name in PRICE_COLUMNS)
    rules = {**invalid_bar_conditions(), "missing_close": close.isNull()}
    return (
        bars.withColumns(
            {
                "before": collect_sorted_log_closes(-_NEIGHBOURS, -1),
                "after": collect_sorted_log_closes(1, _NEIGHBOURS),
                "move": nullifzero(F.abs(log_close - log(previous_positive(close)))),
            }
        )
        .withColumns(
            {
                name: expr(f"get({name}, int(size({name}) / 2))")
                for name in ("before", "after")
            }
        )
        .withColumn(
            "usual",
            coalesce(
                percentile("move", 0.5).over(unbounded_symbol_window()),
                lit(_FALLBACK_MOVE),
            ),
        )
        .select(
            "date",
            SYMBOL,
            close,
            expr(
                f"greatest(greatest({log_prices_sql}) - greatest(before, after), least(before, after) - least({log_prices_sql}), 0)"
                " / usual AS surprise"
            ),
            coalesce(
                *(when(is_violated, rule) for rule, is_violated in rules.items())
            ).alias("broken_rule"),
        )
    )


def score_bars(bars: DataFrame, model_dir: str) -> DataFrame:
    """Return each bar's error ``score`` from 0 to 1, with a ``reason`` when the score exceeds 0.5.

    Invalid bars and bars with no close score 1. The fitted model is saved as ``tail`` under ``model_dir``.
    """
    surprises = materialize(compute_bar_surprises(bars))
    tail = SurpriseTail.fit(surprises)
    save_record(bars.sparkSession, asdict(tail), f"{model_dir}/tail")
    score = when(isnotnull("broken_rule"), 1.0).otherwise(
        tail.error_probability(col("surprise"))
    )
    return surprises.withColumn("score", score).selectExpr(
        "date",
        SYMBOL,
        "close_price",
        "surprise",
        "score",
        "coalesce(broken_rule, IF(score > 0.5, 'isolated_price', NULL)) AS reason",
    )


def _log_tail_depth(surprise: Column) -> Column:
    """Return the log ratio of the surprise, capped at ``_TAIL_END``, to ``_TAIL_START``."""
    return log(least(surprise, lit(_TAIL_END)) / _TAIL_START)
