"""Downsampling of price series to the fewest points that stay within an error tolerance."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_list,
    explode,
    pandas_udf,
    sort_array,
    struct,
    unix_date,
)

from barlake.schemas import SYMBOL

# Absorbs floating-point noise when a close is 0 or the series is flat.
_ABSOLUTE_TOLERANCE = 5e-7


def downsample_closes(closes_df: DataFrame, tolerance: float = 0.02) -> DataFrame:
    """Return the smallest subset of each symbol's closes that approximates the series within ``tolerance``.

    Linear interpolation between retained points, over calendar days, differs from each dropped close by
    at most ``tolerance`` times that close. A symbol's first and last points are always retained.
    """

    @pandas_udf("array<int>")
    def get_retained_indices(days: pd.Series, prices: pd.Series) -> pd.Series:
        return pd.Series(
            simplify_polylines(days.to_list(), prices.to_list(), tolerance)
        )

    point = struct(unix_date("date").alias("day"), "close_price")
    return (
        closes_df.groupBy(SYMBOL)
        .agg(sort_array(collect_list(point)).alias("line"))
        .select(
            SYMBOL,
            "line",
            explode(get_retained_indices("line.day", "line.close_price")).alias("kept"),
        )
        .selectExpr(
            "date_from_unix_date(line[kept].day) AS date",
            SYMBOL,
            "line[kept].close_price AS close_price",
        )
    )


def simplify_polylines(
    days: list[np.ndarray], prices: list[np.ndarray], tolerance: float
) -> list[list[int]]:
    """Return the indices on each polyline's shortest path of valid shortcuts (Imai and Iri, 1988).

    Each start point has a range of feasible slopes that narrows with every point skipped; a shortcut is valid
    if its slope is within that range. All polylines in the batch are processed together, one point per iteration.
    """
    lengths = np.array([len(line) for line in days])
    offsets = np.cumsum(lengths) - lengths
    all_days = np.concatenate(days).astype(float)
    all_prices = np.concatenate(prices)
    max_error = tolerance * np.abs(all_prices) + _ABSOLUTE_TOLERANCE
    num_points = len(all_days)
    has_next = np.ones(num_points, dtype=bool)
    has_next[offsets + lengths - 1] = False

    # Encode the best path to each point as hops * num_points + predecessor, so one minimum updates both.
    best_path = np.full(num_points, np.iinfo(np.int64).max)
    best_path[offsets] = 0
    start = end = np.empty(0, dtype=np.int64)
    min_slope = max_slope = np.empty(0)
    frontier = offsets
    with np.errstate(invalid="ignore", over="ignore"):
        while (frontier := frontier[has_next[frontier]]).size:
            active = has_next[end] & (min_slope <= max_slope)
            start, end = (
                np.append(start[active], frontier),
                np.append(end[active], frontier) + 1,
            )
            min_slope = np.append(min_slope[active], np.full(frontier.size, -np.inf))
            max_slope = np.append(max_slope[active], np.full(frontier.size, np.inf))
            span_days = all_days[end] - all_days[start]
            slope, margin = (
                all_prices[end] - all_prices[start]
            ) / span_days, max_error[end] / span_days
            valid = ((min_slope <= slope) & (slope <= max_slope)) | (end == start + 1)
            np.minimum.at(
                best_path,
                end[valid],
                (best_path[start[valid]] // num_points + 1) * num_points + start[valid],
            )
            min_slope, max_slope = np.maximum(min_slope, slope - margin), np.minimum(
                max_slope, slope + margin
            )
            frontier = frontier + 1

    predecessors = (best_path % num_points).tolist()
    return [
        _path(predecessors, offset, offset + length - 1)
        for offset, length in zip(offsets.tolist(), lengths.tolist())
    ]


def _path(predecessors: list[int], first_index: int, last_index: int) -> list[int]:
    indices = [last_index]
    while indices[-1] != first_index:
        indices.append(predecessors[indices[-1]])
    return [index - first_index for index in reversed(indices)]
