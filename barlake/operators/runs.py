"""Collapse consecutive events with the same state into runs, for any number of events per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    dense_rank,
    expr,
    lag,
    last,
    lead,
    max_by,
    min_by,
    row_number,
    struct,
)

from barlake.operators.skew import HOT_KEY_ROWS, find_hot_keys, with_slices
from barlake.sources.scratch import materialize


def collapse_runs(
    events: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    state_cols: Sequence[str],
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Return one row per run of a key's consecutive events with equal ``state_cols`` (gaps and islands).

    Events that tie on ``order_cols`` must be exact duplicates and are counted once. Comparisons are null-safe.
    Each run has the columns of its first event, a 1-based ``run_no`` and an ``events`` count. For each of the
    ``order_cols``, ``last_<column>`` comes from the run's last event and ``next_<column>`` from the event after it.

    Regular keys use a single window partition each. Hot keys are distributed across multiple tasks.
    """
    key_cols = list(key_cols)
    packed_events = events.select(
        *key_cols,
        struct(*order_cols).alias("position"),
        struct(*state_cols).alias("state"),
        *(
            name
            for name in events.columns
            if name not in (*key_cols, *order_cols, *state_cols)
        ),
    )

    def flatten(runs: DataFrame) -> DataFrame:
        boundary_exprs = (
            f"{prefix}.{name} AS {prefix}_{name}"
            for prefix in ("last", "next")
            for name in order_cols
        )
        other_cols = (
            name for name in packed_events.columns if name not in ("position", "state")
        )
        return runs.selectExpr(
            *other_cols, "position.*", "state.*", "run_no", "events", *boundary_exprs
        )

    hot_keys = materialize(find_hot_keys(events, key_cols, hot_rows))
    if hot_keys.isEmpty():
        return flatten(_collapse_runs_by_window(packed_events, key_cols))
    regular_df, skewed_df = (
        packed_events.join(broadcast(hot_keys), key_cols, how)
        for how in ("left_anti", "left_semi")
    )
    return flatten(_collapse_runs_by_window(regular_df, key_cols)).unionByName(
        flatten(_collapse_runs_by_slices(skewed_df, key_cols))
    )


def _collapse_runs_by_window(events: DataFrame, key_cols: list[str]) -> DataFrame:
    """Keep the first event of each run and derive the run's end from the start of the next run."""
    ordered_window = Window.partitionBy(*key_cols).orderBy("position")
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_cols = {
        "_event_no": dense_rank().over(ordered_window).cast("bigint"),
        "_earlier_state": lag("state").over(ordered_window),
        "_earlier_position": lag("position").over(ordered_window),
    }
    return (
        events.withColumns(window_cols)
        .withColumn(
            "_final", last(struct("_event_no", "position")).over(unbounded_window)
        )
        .filter("state IS DISTINCT FROM _earlier_state")
        .withColumn(
            "_next",
            lead(struct("_event_no", "_earlier_position", "position")).over(
                ordered_window
            ),
        )
        .withColumn("run_no", row_number().over(ordered_window).cast("bigint"))
        .selectExpr(
            *events.columns,
            "run_no",
            "coalesce(_next._event_no, _final._event_no + 1) - _event_no AS events",
            "coalesce(_next._earlier_position, _final.position) AS last",
            "_next.position AS next",
        )
    )


def _collapse_runs_by_slices(events: DataFrame, key_cols: list[str]) -> DataFrame:
    """Collapse runs within each slice (range partition), then merge partial runs across slice boundaries."""
    sliced_events = with_slices(events.distinct(), [*key_cols, "position"])
    partial_runs = materialize(
        _collapse_runs_by_window(sliced_events, [*key_cols, "slice"])
    )
    # Safe to broadcast: slices are ranges, so the row count is at most the number of hot keys plus slices.
    boundaries = broadcast(_get_slice_boundaries(partial_runs, key_cols))
    return (
        partial_runs.join(boundaries, [*key_cols, "slice"])
        .groupBy(*key_cols, expr("run_no + runs_before AS run_no"))
        .agg(
            *(
                min_by(name, "position").alias(name)
                for name in events.columns
                if name not in key_cols
            ),
            F.sum("events").alias("events"),
            F.max("last").alias("last"),
            max_by(coalesce("next", "next_slice"), "position").alias("next"),
        )
    )


def _get_slice_boundaries(partial_runs: DataFrame, key_cols: list[str]) -> DataFrame:
    """For each key and slice, return the number of runs that ended before it and the next slice's start position."""
    slice_window = Window.partitionBy(*key_cols).orderBy("slice")
    return (
        partial_runs.groupBy(*key_cols, "slice")
        .agg(
            count("*").alias("pieces"),
            F.min("position").alias("position"),
            min_by("state", "run_no").alias("opening"),
            max_by("state", "run_no").alias("closing"),
        )
        .withColumn(
            "continued",
            lag("closing").over(slice_window).eqNullSafe(col("opening")).cast("int"),
        )
        .select(
            *key_cols,
            "slice",
            (
                F.sum(expr("pieces - continued")).over(slice_window) - col("pieces")
            ).alias("runs_before"),
            lead("position").over(slice_window).alias("next_slice"),
        )
    )
