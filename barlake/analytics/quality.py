"""Data quality reports on the stored history: imputed values, invalid bars, session gaps and stale prices."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    row_number,
    struct,
    when,
    zeroifnull,
)

from barlake.functions.labels import exchange
from barlake.functions.windows import (
    forward_fill,
    lag_value,
    previous_positive,
    streak_start_date,
)
from barlake.operators.cleaning import (
    deduplicate_bars,
    fill_bars,
    drop_unpriced_symbols,
)
from barlake.operators.indicators import FIRST_GOLD_BAR, with_bar_numbers
from barlake.operators.skew import join_lookup
from barlake.schemas import BAR_VALUES, PRICE_COLUMNS, SYMBOL
from barlake.sources.scratch import materialize


def reconcile_layers(
    bronze: DataFrame, silver: DataFrame, gold: DataFrame
) -> DataFrame:
    """Compare each symbol's stored Bronze, Silver and Gold row counts, with the reason for any missing indicators."""
    bronze_stats = bronze.groupBy(SYMBOL).agg(count("*").alias("bronze_rows"))
    silver_stats = silver.groupBy(SYMBOL).agg(
        count("*").alias("silver_rows"),
        count("close_price").alias("closes"),
        F.max("date").alias("last_date"),
    )
    gold_stats = gold.groupBy(SYMBOL).agg(
        count("*").alias("gold_rows"), F.min("date").alias("first_gold_date")
    )
    rows_needed = greatest(FIRST_GOLD_BAR - col("silver_rows"), lit(0))
    status = (
        when(rows_needed > 0, "short_history")
        .when(col("closes") == 0, "no_close")
        .otherwise("ok")
    )
    return (
        bronze_stats.join(silver_stats, SYMBOL, "left")
        .join(gold_stats, SYMBOL, "left")
        .fillna(0)
        .select(
            SYMBOL,
            "bronze_rows",
            "silver_rows",
            "gold_rows",
            rows_needed.alias("rows_needed"),
            status.alias("status"),
            "first_gold_date",
            "last_date",
        )
    )


def summarize_imputed_values(bars: DataFrame) -> DataFrame:
    """Count nulls by imputation method and report the longest run of nulls, per symbol and column."""
    bar_no = col("bar_no")
    null_run_lengths = {
        name: bar_no - zeroifnull(forward_fill(when(isnotnull(name), bar_no)))
        for name in BAR_VALUES
    }

    def summarize_column(name: str) -> Column:
        run_length = col(name)
        return struct(
            lit(name).alias("column_name"),
            count_if(run_length > 0).alias("missing"),
            count_if(run_length == bar_no).alias("before_first"),
            F.max(run_length).alias("longest_gap"),
        )

    return (
        with_bar_numbers(bars)
        .withColumns(null_run_lengths)
        .groupBy(SYMBOL)
        .agg(
            count("*").alias("bars"),
            array(*map(summarize_column, BAR_VALUES)).alias("summaries"),
        )
        .select(SYMBOL, "bars", inline("summaries"))
        .withColumn("is_price", col("column_name").isin(*PRICE_COLUMNS))
        .selectExpr(
            SYMBOL,
            "column_name",
            "bars",
            "IF(is_price, missing - before_first, 0) AS filled_forward",
            "IF(is_price AND missing < bars, before_first, 0) AS filled_backward",
            "IF(is_price, 0, missing) AS filled_zero",
            "IF(is_price AND missing = bars, missing, 0) AS left_null",
            "longest_gap",
        )
    )


def invalid_bar_conditions() -> dict[str, Column]:
    """Return the predicates that flag invalid bars, keyed by rule name. A null alone never triggers a rule."""
    open_, high, low, close = map(col, PRICE_COLUMNS)
    return {
        "non_positive_price": least(open_, high, low, close) <= 0,
        "high_below_low": high < low,
        "outside_range": (high >= low)
        & ((greatest(open_, close) > high) | (least(open_, close) < low)),
        "negative_volume": col("volume") < 0,
    }


def find_suspect_bars(bars: DataFrame, jump_factor: float = 2.0) -> DataFrame:
    """Return one row per bar and violated rule, covering invalid values and jumps from the last positive close."""
    close = col("close_price")
    previous_close = col("close_before")
    is_jump = (close > 0) & (
        (close > previous_close * jump_factor) | (close < previous_close / jump_factor)
    )
    rules = {**invalid_bar_conditions(), "price_jump": is_jump}
    violated_rules = array(
        *(when(condition, rule) for rule, condition in rules.items())
    )
    return (
        bars.withColumn("close_before", previous_positive(close))
        .select("date", SYMBOL, explode(violated_rules).alias("rule"), close)
        .filter("rule IS NOT NULL")
    )


def find_session_gaps(bronze: DataFrame) -> DataFrame:
    """Find runs of missing trading sessions between each symbol's first and last date.

    The exchange is derived from the suffix after a symbol's last dot, and its sessions are the dates on which
    any of its symbols has a bar. Sessions are numbered, so a gap appears as a jump in session number between
    consecutive bars. This avoids cross joining symbols with the full calendar.
    """
    exchange_col = exchange(col(SYMBOL)).alias("exchange")
    exchange_window = Window.partitionBy("exchange").orderBy("date")
    session = struct(
        row_number().over(exchange_window).alias("number"),
        lag("date").over(exchange_window).alias("before"),
        lead("date").over(exchange_window).alias("after"),
    )
    calendar = materialize(
        bronze.select(exchange_col, "date").distinct().withColumn("session", session)
    )
    bars = deduplicate_bars(bronze, values=()).select(
        SYMBOL, "date", exchange_col, lag_value("date").alias("paused")
    )
    date_gaps = bars.filter("datediff(date, paused) > 1")
    date_gaps = join_lookup(
        date_gaps,
        calendar.toDF("exchange", "paused", "pause"),
        ["exchange", "paused"],
        "inner",
    )
    return (
        join_lookup(
            date_gaps,
            calendar.toDF("exchange", "date", "resumption"),
            ["exchange", "date"],
            "inner",
        )
        .selectExpr(
            SYMBOL,
            "exchange",
            "pause.after AS gap_start",
            "resumption.before AS gap_end",
            "bigint(resumption.number - pause.number - 1) AS sessions",
        )
        .filter("sessions > 0")
    )


def find_stale_price_runs(bars: DataFrame, min_bars: int = 5) -> DataFrame:
    """Find runs where the cleaned close is unchanged, with counts of imputed and zero-volume bars."""
    flagged_bars = bars.select(
        "date",
        SYMBOL,
        "close_price",
        "volume",
        isnull("close_price").alias("was_filled"),
    )
    return (
        drop_unpriced_symbols(fill_bars(flagged_bars))
        .withColumn("start_date", streak_start_date(col("close_price")))
        .groupBy(SYMBOL, "start_date")
        .agg(
            F.max("date").alias("end_date"),
            count("*").alias("bars"),
            F.min("close_price").alias("close_price"),
            count_if("was_filled").alias("filled_bars"),
            expr("count_if(volume = 0) AS idle_bars"),
        )
        .filter(col("bars") >= min_bars)
    )
