import datetime as dt

import pytest
from pyspark.sql.functions import bit_count, bit_or, col, lit

from barlake.functions.dates import (
    from_utc_clock,
    trading_day,
    utc_day,
    utc_hour,
    utc_month,
    utc_text,
)
from barlake.functions.labels import label_crossover, regime, rsi_zone
from barlake.functions.numbers import bitmap_bit_mask, bitmap_word_index
from tests.odd_market import INVALID_BAR_TIMES
from tests.rows import make_closes_df, values


def evaluate(spark, function, inputs, data_type):
    columns = [
        function(lit(value).cast(data_type)).alias(f"c{i}")
        for i, value in enumerate(inputs)
    ]
    return [
        column[0].as_py()
        for column in spark.range(1).select(*columns).toArrow().columns
    ]


def test_trading_day_uses_exchange_local_date(spark):
    timestamps = [
        "2024-02-29 00:00:00+05:30",
        "2024-02-29T23:59:59-05:00",
        "2024-02-29",
        "2024-02-291",
    ]
    assert (
        evaluate(spark, trading_day, timestamps, "string") == [dt.date(2024, 2, 29)] * 4
    )


def test_trading_day_returns_null_for_invalid_iso_dates(spark):
    timestamps = [
        *INVALID_BAR_TIMES,
        "2023",
        "2023-05",
        "+2023-5-04",
        "1683158400",
        "２０２３-05-04",
    ]
    assert evaluate(spark, trading_day, timestamps, "string") == [None] * len(
        timestamps
    )


@pytest.mark.parametrize(
    "text",
    [
        "2023-01-31 23:59:59.999999",
        "2023-02-01 00:00:00",
        "2023-11-05 04:45:00",
        "1969-12-31 23:59:59.500000",
    ],
)
def test_utc_functions_ignore_session_time_zone(spark, text):
    instant = dt.datetime.fromisoformat(text).replace(tzinfo=dt.UTC)
    expected = {
        utc_day: instant.date(),
        utc_month: instant.date().replace(day=1),
        utc_hour: instant.replace(minute=0, second=0, microsecond=0),
        utc_text: text[:19],
    }
    for function, value in expected.items():
        assert evaluate(spark, function, [f"{text}Z"], "timestamp") == [value]
    assert evaluate(spark, from_utc_clock, [text], "string") == [instant]


def test_rsi_zone_is_neutral_at_thresholds(spark):
    levels = [70.000001, 70.0000004, 70.0, 30.0, 29.9999996, 29.999999, None]
    assert evaluate(spark, rsi_zone, levels, "double") == [
        "overbought",
        *["neutral"] * 4,
        "oversold",
        None,
    ]


def test_regime_is_neutral_near_zero(spark):
    labels = evaluate(spark, regime, [1e-6, 4e-7, -4e-7, -1e-6, None], "double")
    assert labels == ["bullish", "neutral", "neutral", "bearish", None]


def test_crossover_triggers_on_leaving_zero_but_not_on_reaching_it(spark):
    spreads_df = make_closes_df(spark, {"A": [1, 0, 1, 2, -1, 0, 0, -1]})
    crossovers = values(
        spreads_df.withColumn(
            "turn", label_crossover(col("close_price"), "up", "down")
        ),
        "turn",
    )
    assert crossovers == [None, None, "up", None, "down", None, None, "down"]


def test_bitmap_distinct_count_is_exact(spark):
    numbers = [*range(-130, 130, 3), *range(-70, 70), -(2**63), 2**63 - 1]
    df = spark.createDataFrame([(number,) for number in numbers], "number bigint")
    words_df = df.groupBy(bitmap_word_index("number")).agg(
        bit_count(bit_or(bitmap_bit_mask("number"))).alias("bits")
    )
    assert sum(values(words_df, "bits")) == len(set(numbers))
