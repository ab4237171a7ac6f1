import datetime as dt

import pytest

from barlake.operators.cleaning import clean_bars, clean_closes, deduplicate_bars
from barlake.plans.folder import TableFolder
from barlake.schemas import BRONZE
from tests.comparing import assert_same_rows
from tests.rows import LOADED_AT, NAN, bar, make_df, values


def test_fills_prices_forward_then_backward_and_null_volume_with_zero(spark):
    closes = [None, 10.0, NAN, 12.0, None]
    volumes = [5, None, 7, 0, -1]
    bronze = make_df(
        spark,
        BRONZE,
        [bar("A", 3 * n, closes[n], volume=volumes[n]) for n in reversed(range(5))],
    )
    assert values(clean_bars(bronze), "close_price", "volume") == [
        (10, 5),
        (10, 0),
        (10, 7),
        (12, 0),
        (12, -1),
    ]


def test_fills_each_symbol_and_column_independently(spark):
    bronze = make_df(
        spark,
        BRONZE,
        [bar("A", 0, 1.0), bar("A ", 1, None), bar("a", 2, 3.0, open_price=None)],
    )
    assert values(clean_bars(bronze), "open_price", "close_price") == [
        (1, 1),
        (None, None),
        (None, 3),
    ]
    assert values(clean_closes(bronze), "stock_symbol") == ["A", "a"]


@pytest.mark.parametrize("hot_rows", [1, 1000])
def test_deduplication_keeps_latest_ingested_row_even_with_nulls(spark, hot_rows):
    latest = bar(
        "A",
        0,
        None,
        volume=None,
        data_ingestion_timestamp=LOADED_AT + dt.timedelta(microseconds=1),
    )
    bronze = make_df(spark, BRONZE, [latest, bar("A", 0, 5.0), latest])
    assert values(
        deduplicate_bars(bronze, hot_rows=hot_rows), "close_price", "volume"
    ) == [(None, None)]


def test_hot_key_deduplication_matches_default_path(spark, odd_tables):
    bronze = TableFolder(spark, odd_tables).bronze()
    assert_same_rows(
        deduplicate_bars(bronze, hot_rows=300).collect(),
        deduplicate_bars(bronze).collect(),
    )
