"""End-to-end query tests on skewed tables where one bar, one fetch and one symbol account for most rows."""

import datetime as dt
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from barlake.operators.skew import HOT_KEY_ROWS
from barlake.plans import dashboards, dashboards_sql, feed, feed_sql
from tests.comparing import TABLES, assert_matches_sql
from tests.rows import LOADED_AT, response_row, bar, feed_row, write_tables


@pytest.fixture(scope="module")
def hot_tables(odd_tables, tmp_path_factory) -> str:
    hot_ids = range(10_000, 10_000 + 2 * HOT_KEY_ROWS)
    rows = {
        name: pq.read_table(Path(odd_tables, f"{name}.parquet")).to_pylist()
        for name in TABLES
    }
    rows["raw_stock_data"] += [
        bar(
            "AAA.XN",
            400,
            float(n),
            data_ingestion_timestamp=LOADED_AT + dt.timedelta(seconds=n),
        )
        for n in hot_ids
    ]
    rows["price_feed"] += [
        feed_row(n, "AAA.XN", 950, float(n // 7 % 3), n % 2, fetch_id=9999)
        for n in hot_ids
    ]
    rows["feed_files"] += [
        response_row(n, "", fetch_error="timeout" if n % 5 < 2 else None)
        for n in hot_ids
    ]
    return write_tables(tmp_path_factory.mktemp("hot"), **rows)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(dashboards.star_join, dashboards_sql.STAR_JOIN, id="layers"),
        pytest.param(
            feed.bar_revision_history, feed_sql.BAR_REVISION_HISTORY, id="revisions"
        ),
    ],
)
def test_query_matches_sql_on_skewed_data(spark, hot_tables, query, statement):
    assert assert_matches_sql(query(spark, hot_tables), hot_tables, statement) > 0
