"""Tests for physical plan properties and scratch storage behaviour that only matter on a cluster."""

import re
from pathlib import Path
from types import SimpleNamespace
from unittest import mock
from urllib.parse import urlparse

import pytest

from barlake.jobs.ingest import ingest_feed
from barlake.operators.cleaning import silver_rows
from barlake.operators.feed import get_latest_deliveries
from barlake.operators.indicators import gold_rows
from barlake.operators.keys import diff_rows
from barlake.operators.loading import get_latest_dates
from barlake.plans import dashboards, feed, indicators, quality
from barlake.plans.folder import TableFolder
from barlake.schemas import BAR_KEY
from barlake.sources.scopes import Scope
from barlake.sources.scratch import materialize, scratch_folder, scratch_scope
from barlake.streaming.monitoring import FEED_SYMBOL_HOURS
from tests.comparing import assert_same_rows
from tests.rows import RUN_TIME


@pytest.fixture
def plan_of(spark, capsys):
    """Yield a function that returns the physical plan, with auto-broadcast disabled to simulate large tables."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "1000",
    }

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    for name, value in settings.items():
        spark.conf.set(name, value)
    yield explain
    for name in settings:
        spark.conf.unset(name)


def test_refresh_has_no_shuffles_or_python_udfs(spark, odd_tables, plan_of):
    warehouse = TableFolder(spark, odd_tables).bronze_warehouse()
    warehouse.bronze.upsert(warehouse.bronze.read(with_precedence=True))
    for _ in range(2):
        warehouse.silver.upsert(silver_rows(warehouse.bronze.read()))
        warehouse.gold.upsert(gold_rows(warehouse.silver.read()))
    for changes_df in (
        diff_rows(
            silver_rows(warehouse.bronze.read()), warehouse.silver.read(), BAR_KEY
        ),
        diff_rows(gold_rows(warehouse.silver.read()), warehouse.gold.read(), BAR_KEY),
    ):
        assert not re.search("Exchange|Python|Pandas|Arrow", plan_of(changes_df))


def test_symbol_scope_prunes_buckets(spark, odd_tables, plan_of):
    bronze = TableFolder(spark, odd_tables).bronze_warehouse().bronze
    scoped_df = bronze.read(
        Scope(
            spark.createDataFrame([("AAA.XN",)], "stock_symbol string"), "stock_symbol"
        )
    )
    assert "SelectedBucketsCount: 1 out of" in plan_of(silver_rows(scoped_df))


def test_hour_filter_is_pushed_down_to_monitoring_state_scan(spark, warehouse, plan_of):
    table = warehouse.table(FEED_SYMBOL_HOURS)
    df = table.upsert(
        spark.range(9).selectExpr(
            "'A' AS stock_symbol", "timestamp_seconds(3600 * id) AS hour_start"
        )
    )
    scoped_df = table.read(
        Scope(df.where("unix_seconds(hour_start) < 7200"), "hour_start")
    )
    assert "PushedFilters: [In(hour_start" in plan_of(scoped_df)
    assert scoped_df.count() == 2


def test_cursors_are_computed_without_deduplication(spark, odd_tables, plan_of):
    bronze = TableFolder(spark, odd_tables).bronze_warehouse().bronze
    bronze.upsert(bronze.read(with_precedence=True))
    assert not re.search(
        "Sort|Window|fetched_at", plan_of(get_latest_dates(bronze.written_keys()))
    )
    assert_same_rows(
        get_latest_dates(bronze.written_keys()).collect(),
        get_latest_dates(bronze.read()).collect(),
    )


def test_bar_versions_are_partially_deduplicated_before_shuffle(
    spark, odd_tables, plan_of
):
    latest_df = get_latest_deliveries(TableFolder(spark, odd_tables).delivered())
    assert re.search(
        r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan_of(latest_df)
    )


def test_ingest_filters_by_cursor_and_watchlist_before_deduplication(
    spark, odd_tables, warehouse, plan_of
):
    tables, plans = TableFolder(spark, odd_tables), []
    assert warehouse.buckets != int(spark.conf.get("spark.sql.shuffle.partitions"))
    with mock.patch.object(
        warehouse.bronze, "upsert", lambda df: plans.append(plan_of(df)) or df
    ):
        ingest_feed(warehouse, tables.feed(), tables.watchlist(), RUN_TIME)
    after_dedup, before_dedup = re.split(r"WindowGroupLimit.*Partial", plans[0])
    assert "start_date" not in after_dedup
    assert (
        re.search(r"BroadcastHashJoin \[stock_symbol.*>= start_date", before_dedup)
        and "Exchange hash" not in before_dedup
    )
    assert re.search(
        r"PushedFilters: .*In\(stock_symbol.*GreaterThanOrEqual\(bar_time,2020-01-01\)",
        before_dedup,
    )


def test_company_filter_is_pushed_down_to_scan(spark, odd_tables, plan_of):
    plan = plan_of(dashboards.company_slice(spark, odd_tables))
    pushed_filters = re.findall(
        r"raw_stock_data.*PushedFilters: \[(.*?)ReadSchema", plan
    )
    assert pushed_filters and all(
        "In(stock_symbol" in filters for filters in pushed_filters
    )


@pytest.mark.parametrize(
    "query",
    [
        indicators.macd_signal_cross,
        indicators.rsi_episodes,
        indicators.trend_rule_returns,
    ],
)
def test_series_reports_prune_columns_and_do_not_shuffle_after_deduplication(
    spark, odd_tables, plan_of, query
):
    plan = plan_of(query(spark, odd_tables))
    assert "open_price" not in plan
    assert plan.count("Exchange") == plan_of(
        TableFolder(spark, odd_tables).closes()
    ).count("Exchange")


@pytest.mark.parametrize("query", [feed.load_cursors, feed.prices_as_known])
def test_query_has_no_cartesian_or_nested_loop_joins(spark, odd_tables, plan_of, query):
    assert not re.search(
        "CartesianProduct|NestedLoop", plan_of(query(spark, odd_tables))
    )


def test_scratch_scope_deletes_only_files_created_within_it(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        inner_path = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert inner_path.exists()
    assert not inner_path.exists()
    assert outer_df.count() == 3


def test_scratch_folder_raises_on_cluster_without_checkpoint_dir():
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(fake_spark, "rows")
