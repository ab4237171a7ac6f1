"""Check that per-task memory stays bounded as data grows and that prices incur no unnecessary shuffles or storage."""

import re
import tracemalloc
from unittest import mock

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from barlake.jobs import adoption
from barlake.plans import exports, indicators, performance, quality
from barlake.plans.folder import TableFolder
from barlake.schemas import BRONZE, SILVER
from barlake.sources.keyed_table import KeyedTable
from barlake.sources.lake import write_snapshot
from barlake.sources.warehouse import bucket_count
from tests.rows import bar, make_df, values

VECTORS = "scope int, id string, indices array<int>, values array<double>"


@pytest.fixture
def misplaced(monkeypatch):
    """Return a function that runs a query and counts, per write to a table, rows not yet partitioned by bucket."""
    original_append = KeyedTable._append

    def count_misplaced_rows(query, spec) -> list[int]:
        counts = []

        def append_spy(table, df, *args, **kwargs):
            if table.spec is spec:
                table.create()
                ids_df = df.selectExpr(
                    "spark_partition_id()",
                    f"pmod(hash(stock_symbol), {table.stored_buckets()})",
                )
                counts.append(
                    sum(
                        partition_id != bucket_id
                        for partition_id, bucket_id in ids_df.collect()
                    )
                )
            return original_append(table, df, *args, **kwargs)

        monkeypatch.setattr(KeyedTable, "_append", append_spy)
        query()
        return counts

    return count_misplaced_rows


def test_buckets_are_small_enough_to_sort_in_memory(spark, tmp_path):
    with open(tmp_path / "input", "wb") as sparse_file:
        sparse_file.truncate(2**32)
    assert bucket_count(spark, [str(tmp_path / "input")]) >= 256


@pytest.fixture
def symbol_shuffles(monkeypatch, capsys):
    """Return a function listing the partition count of each explicit repartition by symbol, at 50 rows per task."""
    monkeypatch.setattr("barlake.operators.skew.ROWS_PER_TASK", 50)

    def get_partition_counts(df) -> list[int]:
        df.explain()
        plan = capsys.readouterr().out
        assert "ENSURE_REQUIREMENTS" not in plan.partition("REPARTITION_BY_NUM")[0]
        return [
            int(count)
            for count in re.findall(
                r"stock_symbol#\d+, (\d+)\), REPARTITION_BY_NUM", plan
            )
        ]

    return get_partition_counts


def test_import_deduplicates_in_bucket_aligned_partitions(spark, odd_tables, misplaced):
    assert misplaced(TableFolder(spark, odd_tables).bronze_warehouse, BRONZE) == [0]


def test_tables_and_snapshots_use_zstd_compression(spark, warehouse, tmp_path):
    write_snapshot(
        warehouse.bronze.upsert(make_df(spark, BRONZE, [bar("A", 0, 1.0)])),
        str(tmp_path / "snapshot"),
    )
    footers = map(pq.read_metadata, tmp_path.rglob("*.parquet"))
    assert [
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    ] == ["ZSTD", "ZSTD"]


def test_first_snapshot_evaluates_input_once_and_unchanged_rewrite_is_skipped(
    spark, tmp_path
):
    row_counter = spark.sparkContext.accumulator(0)
    df = (
        spark.sparkContext.parallelize([(1,), (2,)], 1)
        .map(lambda row: row_counter.add(1) or row)
        .toDF("n int")
    )
    assert write_snapshot(df, str(tmp_path)) and row_counter.value == 2
    assert not write_snapshot(df, str(tmp_path))


@pytest.mark.parametrize(
    "query",
    [
        quality.frozen_price_runs,
        indicators.macd_signal_cross,
        performance.year_range_breakouts,
        indicators.moving_averages,
    ],
)
def test_series_report_partition_count_scales_with_row_count(
    spark, odd_tables, symbol_shuffles, query
):
    (num_partitions,) = symbol_shuffles(query(spark, odd_tables))
    assert num_partitions >= TableFolder(spark, odd_tables).bronze().count() / 50


def test_export_builds_silver_in_bucket_aligned_partitions(
    spark, odd_tables, misplaced
):
    assert misplaced(
        lambda: exports.build_layer_exports(TableFolder(spark, odd_tables)), SILVER
    ) == [0]


def test_reconciliation_builds_silver_in_bucket_aligned_partitions(
    spark, odd_tables, misplaced
):
    assert misplaced(
        lambda: quality.layer_reconciliation(spark, odd_tables), SILVER
    ) == [0]


def test_adoption_detects_duplicate_keys_without_grouping_valid_rows_by_date(spark):
    df = spark.range(-200, 200).selectExpr(
        "'A' AS stock_symbol", "date_from_unix_date(int(id)) AS date"
    )
    with mock.patch.object(
        type(df), "groupBy", autospec=True, side_effect=type(df).groupBy
    ) as group_by_spy:
        assert adoption._validate_and_count(df, SILVER) == 400
    assert df.select(*group_by_spy.call_args_list[0].args[1:]).distinct().count() == 8
    with pytest.raises(adoption.InvalidSnapshotError, match="^3 keys"):
        adoption._validate_and_count(
            df.union(df.filter("unix_date(date) IN (-1, 0, 63)")), SILVER
        )


def test_backtest_partition_count_scales_with_row_count(
    spark, odd_tables, monkeypatch, capsys
):
    monkeypatch.setattr("barlake.operators.skew.ROWS_PER_TASK", 50)
    indicators.signal_portfolio_backtest(spark, odd_tables).explain()
    num_partitions = re.search(
        r"Exchange hashpartitioning\(stock_symbol#\d+, (\d+)\)", capsys.readouterr().out
    )[1]
    assert int(num_partitions) >= TableFolder(spark, odd_tables).bronze().count() / 50
