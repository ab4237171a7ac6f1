from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from barlake.schemas import BRONZE, SILVER, STOCKS
from barlake.sources import keyed_table
from barlake.sources.scopes import Scope
from barlake.sources.warehouse import Warehouse
from tests.rows import bar, make_df, values


def silver(spark, *bars):
    return make_df(spark, BRONZE, [bar(*bar_args) for bar_args in bars]).select(
        *SILVER.columns
    )


def reopen_warehouse(warehouse: Warehouse, buckets: int | None = None) -> Warehouse:
    """Drop the silver catalog entry and reopen the warehouse to simulate a new Spark application."""
    warehouse.spark.sql(f"DROP TABLE {warehouse.silver.create()}")
    return Warehouse(warehouse.spark, warehouse.root, buckets)


def list_data_files(warehouse: Warehouse) -> set[Path]:
    return set(Path(warehouse.root).rglob("*.parquet"))


def test_new_table_is_empty_with_declared_schema(warehouse):
    for spec in (STOCKS, BRONZE):
        assert dict(warehouse.table(spec).read().dtypes) == spec.columns
        assert warehouse.table(spec).read().count() == 0


def test_upsert_overwrites_with_nulls_and_is_idempotent(spark, warehouse):
    warehouse.silver.upsert(silver(spark, ("A", 1, 10.0), ("A", 2, 11.0)))
    for _ in range(2):
        warehouse.silver.upsert(silver(spark, ("A", 2, None), ("A", 3, 12.0)))
        assert values(warehouse.silver.read(), "close_price") == [10, None, 12]


def test_empty_or_unchanged_input_writes_no_files(spark, warehouse):
    df = silver(spark, ("A", 1, 10.0), ("A", 2, None))
    warehouse.silver.upsert(df)
    files_before = list_data_files(warehouse)
    assert warehouse.silver.upsert(silver(spark)).count() == 0
    assert warehouse.silver.upsert_changed(df).count() == 0
    assert list_data_files(warehouse) == files_before


def test_read_has_snapshot_isolation(spark, warehouse):
    warehouse.silver.upsert(silver(spark, ("A", 1, 10.0)))
    snapshot_df = warehouse.silver.read()
    warehouse.silver.replace(silver(spark, ("B", 1, 20.0)))
    assert (
        values(snapshot_df, "close_price"),
        values(warehouse.silver.read(), "close_price"),
    ) == ([10], [20])


def test_sync_deletes_only_within_scope_and_allows_reinsertion(spark, warehouse):
    warehouse.silver.upsert(silver(spark, ("A", 1, 1.0), ("A", 2, 2.0), ("B", 1, 3.0)))
    scope = Scope(
        spark.createDataFrame([("A",)], "stock_symbol string"), "stock_symbol"
    )
    warehouse.silver.sync(silver(spark, ("A", 2, 2.5)), scope)
    assert values(warehouse.silver.read(), "close_price") == [2.5, 3]
    warehouse.silver.sync(silver(spark, ("A", 1, 1.0)), scope)
    assert values(warehouse.silver.read(), "close_price") == [1, 3]


def test_failed_or_uncommitted_write_leaves_table_unchanged(spark, warehouse):
    warehouse.silver.upsert(silver(spark, ("A", 1, 10.0)))
    updates_df = silver(spark, ("A", 1, 98.0), ("B", 1, 99.0))
    with pytest.raises(PySparkException):
        warehouse.silver.upsert(
            updates_df.repartition(2).withColumn("volume", raise_error("lost"))
        )
    with mock.patch.object(
        warehouse.silver, "_commit", side_effect=OSError
    ), pytest.raises(OSError):
        warehouse.silver.upsert(updates_df)

    table = reopen_warehouse(warehouse).silver
    assert values(table.read(), "close_price") == [10]
    table.upsert(silver(spark, ("A", 2, 11.0)))
    assert values(table.read(), "close_price") == [10, 11]


def test_conflicting_concurrent_write_raises_and_adds_no_rows(spark, warehouse):
    table = warehouse.silver
    concurrent_writer = Warehouse(spark, warehouse.root).silver
    original_commit = table._commit

    def commit_with_conflict(batch):
        concurrent_writer.upsert(silver(spark, ("B", 1, 2.0)))
        original_commit(batch)

    with mock.patch.object(table, "_commit", commit_with_conflict), pytest.raises(
        keyed_table.ConcurrentWriteError
    ):
        table.upsert(silver(spark, ("A", 1, 1.0)))
    assert values(table.read(), "stock_symbol") == ["B"]


def test_offer_respects_precedence_while_upsert_always_overwrites(spark, warehouse):
    def make_version(day_offset: int, close: float, feed_seq: int):
        return make_df(spark, BRONZE, [bar("A", day_offset, close)]).withColumn(
            "feed_seq", lit(feed_seq)
        )

    warehouse.bronze.offer(
        make_version(1, 1.0, 9)
        .union(make_version(2, 1.0, 9))
        .union(make_version(3, 1.0, 9))
    )
    warehouse.bronze.upsert(make_version(1, 2.0, 5).union(make_version(2, 2.0, 5)))
    warehouse.bronze.offer(
        make_version(1, 3.0, 4)
        .union(make_version(2, 3.0, 6))
        .union(make_version(3, 3.0, 6))
    )
    assert values(warehouse.bronze.read(), "close_price") == [2, 3, 1]


def test_reopened_table_keeps_original_bucket_count(spark, warehouse):
    symbols = [f"S{i}" for i in range(10)]
    warehouse.silver.upsert(silver(spark, *((symbol, 1, 1.0) for symbol in symbols)))
    table = reopen_warehouse(warehouse, buckets=7).silver
    table.upsert(silver(spark, *((symbol, 1, 2.0) for symbol in symbols)))
    assert values(table.read(), "stock_symbol", "close_price") == [
        (symbol, 2) for symbol in symbols
    ]


def test_new_table_inherits_bronze_bucket_count(spark, warehouse):
    warehouse.bronze.create()
    gold_table = Warehouse(spark, warehouse.root, buckets=7).gold
    gold_table.create()
    assert gold_table.stored_buckets() == warehouse.buckets


def test_new_warehouse_derives_bucket_count_from_input_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("barlake.sources.warehouse._BYTES_PER_BUCKET", 10)
    (tmp_path / "input").write_bytes(bytes(50_000))
    inputs = [str(tmp_path / "input"), str(tmp_path / "absent")]
    assert Warehouse(spark, str(tmp_path / "new"), inputs=inputs).buckets == 5000


def test_excess_batches_are_compacted_and_listed_as_obsolete(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MAX_LIVE_BATCHES", 2)
    for i in range(4):
        written_df = warehouse.silver.upsert(
            silver(spark, ("A", 0, float(i)), ("A", i + 1, 9.0))
        )
        warehouse.tidy()
        assert written_df.count() == 2
    assert values(warehouse.silver.read(), "close_price") == [3, 9, 9, 9, 9]
    obsolete = warehouse.silver.obsolete_folders()
    assert [Path(folder).name for folder in obsolete] == [
        "batch=1",
        "batch=2",
        "batch=3",
    ]
    assert not any(
        folder in file
        for folder in obsolete
        for file in warehouse.silver.read().inputFiles()
    )


def test_small_writes_do_not_rewrite_earlier_year_partitions(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MAX_LIVE_BATCHES", 2)
    table = warehouse.silver
    table.upsert(silver(spark, ("A", 0, 1.0), ("A", 400, 2.0), ("A", 800, 3.0)))
    prior_year_files = {
        file for file in list_data_files(warehouse) if file.parent.name != "year=2022"
    }
    for i in range(5):
        table.upsert(silver(spark, ("A", 800, float(i))))
        assert i > 1 or not table.obsolete_folders()
        table.tidy()
    assert {
        file for file in list_data_files(warehouse) if file.parent.name != "year=2022"
    } == prior_year_files
    obsolete = [
        folder.removeprefix(f"{table.location.uri}/")
        for folder in table.obsolete_folders()
    ]
    assert obsolete == [
        "batch=1/year=2022",
        *(f"batch={batch_id}" for batch_id in range(2, 7)),
    ]
    assert values(reopen_warehouse(warehouse).silver.read(), "close_price") == [1, 2, 4]


def test_each_symbol_year_is_stored_in_one_file_sorted_by_date(spark, warehouse):
    warehouse.silver.upsert(
        silver(
            spark, *((symbol, 50 - i, 1.0) for i in range(50) for symbol in "ABCDEF")
        )
    )
    file_pdfs = [
        pq.ParquetFile(file).read().to_pandas() for file in list_data_files(warehouse)
    ]
    assert sum(pdf["stock_symbol"].nunique() for pdf in file_pdfs) == 6
    assert all(
        pdf.set_index(["stock_symbol", "date"]).index.is_monotonic_increasing
        for pdf in file_pdfs
    )


def test_root_path_supports_spaces_and_quotes(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "bank's data, 100%"), buckets=2)
    warehouse.silver.upsert(silver(spark, ("A", 1, 1.0)))
    warehouse.silver.upsert(silver(spark, ("A", 1, 2.0)))
    assert values(reopen_warehouse(warehouse).silver.read(), "close_price") == [2]
