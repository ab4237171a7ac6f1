"""Check that scoped reads of a keyed table open only the files they need."""

from pathlib import Path

from pyspark.sql.functions import col

from barlake.operators.cleaning import silver_rows
from barlake.operators.keys import MAX_LITERAL_VALUES
from barlake.schemas import BRONZE
from barlake.sources.scopes import Since
from tests.rows import bar, day, make_df, values


def test_symbol_with_early_start_scans_only_its_bucket_in_old_partitions(
    spark, warehouse, capsys
):
    symbols = [f"S{n}" for n in range(MAX_LITERAL_VALUES + 20)]
    for close in (1.0, 2.0):
        warehouse.bronze.upsert(
            make_df(
                spark,
                BRONZE,
                [bar(s, n, close) for s in symbols for n in (5, 9, 900, 901)],
            )
        )
    bucket_id = spark.sql(f"SELECT pmod(hash('S7'), {warehouse.buckets})").first()[0]
    pruned_files = [
        f
        for f in Path(warehouse.root).rglob("year=2020/*.parquet")
        if f"_{bucket_id:05}." not in f.name
    ]
    assert len(pruned_files) == 2
    for file in pruned_files:
        # Corrupt the file so that any job that opens it fails.
        file.write_bytes(bytes(file.stat().st_size))

    start_dates_df = make_df(
        spark, BRONZE, [bar(s, 9 if s == "S7" else 901, 0.0) for s in symbols]
    )
    actual_df = silver_rows(
        warehouse.bronze.read(
            Since(start_dates_df.withColumn("start", col("date")), "start")
        )
    )
    expected = [
        ("S7", day(9), 2.0),
        ("S7", day(900), 2.0),
        *((s, day(901), 2.0) for s in symbols),
    ]
    assert sorted(values(actual_df, "stock_symbol", "date", "close_price")) == sorted(
        expected
    )
    actual_df.explain()
    assert "ENSURE_REQUIREMENTS" not in capsys.readouterr().out
