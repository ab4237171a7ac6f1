import json
from pathlib import Path

import pytest

from barlake.cli import main
from barlake.schemas import GOLD
from barlake.sources.lake import read_published
from tests.rows import RUN_TIME, response_row, bar, feed_row, values, write_tables


@pytest.fixture
def run(spark, tmp_path, warehouse):
    """Return a CLI runner that expands placeholders such as ``{store}`` and ``{load}`` to common options."""
    write_tables(
        tmp_path,
        stocks=[{"stock_symbol": "A", "company_name": "Alpha"}],
        raw_stock_data=[bar("A", day_offset, 1.0) for day_offset in range(199)],
        price_feed=[
            feed_row(1, "A", 199, 201.0),
            feed_row(2, "B", 5, 3.0),
            feed_row(3, "A", 0, 201.0),
        ],
        feed_files=[
            response_row(1, "Date,Open,High,Low,Close,Volume\n2023-01-02,1,1,1,1,5")
        ],
    )
    (tmp_path / "banks.json").write_text(
        json.dumps({"Alpha": "A", "Beta": "B"}, indent=2)
    )
    store_args = f"--warehouse {warehouse.root} --buckets 2"
    load_args = f"{store_args} --watchlist {tmp_path}/banks.json"
    feed_args = f"--feed {tmp_path}/price_feed.parquet"

    def run_command(line: str) -> None:
        main(
            line.format(
                dir=tmp_path, store=store_args, load=load_args, feed=feed_args
            ).split()
        )

    run_command(
        "import {store} --stocks {dir}/stocks.parquet --bronze {dir}/raw_stock_data.parquet"
    )
    return run_command


def test_daily_command_publishes_queryable_snapshots(spark, run, tmp_path, capsys):
    run("daily {load} {feed} --snapshots {dir}/snapshots --lake {dir}/lake")
    assert "gold_layer/stock_analytics: published" in capsys.readouterr().out
    assert values(read_published(spark, str(tmp_path / "lake"), GOLD), "ma200") == [2]
    run(
        "query moving_averages --tables {dir}/snapshots --set periods [2] --set spans [3] --output {dir}/result"
    )
    assert values(spark.read.parquet(str(tmp_path / "result")), "ma2", "ema3")[
        199
    ] == pytest.approx((101, 101))


def test_daily_command_loads_queryable_warehouse_from_provider(spark, run, tmp_path):
    run(
        "daily {load} --provider tests.made_up_provider:history --snapshots {dir}/snapshots"
    )
    run("query rsi_zone --tables {dir}/warehouse --output {dir}/result")
    zones = values(spark.read.parquet(str(tmp_path / "result")), "stock_symbol", "zone")
    assert zones == [("A", "overbought")] * 3 + [("B", "overbought")] * 3


def test_each_stage_runs_as_standalone_command(run, warehouse, capsys):
    run("setup {load}")
    run("ingest {load} {feed} --run-time 2024-01-01T00:00:00")
    assert values(warehouse.bronze.read(), "stock_symbol", "data_ingestion_timestamp")[
        -1
    ] == ("B", RUN_TIME)
    run("refresh {load}")
    run("restate {store} {feed}")
    run("compact {store}")
    run("export {store} --snapshots {dir}/snapshots --text-dates")
    assert values(warehouse.gold.read(), "ma200") == [3]
    assert capsys.readouterr().out.count("local_only") == 4


@pytest.mark.parametrize(
    ("line", "bars"),
    [
        ("catch-up {load} {feed}", 201),
        (
            "fetch {load} --provider tests.made_up_provider:history --connections 2 --lookback-days 5",
            404,
        ),
        ("onboard {load} {feed}", 200),
        ("ingest-files {load} --landing {dir}/feed_files.parquet", 200),
        ("ingest-both {load} {feed} --landing {dir}/feed_files.parquet", 202),
        (
            "stream bronze {load} --landing {dir}/price_feed* --checkpoint {dir}/checkpoint",
            201,
        ),
    ],
)
def test_alternative_ingestion_commands_load_bronze(run, warehouse, line, bars):
    run(line)
    assert warehouse.bronze.read().count() == bars


def test_failed_export_exits_with_error(run, tmp_path):
    Path(tmp_path / "lake").touch()
    with pytest.raises(SystemExit, match="not exported: stocks, raw_stock_data"):
        run("export {store} --snapshots {dir}/snapshots --lake {dir}/lake")
