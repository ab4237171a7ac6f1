"""Synthetic market data that covers edge cases in a few thousand rows."""

import datetime as dt
import itertools
import json
import random
from pathlib import Path

from tests.rows import (
    LOADED_AT,
    NAN,
    response_row,
    bar,
    day,
    watchlist_rows,
    feed_row,
    write_tables,
)

# The last two symbols sort differently by code point than by UTF-16 code unit.
RANDOM_WALK_SYMBOLS = (
    "AAA.XN",
    "aaa.XN",
    "AAA.XN ",
    "B.B.XJ",
    "NODOT",
    "TRAIL.",
    "",
    "O'Q,\"/=%.XN",
    "Ａ.XN",
    "\U0001f3e6.XN",
)
INVALID_BAR_TIMES = (
    None,
    "",
    "NaT",
    "2023-02-30",
    "2023-5-4",
    "2023-05-4 ",
    "0000-01-01",
    "04/05/2023",
    " 2023-05-04",
)
_MISSING = (None, NAN)


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    bronze = _generate_bronze_rows(rng)
    symbols = (
        *RANDOM_WALK_SYMBOLS[:-1],
        "AAA.XN",
        "FLAT.XN",
        "N199.XN",
        "N200.XN",
        "BLANK.XN",
        "OLD.XN",
        "NEW.XN",
        "GHOST.XN",
    )
    watchlist = watchlist_rows(*symbols, "VOID.XN", "TOUCH.XN", "NEW.XN")
    watchlist[-1].update(entry_no=0, company_name=" Pan-Arabian Trust ")
    watchlist[-2].update(company_name="arab house")
    companies = [
        ("AAA.XN", "Quorvane Union Bank", "Banking", "India"),
        ("BLANK.XN", "Quorvane Union Bank", "banking", None),
        ("aaa.XN", "Quorvane Union Bank ", None, "Jordan"),
        ("NODOT", "Nodot", "unknown", "India"),
        ("FLAT.XN", "Flat", "Banking", "India"),
        ("STEADY.XN", "Steady", "Banking", "India"),
        ("ZERO.XN", "Zero", "Banking", "India"),
        ("UNUSED.XN", "Unused", "Payments", "India"),
    ]
    stocks = [
        dict(zip(("stock_symbol", "company_name", "sector", "country"), company))
        for company in companies
    ]
    return write_tables(
        output_dir,
        watchlist=watchlist,
        stocks=stocks,
        raw_stock_data=bronze,
        price_feed=_generate_feed_rows(rng),
        feed_files=_answers(rng),
    )


def _generate_bronze_rows(rng: random.Random) -> list[dict]:
    market_returns = [rng.gauss(0, 0.02) for _ in range(900)]
    rows = []
    for symbol_index, symbol in enumerate(RANDOM_WALK_SYMBOLS):
        close = 100.0
        for offset in range(symbol_index * 7, 900):
            close *= (
                1 + market_returns[offset] + rng.gauss(0, 0.004 * (symbol_index + 1))
            )
            if rng.random() < 0.75 and not (symbol_index == 3 and 300 < offset < 700):
                rows.append(
                    _corrupt_row(
                        rng,
                        bar(
                            symbol,
                            offset,
                            round(close, 2),
                            volume=rng.randrange(50) ** 2,
                        ),
                    )
                )
    price_series = {
        "FLAT.XN": [100.1] * 230,
        "STEADY.XN": [100 * 1.01**offset for offset in range(280)],
        "ZERO.XN": [0.0] * 205 + [5.0, 0.0, -3.0, 4.0],
        "BLANK.XN": [None, NAN] * 105,
        "LATE.XN": [None] * 203 + [7.0, 8.0],
        "ONE.XN": [5.0],
        "TOUCH.XN": [10.0] * 210 + [11.0, 9.0, 10.0, 11.0, 8.0, 11.0, 9.0, 13.0],
        "DIPS.XN": [10.0, 10.0, 5.0, 10.0, 5.0, 20.0, 10.0],
        **{
            f"N{count}.XN": [50.0 + offset % 9 for offset in range(count)]
            for count in (199, 200, 201)
        },
    }
    rows += [
        bar(symbol, offset, close)
        for symbol, closes in price_series.items()
        for offset, close in enumerate(closes)
    ]
    rows += [
        bar("OLD.XN", -40, 3.0, open_price=None),
        bar("OLD.XN", -39, 3.5, open_price=None, volume=2**40),
    ]

    earlier_ts = LOADED_AT - dt.timedelta(days=120, microseconds=1)
    for row in rows:
        if row["date"] < day(500):
            row["data_ingestion_timestamp"] = earlier_ts
    stale_rows = [
        {
            **row,
            "close_price": 1.0,
            "volume": 1,
            "data_ingestion_timestamp": earlier_ts - dt.timedelta(microseconds=1),
        }
        for row in rng.sample(rows, 200)
    ]
    rows += stale_rows + rng.sample(rows, 200)
    rng.shuffle(rows)
    return rows


def _corrupt_row(rng: random.Random, row: dict) -> dict:
    for name, value in row.items():
        if isinstance(value, float) and rng.random() < 0.03:
            row[name] = rng.choice(
                (*_MISSING, *_MISSING, *_MISSING, 0.0, -value, value * 100)
            )
    if rng.random() < 0.05:
        row["volume"] = rng.choice((None, 0, -5, 3 * 10**9))
    return row


def _generate_feed_rows(rng: random.Random) -> list[dict]:
    feed_seqs = iter(rng.sample(range(1, 10_000), 9_999))
    fetch_ids = itertools.count(1)
    rows = []

    def add_fetch(
        symbol: str, day_offsets, hours: float, has_prices: bool = True
    ) -> list[dict]:
        fetch_id = next(fetch_ids)
        batch = []
        for offset in day_offsets:
            close = (
                round(rng.uniform(40, 160), 2) if has_prices else rng.choice(_MISSING)
            )
            row = _corrupt_row(
                rng,
                feed_row(
                    next(feed_seqs), symbol, offset, close, hours, fetch_id=fetch_id
                ),
            )
            row["close"] = row["close"] if has_prices else close
            row["bar_time"] = str(day(offset)) + rng.choice(
                ("", "T23:59:00-05:00", " 00:00:00+05:30", "junk")
            )
            row["dividends"] = rng.choice((0.0, 0.0, 0.0, 1.5, -1.0, *_MISSING))
            row["stock_splits"] = rng.choice((0.0,) * 6 + (2.0, 0.1, -2.0, *_MISSING))
            batch.append(row)
        rows.extend(batch)
        return batch

    add_fetch("NEW.XN", range(-20, 420), 30)
    add_fetch("VOID.XN", range(210), 30, has_prices=False)
    add_fetch("BLANK.XN", [209, 210], 5)
    add_fetch("N199.XN", [198, 199], 5)
    add_fetch("OLD.XN", [-41, -39, -10, 3], 5)
    hour_offsets = (0, 1.9997, 2, 26, 50, 697.9999, 698, 2900)
    for _ in range(260):
        start_offset = rng.choice(
            (890, 890, 895, 900, 905, 972, 1090, rng.randrange(-10, 900))
        )
        day_offsets = [
            start_offset + rng.randrange(8) for _ in range(rng.randint(1, 5))
        ]
        batch = add_fetch(
            rng.choice((*RANDOM_WALK_SYMBOLS, "STRANGER.XN")),
            day_offsets,
            rng.choice(hour_offsets),
        )
        if rng.random() < 0.3:
            retry_fields = {
                "fetch_id": next(fetch_ids),
                "fetched_at": batch[0]["fetched_at"] + dt.timedelta(seconds=1),
            }
            rows += [
                {**row, **retry_fields, "feed_seq": next(feed_seqs)} for row in batch
            ]
    for bar_time in INVALID_BAR_TIMES:
        add_fetch("AAA.XN", [1200, 1201], 4400)[0]["bar_time"] = bar_time
    rows += rng.sample(rows, 80)
    rng.shuffle(rows)
    return rows


def _answers(rng: random.Random) -> list[dict]:
    """Generate a mix of valid and deliberately malformed provider responses."""
    rows = []
    for file_id in rng.sample(range(1, 1000), 150):
        fields = [
            "Date",
            "Open",
            "High",
            "Low",
            "Close",
            "Volume",
            *rng.sample(["Adj Close", "Dividends"], 1),
        ]
        rng.shuffle(fields)
        records = [
            {
                **{
                    field: rng.choice((12.5, 7, -1.25, 1e-7, *_MISSING))
                    for field in fields
                },
                "Date": f"{day(895 + rng.randrange(12))} 00:00:00+03:00",
                "Volume": rng.choice((5800, 5800.0, -3, None)),
            }
            for _ in range(rng.randrange(4))
        ]
        if records and rng.random() < 0.2:
            records[-1].update(
                rng.choice(({"High": "n/a"}, {"Volume": 1.5}, {"Date": "2023-02-30"}))
            )
        file_format = rng.choice(("csv", "json"))
        if file_format == "csv":
            csv_rows = (
                [json.dumps(record[field]).strip('"') for field in fields]
                for record in records
            )
            lines = [",".join(line) for line in (fields, *csv_rows)]
        else:
            lines = [json.dumps(record) for record in records]
        body = rng.choice(("\n", "\r\n", "\n\n")).join([*lines, ""])
        body = rng.choice([body] * 9 + [None, "<html>\n</html>", body[:-12]])
        error = rng.choice((None, None, None, "timeout", ""))
        symbol = rng.choice(("AAA.XN", "aaa.XN", "NEW.XN", "STRANGER.XN"))
        rows.append(
            response_row(
                file_id,
                body,
                file_format,
                rng.randrange(12),
                stock_symbol=symbol,
                fetch_error=error,
            )
        )
    return rows
