"""Fake price provider for tests. The symbol determines which response or simulated error it produces."""

import datetime as dt

import pandas as pd

LAST_DAY = dt.date(2020, 7, 20)


def history(symbol: str, start: dt.date) -> pd.DataFrame:
    """Return daily bars through ``LAST_DAY``, indexed by midnight in an exchange time zone ahead of UTC."""
    if symbol == "DOWN":
        raise TimeoutError("no reply")
    if symbol == "UNKNOWN":
        return pd.DataFrame()
    dates = pd.date_range(
        "2019-12-01" if symbol == "EAGER" else start,
        LAST_DAY,
        tz="Asia/Kolkata",
        name="Date",
    )
    prices = dict.fromkeys(("Open", "High", "Low", "Close"), dates.dayofyear / 3)
    bars = pd.DataFrame(
        {**prices, "Volume": len(dates), "Note": "ignored, like this comma"},
        index=dates,
    )
    if symbol == "PATCHY":
        return bars.assign(
            **{"Adj Close": 0.5, "Close": float("nan"), "Volume": 7.0}
        ).reset_index()
    return bars.drop(columns="Volume") if symbol == "PARTIAL" else bars
