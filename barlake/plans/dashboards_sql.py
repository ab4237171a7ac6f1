"""DuckDB reference SQL for the dashboard queries."""

from barlake.plans.common_sql import (
    BAR_VALUES,
    STORED_LAYER_CTES,
    INDICATORS,
    regime,
    zone,
)

STAR_JOIN = f"""{STORED_LAYER_CTES}
SELECT date, stock_symbol, company_name, sector, country, stored.close_price AS raw_close, adjusted_close,
       silver.close_price, silver.volume, {INDICATORS}
FROM stored JOIN silver USING (date, stock_symbol) LEFT JOIN gold USING (date, stock_symbol)
JOIN stocks USING (stock_symbol)"""

COMPANY_SLICE = f"""{STORED_LAYER_CTES}
SELECT date, stock_symbol, company_name, {BAR_VALUES}, {INDICATORS}
FROM silver LEFT JOIN gold USING (date, stock_symbol) JOIN stocks USING (stock_symbol)
WHERE company_name = 'Quorvane Union Bank'"""

LATEST_SCREEN = f"""{STORED_LAYER_CTES}
SELECT stock_symbol, company_name, date, close_price, {INDICATORS},
       {regime("ma50 - ma200")} AS trend, {zone("rsi")} AS zone, {regime("macd")} AS regime
FROM indicators JOIN watchlist USING (stock_symbol) WHERE bar_no >= 200
QUALIFY row_number() OVER (PARTITION BY stock_symbol ORDER BY date DESC, entry_no) = 1"""

PERIOD_BARS = f"""{STORED_LAYER_CTES}
SELECT stock_symbol, grain, date_trunc(grain, date)::DATE AS period_start,
       first(open_price ORDER BY date) AS open_price, max(high_price) AS high_price, min(low_price) AS low_price,
       last(close_price ORDER BY date) AS close_price, sum(volume)::BIGINT AS volume, count(*) AS bars
FROM (SELECT *, unnest(['week', 'month', 'quarter', 'year']) AS grain FROM silver)
GROUP BY stock_symbol, grain, period_start"""

CALENDAR_FILLED_PRICES = f"""{STORED_LAYER_CTES},
days AS (
    SELECT stock_symbol, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM returns GROUP BY stock_symbol)
SELECT days.date, days.stock_symbol, bars.date = days.date AS has_bar, bars.date AS bar_date, close_price,
       CASE WHEN bars.date = days.date THEN volume ELSE 0 END AS volume
FROM days ASOF JOIN returns AS bars ON days.stock_symbol = bars.stock_symbol AND days.date >= bars.date"""
