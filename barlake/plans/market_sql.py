"""DuckDB SQL for the market statistics queries."""

from barlake.plans.common_sql import STORED_LAYER_CTES, zone


def _varies(column: str, window: str = "") -> str:
    return f"max({column}) {window} <> min({column}) {window}"


def _with_excess(partition_by: str) -> str:
    """Build a subquery adding each return's ``excess`` over its partition minimum, to keep near-equal returns exact."""
    return f"(SELECT *, daily_return - min(daily_return) OVER (PARTITION BY {partition_by}) AS excess FROM plausible)"


_YEARLY = _with_excess("stock_symbol, year(date)")

TOP_MOVERS = f"""{STORED_LAYER_CTES}
SELECT date, CASE WHEN daily_return > 0 THEN 'gainer' ELSE 'loser' END AS side,
       row_number() OVER (PARTITION BY date, side ORDER BY abs(round(daily_return, 9)) DESC, stock_symbol)::INTEGER
           AS place,
       stock_symbol, company_name, close_price, daily_return
FROM returns LEFT JOIN stocks USING (stock_symbol) WHERE daily_return <> 0 QUALIFY place <= 5"""

MARKET_BREADTH = f"""{STORED_LAYER_CTES},
days AS (
    SELECT coalesce(country, 'unknown') AS country, date, count(*) AS symbols,
           count(*) FILTER (close_price > previous_close) AS advancers,
           count(*) FILTER (close_price < previous_close) AS decliners,
           count(*) FILTER (bar_no >= 200 AND round(close_price - ma200, 6) > 0) AS above_ma200,
           count(*) FILTER (bar_no >= 200 AND {zone("rsi")} = 'overbought') AS overbought,
           count(*) FILTER (bar_no >= 200 AND {zone("rsi")} = 'oversold') AS oversold
    FROM indicators LEFT JOIN stocks USING (stock_symbol) GROUP BY 1, 2)
SELECT country, date, symbols, advancers, decliners,
       sum(advancers - decliners) OVER (PARTITION BY country ORDER BY date)::BIGINT AS advance_line,
       above_ma200, overbought, oversold
FROM days"""

SECTOR_INDEX = f"""{STORED_LAYER_CTES},
days AS (
    SELECT coalesce(sector, 'unknown') AS sector, coalesce(country, 'unknown') AS country, date,
           count(*) AS members, avg(daily_return) AS mean_return
    FROM plausible LEFT JOIN stocks USING (stock_symbol) GROUP BY 1, 2, 3)
SELECT *, 100 * product(1 + mean_return) OVER (PARTITION BY sector, country ORDER BY date) AS index_level
FROM days"""

MARKET_BETA = f"""{STORED_LAYER_CTES}
SELECT stock_symbol, year(date)::INTEGER AS year, count(*) AS observations,
       CASE WHEN {_varies("market")} THEN regr_slope(daily_return, market) END AS beta,
       CASE WHEN {_varies("market")} THEN regr_intercept(daily_return, market) END AS alpha,
       CASE WHEN {_varies("market")} AND {_varies("daily_return")}
            THEN corr(excess, market) END AS correlation
FROM (SELECT *, avg(daily_return) OVER (PARTITION BY date) AS market FROM {_YEARLY})
GROUP BY stock_symbol, year HAVING count(*) >= 60"""

CORRELATION_MATRIX = f"""{STORED_LAYER_CTES},
most_traded AS (SELECT stock_symbol FROM returns GROUP BY ALL ORDER BY sum(volume) DESC, stock_symbol LIMIT 50),
chosen AS (SELECT * FROM {_with_excess("stock_symbol")} SEMI JOIN most_traded USING (stock_symbol))
SELECT a.stock_symbol AS symbol_a, b.stock_symbol AS symbol_b, count(*) AS common_days,
       CASE WHEN {_varies("a.daily_return")} AND {_varies("b.daily_return")}
            THEN corr(a.excess, b.excess) END AS correlation
FROM chosen AS a JOIN chosen AS b ON a.date = b.date AND a.stock_symbol < b.stock_symbol
GROUP BY symbol_a, symbol_b HAVING count(*) >= 60"""

_PAIRS = f"""
centred AS (
    SELECT *, year(date)::INTEGER AS year, excess - avg(excess) OVER yearly AS deviation
    FROM {_YEARLY} WINDOW yearly AS (PARTITION BY stock_symbol, year(date))
    QUALIFY count(*) OVER yearly >= 150 AND {_varies("daily_return", "OVER yearly")}),
vectors AS (
    SELECT *, deviation / sqrt(sum(deviation ** 2) OVER (PARTITION BY stock_symbol, year)) AS entry FROM centred),
pairs AS (
    SELECT a.year, a.stock_symbol AS symbol_a, b.stock_symbol AS symbol_b, sum(a.entry * b.entry) AS correlation
    FROM vectors AS a JOIN vectors AS b ON a.date = b.date AND a.stock_symbol < b.stock_symbol
    GROUP BY ALL HAVING correlation >= 0.8)"""

CORRELATED_PAIRS = f"{STORED_LAYER_CTES}, {_PAIRS} SELECT * FROM pairs"

COMOVEMENT_GROUPS = f"""{STORED_LAYER_CTES}, {_PAIRS},
links AS (SELECT symbol_a, symbol_b FROM pairs UNION SELECT symbol_b, symbol_a FROM pairs),
reachable (stock_symbol, other) AS (
    SELECT DISTINCT stock_symbol, stock_symbol FROM returns
    UNION SELECT stock_symbol, symbol_b FROM reachable JOIN links ON symbol_a = other)
SELECT stock_symbol, min(other) AS group_symbol, count(*) AS group_size FROM reachable GROUP BY stock_symbol"""
