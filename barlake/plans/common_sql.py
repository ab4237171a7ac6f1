"""Common table expressions (CTEs) shared by the DuckDB reference queries.

The queries favour readability over performance. They expect the five input tables to be registered
as views with the same names, and are independent of the session time zone.
"""

PRICES = ("open_price", "high_price", "low_price", "close_price")
BAR_VALUES = "open_price, high_price, low_price, close_price, volume"
BRONZE_VALUES = "date, stock_symbol, open_price, high_price, low_price, close_price, adjusted_close, volume"
INDICATORS = "daily_return, ma50, ma200, volatility, rsi, macd"
SERIES_WINDOW = "PARTITION BY stock_symbol ORDER BY date"
EXCHANGE = "CASE WHEN contains(stock_symbol, '.') THEN string_split(stock_symbol, '.')[-1] ELSE '' END"
IS_TRACKED = "stock_symbol IN (SELECT stock_symbol FROM watchlist)"


def with_ctes(*ctes: str) -> str:
    return "WITH RECURSIVE " + ",\n".join(ctes)


def trailing_window(window_size: int) -> str:
    return f"({SERIES_WINDOW} ROWS {window_size - 1} PRECEDING)"


def nan_to_null(expr: str) -> str:
    return f"CASE WHEN NOT isnan({expr}) THEN {expr} END"


def utc_timestamp(expr: str) -> str:
    return f"make_timestamp(epoch_us({expr}))"


def try_parse_date(expr: str) -> str:
    return (
        f"CASE WHEN regexp_matches({expr}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {expr}[:4] <> '0000'"
        f" THEN try_cast({expr}[:10] AS DATE) END"
    )


def ema(expr: str, span: int) -> str:
    alpha = f"(2.0::DOUBLE / {span + 1})"
    return f"list_reduce(list({expr}) OVER ({SERIES_WINDOW}), lambda mean, x: {alpha} * x + (1 - {alpha}) * mean)"


def moving_average(window_size: int) -> str:
    return f"CASE WHEN bar_no >= {window_size} THEN avg(close_price) OVER {trailing_window(window_size)} END"


def volatility(window_size: int) -> str:
    window = trailing_window(window_size)
    is_full_window = f"count(daily_return) OVER {window} = {window_size}"
    return f"CASE WHEN {is_full_window} THEN stddev_samp(daily_return) OVER {window} * sqrt(252) END"


def zone(rsi: str) -> str:
    return (
        f"CASE WHEN round({rsi}, 6) > 70 THEN 'overbought' WHEN round({rsi}, 6) < 30 THEN 'oversold'"
        f" WHEN {rsi} IS NOT NULL THEN 'neutral' END"
    )


def regime(expr: str) -> str:
    return f"CASE sign(round({expr}, 6)) WHEN 1 THEN 'bullish' WHEN -1 THEN 'bearish' ELSE 'neutral' END"


def layers(bars_table: str, prefix: str = "") -> str:
    """Build the ``silver``, ``returns``, ``indicators``, ``gold`` and ``crosses`` CTEs.

    ``bars_table`` must have one row per symbol and date.
    """
    filled_prices = ", ".join(
        f"""coalesce(last_value({price} IGNORE NULLS) OVER ({SERIES_WINDOW}),
            first_value({price} IGNORE NULLS) OVER ({SERIES_WINDOW} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
        ) AS {price}""" for price in PRICES
    )
    return f"""
{prefix}silver AS (SELECT date, stock_symbol, {filled_prices}, coalesce(volume, 0) AS volume FROM {bars_table}),
{prefix}returns AS (
    SELECT *, close_price - previous_close AS price_delta,
           close_price / nullif(previous_close, 0) - 1 AS daily_return
    FROM (SELECT date, stock_symbol, close_price, volume, row_number() OVER ({SERIES_WINDOW}) AS bar_no,
                 lag(close_price) OVER ({SERIES_WINDOW}) AS previous_close
          FROM {prefix}silver WHERE close_price IS NOT NULL)),
{prefix}indicators AS (
    SELECT *, {moving_average(50)} AS ma50, {moving_average(200)} AS ma200, {volatility(20)} AS volatility,
           100 * sum(greatest(price_delta, 0)) OVER {trailing_window(14)}
               / nullif(sum(abs(price_delta)) OVER {trailing_window(14)}, 0) AS rsi,
           {ema("close_price", 12)} - {ema("close_price", 26)} AS macd
    FROM {prefix}returns),
{prefix}gold AS (SELECT date, stock_symbol, {INDICATORS} FROM {prefix}indicators WHERE bar_no >= 200),
{prefix}crosses AS (
    SELECT date, stock_symbol, bar_no, close_price, ma50, ma200,
           CASE WHEN spread > 0 THEN 'golden' ELSE 'death' END AS cross_type
    FROM (SELECT *, round(ma50 - ma200, 6) AS spread FROM {prefix}indicators WHERE bar_no >= 200)
    QUALIFY (spread > 0 AND lag(spread) OVER ({SERIES_WINDOW}) <= 0)
         OR (spread < 0 AND lag(spread) OVER ({SERIES_WINDOW}) >= 0))"""


def upsert_bronze_cte(incoming_sql: str) -> str:
    """Build the ``bronze`` CTE, which upserts the results of ``incoming_sql`` into the stored bars."""
    return f"""
incoming AS ({incoming_sql}),
bronze AS (
    SELECT * FROM stored ANTI JOIN incoming USING (date, stock_symbol)
    UNION ALL SELECT * FROM incoming)"""


# ``stored``: the most recently ingested version of each stored bar.
STORED = f"""
stored AS (
    SELECT date, stock_symbol, {", ".join(f"{nan_to_null(price)} AS {price}" for price in PRICES)},
           {nan_to_null("adjusted_close")} AS adjusted_close, volume, data_ingestion_timestamp
    FROM raw_stock_data
    QUALIFY row_number() OVER (PARTITION BY stock_symbol, date ORDER BY data_ingestion_timestamp DESC) = 1)"""

# ``cursors``: the start date of the next incremental load for each tracked symbol.
CURSORS = """
cursors AS (
    SELECT stock_symbol, max(date) AS latest_date, coalesce(max(date), DATE '2020-01-01') AS start_date,
           count(DISTINCT date) AS stored_days
    FROM watchlist LEFT JOIN raw_stock_data USING (stock_symbol) GROUP BY stock_symbol)"""

# ``dated``: deduplicated feed rows; ``accepted``: rows from fetches with no invalid dates;
# ``winners``: the latest accepted version of each bar.
FEED = f"""
dated AS (
    SELECT DISTINCT feed_seq, fetch_id, stock_symbol, fetched_at, {try_parse_date("bar_time")} AS date,
           {nan_to_null("open")} AS open_price, {nan_to_null("high")} AS high_price, {nan_to_null("low")} AS low_price,
           {nan_to_null("close")} AS close_price, {nan_to_null("close")} AS adjusted_close, volume,
           {nan_to_null("dividends")} AS dividend, {nan_to_null("stock_splits")} AS split_ratio
    FROM price_feed),
accepted AS (SELECT * FROM dated WHERE fetch_id NOT IN (SELECT fetch_id FROM dated WHERE date IS NULL)),
winners AS (
    SELECT * FROM accepted
    QUALIFY row_number() OVER (PARTITION BY stock_symbol, date ORDER BY fetched_at DESC, feed_seq DESC) = 1)"""

# ``tracked``: ``bronze`` filtered to watchlist symbols.
TRACKED = f"tracked AS (SELECT * FROM bronze WHERE {IS_TRACKED})"

# ``plausible``: daily returns within +/-50%. Larger moves are treated as bad prints.
PLAUSIBLE = """
plausible AS (SELECT date, stock_symbol, daily_return FROM returns WHERE daily_return BETWEEN -0.5 AND 0.5)"""

STORED_LAYER_CTES = with_ctes(STORED, layers("stored"), PLAUSIBLE)
