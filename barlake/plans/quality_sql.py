"""DuckDB SQL for the data quality queries."""

from barlake.plans.common_sql import (
    BAR_VALUES,
    EXCHANGE,
    STORED_LAYER_CTES,
    IS_TRACKED,
    SERIES_WINDOW,
    STORED,
    with_ctes,
)


def _unique_key_check(table: str, key: str, predicate: str = "true") -> str:
    return f"""
    SELECT '{table}', 'unique_key', (SELECT count(*) FROM {table}), count(*), coalesce(sum(held), 0)::BIGINT
    FROM (SELECT count(*) AS held FROM {table} WHERE {predicate} GROUP BY {key}) WHERE held > 1"""


def _not_null_check(table: str, column: str) -> str:
    return f"SELECT '{table}', 'not_null', count(*), 0, count(*) - count({column}) FROM {table}"


KEY_VIOLATIONS = f"""
WITH verdicts (table_name, rule, rows_checked, bad_keys, bad_rows) AS (
    {_unique_key_check("stocks", "stock_symbol")}
    UNION ALL {_unique_key_check("watchlist", "stock_symbol")}
    UNION ALL {_unique_key_check("raw_stock_data", "date, stock_symbol")}
    UNION ALL {_unique_key_check("price_feed", "fetch_id, bar_time[:10]", "bar_time IS NOT NULL")}
    UNION ALL {_not_null_check("stocks", "company_name")}
    UNION ALL {_not_null_check("price_feed", "bar_time")})
SELECT *, bad_rows = 0 AS passed FROM verdicts"""

ORPHAN_FACTS = f"""
WITH facts (table_name, stock_symbol, seen) AS (
    SELECT 'raw_stock_data', stock_symbol, data_ingestion_timestamp FROM raw_stock_data
    UNION ALL SELECT 'price_feed', stock_symbol, fetched_at FROM price_feed
    UNION ALL SELECT 'feed_files', stock_symbol, fetched_at FROM feed_files)
SELECT table_name, stock_symbol, count(*) AS row_count, min(seen) AS first_seen, max(seen) AS last_seen,
       {IS_TRACKED} AS tracked
FROM facts ANTI JOIN stocks USING (stock_symbol) GROUP BY table_name, stock_symbol"""

LAYER_RECONCILIATION = f"""{with_ctes(STORED)},
counted AS (
    SELECT stock_symbol, count(*) AS silver_rows, list(date ORDER BY date) AS dates,
           CASE WHEN count(*) < 200 THEN 'short_history' WHEN count(close_price) = 0 THEN 'no_close'
                ELSE 'ok' END AS status
    FROM stored GROUP BY stock_symbol)
SELECT stock_symbol, bronze_rows, silver_rows,
       CASE WHEN status = 'ok' THEN silver_rows - 199 ELSE 0 END AS gold_rows,
       greatest(200 - silver_rows, 0) AS rows_needed, status,
       CASE WHEN status = 'ok' THEN dates[200] END AS first_gold_date, dates[-1] AS last_date
FROM counted JOIN (SELECT stock_symbol, count(*) AS bronze_rows FROM raw_stock_data GROUP BY ALL)
USING (stock_symbol)"""

_CELLS = " UNION ALL ".join(
    f"SELECT stock_symbol, date, '{name}' AS column_name, {name} IS NULL AS missing FROM stored"
    for name in BAR_VALUES.split(", ")
)

FILL_AUDIT = f"""{with_ctes(STORED)},
cells AS (
    SELECT *, column_name <> 'volume' AS is_price,
           count(*) FILTER (NOT missing) OVER (PARTITION BY stock_symbol, column_name ORDER BY date) AS so_far,
           count(*) FILTER (NOT missing) OVER (PARTITION BY stock_symbol, column_name) AS in_all
    FROM ({_CELLS})),
gaps AS (
    SELECT *, count(*) FILTER (missing) OVER (PARTITION BY stock_symbol, column_name, so_far) AS gap FROM cells)
SELECT stock_symbol, column_name, count(*) AS bars,
       count(*) FILTER (is_price AND missing AND so_far > 0) AS filled_forward,
       count(*) FILTER (is_price AND so_far = 0 AND in_all > 0) AS filled_backward,
       count(*) FILTER (NOT is_price AND missing) AS filled_zero,
       count(*) FILTER (is_price AND in_all = 0) AS left_null, max(gap) AS longest_gap
FROM gaps GROUP BY stock_symbol, column_name"""

BAR_SANITY_CHECK = f"""{with_ctes(STORED)},
bars AS (
    SELECT *, lag(CASE WHEN close_price > 0 THEN close_price END IGNORE NULLS) OVER ({SERIES_WINDOW}) AS earlier
    FROM stored)
SELECT date, stock_symbol, rule, close_price FROM (
    SELECT *, 'non_positive_price' AS rule FROM bars
    WHERE open_price <= 0 OR high_price <= 0 OR low_price <= 0 OR close_price <= 0
    UNION ALL SELECT *, 'high_below_low' FROM bars WHERE high_price < low_price
    UNION ALL SELECT *, 'outside_range' FROM bars WHERE high_price >= low_price
        AND (open_price NOT BETWEEN low_price AND high_price OR close_price NOT BETWEEN low_price AND high_price)
    UNION ALL SELECT *, 'negative_volume' FROM bars WHERE volume < 0
    UNION ALL SELECT *, 'price_jump' FROM bars
    WHERE close_price > 0 AND (close_price > 2 * earlier OR close_price < earlier / 2))"""

MISSING_SESSIONS = f"""
WITH days AS (
    SELECT DISTINCT stock_symbol, date, {EXCHANGE} AS exchange
    FROM raw_stock_data),
sessions AS (
    SELECT exchange, date, row_number() OVER (PARTITION BY exchange ORDER BY date) AS number
    FROM days GROUP BY exchange, date),
spans AS (SELECT stock_symbol, exchange, min(date) AS first_date, max(date) AS last_date FROM days GROUP BY ALL),
missed AS (
    SELECT *, number - row_number() OVER (PARTITION BY stock_symbol ORDER BY date) AS run
    FROM spans JOIN sessions USING (exchange) ANTI JOIN days USING (stock_symbol, date)
    WHERE date BETWEEN first_date AND last_date)
SELECT stock_symbol, exchange, min(date) AS gap_start, max(date) AS gap_end, count(*) AS sessions
FROM missed GROUP BY stock_symbol, exchange, run"""

FROZEN_PRICE_RUNS = f"""{STORED_LAYER_CTES},
runs AS (SELECT *, count(*) FILTER (close_price <> previous_close) OVER ({SERIES_WINDOW}) AS run FROM returns)
SELECT stock_symbol, min(date) AS start_date, max(date) AS end_date, count(*) AS bars,
       min(runs.close_price) AS close_price, count(*) FILTER (stored.close_price IS NULL) AS filled_bars,
       count(*) FILTER (runs.volume = 0) AS idle_bars
FROM runs JOIN stored USING (stock_symbol, date) GROUP BY stock_symbol, run HAVING count(*) >= 5"""
