"""DuckDB SQL for the tables and reports that the batch jobs are expected to produce."""

from barlake.plans.common_sql import (
    BAR_VALUES,
    BRONZE_VALUES,
    CURSORS,
    FEED,
    STORED_LAYER_CTES,
    INDICATORS,
    IS_TRACKED,
    STORED,
    TRACKED,
    layers,
    upsert_bronze_cte,
    utc_timestamp,
    with_ctes,
)

_RUN_TIME = "TIMESTAMPTZ '2024-01-01 00:00:00+00' AS data_ingestion_timestamp"

_DIMENSION = """
dimension AS (
    SELECT * FROM stocks
    UNION ALL
    SELECT stock_symbol, arg_min(company_name, entry_no), 'Banking',
           CASE WHEN contains(arg_min(company_name, entry_no), 'Arab') THEN 'Jordan' ELSE 'India' END
    FROM watchlist ANTI JOIN stocks USING (stock_symbol) GROUP BY stock_symbol)"""

_AFTER_LOAD = (
    STORED,
    CURSORS,
    FEED,
    upsert_bronze_cte(
        f"SELECT {BRONZE_VALUES}, {_RUN_TIME} FROM winners JOIN cursors USING (stock_symbol) WHERE date >= start_date"
    ),
)

# CTEs for the state of ``dimension``, ``bronze``, ``silver`` and ``gold`` after the daily job runs.
AFTER_DAILY_JOB = with_ctes(_DIMENSION, *_AFTER_LOAD, TRACKED, layers("tracked"))

WAREHOUSE_SETUP = f"{with_ctes(_DIMENSION)} SELECT * FROM dimension"

BRONZE_FIRST_LOAD = f"""{with_ctes(FEED)}
SELECT {BRONZE_VALUES}, {_RUN_TIME} FROM winners WHERE {IS_TRACKED} AND date >= DATE '2020-01-01'"""

BRONZE_INGEST = f"{with_ctes(*_AFTER_LOAD)} SELECT * FROM bronze"

_LAST_QUARTER = f"""
    SELECT {BRONZE_VALUES}, {_RUN_TIME} FROM winners JOIN cursors USING (stock_symbol)
    WHERE date >= start_date OR (latest_date - date <= 90 AND date >= DATE '2020-01-01')"""

BRONZE_INGEST_LOOKBACK = f"{with_ctes(STORED, CURSORS, FEED, upsert_bronze_cte(_LAST_QUARTER))} SELECT * FROM bronze"

_DAILY_LOADS = f"""
offered AS (
    SELECT accepted.*, {utc_timestamp("fetched_at")}::DATE AS load_day
    FROM accepted JOIN cursors USING (stock_symbol) WHERE date >= start_date),
loads AS (SELECT stock_symbol, load_day, max(date) AS reached FROM offered GROUP BY ALL)"""

_CATCH_UP_BATCH = f"""
    SELECT {BRONZE_VALUES}, fetched_at AS data_ingestion_timestamp FROM offered
    WHERE NOT EXISTS (SELECT 1 FROM loads WHERE loads.stock_symbol = offered.stock_symbol
                      AND loads.load_day < offered.load_day AND loads.reached > offered.date)
    QUALIFY row_number() OVER (PARTITION BY stock_symbol, date ORDER BY fetched_at DESC, feed_seq DESC) = 1"""

BRONZE_DAILY_CATCH_UP = f"""{with_ctes(STORED, CURSORS, FEED, _DAILY_LOADS, upsert_bronze_cte(_CATCH_UP_BATCH))}
SELECT * FROM bronze"""

SILVER_CLEAN = f"{STORED_LAYER_CTES} SELECT * FROM silver"

GOLD_INDICATORS = f"{STORED_LAYER_CTES} SELECT * FROM gold"

SILVER_UPSERT = f"""{with_ctes(*_AFTER_LOAD, layers("stored", "old_"), layers("bronze"))}
SELECT date, stock_symbol, {BAR_VALUES}, CASE WHEN was_stored THEN 'update' ELSE 'insert' END AS change,
       old_close_price
FROM (SELECT * FROM silver EXCEPT SELECT * FROM old_silver)
LEFT JOIN (SELECT date, stock_symbol, close_price AS old_close_price, true AS was_stored FROM old_silver)
USING (date, stock_symbol)"""

_CORRECTED = """
corrected AS (
    SELECT stored.* REPLACE (
        CASE WHEN feed_seq IS NULL THEN stored.close_price ELSE winners.close_price END AS close_price)
    FROM stored LEFT JOIN winners USING (date, stock_symbol))"""

_ANY_INDICATOR_CHANGED = " OR ".join(
    f"abs(gold.{name} - old_gold.{name}) > 0.000001 OR (gold.{name} IS NULL) <> (old_gold.{name} IS NULL)"
    for name in INDICATORS.split(", ")
)

GOLD_RESTATEMENT = f"""{with_ctes(STORED, FEED, _CORRECTED, layers("stored", "old_"), layers("corrected"))}
SELECT gold.*, old_gold.ma200 AS old_ma200 FROM gold LEFT JOIN old_gold USING (date, stock_symbol)
WHERE {_ANY_INDICATOR_CHANGED}"""

ONBOARD_NEW_SYMBOLS = f"""{with_ctes(_DIMENSION, FEED)}
SELECT stock_symbol, company_name, country, count(date) AS bronze_rows, min(date) AS first_date,
       max(date) AS last_date,
       CASE WHEN count(close_price) > 0 THEN greatest(count(date) - 199, 0) ELSE 0 END AS gold_rows
FROM dimension LEFT JOIN (SELECT * FROM winners WHERE date >= DATE '2020-01-01') USING (stock_symbol)
WHERE {IS_TRACKED} AND stock_symbol NOT IN (SELECT stock_symbol FROM raw_stock_data)
GROUP BY stock_symbol, company_name, country"""

DAILY_RUN = f"""{AFTER_DAILY_JOB}
SELECT date, stock_symbol, company_name, sector, country, close_price, volume, {INDICATORS}
FROM gold JOIN silver USING (date, stock_symbol) JOIN dimension USING (stock_symbol)"""
