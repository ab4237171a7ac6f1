"""Expected final tables of the streaming jobs, as DuckDB batch queries over the full input."""

from barlake.plans.common_sql import (
    BRONZE_VALUES,
    CURSORS,
    EXCHANGE,
    FEED,
    IS_TRACKED,
    SERIES_WINDOW,
    STORED,
    TRACKED,
    layers,
    upsert_bronze_cte,
    utc_timestamp,
    with_ctes,
    zone,
)
from barlake.plans.files_sql import FILE_BARS

_BACKFILL_BATCH = f"""
    SELECT {BRONZE_VALUES}, fetched_at AS data_ingestion_timestamp
    FROM winners WHERE {IS_TRACKED} AND date >= DATE '2020-01-01'"""

_AFTER_STREAM = with_ctes(
    STORED,
    CURSORS,
    FEED,
    upsert_bronze_cte(_BACKFILL_BATCH),
    TRACKED,
    layers("tracked"),
)

STREAM_BRONZE = f"{_AFTER_STREAM} SELECT * FROM bronze"

STREAM_GOLD = f"{_AFTER_STREAM} SELECT * FROM gold"

STREAM_CROSS_ALERTS = f"""{_AFTER_STREAM}
SELECT date, stock_symbol, cross_type, ma50, ma200 FROM crosses JOIN cursors USING (stock_symbol)
WHERE latest_date IS NULL OR date > latest_date"""

STREAM_FEED_FILES = f"{with_ctes(FILE_BARS)} SELECT * FROM file_winners"

STREAM_LATEST_QUOTES = f"""{with_ctes(FEED)}
SELECT stock_symbol, company_name, date, close_price, lag(close_price) OVER ({SERIES_WINDOW}) AS previous_close,
       close_price / nullif(previous_close, 0) - 1 AS daily_return, volume, fetched_at
FROM winners LEFT JOIN stocks USING (stock_symbol) WHERE close_price IS NOT NULL
QUALIFY date = max(date) OVER (PARTITION BY stock_symbol)"""

STREAM_RSI_WATCH = f"""{with_ctes(FEED, layers("winners"))}
SELECT stock_symbol, date, close_price, rsi, {zone("rsi")} AS zone FROM indicators WHERE bar_no >= 15
QUALIFY date = max(date) OVER (PARTITION BY stock_symbol)"""

STREAM_WEEKLY_BARS = f"""{with_ctes(FEED)}
SELECT stock_symbol, date_trunc('week', date)::DATE AS week_start,
       first(open_price ORDER BY date) FILTER (open_price IS NOT NULL) AS open_price,
       max(high_price) AS high_price, min(low_price) AS low_price,
       last(close_price ORDER BY date) FILTER (close_price IS NOT NULL) AS close_price,
       sum(coalesce(volume, 0))::BIGINT AS volume, count(*) AS bars
FROM winners GROUP BY stock_symbol, week_start"""

STREAM_FEED_MONITOR = f"""{with_ctes(FEED)}
SELECT to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start, sum(copies)::BIGINT AS landed_rows,
       count(*) AS distinct_rows, count(DISTINCT stock_symbol) AS symbols,
       count(*) FILTER (date IS NULL) AS undated_rows,
       count(*) FILTER ({utc_timestamp("fetched_at")}::DATE - date > 7) AS old_rows,
       count(*) FILTER (close_price IS NULL) AS no_close_rows
FROM dated JOIN (SELECT feed_seq, count(*) AS copies FROM price_feed GROUP BY ALL) USING (feed_seq)
GROUP BY hour_start"""

STREAM_ANSWER_HEALTH = f"""{with_ctes(FILE_BARS)},
judged AS (
    SELECT feed_files.stock_symbol, feed_files.fetched_at, bars,
           CASE WHEN fetch_error IS NOT NULL THEN 'failed' WHEN bars > 0 THEN 'ok'
                WHEN coalesce(len(lines), 0) = 0 THEN 'empty'
                WHEN texts.file_format = 'csv' AND len(lines) = 1 AND list_has_all(
                    string_split(lines[1], ','), ['Date', 'Open', 'High', 'Low', 'Close', 'Volume']) THEN 'empty'
                ELSE 'bad' END AS outcome
    FROM feed_files LEFT JOIN texts USING (file_id)
    LEFT JOIN (SELECT file_id, count(*) AS bars FROM file_bars GROUP BY file_id) USING (file_id))
SELECT to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start, {EXCHANGE} AS exchange,
       count(*) AS answers, count(*) FILTER (outcome = 'ok') AS ok_answers,
       count(*) FILTER (outcome = 'empty') AS empty_answers, count(*) FILTER (outcome = 'bad') AS bad_answers,
       count(*) FILTER (outcome = 'failed') AS failed_answers, coalesce(sum(bars), 0)::BIGINT AS bars
FROM judged GROUP BY hour_start, exchange"""

STREAM_FETCH_OUTAGES = """
WITH answers AS (
    SELECT *, count(*) FILTER (fetch_error IS NULL) OVER landing AS successes,
           lead(fetched_at) OVER landing AS next_at, row_number() OVER landing AS place
    FROM feed_files WINDOW landing AS (PARTITION BY stock_symbol ORDER BY fetched_at, file_id))
SELECT first(file_id ORDER BY place) AS first_file_id, stock_symbol, min(fetched_at) AS started_at,
       max(fetched_at) AS last_failed_at, last(next_at ORDER BY place) AS recovered_at, count(*) AS failures,
       first(fetch_error ORDER BY place) AS first_error
FROM answers WHERE fetch_error IS NOT NULL GROUP BY stock_symbol, successes"""
