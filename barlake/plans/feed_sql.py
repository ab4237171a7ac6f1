"""DuckDB reference SQL for the feed queries."""

from barlake.plans.common_sql import (
    BAR_VALUES,
    CURSORS,
    EXCHANGE,
    FEED,
    STORED,
    utc_timestamp,
    with_ctes,
)

LOAD_CURSORS = f"""{with_ctes(CURSORS)}
SELECT *, (SELECT max(date) FROM raw_stock_data) - latest_date AS days_behind FROM cursors"""

INGEST_COUNTS = f"""{with_ctes(STORED, CURSORS, FEED)}
SELECT cursors.stock_symbol, count(dated.feed_seq) - count(accepted.feed_seq) AS rejected_rows,
       count(*) FILTER (accepted.date < start_date) AS skipped_rows,
       count(*) FILTER (accepted.date >= start_date) AS taken_rows,
       count(DISTINCT accepted.date) FILTER (accepted.date >= start_date AND stored.date IS NULL) AS inserted,
       count(DISTINCT stored.date) FILTER (accepted.date >= start_date) AS updated
FROM cursors
LEFT JOIN dated ON dated.stock_symbol = cursors.stock_symbol
LEFT JOIN accepted ON accepted.feed_seq = dated.feed_seq
LEFT JOIN stored ON stored.stock_symbol = accepted.stock_symbol AND stored.date = accepted.date
GROUP BY cursors.stock_symbol"""

FEED_LATEST_BARS = f"""{with_ctes(FEED)}
SELECT date, stock_symbol, {BAR_VALUES}, fetched_at, feed_seq, versions
FROM winners JOIN (SELECT date, stock_symbol, count(*) AS versions FROM accepted GROUP BY ALL)
USING (date, stock_symbol)"""

MISSED_CORRECTIONS = f"""{with_ctes(STORED, FEED)}
SELECT date, stock_symbol, CASE WHEN old.bar IS NULL THEN 'missing' ELSE 'changed' END AS kind,
       old.close_price AS stored_close, new.close_price AS feed_close,
       old.volume AS stored_volume, new.volume AS feed_volume, fetched_at
FROM (SELECT *, struct_pack({BAR_VALUES}) AS bar FROM winners) AS new
JOIN (SELECT stock_symbol, max(date) AS latest_date FROM stored GROUP BY ALL) USING (stock_symbol)
LEFT JOIN (SELECT *, struct_pack({BAR_VALUES}) AS bar FROM stored) AS old USING (date, stock_symbol)
WHERE date >= DATE '2020-01-01' AND date < latest_date AND new.bar IS DISTINCT FROM old.bar"""

BAR_REVISION_HISTORY = f"""{with_ctes(FEED)},
marked AS (
    SELECT *, struct_pack({BAR_VALUES}) IS DISTINCT FROM lag(struct_pack({BAR_VALUES})) OVER landing AS starts
    FROM accepted WINDOW landing AS (PARTITION BY stock_symbol, date ORDER BY fetched_at, feed_seq)),
versions AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY stock_symbol, date ORDER BY fetched_at, feed_seq)
                  AS version_no
    FROM marked)
SELECT date, stock_symbol, version_no, {BAR_VALUES}, min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY stock_symbol, date ORDER BY version_no) AS valid_to,
       count(*) AS deliveries
FROM versions GROUP BY date, stock_symbol, version_no, {BAR_VALUES}"""

PRICES_AS_KNOWN = f"""{with_ctes(FEED)},
months AS (SELECT DISTINCT date_trunc('month', {utc_timestamp("fetched_at")})::DATE AS month FROM price_feed),
known AS (
    SELECT * FROM months JOIN accepted ON {utc_timestamp("fetched_at")} < month + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (
        PARTITION BY month, stock_symbol ORDER BY date DESC, fetched_at DESC, feed_seq DESC) = 1)
SELECT month, stock_symbol, date, known.close_price AS known_close, winners.close_price AS final_close,
       known.fetched_at
FROM known JOIN winners USING (stock_symbol, date)"""

SPLIT_RESTATEMENT = f"""{with_ctes(STORED, FEED)}
SELECT stored.date, stock_symbol, stored.close_price, product(split_ratio) AS split_factor,
       stored.close_price / product(split_ratio) AS restated_close
FROM stored JOIN winners USING (stock_symbol)
WHERE split_ratio > 0 AND winners.date > {utc_timestamp("data_ingestion_timestamp")}::DATE
GROUP BY stored.date, stock_symbol, stored.close_price"""

DIVIDEND_YIELDS = f"""{with_ctes(FEED)}
SELECT paid.date, paid.stock_symbol, paid.dividend, earlier.close_price AS previous_close,
       paid.dividend / earlier.close_price AS dividend_yield
FROM (SELECT * FROM winners WHERE dividend > 0) AS paid
ASOF LEFT JOIN (SELECT * FROM winners WHERE close_price > 0) AS earlier
ON paid.stock_symbol = earlier.stock_symbol AND paid.date > earlier.date"""

DIVIDEND_ADJUSTED_CLOSES = f"""{with_ctes(FEED)},
restated AS (
    SELECT bar.date, bar.stock_symbol, bar.close_price, coalesce(product(split.split_ratio), 1) AS split_factor,
           bar.close_price / split_factor AS close_today, bar.dividend / split_factor AS dividend_today
    FROM winners AS bar LEFT JOIN (SELECT * FROM winners WHERE split_ratio > 0) AS split
    ON split.stock_symbol = bar.stock_symbol AND split.date > {utc_timestamp("bar.fetched_at")}::DATE
    GROUP BY bar.date, bar.stock_symbol, bar.close_price, bar.dividend),
payments AS (
    SELECT paid.date, paid.stock_symbol, paid.dividend_today / earlier.close_today AS paid_out
    FROM (SELECT * FROM restated WHERE dividend_today > 0) AS paid
    ASOF JOIN (SELECT * FROM restated WHERE close_today > 0) AS earlier
    ON paid.stock_symbol = earlier.stock_symbol AND paid.date > earlier.date)
SELECT restated.date, restated.stock_symbol, close_price, split_factor,
       coalesce(product(1 - paid_out) FILTER (paid_out < 1), 1) AS dividend_factor,
       close_today * dividend_factor AS adjusted_close
FROM restated LEFT JOIN payments ON payments.stock_symbol = restated.stock_symbol AND payments.date > restated.date
GROUP BY restated.date, restated.stock_symbol, close_price, split_factor, close_today"""

CORRECTION_DELAYS = f"""{with_ctes(STORED, FEED)},
states AS (
    SELECT stock_symbol, date, struct_pack({BAR_VALUES}) AS bar, fetched_at, feed_seq,
           {utc_timestamp("fetched_at")}::DATE AS load_day
    FROM accepted
    UNION ALL SELECT stock_symbol, date, struct_pack({BAR_VALUES}), NULL, NULL, DATE '0001-01-01' FROM stored),
revised AS (
    SELECT * FROM states WINDOW landing AS (PARTITION BY stock_symbol, date ORDER BY load_day, fetched_at, feed_seq)
    QUALIFY row_number() OVER landing > 1 AND bar IS DISTINCT FROM lag(bar) OVER landing),
reach AS (SELECT stock_symbol, load_day, max(date) AS date FROM states GROUP BY ALL),
behind AS (
    SELECT stock_symbol,
           greatest((SELECT max(date) FROM reach
                     WHERE reach.stock_symbol = revised.stock_symbol AND reach.load_day < revised.load_day) - date,
                    0) AS days_behind
    FROM revised)
SELECT {EXCHANGE} AS exchange, days_behind, count(*) AS revisions, count(DISTINCT stock_symbol) AS symbols,
       sum(count(*)) OVER (PARTITION BY exchange ORDER BY days_behind)
           / sum(count(*)) OVER (PARTITION BY exchange) AS share_seen
FROM behind GROUP BY exchange, days_behind"""
