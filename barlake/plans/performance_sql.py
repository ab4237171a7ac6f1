"""DuckDB SQL for the per-stock return and risk queries."""

from barlake.plans.common_sql import STORED_LAYER_CTES, SERIES_WINDOW


def _return_over(months: int) -> str:
    return f"""close_price / nullif((
        SELECT arg_max(base.close_price, base.date) FROM returns AS base
        WHERE base.stock_symbol = ends.stock_symbol AND base.date <= last_day(ends.month - INTERVAL {months} MONTH)
    ), 0) - 1 AS return_{months}m"""


TRAILING_RETURNS = f"""{STORED_LAYER_CTES},
ends AS (
    SELECT stock_symbol, date_trunc('month', date)::DATE AS month, date, close_price FROM returns
    QUALIFY row_number() OVER (PARTITION BY stock_symbol, month ORDER BY date DESC) = 1)
SELECT *, {_return_over(1)}, {_return_over(3)}, {_return_over(6)}, {_return_over(12)} FROM ends"""

YEARLY_PERFORMANCE = f"""{STORED_LAYER_CTES},
years AS (
    SELECT stock_symbol, year(date)::INTEGER AS year, count(*) AS bars, arg_min(close_price, date) AS opening,
           arg_max(close_price, date) AS closing, max(daily_return) AS best_day, min(daily_return) AS worst_day,
           stddev_samp(daily_return) * sqrt(252) AS volatility
    FROM returns GROUP BY stock_symbol, year),
scores AS (
    SELECT stock_symbol, year, coalesce(sector, 'unknown') AS sector, bars,
           closing / nullif(coalesce(lag(closing) OVER (PARTITION BY stock_symbol ORDER BY year), opening), 0) - 1
               AS year_return,
           best_day, worst_day, volatility
    FROM years LEFT JOIN stocks USING (stock_symbol))
SELECT *, CASE WHEN year_return IS NOT NULL
               THEN rank() OVER (PARTITION BY sector, year ORDER BY round(year_return, 9) DESC NULLS LAST)
          END AS sector_rank
FROM scores"""

MAX_DRAWDOWN = f"""{STORED_LAYER_CTES},
peaks AS (SELECT *, max(close_price) OVER ({SERIES_WINDOW}) AS peak FROM returns WHERE close_price > 0),
troughs AS (
    SELECT *, 1 - close_price / peak AS drawdown FROM peaks WHERE close_price < peak
    QUALIFY row_number() OVER (PARTITION BY stock_symbol ORDER BY round(drawdown, 9) DESC, date) = 1)
SELECT stock_symbol, drawdown AS max_drawdown,
       min(reached.date) AS peak_date, troughs.peak AS peak_close,
       troughs.date AS trough_date, troughs.close_price AS trough_close,
       min(reached.date) FILTER (reached.date > troughs.date) AS recovery_date
FROM troughs JOIN peaks AS reached USING (stock_symbol) WHERE reached.close_price >= troughs.peak
GROUP BY ALL"""

YEAR_RANGE_BREAKOUTS = f"""{STORED_LAYER_CTES},
ranges AS (
    SELECT *, max(close_price) OVER lookback AS highest, min(close_price) OVER lookback AS lowest,
           min(date) OVER (PARTITION BY stock_symbol) AS first_date
    FROM returns
    WINDOW lookback AS ({SERIES_WINDOW} RANGE BETWEEN INTERVAL 364 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING))
SELECT date, stock_symbol, CASE WHEN close_price > highest THEN 'high' ELSE 'low' END AS kind, close_price,
       CASE WHEN close_price > highest THEN highest ELSE lowest END AS previous_extreme
FROM ranges WHERE date - first_date >= 364 AND close_price NOT BETWEEN lowest AND highest"""

VOLUME_SPIKES = f"""{STORED_LAYER_CTES},
judged AS (
    SELECT *, median(volume) OVER ({SERIES_WINDOW} ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS usual_volume,
           close_price / nullif(lag(close_price) OVER ({SERIES_WINDOW}), 0) - 1 AS daily_return
    FROM silver QUALIFY row_number() OVER ({SERIES_WINDOW}) > 20)
SELECT date, stock_symbol, volume, usual_volume, volume / usual_volume AS volume_ratio, daily_return
FROM judged WHERE usual_volume > 0 AND volume >= 3 * usual_volume"""

VOLATILITY_RANKING = f"""{STORED_LAYER_CTES},
ends AS (
    SELECT date_trunc('month', date)::DATE AS month, stock_symbol, volatility FROM gold
    QUALIFY row_number() OVER (PARTITION BY stock_symbol, month ORDER BY date DESC) = 1),
ranks AS (
    SELECT *, row_number() OVER (PARTITION BY month ORDER BY round(volatility, 9), stock_symbol) AS risk_rank
    FROM ends WHERE volatility IS NOT NULL),
quintiles AS (SELECT *, (5 * (risk_rank - 1) // count(*) OVER (PARTITION BY month) + 1)::INTEGER AS quintile FROM ranks)
SELECT quintiles.*, earlier.quintile AS previous_quintile
FROM quintiles LEFT JOIN quintiles AS earlier
ON earlier.stock_symbol = quintiles.stock_symbol AND earlier.month + INTERVAL 1 MONTH = quintiles.month"""
