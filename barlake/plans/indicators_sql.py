"""DuckDB SQL for the indicator and signal queries."""

from barlake.plans.common_sql import (
    STORED_LAYER_CTES,
    SERIES_WINDOW,
    ema,
    trailing_window,
    moving_average,
    regime,
    volatility,
    zone,
)

DAILY_RETURNS = f"""{STORED_LAYER_CTES}
SELECT date, stock_symbol, bar_no, close_price, previous_close, date - lag(date) OVER ({SERIES_WINDOW}) AS days_since,
       price_delta, daily_return, gain, loss,
       CASE WHEN bar_no >= 14 THEN avg(gain) OVER {trailing_window(14)} END AS avg_gain,
       CASE WHEN bar_no >= 14 THEN avg(loss) OVER {trailing_window(14)} END AS avg_loss
FROM (SELECT *, CASE WHEN price_delta > 0 THEN price_delta ELSE 0 END AS gain,
             CASE WHEN price_delta < 0 THEN -price_delta ELSE 0 END AS loss FROM returns)"""

MOVING_AVERAGES = f"""{STORED_LAYER_CTES}
SELECT date, stock_symbol, close_price,
       {moving_average(20)} AS ma20, {moving_average(50)} AS ma50, {moving_average(100)} AS ma100, {moving_average(200)} AS ma200,
       {ema("close_price", 12)} AS ema12, {ema("close_price", 26)} AS ema26, {ema("close_price", 200)} AS ema200
FROM returns"""

ROLLING_VOLATILITY = f"""{STORED_LAYER_CTES}
SELECT date, stock_symbol, {volatility(20)} AS volatility_20, {volatility(60)} AS volatility_60,
       {volatility(252)} AS volatility_252
FROM returns"""

RSI_ZONE = f"{STORED_LAYER_CTES} SELECT date, stock_symbol, rsi, {zone('rsi')} AS zone FROM gold"

RSI_EPISODES = f"""{STORED_LAYER_CTES},
zones AS (
    SELECT *, {zone("rsi")} AS zone, max(date) OVER (PARTITION BY stock_symbol) AS last_date
    FROM indicators WHERE bar_no >= 200),
runs AS (SELECT *, bar_no - row_number() OVER (PARTITION BY stock_symbol, zone ORDER BY date) AS run FROM zones)
SELECT stock_symbol, zone, min(date) AS start_date, max(date) AS end_date, count(*) AS bars,
       CASE zone WHEN 'overbought' THEN max(rsi) ELSE min(rsi) END AS extreme_rsi,
       max(date) = last_date AS ongoing
FROM runs WHERE zone IN ('overbought', 'oversold') GROUP BY stock_symbol, zone, run, last_date"""

MACD_REGIME = f"""{STORED_LAYER_CTES},
regimes AS (SELECT *, {regime("macd")} AS regime FROM indicators WHERE bar_no >= 200),
runs AS (SELECT *, bar_no - row_number() OVER (PARTITION BY stock_symbol, regime ORDER BY date) AS run FROM regimes)
SELECT date, stock_symbol, macd, regime, min(date) OVER (PARTITION BY stock_symbol, regime, run) AS since_date
FROM runs"""

MACD_SIGNAL_CROSS = f"""{STORED_LAYER_CTES},
lines AS (SELECT *, {ema("macd", 9)} AS signal_line FROM indicators),
spreads AS (SELECT *, round(macd - signal_line, 6) AS spread FROM lines)
SELECT date, stock_symbol, CASE WHEN spread > 0 THEN 'up' ELSE 'down' END AS direction, macd, signal_line
FROM (SELECT *, lag(spread) OVER ({SERIES_WINDOW}) AS earlier FROM spreads)
WHERE bar_no > 200 AND ((spread > 0 AND earlier <= 0) OR (spread < 0 AND earlier >= 0))"""

MA_CROSS = f"{STORED_LAYER_CTES} SELECT date, stock_symbol, cross_type, close_price, ma50, ma200 FROM crosses"

CROSS_FORWARD_RETURNS = f"""{STORED_LAYER_CTES},
outcomes AS (
    SELECT cross_type, (later.bar_no - crosses.bar_no)::INTEGER AS horizon,
           later.close_price / crosses.close_price - 1 AS outcome
    FROM crosses JOIN returns AS later USING (stock_symbol)
    WHERE later.bar_no - crosses.bar_no IN (5, 20, 60) AND crosses.close_price <> 0)
SELECT cross_type, horizon, count(*) AS crosses, count(*) FILTER (outcome > 0) AS rises,
       avg(outcome) AS mean_return, min(outcome) AS worst_return, max(outcome) AS best_return
FROM outcomes GROUP BY cross_type, horizon"""

TREND_RULE_RETURNS = f"""{STORED_LAYER_CTES},
spells AS (
    SELECT stock_symbol, min(bar_no) AS entry_no, death_no
    FROM (SELECT *, min(bar_no) FILTER (cross_type = 'death')
                        OVER ({SERIES_WINDOW} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS death_no
          FROM crosses)
    WHERE cross_type = 'golden' GROUP BY stock_symbol, death_no),
ends AS (SELECT stock_symbol, max(bar_no) AS last_no FROM returns GROUP BY ALL)
SELECT spells.stock_symbol, bought.date AS entry_date, sold.date AS exit_date,
       bought.close_price AS entry_close, sold.close_price AS exit_close, sold.bar_no - entry_no AS bars_held,
       sold.close_price / nullif(bought.close_price, 0) - 1 AS holding_return, death_no IS NULL AS still_open
FROM spells JOIN ends USING (stock_symbol)
JOIN returns AS bought ON bought.stock_symbol = spells.stock_symbol AND bought.bar_no = entry_no
JOIN returns AS sold ON sold.stock_symbol = spells.stock_symbol AND sold.bar_no = coalesce(death_no, last_no)"""

SIGNAL_PORTFOLIO_BACKTEST = f"""{STORED_LAYER_CTES},
monthly AS (SELECT *, date_trunc('month', date) AS month FROM gold),
picks AS (
    SELECT stock_symbol, month + INTERVAL 1 MONTH AS month,
           arg_max(round(ma50 - ma200, 6) > 0 AND round(macd, 6) > 0, date) AS member
    FROM monthly GROUP BY stock_symbol, monthly.month),
stakes AS (
    SELECT days.month, days.date, member,
           product(CASE WHEN abs(daily_return) <= 0.5 THEN 1 + daily_return ELSE 1 END)
               OVER (PARTITION BY picks.stock_symbol, days.month ORDER BY days.date) AS stake
    FROM (SELECT DISTINCT month, date FROM monthly) AS days
    LEFT JOIN picks ON picks.month = days.month
    LEFT JOIN gold ON gold.stock_symbol = picks.stock_symbol AND gold.date = days.date),
growth AS (
    SELECT month, date, count(member) AS candidates, count(*) FILTER (member) AS members,
           coalesce(avg(stake) FILTER (member), 1) AS portfolio, avg(stake) AS benchmark,
           date = max(date) OVER (PARTITION BY month) AS ends_month
    FROM stakes GROUP BY month, date),
valued AS (
    SELECT now.date, now.candidates, now.members,
           100 * now.portfolio * coalesce(product(past.portfolio), 1) AS portfolio_value,
           100 * now.benchmark * coalesce(product(past.benchmark), 1) AS benchmark_value
    FROM growth AS now LEFT JOIN (SELECT * FROM growth WHERE ends_month) AS past ON past.month < now.month
    GROUP BY now.date, now.candidates, now.members, now.portfolio, now.benchmark)
SELECT *, portfolio_value / greatest(max(portfolio_value) OVER (ORDER BY date), 100) - 1 AS drawdown FROM valued"""
