-- Per-symbol quartiles and box-plot whiskers (1.5 IQR) of daily returns.
WITH r AS (
  SELECT symbol, trade_date,
         CASE WHEN prev > 0 AND adj_close IS NOT NULL THEN CAST(adj_close AS DOUBLE) / CAST(prev AS DOUBLE) - 1 END AS daily_return
  FROM (SELECT symbol, trade_date, adj_close, lag(adj_close) OVER (PARTITION BY symbol ORDER BY trade_date) AS prev FROM price_core) t
), q AS (
  SELECT symbol, quantile_cont(daily_return, 0.25) AS q1, quantile_cont(daily_return, 0.5) AS median,
         quantile_cont(daily_return, 0.75) AS q3
  FROM r WHERE daily_return IS NOT NULL GROUP BY symbol
), box AS (
  SELECT q.symbol, q1, median, q3, q3 - q1 AS iqr,
         least(min(CASE WHEN daily_return >= q1 - 1.5 * (q3 - q1) THEN daily_return END), q1) AS whisker_low,
         greatest(max(CASE WHEN daily_return <= q3 + 1.5 * (q3 - q1) THEN daily_return END), q3) AS whisker_high
  FROM q JOIN r ON r.symbol = q.symbol AND r.daily_return IS NOT NULL
  GROUP BY q.symbol, q1, median, q3
)
SELECT * FROM box
