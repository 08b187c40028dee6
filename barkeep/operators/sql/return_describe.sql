-- Per-symbol count, mean, sample deviation, min, interpolated quartiles and max of daily returns.
WITH r AS (
  SELECT symbol, trade_date,
         CASE WHEN prev > 0 AND adj_close IS NOT NULL THEN CAST(adj_close AS DOUBLE) / CAST(prev AS DOUBLE) - 1 END AS daily_return
  FROM (SELECT symbol, trade_date, adj_close, lag(adj_close) OVER (PARTITION BY symbol ORDER BY trade_date) AS prev FROM price_core) t
)
SELECT symbol, CAST(count(daily_return) AS BIGINT) AS count, avg(daily_return) AS mean, stddev_samp(daily_return) AS std,
       min(daily_return) AS min, quantile_cont(daily_return, 0.25) AS q25, quantile_cont(daily_return, 0.5) AS median,
       quantile_cont(daily_return, 0.75) AS q75, max(daily_return) AS max
FROM r GROUP BY symbol
