-- Per-symbol mean, sample deviation and maximum of rolling 20-row volatility.
WITH l AS (
  SELECT symbol, trade_date,
         CASE WHEN prev > 0 AND adj_close > 0 THEN ln(CAST(adj_close AS DOUBLE) / CAST(prev AS DOUBLE)) END AS log_return
  FROM (SELECT symbol, trade_date, adj_close, lag(adj_close) OVER (PARTITION BY symbol ORDER BY trade_date) AS prev FROM price_core) t
), v AS (
  SELECT symbol, stddev_samp(log_return) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS vol
  FROM l
)
SELECT symbol, avg(vol) AS mean, stddev_samp(vol) AS std, max(vol) AS max FROM v GROUP BY symbol
