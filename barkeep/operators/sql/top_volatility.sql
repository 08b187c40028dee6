-- The ten highest non-NULL rolling volatilities, warm-up rows included.
WITH l AS (
  SELECT symbol, trade_date,
         CASE WHEN prev > 0 AND adj_close > 0 THEN ln(CAST(adj_close AS DOUBLE) / CAST(prev AS DOUBLE)) END AS log_return
  FROM (SELECT symbol, trade_date, adj_close, lag(adj_close) OVER (PARTITION BY symbol ORDER BY trade_date) AS prev FROM price_core) t
), v AS (
  SELECT symbol, trade_date, log_return,
         stddev_samp(log_return) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS rolling_20d_volatility
  FROM l
)
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (ORDER BY rolling_20d_volatility DESC, symbol, trade_date) AS INTEGER) AS position
  FROM v WHERE rolling_20d_volatility IS NOT NULL
) x WHERE position <= 10
