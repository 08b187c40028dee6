-- Sample deviation of log returns over the trailing 20 rows of each symbol.
WITH l AS (
  SELECT symbol, trade_date,
         CASE WHEN prev > 0 AND adj_close > 0 THEN ln(CAST(adj_close AS DOUBLE) / CAST(prev AS DOUBLE)) END AS log_return
  FROM (SELECT symbol, trade_date, adj_close,
               lag(adj_close) OVER (PARTITION BY symbol ORDER BY trade_date) AS prev
        FROM price_core) t
)
SELECT symbol, trade_date, log_return,
       stddev_samp(log_return) OVER (PARTITION BY symbol ORDER BY trade_date
                                     ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS rolling_20d_volatility
FROM l
