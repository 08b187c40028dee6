-- Every per-bar metric and quality flag in one row per core bar.
WITH b AS (
  SELECT *,
         lag(adj_close) OVER (PARTITION BY symbol ORDER BY trade_date) AS prev,
         lag(adj_close, 20) OVER (PARTITION BY symbol ORDER BY trade_date) AS back20,
         count(adj_close) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS n20,
         sum(adj_close)   OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS s20,
         count(adj_close) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS n50,
         sum(adj_close)   OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS s50
  FROM price_core
), l AS (
  SELECT *, CASE WHEN prev > 0 AND adj_close > 0 THEN ln(CAST(adj_close AS DOUBLE) / CAST(prev AS DOUBLE)) END AS log_return
  FROM b
)
SELECT symbol, trade_date, adj_close, prev AS previous_adj_close,
       CASE WHEN prev > 0 AND adj_close IS NOT NULL THEN CAST(adj_close AS DOUBLE) / CAST(prev AS DOUBLE) - 1 END AS daily_return,
       log_return,
       stddev_samp(log_return) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS rolling_20d_volatility,
       CASE WHEN n20 = 20 THEN CAST(CAST(CAST(s20 * 1000000 AS HUGEINT) // 20 AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(18,6)) END AS moving_20d_average,
       CASE WHEN n50 = 50 THEN CAST(CAST(CAST(s50 * 1000000 AS HUGEINT) // 50 AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(18,6)) END AS moving_50d_average,
       CASE WHEN back20 > 0 AND adj_close IS NOT NULL THEN CAST(adj_close AS DOUBLE) / CAST(back20 AS DOUBLE) - 1 END AS momentum_20d,
       CASE WHEN open > 0 AND high > 0 AND low > 0 AND close > 0 THEN 1 ELSE 0 END AS valid_price_values,
       CASE WHEN volume >= 0 THEN 1 ELSE 0 END AS valid_volume,
       CASE WHEN low <= high THEN 1 ELSE 0 END AS valid_high_low,
       CASE WHEN open BETWEEN low AND high THEN 1 ELSE 0 END AS valid_open_range,
       CASE WHEN close BETWEEN low AND high THEN 1 ELSE 0 END AS valid_close_range,
       CASE WHEN prev > 0 AND adj_close IS NOT NULL AND abs(adj_close - prev) > prev * 0.3 THEN 1 ELSE 0 END AS large_daily_move_flag
FROM l
