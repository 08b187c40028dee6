-- Symbols whose last known 20-row average is strictly above the last known 50-row average.
WITH f AS (
  SELECT symbol, trade_date, adj_close,
         count(adj_close) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS n20,
         sum(adj_close)   OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS s20,
         count(adj_close) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS n50,
         sum(adj_close)   OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS s50
  FROM price_core
), ma AS (
  SELECT symbol, trade_date, adj_close,
         CASE WHEN n20 = 20 THEN CAST(CAST(CAST(s20 * 1000000 AS HUGEINT) // 20 AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(18,6)) END AS moving_20d_average,
         CASE WHEN n50 = 50 THEN CAST(CAST(CAST(s50 * 1000000 AS HUGEINT) // 50 AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(18,6)) END AS moving_50d_average
  FROM f
), snap AS (
  SELECT symbol, max(trade_date) AS trade_date,
         arg_max(adj_close, trade_date) FILTER (WHERE adj_close IS NOT NULL) AS adj_close,
         arg_max(moving_20d_average, trade_date) FILTER (WHERE moving_20d_average IS NOT NULL) AS moving_20d_average,
         arg_max(moving_50d_average, trade_date) FILTER (WHERE moving_50d_average IS NOT NULL) AS moving_50d_average
  FROM ma GROUP BY symbol
)
SELECT * FROM snap WHERE moving_20d_average > moving_50d_average
