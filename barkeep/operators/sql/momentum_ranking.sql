-- Symbols ranked by last known 20-row momentum, NULLs last, ties by symbol.
WITH m AS (
  SELECT symbol, trade_date, adj_close,
         CASE WHEN back20 > 0 AND adj_close IS NOT NULL THEN CAST(adj_close AS DOUBLE) / CAST(back20 AS DOUBLE) - 1 END AS momentum_20d
  FROM (SELECT symbol, trade_date, adj_close,
               lag(adj_close, 20) OVER (PARTITION BY symbol ORDER BY trade_date) AS back20 FROM price_core) t
), snap AS (
  SELECT symbol, max(trade_date) AS trade_date,
         arg_max(adj_close, trade_date) FILTER (WHERE adj_close IS NOT NULL) AS adj_close,
         arg_max(momentum_20d, trade_date) FILTER (WHERE momentum_20d IS NOT NULL) AS momentum_20d
  FROM m GROUP BY symbol
), ranked AS (
  SELECT *, CAST(row_number() OVER (ORDER BY momentum_20d DESC NULLS LAST, symbol) AS INTEGER) AS position FROM snap
)
SELECT * FROM ranked
