-- The ten largest non-NULL daily returns over all symbols and days.
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (ORDER BY daily_return DESC, symbol, trade_date) AS INTEGER) AS position
  FROM (SELECT symbol, trade_date, adj_close, prev AS previous_adj_close,
               CASE WHEN prev > 0 AND adj_close IS NOT NULL THEN CAST(adj_close AS DOUBLE) / CAST(prev AS DOUBLE) - 1 END AS daily_return
        FROM (SELECT symbol, trade_date, adj_close, lag(adj_close) OVER (PARTITION BY symbol ORDER BY trade_date) AS prev
              FROM price_core) t) r
  WHERE daily_return IS NOT NULL
) x WHERE position <= 10
