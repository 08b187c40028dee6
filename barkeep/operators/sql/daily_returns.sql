-- Simple daily return of adj_close per core bar, in doubles.
SELECT symbol, trade_date, adj_close, previous_adj_close,
       CASE WHEN previous_adj_close > 0 AND adj_close IS NOT NULL
            THEN CAST(adj_close AS DOUBLE) / CAST(previous_adj_close AS DOUBLE) - 1 END AS daily_return
FROM (SELECT symbol, trade_date, adj_close,
             lag(adj_close) OVER (PARTITION BY symbol ORDER BY trade_date) AS previous_adj_close
      FROM price_core) t
