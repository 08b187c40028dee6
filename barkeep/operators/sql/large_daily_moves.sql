-- Core bars whose adj_close moved by more than 30% of the previous row's value.
SELECT symbol, trade_date, prev AS previous_adj_close, adj_close,
       CAST(adj_close AS DOUBLE) / CAST(prev AS DOUBLE) - 1 AS daily_return
FROM (SELECT symbol, trade_date, adj_close,
             lag(adj_close) OVER (PARTITION BY symbol ORDER BY trade_date) AS prev
      FROM price_core) t
WHERE prev > 0 AND adj_close IS NOT NULL AND abs(adj_close - prev) > prev * 0.3
