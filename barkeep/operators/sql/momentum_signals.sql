-- Twenty-row momentum of adj_close per core bar.
SELECT symbol, trade_date, adj_close,
       CASE WHEN back20 > 0 AND adj_close IS NOT NULL
            THEN CAST(adj_close AS DOUBLE) / CAST(back20 AS DOUBLE) - 1 END AS momentum_20d
FROM (SELECT symbol, trade_date, adj_close,
             lag(adj_close, 20) OVER (PARTITION BY symbol ORDER BY trade_date) AS back20
      FROM price_core) t
