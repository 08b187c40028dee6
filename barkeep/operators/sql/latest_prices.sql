-- Each symbol's own newest core bar, all columns unchanged.
SELECT symbol, trade_date, open, high, low, close, adj_close, volume, source, ingested_at, core_created_at, core_last_updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC) AS rn FROM price_core) t
WHERE rn = 1
