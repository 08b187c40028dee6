-- Landed rows of every symbol known to core over the first half of 2026, ticker trimmed.
SELECT landing_id, feed, trim(ticker, E' \t') AS ticker, bar_date, open, high, low, close, adj_close, volume, landed_at, file_name
FROM vendor_bars
WHERE bar_date >= DATE '2026-01-01' AND bar_date < DATE '2026-07-01'
  AND trim(ticker, E' \t') IN (SELECT DISTINCT symbol FROM price_core)
