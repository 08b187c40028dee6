-- One winning staging row per symbol and day among active configured sources.
WITH best AS (
  SELECT symbol, trade_date, open, high, low, close, adj_close, volume, source, ingested_at, source_priority
  FROM (SELECT s.*, c.priority AS source_priority,
               row_number() OVER (PARTITION BY s.symbol, s.trade_date
                                  ORDER BY c.priority, s.ingested_at DESC, s.batch_id DESC, s.row_id DESC) AS rn
        FROM price_staging s JOIN source_priority c ON s.source = c.source AND c.is_active) t
  WHERE rn = 1
)
SELECT * FROM best
