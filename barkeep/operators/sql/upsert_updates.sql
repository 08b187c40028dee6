-- Core rows the next merge replaces, with the reason.
WITH best AS (
  SELECT symbol, trade_date, open, high, low, close, adj_close, volume, source, ingested_at, source_priority
  FROM (SELECT s.*, c.priority AS source_priority,
               row_number() OVER (PARTITION BY s.symbol, s.trade_date
                                  ORDER BY c.priority, s.ingested_at DESC, s.batch_id DESC, s.row_id DESC) AS rn
        FROM price_staging s JOIN source_priority c ON s.source = c.source AND c.is_active) t
  WHERE rn = 1
)
SELECT p.symbol, p.trade_date, p.source AS old_source, c.priority AS old_priority, p.ingested_at AS old_ingested_at,
       b.source AS new_source, b.source_priority AS new_priority, b.ingested_at AS new_ingested_at,
       CASE WHEN b.source_priority < c.priority THEN 'priority' ELSE 'freshness' END AS reason
FROM price_core p JOIN source_priority c ON p.source = c.source
JOIN best b ON b.symbol = p.symbol AND b.trade_date = p.trade_date
WHERE b.source_priority < c.priority OR (b.source_priority = c.priority AND b.ingested_at > p.ingested_at)
