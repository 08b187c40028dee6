-- Keys where the current core and a rebuild from all staged history disagree.
WITH best AS (
  SELECT symbol, trade_date, open, high, low, close, adj_close, volume, source, ingested_at, source_priority
  FROM (SELECT s.*, c.priority AS source_priority,
               row_number() OVER (PARTITION BY s.symbol, s.trade_date
                                  ORDER BY c.priority, s.ingested_at DESC, s.batch_id DESC, s.row_id DESC) AS rn
        FROM price_staging s JOIN source_priority c ON s.source = c.source AND c.is_active) t
  WHERE rn = 1
)
SELECT coalesce(p.symbol, b.symbol) AS symbol, coalesce(p.trade_date, b.trade_date) AS trade_date,
       CASE WHEN b.symbol IS NULL THEN 'core_only' WHEN p.symbol IS NULL THEN 'rebuild_only' ELSE 'different' END AS status,
       p.source AS core_source, b.source AS rebuild_source
FROM price_core p FULL OUTER JOIN best b ON b.symbol = p.symbol AND b.trade_date = p.trade_date
WHERE p.symbol IS NULL OR b.symbol IS NULL
   OR p.open IS DISTINCT FROM b.open OR p.high IS DISTINCT FROM b.high OR p.low IS DISTINCT FROM b.low
   OR p.close IS DISTINCT FROM b.close OR p.adj_close IS DISTINCT FROM b.adj_close OR p.volume IS DISTINCT FROM b.volume
   OR p.source IS DISTINCT FROM b.source OR p.ingested_at IS DISTINCT FROM b.ingested_at
