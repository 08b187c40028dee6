-- Core rows kept although a rebuild would change them: equal priority and equal stamp, different values.
WITH best AS (
  SELECT symbol, trade_date, open, high, low, close, adj_close, volume, source, ingested_at, source_priority
  FROM (SELECT s.*, c.priority AS source_priority,
               row_number() OVER (PARTITION BY s.symbol, s.trade_date
                                  ORDER BY c.priority, s.ingested_at DESC, s.batch_id DESC, s.row_id DESC) AS rn
        FROM price_staging s JOIN source_priority c ON s.source = c.source AND c.is_active) t
  WHERE rn = 1
)
SELECT p.symbol, p.trade_date, p.ingested_at, p.source AS core_source, p.close AS core_close,
       b.source AS candidate_source, b.close AS candidate_close
FROM price_core p JOIN source_priority c ON p.source = c.source
JOIN best b ON b.symbol = p.symbol AND b.trade_date = p.trade_date
WHERE b.source_priority = c.priority AND b.ingested_at = p.ingested_at
  AND (p.open IS DISTINCT FROM b.open OR p.high IS DISTINCT FROM b.high OR p.low IS DISTINCT FROM b.low
       OR p.close IS DISTINCT FROM b.close OR p.adj_close IS DISTINCT FROM b.adj_close
       OR p.volume IS DISTINCT FROM b.volume OR p.source IS DISTINCT FROM b.source)
