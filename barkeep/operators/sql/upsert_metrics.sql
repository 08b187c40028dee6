-- The five counters a merge run logs.
WITH best AS (
  SELECT symbol, trade_date, open, high, low, close, adj_close, volume, source, ingested_at, source_priority
  FROM (SELECT s.*, c.priority AS source_priority,
               row_number() OVER (PARTITION BY s.symbol, s.trade_date
                                  ORDER BY c.priority, s.ingested_at DESC, s.batch_id DESC, s.row_id DESC) AS rn
        FROM price_staging s JOIN source_priority c ON s.source = c.source AND c.is_active) t
  WHERE rn = 1
)
, upd AS (
  SELECT count(*) AS n FROM price_core p JOIN source_priority c ON p.source = c.source
  JOIN best b ON b.symbol = p.symbol AND b.trade_date = p.trade_date
  WHERE b.source_priority < c.priority OR (b.source_priority = c.priority AND b.ingested_at > p.ingested_at)
), ins AS (
  SELECT count(*) AS n FROM best b
  WHERE NOT EXISTS (SELECT 1 FROM price_core p WHERE p.symbol = b.symbol AND p.trade_date = b.trade_date)
)
SELECT CAST((SELECT count(*) FROM price_staging) AS BIGINT) AS rows_in_staging_total,
       CAST((SELECT count(*) FROM price_staging s JOIN source_priority c ON s.source = c.source AND c.is_active) AS BIGINT) AS rows_in_staging_scope,
       CAST((SELECT count(*) FROM best) AS BIGINT) AS best_rows_selected,
       CAST((SELECT n FROM upd) AS BIGINT) AS rows_updated,
       CAST((SELECT n FROM ins) AS BIGINT) AS rows_inserted
