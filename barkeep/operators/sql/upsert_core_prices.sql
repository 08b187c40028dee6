-- The next core after merging all staging at run time 2026-07-06 00:00.
WITH best AS (
  SELECT symbol, trade_date, open, high, low, close, adj_close, volume, source, ingested_at, source_priority
  FROM (SELECT s.*, c.priority AS source_priority,
               row_number() OVER (PARTITION BY s.symbol, s.trade_date
                                  ORDER BY c.priority, s.ingested_at DESC, s.batch_id DESC, s.row_id DESC) AS rn
        FROM price_staging s JOIN source_priority c ON s.source = c.source AND c.is_active) t
  WHERE rn = 1
),
cur AS (SELECT p.*, c.priority AS core_priority FROM price_core p LEFT JOIN source_priority c ON p.source = c.source),
j AS (
  SELECT coalesce(p.symbol, b.symbol) AS symbol, coalesce(p.trade_date, b.trade_date) AS trade_date,
         p.symbol IS NULL AS is_new, p.core_created_at, p.core_last_updated_at, p.open AS p_open, p.high AS p_high, p.low AS p_low, p.close AS p_close, p.adj_close AS p_adj_close, p.volume AS p_volume, p.source AS p_source, p.ingested_at AS p_ingested_at, b.open AS b_open, b.high AS b_high, b.low AS b_low, b.close AS b_close, b.adj_close AS b_adj_close, b.volume AS b_volume, b.source AS b_source, b.ingested_at AS b_ingested_at,
         b.symbol IS NOT NULL AND (p.symbol IS NULL OR (p.core_priority IS NOT NULL AND
           (b.source_priority < p.core_priority OR (b.source_priority = p.core_priority AND b.ingested_at > p.ingested_at)))) AS take
  FROM cur p FULL OUTER JOIN best b ON b.symbol = p.symbol AND b.trade_date = p.trade_date
)
SELECT symbol, trade_date,
       CASE WHEN take THEN b_open ELSE p_open END AS open,
       CASE WHEN take THEN b_high ELSE p_high END AS high,
       CASE WHEN take THEN b_low ELSE p_low END AS low,
       CASE WHEN take THEN b_close ELSE p_close END AS close,
       CASE WHEN take THEN b_adj_close ELSE p_adj_close END AS adj_close,
       CASE WHEN take THEN b_volume ELSE p_volume END AS volume,
       CASE WHEN take THEN b_source ELSE p_source END AS source,
       CASE WHEN take THEN b_ingested_at ELSE p_ingested_at END AS ingested_at,
       CASE WHEN is_new THEN TIMESTAMP '2026-07-06 00:00:00' ELSE core_created_at END AS core_created_at,
       CASE WHEN take THEN TIMESTAMP '2026-07-06 00:00:00' ELSE core_last_updated_at END AS core_last_updated_at
FROM j
