-- Largest daily gains over the reconciled staging bars, top ten.
WITH best AS (
  SELECT symbol, trade_date, open, high, low, close, adj_close, volume, source, ingested_at, source_priority
  FROM (SELECT s.*, c.priority AS source_priority,
               row_number() OVER (PARTITION BY s.symbol, s.trade_date
                                  ORDER BY c.priority, s.ingested_at DESC, s.batch_id DESC, s.row_id DESC) AS rn
        FROM price_staging s JOIN source_priority c ON s.source = c.source AND c.is_active) t
  WHERE rn = 1
)
, r AS (
  SELECT symbol, trade_date, adj_close, prev AS previous_adj_close,
         CASE WHEN prev > 0 AND adj_close IS NOT NULL THEN CAST(adj_close AS DOUBLE) / CAST(prev AS DOUBLE) - 1 END AS daily_return
  FROM (SELECT symbol, trade_date, adj_close, lag(adj_close) OVER (PARTITION BY symbol ORDER BY trade_date) AS prev FROM best) t
)
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (ORDER BY daily_return DESC, symbol, trade_date) AS INTEGER) AS position
  FROM r WHERE daily_return IS NOT NULL
) x WHERE position <= 10
