-- Active sources whose latest version of a bar closes more than 1% away from the winning bar's close.
WITH c AS (
  SELECT s.*, p.priority AS source_priority
  FROM price_staging s JOIN source_priority p ON s.source = p.source AND p.is_active
), latest AS (
  SELECT symbol, trade_date, source, close FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, trade_date, source
                                 ORDER BY ingested_at DESC, batch_id DESC, row_id DESC) AS rn FROM c) t
  WHERE rn = 1
), best AS (
  SELECT symbol, trade_date, source AS winner_source, close AS winner_close FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, trade_date
                                 ORDER BY source_priority, ingested_at DESC, batch_id DESC, row_id DESC) AS rn FROM c) t
  WHERE rn = 1
)
SELECT l.symbol, l.trade_date, l.source, l.close, b.winner_source, b.winner_close,
       CASE WHEN b.winner_close > 0 THEN CAST(abs(l.close - b.winner_close) AS DOUBLE) / CAST(b.winner_close AS DOUBLE) END AS relative_difference
FROM latest l JOIN best b ON l.symbol = b.symbol AND l.trade_date = b.trade_date
WHERE l.source <> b.winner_source AND abs(l.close - b.winner_close) > greatest(b.winner_close, 0) * 0.01
