-- Core bars that only rows of failed batches had supplied, with the best row that is left for their key.
WITH ends AS (
  SELECT batch_id, arg_max(status, (logged_at, status = 'FAILED')) AS status
  FROM batch_runs WHERE status IN ('SUCCESS', 'FAILED') GROUP BY batch_id
), marked AS (
  SELECT s.*, coalesce(e.status = 'FAILED', false) AS gone FROM price_staging s LEFT JOIN ends e USING (batch_id)
), affected AS (
  SELECT c.symbol, c.trade_date
  FROM price_core c JOIN marked s ON s.symbol = c.symbol AND s.trade_date = c.trade_date AND s.source = c.source
    AND s.ingested_at = c.ingested_at AND s.open = c.open AND s.high = c.high AND s.low = c.low AND s.close = c.close
    AND s.adj_close IS NOT DISTINCT FROM c.adj_close AND s.volume = c.volume
  GROUP BY c.symbol, c.trade_date HAVING bool_and(s.gone)
), best AS (
  SELECT s.* FROM marked s JOIN source_priority p ON p.source = s.source AND p.is_active
  WHERE NOT s.gone
  QUALIFY row_number() OVER (PARTITION BY s.symbol, s.trade_date ORDER BY p.priority, s.ingested_at DESC, s.batch_id DESC, s.row_id DESC) = 1
)
SELECT a.symbol, a.trade_date, CASE WHEN b.row_id IS NULL THEN 'removed' ELSE 'replaced' END AS action,
       b.open, b.high, b.low, b.close, b.adj_close, b.volume, b.source, b.ingested_at
FROM affected a LEFT JOIN best b ON b.symbol = a.symbol AND b.trade_date = a.trade_date
