-- Versions of each preferred bar: at every stamp, the best row staged by then; a version where its values change.
WITH active AS (
  SELECT s.*, c.priority FROM price_staging s JOIN source_priority c ON s.source = c.source AND c.is_active
  WHERE s.ingested_at IS NOT NULL
), stamps AS (
  SELECT DISTINCT symbol, trade_date, ingested_at AS moment FROM active
), best AS (
  SELECT * FROM (
    SELECT m.symbol, m.trade_date, m.moment, a.open, a.high, a.low, a.close, a.adj_close, a.volume, a.source,
           row_number() OVER (PARTITION BY m.symbol, m.trade_date, m.moment
                              ORDER BY a.priority, a.ingested_at DESC, a.batch_id DESC, a.row_id DESC) AS rn
    FROM stamps m JOIN active a ON a.symbol IS NOT DISTINCT FROM m.symbol AND a.trade_date IS NOT DISTINCT FROM m.trade_date
                               AND a.ingested_at <= m.moment
  ) WHERE rn = 1
), marked AS (
  SELECT *, row(open, high, low, close, adj_close, volume, source) AS bar,
         lag(row(open, high, low, close, adj_close, volume, source)) OVER k AS previous, row_number() OVER k AS place
  FROM best WINDOW k AS (PARTITION BY symbol, trade_date ORDER BY moment)
), changes AS (
  SELECT * FROM marked WHERE place = 1 OR bar IS DISTINCT FROM previous
)
SELECT symbol, trade_date, row_number() OVER k AS version, moment AS valid_from, lead(moment) OVER k AS valid_to,
       open, high, low, close, adj_close, volume, source
FROM changes WINDOW k AS (PARTITION BY symbol, trade_date ORDER BY moment)
