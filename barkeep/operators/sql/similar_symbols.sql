-- The five others whose log returns correlate best with each symbol's, over at least sixty common days.
WITH p AS (
  SELECT symbol, trade_date, adj_close, lag(adj_close) OVER (PARTITION BY symbol ORDER BY trade_date) AS before FROM price_core
), r AS (
  SELECT symbol, trade_date, ln(CAST(adj_close AS DOUBLE) / CAST(before AS DOUBLE)) AS r FROM p WHERE adj_close > 0 AND before > 0
), pairs AS (
  SELECT a.symbol, b.symbol AS peer, corr(a.r, b.r) AS correlation, count(*) AS n_days
  FROM r a JOIN r b ON a.trade_date = b.trade_date AND a.symbol <> b.symbol
  GROUP BY a.symbol, b.symbol
  HAVING count(*) >= 60 AND min(a.r) < max(a.r) AND min(b.r) < max(b.r)
)
SELECT symbol, peer, correlation, n_days FROM pairs
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY correlation DESC, peer) <= 5
