-- Weekly and monthly bars with the return on the period before.
WITH d AS (
  SELECT 'week' AS period, CAST(date_trunc('week', trade_date) AS DATE) AS period_start, * FROM price_core
  UNION ALL
  SELECT 'month', CAST(date_trunc('month', trade_date) AS DATE), * FROM price_core
), b AS (
  SELECT period, symbol, period_start, arg_min(open, trade_date) AS open, max(high) AS high, min(low) AS low,
         arg_max(close, trade_date) AS close, arg_max_null(adj_close, trade_date) AS adj_close,
         CAST(sum(volume) AS BIGINT) AS volume, count(*) AS n_bars
  FROM d GROUP BY ALL
), p AS (SELECT *, lag(adj_close) OVER (PARTITION BY period, symbol ORDER BY period_start) AS prev FROM b)
SELECT period, symbol, period_start, open, high, low, close, adj_close, volume, n_bars,
       CASE WHEN prev > 0 THEN CAST(adj_close AS DOUBLE) / CAST(prev AS DOUBLE) - 1 END AS period_return
FROM p
