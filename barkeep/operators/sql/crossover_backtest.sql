-- Returns of holding a symbol while, on the row before, its 20-row average was above its 50-row average.
WITH f AS (
  SELECT symbol, trade_date, adj_close, lag(adj_close) OVER s AS prev,
         CASE WHEN count(adj_close) OVER a = 20 THEN CAST(sum(adj_close) OVER a * 1000000 AS HUGEINT) // 20 END AS m20,
         CASE WHEN count(adj_close) OVER b = 50 THEN CAST(sum(adj_close) OVER b * 1000000 AS HUGEINT) // 50 END AS m50
  FROM price_core
  WINDOW s AS (PARTITION BY symbol ORDER BY trade_date),
         a AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
         b AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
), g AS (
  SELECT symbol, trade_date, coalesce(CASE WHEN prev > 0 THEN CAST(adj_close AS DOUBLE) / CAST(prev AS DOUBLE) END, 1) AS growth,
         lag(m20) OVER s > lag(m50) OVER s AS above
  FROM f WINDOW s AS (PARTITION BY symbol ORDER BY trade_date)
), h AS (
  SELECT *, coalesce(above, false) AS held, CASE WHEN above THEN growth ELSE 1 END AS earned,
         coalesce(lag(above) OVER (PARTITION BY symbol ORDER BY trade_date), false) AS held_before
  FROM g
), w AS (SELECT *, product(earned) OVER (PARTITION BY symbol ORDER BY trade_date) AS wealth FROM h),
x AS (SELECT *, wealth / greatest(1, max(wealth) OVER (PARTITION BY symbol ORDER BY trade_date)) - 1 AS fall FROM w)
SELECT symbol, min(trade_date) AS first_date, max(trade_date) AS last_date, count(*) AS days, CAST(count_if(held) AS BIGINT) AS held_days,
       CAST(count_if(held AND NOT held_before) AS BIGINT) AS entries, product(earned) - 1 AS strategy_return,
       product(growth) - 1 AS hold_return, least(min(fall), 0) AS max_drawdown
FROM x WHERE above IS NOT NULL GROUP BY symbol
