-- Falls of three rows or more, each with the rises of two rows or more right after it.
WITH p AS (
  SELECT symbol, trade_date, adj_close, lag(adj_close) OVER w AS before, row_number() OVER w AS i
  FROM price_core WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
), moves AS (SELECT *, coalesce(sign(adj_close - before), 9) AS move FROM p),
numbered AS (SELECT *, i - row_number() OVER (PARTITION BY symbol, move ORDER BY i) AS run FROM moves),
runs AS (SELECT symbol, move, min(i) AS head, max(i) AS tail FROM numbered GROUP BY symbol, move, run),
found AS (
  SELECT fall.symbol, fall.head, rise.tail
  FROM runs fall JOIN runs rise ON rise.symbol = fall.symbol AND rise.head = fall.tail + 1
  WHERE fall.move = -1 AND rise.move = 1 AND fall.tail - fall.head >= 2 AND rise.tail > rise.head
)
SELECT f.symbol, a.trade_date AS start_date, b.trade_date AS end_date, tail - head + 1 AS n_rows,
       CASE WHEN a.before > 0 THEN CAST(b.adj_close AS DOUBLE) / CAST(a.before AS DOUBLE) - 1 END AS price_change
FROM found f JOIN p a ON a.symbol = f.symbol AND a.i = head JOIN p b ON b.symbol = f.symbol AND b.i = tail
