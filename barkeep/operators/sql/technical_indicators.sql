-- RSI, MACD and Bollinger bands, the recursive averages one price at a time.
WITH RECURSIVE bars AS (
  SELECT symbol, trade_date, adj_close, CAST(adj_close AS DOUBLE) AS price,
         count(adj_close) OVER (PARTITION BY symbol ORDER BY trade_date) AS n,
         count(adj_close) OVER k AS known, avg(CAST(adj_close AS DOUBLE)) OVER k AS mean, stddev_pop(CAST(adj_close AS DOUBLE)) OVER k AS spread
  FROM price_core WINDOW k AS (PARTITION BY symbol ORDER BY trade_date ROWS 19 PRECEDING)
), prices AS (
  SELECT symbol, n, price FROM bars WHERE price IS NOT NULL
), steps AS (
  SELECT symbol, n, price, 0.0::DOUBLE AS gain, 0.0::DOUBLE AS loss, price AS fast, price AS slow, 0.0::DOUBLE AS signal FROM prices WHERE n = 1
  UNION ALL
  SELECT symbol, n, price,
         CASE WHEN n <= 15 THEN gain + rise / 14 ELSE (13 * gain + rise) / 14 END,
         CASE WHEN n <= 15 THEN loss + fall / 14 ELSE (13 * loss + fall) / 14 END,
         fast, slow, signal + (fast - slow - signal) / 5
  FROM (SELECT p.symbol, p.n, p.price, s.gain, s.loss, s.signal, greatest(p.price - s.price, 0) AS rise, greatest(s.price - p.price, 0) AS fall,
               s.fast + (p.price - s.fast) * 2 / 13 AS fast, s.slow + (p.price - s.slow) * 2 / 27 AS slow
        FROM steps s JOIN prices p ON p.symbol = s.symbol AND p.n = s.n + 1)
)
SELECT b.symbol, b.trade_date, b.adj_close, CASE WHEN s.n >= 15 AND gain + loss > 0 THEN 100 * gain / (gain + loss) END AS rsi_14,
       s.fast - s.slow AS macd, s.signal AS macd_signal,
       CASE WHEN known = 20 THEN mean + 2 * spread END AS bollinger_upper, CASE WHEN known = 20 THEN mean - 2 * spread END AS bollinger_lower
FROM bars b LEFT JOIN steps s ON s.symbol = b.symbol AND s.n = b.n AND b.price IS NOT NULL
