-- Runs of market days (half of the trading symbols have a bar) that a symbol lacks after its first bar.
WITH bars AS (
  SELECT DISTINCT symbol, trade_date FROM price_core WHERE symbol IS NOT NULL AND trade_date IS NOT NULL
), dates AS (
  SELECT trade_date AS day, count(*) AS bars FROM bars GROUP BY 1
), trading AS (
  SELECT d.day, d.bars, count(DISTINCT b.symbol) AS symbols
  FROM dates d JOIN bars b ON b.trade_date BETWEEN d.day - 29 AND d.day GROUP BY 1, 2
), market AS (
  SELECT day, row_number() OVER (ORDER BY day) AS number FROM trading WHERE 2 * bars >= symbols
), firsts AS (
  SELECT symbol, min(trade_date) AS first_date FROM bars GROUP BY 1
), missing AS (
  SELECT f.symbol, m.day, m.number - row_number() OVER (PARTITION BY f.symbol ORDER BY m.day) AS run
  FROM firsts f JOIN market m ON m.day > f.first_date
  WHERE NOT EXISTS (SELECT 1 FROM bars b WHERE b.symbol = f.symbol AND b.trade_date = m.day)
), staged AS (
  SELECT DISTINCT symbol, trade_date FROM price_staging
)
SELECT m.symbol, min(m.day) AS gap_start, max(m.day) AS gap_end, count(*) AS missing_days, count(s.symbol) AS staged_days,
       max(m.day) = (SELECT max(day) FROM market) AS open_ended
FROM missing m LEFT JOIN staged s ON s.symbol = m.symbol AND s.trade_date = m.day
GROUP BY m.symbol, m.run
