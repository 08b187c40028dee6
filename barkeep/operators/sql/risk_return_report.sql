-- Return, volatility, Sharpe ratio and deepest fall per symbol over the whole history.
WITH returns AS (
  SELECT symbol, trade_date, adj_close,
         CASE WHEN adj_close > 0 AND lag(adj_close) OVER k > 0
              THEN ln(CAST(adj_close AS DOUBLE) / CAST(lag(adj_close) OVER k AS DOUBLE)) END AS log_return
  FROM price_core WINDOW k AS (PARTITION BY symbol ORDER BY trade_date)
), prices AS (
  SELECT *, CAST(adj_close * 1000000 AS BIGINT) AS price FROM returns WHERE adj_close > 0
), highs AS (
  SELECT *, max(price) OVER (PARTITION BY symbol ORDER BY trade_date) AS high FROM prices
), falls AS (
  SELECT symbol, trade_date, high, price / high - 1 AS depth,
         row_number() OVER (PARTITION BY symbol ORDER BY price / high, trade_date) AS place
  FROM highs
), totals AS (
  SELECT symbol, min(trade_date) AS first_date, max(trade_date) AS last_date,
         arg_max(price, trade_date) / arg_min(price, trade_date) - 1 AS cumulative_return, count(log_return) AS n_returns,
         avg(log_return) AS mean, stddev_samp(log_return) * sqrt(252) AS annual_volatility
  FROM prices GROUP BY symbol
)
SELECT t.symbol, first_date, last_date, cumulative_return, n_returns, annual_volatility,
       CASE WHEN annual_volatility <> 0 THEN 252 * mean / annual_volatility END AS sharpe_ratio, f.depth AS max_drawdown,
       (SELECT min(p.trade_date) FROM prices p WHERE p.symbol = t.symbol AND p.price = f.high) AS peak_date, f.trade_date AS trough_date
FROM totals t JOIN falls f ON f.symbol = t.symbol AND f.place = 1
