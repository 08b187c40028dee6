-- Prices far from the median of the ten known prices on either side; twice and four times the medians keep decimals exact.
WITH p AS (
  SELECT symbol, trade_date, adj_close, list_sort(list(adj_close) OVER (
           PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 10 PRECEDING AND 10 FOLLOWING)) AS w
  FROM price_core WHERE adj_close IS NOT NULL
), m AS (SELECT *, w[(len(w) + 1) // 2] + w[len(w) // 2 + 1] AS m2 FROM p),
d AS (SELECT *, list_sort(list_transform(w, lambda x: abs(2 * x - m2))) AS far FROM m),
s AS (SELECT *, far[(len(far) + 1) // 2] + far[len(far) // 2 + 1] AS s4 FROM d)
SELECT symbol, trade_date, adj_close, CAST(m2 AS DOUBLE) / 2 AS window_median, CAST(s4 AS DOUBLE) / 4 AS window_spread
FROM s WHERE 2 * abs(2 * adj_close - m2) > 5 * s4
