-- Number of core bars flagged by each of the six quality checks (always six rows).
WITH f AS (
  SELECT CASE WHEN open > 0 AND high > 0 AND low > 0 AND close > 0 THEN 1 ELSE 0 END AS p,
         CASE WHEN volume >= 0 THEN 1 ELSE 0 END AS v,
         CASE WHEN low <= high THEN 1 ELSE 0 END AS hl,
         CASE WHEN open BETWEEN low AND high THEN 1 ELSE 0 END AS o,
         CASE WHEN close BETWEEN low AND high THEN 1 ELSE 0 END AS c,
         CASE WHEN prev > 0 AND adj_close IS NOT NULL AND abs(adj_close - prev) > prev * 0.3 THEN 1 ELSE 0 END AS m
  FROM (SELECT *, lag(adj_close) OVER (PARTITION BY symbol ORDER BY trade_date) AS prev FROM price_core) t
)
SELECT 'Price Validation' AS quality_check, CAST(count(*) FILTER (WHERE p = 0) AS BIGINT) AS flagged_records FROM f
UNION ALL SELECT 'Volume Validation', CAST(count(*) FILTER (WHERE v = 0) AS BIGINT) FROM f
UNION ALL SELECT 'High/Low Validation', CAST(count(*) FILTER (WHERE hl = 0) AS BIGINT) FROM f
UNION ALL SELECT 'Open Range Validation', CAST(count(*) FILTER (WHERE o = 0) AS BIGINT) FROM f
UNION ALL SELECT 'Close Range Validation', CAST(count(*) FILTER (WHERE c = 0) AS BIGINT) FROM f
UNION ALL SELECT 'Large Daily Moves', CAST(count(*) FILTER (WHERE m = 1) AS BIGINT) FROM f
