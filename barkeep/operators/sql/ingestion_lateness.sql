-- Per source: staged rows, same-day rows, nearest-rank median and 90th percentile, min and max lateness in days.
WITH l AS (
  SELECT source, CAST(CAST(ingested_at AS DATE) - trade_date AS INTEGER) AS days FROM price_staging
), r AS (
  SELECT source, days, row_number() OVER (PARTITION BY source ORDER BY days) AS rn, count(*) OVER (PARTITION BY source) AS n
  FROM l
)
SELECT source, CAST(max(n) AS BIGINT) AS staged_rows, CAST(count(*) FILTER (WHERE days = 0) AS BIGINT) AS same_day_rows,
       min(days) AS min_days,
       min(days) FILTER (WHERE rn >= ceil(0.5 * n)) AS median_days,
       min(days) FILTER (WHERE rn >= ceil(0.9 * n)) AS p90_days,
       max(days) AS max_days
FROM r GROUP BY source
