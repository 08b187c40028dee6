-- Per source in staging, core or configuration: staged rows and keys, core bars won and share of core.
WITH s AS (
  SELECT source, count(*) AS staged_rows, count(DISTINCT (symbol, trade_date)) AS staged_keys FROM price_staging GROUP BY source
), c AS (
  SELECT source, count(*) AS core_bars FROM price_core GROUP BY source
), names AS (
  SELECT source FROM s UNION SELECT source FROM c UNION SELECT source FROM source_priority
)
SELECT n.source, p.priority IS NOT NULL AS configured, p.priority, p.is_active,
       CAST(coalesce(s.staged_rows, 0) AS BIGINT) AS staged_rows, CAST(coalesce(s.staged_keys, 0) AS BIGINT) AS staged_keys,
       CAST(coalesce(c.core_bars, 0) AS BIGINT) AS core_bars,
       CASE WHEN (SELECT count(*) FROM price_core) > 0
            THEN coalesce(c.core_bars, 0) / (SELECT count(*) FROM price_core) END AS core_share
FROM names n LEFT JOIN s ON s.source = n.source LEFT JOIN c ON c.source = n.source
LEFT JOIN source_priority p ON p.source = n.source
