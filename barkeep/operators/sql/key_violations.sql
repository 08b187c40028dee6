-- Key values occurring on more than one row of staging, core or the source configuration.
SELECT 'price_staging' AS table_name, 'row_id' AS key_name, CAST(row_id AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS n
FROM price_staging WHERE row_id IS NOT NULL GROUP BY row_id HAVING count(*) > 1
UNION ALL
SELECT 'price_core', 'symbol,trade_date', symbol || '|' || strftime(trade_date, '%Y-%m-%d'), CAST(count(*) AS BIGINT)
FROM price_core WHERE symbol IS NOT NULL AND trade_date IS NOT NULL GROUP BY symbol, trade_date HAVING count(*) > 1
UNION ALL
SELECT 'source_priority', 'source', source, CAST(count(*) AS BIGINT)
FROM source_priority WHERE source IS NOT NULL GROUP BY source HAVING count(*) > 1
UNION ALL
SELECT 'source_priority', 'priority', CAST(priority AS VARCHAR), CAST(count(*) AS BIGINT)
FROM source_priority WHERE priority IS NOT NULL GROUP BY priority HAVING count(*) > 1
