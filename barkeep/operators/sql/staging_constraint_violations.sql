-- One row per staging row and broken NOT NULL or length rule.
SELECT row_id, rule FROM (
  SELECT row_id, unnest([
    CASE WHEN row_id IS NULL THEN 'not_null:row_id' END,
    CASE WHEN batch_id IS NULL THEN 'not_null:batch_id' END,
    CASE WHEN symbol IS NULL THEN 'not_null:symbol' END,
    CASE WHEN trade_date IS NULL THEN 'not_null:trade_date' END,
    CASE WHEN open IS NULL THEN 'not_null:open' END,
    CASE WHEN high IS NULL THEN 'not_null:high' END,
    CASE WHEN low IS NULL THEN 'not_null:low' END,
    CASE WHEN close IS NULL THEN 'not_null:close' END,
    CASE WHEN volume IS NULL THEN 'not_null:volume' END,
    CASE WHEN source IS NULL THEN 'not_null:source' END,
    CASE WHEN ingested_at IS NULL THEN 'not_null:ingested_at' END,
    CASE WHEN length(symbol) > 20 THEN 'symbol_length' END,
    CASE WHEN length(source) > 40 THEN 'source_length' END]) AS rule
  FROM price_staging
) t WHERE rule IS NOT NULL
