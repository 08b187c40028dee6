-- Distinct batch and merge log rows breaking their declared rules.
SELECT DISTINCT * FROM (
  SELECT 'batch_runs' AS table_name, batch_id AS run_id, status, unnest([
    CASE WHEN status IS NULL OR status NOT IN ('STARTED', 'SUCCESS', 'FAILED') THEN 'status' END,
    CASE WHEN length(error_message) > 4000 THEN 'error_length' END,
    CASE WHEN length(source) > 40 THEN 'source_length' END,
    CASE WHEN rows_inserted < 0 THEN 'negative_count' END,
    CASE WHEN finished_at < started_at THEN 'finished_before_start' END]) AS rule
  FROM batch_runs
  UNION ALL
  SELECT 'merge_runs', run_id, status, unnest([
    CASE WHEN status IS NULL OR status NOT IN ('STARTED', 'SUCCESS', 'FAILED') THEN 'status' END,
    CASE WHEN length(error_message) > 4000 THEN 'error_length' END,
    CASE WHEN length(procedure_name) > 128 THEN 'procedure_length' END,
    CASE WHEN length(symbol_filter) > 20 OR length(source_filter) > 40 THEN 'filter_length' END,
    CASE WHEN rows_in_staging_total < 0 OR rows_in_staging_scope < 0 OR best_rows_selected < 0
              OR rows_inserted < 0 OR rows_updated < 0 THEN 'negative_count' END,
    CASE WHEN finished_at < started_at THEN 'finished_before_start' END])
  FROM merge_runs
) t WHERE rule IS NOT NULL
