-- Batches and merge runs whose current state is STARTED.
WITH d AS (SELECT DISTINCT * FROM batch_runs), s AS (
  SELECT batch_id, source, status, started_at, finished_at, rows_inserted, error_message
  FROM (SELECT *, row_number() OVER (
          PARTITION BY batch_id
          ORDER BY status IN ('SUCCESS', 'FAILED') DESC,
                   CASE WHEN status IN ('SUCCESS', 'FAILED') THEN logged_at END DESC NULLS LAST,
                   status = 'FAILED' DESC, status = 'STARTED' DESC) AS rn
        FROM d) t
  WHERE rn = 1
)
, dm AS (SELECT DISTINCT * FROM merge_runs), m AS (
  SELECT run_id, procedure_name, status, started_at, finished_at, symbol_filter, trade_date_filter, source_filter,
         rows_in_staging_total, rows_in_staging_scope, best_rows_selected, rows_inserted, rows_updated, error_message
  FROM (SELECT *, row_number() OVER (
          PARTITION BY run_id
          ORDER BY status IN ('SUCCESS', 'FAILED') DESC,
                   CASE WHEN status IN ('SUCCESS', 'FAILED') THEN logged_at END DESC NULLS LAST,
                   status = 'FAILED' DESC, status = 'STARTED' DESC) AS rn
        FROM dm) t
  WHERE rn = 1
)
SELECT 'batch' AS kind, batch_id AS id, started_at, source FROM s WHERE status = 'STARTED'
UNION ALL
SELECT 'merge', run_id, started_at, NULL FROM m WHERE status = 'STARTED'
