-- Current state of every merge run.
WITH dm AS (SELECT DISTINCT * FROM merge_runs), m AS (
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
SELECT * FROM m
