-- Current state of every ingestion batch.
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
SELECT * FROM s
