-- Each batch's logged outcome and row count against the rows it left in staging.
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
, staged AS (SELECT batch_id, count(*) AS n FROM price_staging GROUP BY batch_id)
SELECT coalesce(s.batch_id, staged.batch_id) AS batch_id, s.status, s.rows_inserted AS logged_rows,
       CAST(coalesce(staged.n, 0) AS BIGINT) AS staged_rows,
       coalesce((s.status = 'SUCCESS' AND s.rows_inserted = coalesce(staged.n, 0))
                OR (s.status IN ('FAILED', 'STARTED') AND coalesce(staged.n, 0) = 0), false) AS matches
FROM s FULL OUTER JOIN staged ON s.batch_id = staged.batch_id
