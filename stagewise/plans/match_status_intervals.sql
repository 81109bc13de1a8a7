WITH held AS (
  SELECT table_id AS match_id, time_changed AS valid_from, max(new_value) AS status FROM job_changes_history
  WHERE "table" = 'ms2_job_match' AND "column" = 'jobMatchStatusId' GROUP BY ALL
), begun AS (
  SELECT * FROM held WINDOW w AS (PARTITION BY match_id ORDER BY valid_from)
  QUALIFY row_number() OVER w = 1 OR status IS DISTINCT FROM lag(status) OVER w
)
SELECT match_id, status, valid_from, lead(valid_from) OVER (PARTITION BY match_id ORDER BY valid_from) AS valid_to
FROM begun
