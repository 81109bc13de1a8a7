WITH rows_ AS (
  SELECT table_id, new_value, time_changed,
    row_number() OVER (PARTITION BY table_id ORDER BY time_changed DESC, new_value DESC NULLS LAST) AS rn,
    count(*) OVER (PARTITION BY table_id) AS changes
  FROM job_changes_history WHERE "table" = 'ms2_job_match' AND "column" = 'jobMatchStatusId'
)
SELECT table_id AS match_id, new_value AS status, time_changed AS status_time, changes FROM rows_ WHERE rn = 1
