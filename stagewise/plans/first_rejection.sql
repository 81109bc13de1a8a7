WITH ev AS (
  SELECT l.job_id, m.developer_id, l.time_changed,
    CASE WHEN l.new_value = '64' THEN 'soft' ELSE 'hard' END AS reject_type,
    row_number() OVER (PARTITION BY l.job_id, m.developer_id
                       ORDER BY l.time_changed, CASE WHEN l.new_value = '64' THEN 0 ELSE 1 END) AS rn
  FROM job_changes_history l LEFT JOIN job_match m ON m.id = l.table_id
  WHERE l."table" = 'ms2_job_match' AND l."column" = 'jobMatchStatusId' AND l.new_value IN ('64', '65')
    AND (l.old_value IS NULL OR l.old_value IN ('Draft', '1'))
)
SELECT job_id, developer_id, time_changed AS reject_date, reject_type FROM ev WHERE rn = 1
