WITH ev AS (
  SELECT m.job_id, m.developer_id, min(l.time_changed) AS t
  FROM job_changes_history l JOIN job_match m ON m.id = l.table_id
  WHERE l."table" = 'ms2_job_match' AND l."column" = 'jobMatchStatusId'
    AND l.new_value IN ('61', '62', '64', '65', '66', '67', '68', '71')
    AND (l.old_value IS NULL OR l.old_value IN ('Draft', '1'))
    AND m.developer_id IS NOT NULL AND m.is_deleted = 0
  GROUP BY 1, 2
), req AS (
  SELECT r.job_id, r.developer_id, r.created_date, j.is_deleted AS job_is_deleted,
    row_number() OVER (PARTITION BY r.job_id, r.developer_id ORDER BY r.created_date, r.id) AS rn
  FROM self_serve_interview_requests r JOIN jobs j ON r.job_id = j.id
  WHERE r.is_deleted = 0 AND j.company IS NOT NULL AND j.company <> 'Quillmark'
    AND j.company NOT LIKE '%Quillmark Generic%'
), b AS (
  SELECT job_id, developer_id, created_date FROM req
  WHERE rn = 1 AND job_is_deleted = 0 AND job_id IS NOT NULL AND developer_id IS NOT NULL
)
SELECT coalesce(ev.job_id, b.job_id) AS job_id, coalesce(ev.developer_id, b.developer_id) AS developer_id,
  CASE WHEN ev.t IS NULL THEN b.created_date WHEN b.created_date IS NULL THEN ev.t
       ELSE least(ev.t, b.created_date) END AS si_date,
  CASE WHEN b.job_id IS NOT NULL THEN 1 ELSE 0 END::BIGINT AS is_selfserve_interview
FROM ev FULL OUTER JOIN b ON ev.job_id = b.job_id AND ev.developer_id = b.developer_id
