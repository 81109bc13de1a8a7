SELECT r.id AS request_id, r.job_id, r.developer_id, j.company, lower(j.company) AS company_lower, r.created_date,
  j.is_deleted AS job_is_deleted,
  row_number() OVER (PARTITION BY r.job_id, r.developer_id ORDER BY r.created_date, r.id) AS request_rank
FROM self_serve_interview_requests r JOIN jobs j ON r.job_id = j.id
WHERE r.is_deleted = 0 AND j.company IS NOT NULL AND j.company <> 'Quillmark'
  AND j.company NOT LIKE '%Quillmark Generic%'
