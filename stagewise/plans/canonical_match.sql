WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY job_id, developer_id ORDER BY
    CASE WHEN source = 'self-serve' THEN 0 ELSE 1 END, created_ts, id) AS rn
  FROM job_match WHERE is_deleted = 0
)
SELECT job_id, developer_id, id AS match_id, created_ts, source, confidence FROM ranked WHERE rn = 1
