WITH t AS (
  SELECT 'job_changes_history' AS table_name, count(*) AS rows, count(*) FILTER (WHERE time_changed IS NULL) AS null_keys,
    count(DISTINCT time_changed) AS keys, (SELECT count(*) FROM (SELECT DISTINCT * FROM job_changes_history)) AS distinct_rows
  FROM job_changes_history
  UNION ALL SELECT 'job_match', count(*), count(*) FILTER (WHERE id IS NULL), count(DISTINCT id),
    (SELECT count(*) FROM (SELECT DISTINCT * FROM job_match)) FROM job_match
  UNION ALL SELECT 'interactive_packet', count(*), count(*) FILTER (WHERE id IS NULL), count(DISTINCT id),
    (SELECT count(*) FROM (SELECT DISTINCT * FROM interactive_packet)) FROM interactive_packet
  UNION ALL SELECT 'interactive_packet_developers', count(*), count(*) FILTER (WHERE interactive_packet_id IS NULL),
    count(DISTINCT interactive_packet_id),
    (SELECT count(*) FROM (SELECT DISTINCT * FROM interactive_packet_developers)) FROM interactive_packet_developers
  UNION ALL SELECT 'self_serve_interview_requests', count(*), count(*) FILTER (WHERE id IS NULL), count(DISTINCT id),
    (SELECT count(*) FROM (SELECT DISTINCT * FROM self_serve_interview_requests)) FROM self_serve_interview_requests
  UNION ALL SELECT 'jobs', count(*), count(*) FILTER (WHERE id IS NULL), count(DISTINCT id),
    (SELECT count(*) FROM (SELECT DISTINCT * FROM jobs)) FROM jobs
  UNION ALL SELECT 'staff_user', count(*), count(*) FILTER (WHERE id IS NULL), count(DISTINCT id),
    (SELECT count(*) FROM (SELECT DISTINCT * FROM staff_user)) FROM staff_user
  UNION ALL SELECT 'account', count(*), count(*) FILTER (WHERE id IS NULL), count(DISTINCT id),
    (SELECT count(*) FROM (SELECT DISTINCT * FROM account)) FROM account
  UNION ALL SELECT 'opportunity', count(*), count(*) FILTER (WHERE id IS NULL), count(DISTINCT id),
    (SELECT count(*) FROM (SELECT DISTINCT * FROM opportunity)) FROM opportunity
  UNION ALL SELECT 'opportunity_history', count(*), count(*) FILTER (WHERE opportunityid IS NULL),
    count(DISTINCT opportunityid),
    (SELECT count(*) FROM (SELECT DISTINCT * FROM opportunity_history)) FROM opportunity_history
  UNION ALL SELECT 'opportunity_geo', count(*), count(*) FILTER (WHERE opportunityid IS NULL),
    count(DISTINCT opportunityid),
    (SELECT count(*) FROM (SELECT DISTINCT * FROM opportunity_geo)) FROM opportunity_geo
)
SELECT table_name, rows::BIGINT AS rows, null_keys::BIGINT AS null_keys,
  (rows - keys - null_keys)::BIGINT AS repeated_keys, (rows - distinct_rows)::BIGINT AS repeated_rows
FROM t
