WITH refs AS (
  SELECT 'job_match' AS table_name, 'job_id' AS column_name, 'jobs' AS target_table, job_id::VARCHAR AS v FROM job_match
  UNION ALL SELECT 'interactive_packet', 'job_id', 'jobs', job_id::VARCHAR FROM interactive_packet
  UNION ALL SELECT 'self_serve_interview_requests', 'job_id', 'jobs', job_id::VARCHAR FROM self_serve_interview_requests
  UNION ALL SELECT 'job_changes_history', 'job_id', 'jobs', job_id::VARCHAR FROM job_changes_history
  UNION ALL SELECT 'jobs', 'vertical_eng_leader_id', 'staff_user', vertical_eng_leader_id::VARCHAR FROM jobs
  UNION ALL SELECT 'jobs', 'opportunity_owner_id', 'staff_user', opportunity_owner_id::VARCHAR FROM jobs
  UNION ALL SELECT 'jobs', 'talent_ops_id', 'staff_user', talent_ops_id::VARCHAR FROM jobs
  UNION ALL SELECT 'interactive_packet_developers', 'interactive_packet_id', 'interactive_packet',
    interactive_packet_id::VARCHAR FROM interactive_packet_developers
  UNION ALL SELECT 'job_packet_developers', 'packet_id', 'job_packet', packet_id::VARCHAR FROM job_packet_developers
  UNION ALL SELECT 'opportunity', 'accountid', 'account', accountid FROM opportunity
  UNION ALL SELECT 'opportunity_history', 'opportunityid', 'opportunity', opportunityid FROM opportunity_history
  UNION ALL SELECT 'opportunity_geo', 'opportunityid', 'opportunity', opportunityid FROM opportunity_geo
  UNION ALL SELECT 'job_changes_history', 'table_id', substr("table", 5), table_id::VARCHAR FROM job_changes_history
    WHERE "table" IN ('ms2_job_match', 'ms2_interactive_packet', 'ms2_job_packet')
  UNION ALL SELECT 'job_changes_history', 'table_id', 'jobs', table_id::VARCHAR FROM job_changes_history
    WHERE "table" = 'ms2_job'
), ids AS (
  SELECT 'jobs' AS target_table, id::VARCHAR AS v FROM jobs
  UNION SELECT 'staff_user', id::VARCHAR FROM staff_user
  UNION SELECT 'interactive_packet', id::VARCHAR FROM interactive_packet
  UNION SELECT 'job_packet', id::VARCHAR FROM job_packet
  UNION SELECT 'job_match', id::VARCHAR FROM job_match
  UNION SELECT 'account', id FROM account
  UNION SELECT 'opportunity', id FROM opportunity
)
SELECT table_name, column_name, target_table, count(*) AS rows, count(*) FILTER (v IS NULL) AS null_rows,
  count(*) FILTER (lost) AS orphan_rows, count(DISTINCT v) FILTER (lost) AS orphan_values
FROM (SELECT r.*, r.v IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM ids i WHERE i.target_table = r.target_table AND i.v = r.v) AS lost FROM refs r)
GROUP BY ALL
