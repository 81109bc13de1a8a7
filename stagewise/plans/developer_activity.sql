WITH live AS (
  SELECT * FROM (
    SELECT o.*, row_number() OVER (
      PARTITION BY id ORDER BY createddate, accountid NULLS FIRST, name NULLS FIRST, name__c NULLS FIRST,
        leadsource NULLS FIRST, stagename NULLS FIRST, closedate NULLS FIRST, project_start_date__c NULLS FIRST,
        date_lost__c NULLS FIRST, lost_stage__c NULLS FIRST, customer_bill_rate__c NULLS FIRST,
        cost_per_hour__c NULLS FIRST, matching_system_developer_link__c NULLS FIRST,
        matching_system_job_link__c NULLS FIRST, workspace_match_id__c NULLS FIRST, workspace_user_id__c NULLS FIRST,
        opp_lost_reason__c NULLS FIRST, opp_lost_reason_elaboration__c NULLS FIRST, aborted_reason__c NULLS FIRST,
        aborted_reason_elaboration__c NULLS FIRST, isdeleted NULLS FIRST, vertical_eng_leader__c NULLS FIRST) AS rn
    FROM opportunity o WHERE isdeleted = false) x
  WHERE rn = 1
), devs AS (
  SELECT developer_id FROM job_match WHERE developer_id IS NOT NULL
  UNION SELECT developer_id FROM interactive_packet_developers WHERE developer_id IS NOT NULL
  UNION SELECT developer_id FROM self_serve_interview_requests WHERE developer_id IS NOT NULL
  UNION SELECT try_cast(nullif(regexp_extract(matching_system_developer_link__c, '([0-9]+)', 1), '') AS BIGINT)
    FROM live
), o AS (
  SELECT try_cast(nullif(regexp_extract(matching_system_developer_link__c, '([0-9]+)', 1), '') AS BIGINT) AS dev,
    count(*) AS n FROM live GROUP BY 1
)
SELECT d.developer_id,
  (SELECT count(*) FROM job_match m WHERE m.developer_id = d.developer_id AND m.is_deleted = 0) AS matches,
  (SELECT count(DISTINCT job_id) FROM job_match m WHERE m.developer_id = d.developer_id AND m.is_deleted = 0) AS jobs_matched,
  (SELECT count(*) FROM interactive_packet_developers p WHERE p.developer_id = d.developer_id) AS packet_rows,
  (SELECT count(*) FROM self_serve_interview_requests r WHERE r.developer_id = d.developer_id AND r.is_deleted = 0) AS requests,
  coalesce((SELECT n FROM o WHERE o.dev = d.developer_id), 0) AS opportunities
FROM devs d WHERE d.developer_id IS NOT NULL
