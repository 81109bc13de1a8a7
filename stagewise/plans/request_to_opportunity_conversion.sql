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
), pairs AS (
  SELECT job_id, developer_id, min(created_date) AS first_request
  FROM self_serve_interview_requests WHERE is_deleted = 0 AND developer_id IS NOT NULL GROUP BY 1, 2
), links AS (
  SELECT DISTINCT
    try_cast(nullif(regexp_extract(matching_system_job_link__c, '([0-9]+)', 1), '') AS BIGINT) AS job_id,
    try_cast(nullif(regexp_extract(matching_system_developer_link__c, '([0-9]+)', 1), '') AS BIGINT) AS dev_id
  FROM live
)
SELECT CAST(date_trunc('month', p.first_request) AS DATE) AS request_month, count(*) AS pairs,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM links k WHERE k.job_id = p.job_id AND k.dev_id = p.developer_id)) AS converted,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM links k WHERE k.job_id = p.job_id AND k.dev_id = p.developer_id)) / count(*) AS rate
FROM pairs p GROUP BY 1
