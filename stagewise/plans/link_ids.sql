WITH ranked AS (
  SELECT o.*, row_number() OVER (
    PARTITION BY id ORDER BY createddate, accountid NULLS FIRST, name NULLS FIRST, name__c NULLS FIRST,
      leadsource NULLS FIRST, stagename NULLS FIRST, closedate NULLS FIRST, project_start_date__c NULLS FIRST,
      date_lost__c NULLS FIRST, lost_stage__c NULLS FIRST, customer_bill_rate__c NULLS FIRST,
      cost_per_hour__c NULLS FIRST, matching_system_developer_link__c NULLS FIRST,
      matching_system_job_link__c NULLS FIRST, workspace_match_id__c NULLS FIRST, workspace_user_id__c NULLS FIRST,
      opp_lost_reason__c NULLS FIRST, opp_lost_reason_elaboration__c NULLS FIRST, aborted_reason__c NULLS FIRST,
      aborted_reason_elaboration__c NULLS FIRST, isdeleted NULLS FIRST, vertical_eng_leader__c NULLS FIRST) AS rn
  FROM opportunity o WHERE isdeleted = false
)
SELECT id AS opportunityid,
  try_cast(nullif(regexp_extract(matching_system_job_link__c, '([0-9]+)', 1), '') AS BIGINT) AS job_id,
  try_cast(nullif(regexp_extract(matching_system_developer_link__c, '([0-9]+)', 1), '') AS BIGINT) AS dev_id,
  matching_system_job_link__c AS ms_job_link, matching_system_developer_link__c AS ms_dev_link
FROM ranked WHERE rn = 1
