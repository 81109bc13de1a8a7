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
), x AS (
  SELECT l.id AS opportunityid, a.name AS account, l.name AS opportunity_name,
    CASE WHEN a.name IS NULL THEN 'account_null'
         WHEN lower(a.name) LIKE '%quillmark%' THEN 'account_inhouse'
         WHEN lower(a.name) LIKE '%test%' THEN 'account_test'
         WHEN l.name IS NULL THEN 'name_null'
         WHEN lower(l.name) LIKE '%quillmark%' THEN 'name_inhouse' END AS reason
  FROM live l LEFT JOIN account a ON l.accountid = a.id
)
SELECT * FROM x WHERE reason IS NOT NULL
