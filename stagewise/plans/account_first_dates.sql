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
), tr AS (
  SELECT DISTINCT opportunityid, createddate AS modified_date,
    lag(stagename) OVER (PARTITION BY opportunityid ORDER BY createddate, stagename NULLS FIRST) AS fromstage,
    stagename AS tostage
  FROM opportunity_history
), ms AS (
  SELECT opportunityid,
    min(CASE WHEN tostage = 'Paying Customer' AND fromstage IS NOT NULL AND fromstage <> 'Paying Customer' THEN modified_date END) AS start_first,
    min(CASE WHEN tostage IN ('2 Week Trial Start', 'Paying Customer') THEN modified_date END) AS trial_first,
    min(CASE WHEN tostage IN ('2 Week Trial Start', 'Paying Customer', 'Engagement Agreement Signed', 'Resource Chosen', 'Resource Choosen') THEN modified_date END) AS chosen_first
  FROM tr GROUP BY 1
)
SELECT l.accountid,
  min(CASE WHEN ms.trial_first IS NOT NULL THEN coalesce(l.project_start_date__c, ms.trial_first) END) AS first_trial_date,
  min(l.createddate) AS first_opportunity_created
FROM live l LEFT JOIN ms ON l.id = ms.opportunityid
GROUP BY l.accountid
