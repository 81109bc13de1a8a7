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
SELECT r.id AS opportunityid, r.accountid, a.name AS account, r.createddate AS opportunity_created_date,
  r.stagename AS curr_stage,
  CASE a.Customer_Category__c WHEN 'Platinum' THEN '1.Platinum' WHEN 'Gold' THEN '2.Gold'
    WHEN 'Silver' THEN '3.Silver' WHEN 'Bronze' THEN '4.Bronze' ELSE '5.Unknown' END AS client_category,
  coalesce(a.Customer_Category__c = 'Platinum', false) AS is_platinum,
  CASE WHEN a.region__c IS NULL THEN NULL WHEN a.region__c = 'Bay Area' THEN '1.Bay Area'
    WHEN a.region__c = 'Rest of US' THEN '2.Rest of US'
    WHEN a.region__c = 'Other top 30 per capita GDP Country. (Western Europe, Singapore, Australia, NZ, Japan, Canada etc.)' THEN '3.Top 30 GDP'
    WHEN a.region__c = 'Other country with lower per capita GDP' THEN '4.Others' ELSE '5.Error' END AS region,
  CASE WHEN r.leadsource = 'Existing Customer' THEN 'existing' ELSE 'new' END AS leadsource
FROM ranked r LEFT JOIN account a ON r.accountid = a.id
WHERE rn = 1
