-- uses: opportunity_snapshot, stage_milestones
WITH first_rows AS (
  SELECT * FROM (SELECT *, row_number() OVER (
    PARTITION BY id ORDER BY createddate, accountid NULLS FIRST, name NULLS FIRST, name__c NULLS FIRST,
      leadsource NULLS FIRST, stagename NULLS FIRST, closedate NULLS FIRST, project_start_date__c NULLS FIRST,
      date_lost__c NULLS FIRST) AS rn FROM opportunity WHERE isdeleted = false) WHERE rn = 1
), e AS (
  SELECT s.client_category, coalesce(r.project_start_date__c, m.trial_first) AS b,
    CASE WHEN r.stagename IN ('Lost', 'Project Aborted') THEN r.date_lost__c
      WHEN r.stagename = 'Project Successfully Completed' AND r.date_lost__c > m.start_first THEN r.date_lost__c
      WHEN r.stagename = 'Project Successfully Completed' AND (r.date_lost__c IS NULL OR r.date_lost__c < m.start_first)
        THEN m.complete_last
      WHEN r.stagename <> 'Project Successfully Completed' AND r.date_lost__c > m.chosen_first THEN r.date_lost__c END AS e
  FROM first_rows r JOIN opportunity_snapshot s ON s.opportunityid = r.id JOIN stage_milestones m ON m.opportunityid = r.id
  WHERE m.start_first IS NOT NULL
), d AS (
  SELECT client_category, coalesce(e <= TIMESTAMP '2025-01-01', false) AS ended, greatest(0, (epoch_us(
    CASE WHEN e <= TIMESTAMP '2025-01-01' THEN e ELSE TIMESTAMP '2025-01-01' END) - epoch_us(b)) // 86400000000) AS days
  FROM e WHERE b < TIMESTAMP '2025-01-01'
), c AS (
  SELECT client_category, days, count(*) FILTER (ended) AS ended,
    (SELECT count(*) FROM d x WHERE x.client_category = d.client_category AND x.days >= d.days) AS at_risk
  FROM d GROUP BY client_category, days
)
SELECT client_category, days, at_risk, ended,
  (SELECT product(1 - y.ended / y.at_risk) FROM c y
   WHERE y.client_category = c.client_category AND y.days <= c.days) AS survival
FROM c WHERE ended > 0
