-- uses: link_ids, stage_milestones
WITH first_rows AS (
  SELECT id, min_by(accountid, rn) AS accountid, min_by(psd, rn) AS psd FROM (
    SELECT id, accountid, project_start_date__c AS psd, row_number() OVER (
      PARTITION BY id ORDER BY createddate, accountid NULLS FIRST, name NULLS FIRST, name__c NULLS FIRST,
        leadsource NULLS FIRST, stagename NULLS FIRST, closedate NULLS FIRST, project_start_date__c NULLS FIRST) AS rn
    FROM opportunity WHERE isdeleted = false)
  WHERE rn = 1 GROUP BY id
), hires AS (
  SELECT l.dev_id, l.job_id, lower(a.name) AS company, coalesce(r.psd, m.start_first) AS start
  FROM first_rows r JOIN link_ids l ON l.opportunityid = r.id JOIN stage_milestones m ON m.opportunityid = r.id
  LEFT JOIN account a ON a.id = r.accountid
  WHERE l.dev_id IS NOT NULL AND m.start_first IS NOT NULL
), gaps AS (
  SELECT *,
    (epoch_us(start) - epoch_us(lag(start) OVER (PARTITION BY dev_id ORDER BY start))) // 86400000000 AS days FROM hires
)
SELECT dev_id AS developer_id, count(*) AS engagements, count(DISTINCT job_id) AS jobs,
  count(DISTINCT company) AS companies, min(start) AS first_start, max(start) AS last_start,
  min(days) AS min_days, median(days) AS median_days, max(days) AS max_days
FROM gaps GROUP BY dev_id
