WITH tr AS (
  SELECT DISTINCT opportunityid, createddate AS modified_date,
    lag(stagename) OVER (PARTITION BY opportunityid ORDER BY createddate, stagename NULLS FIRST) AS fromstage,
    stagename AS tostage
  FROM opportunity_history
)
SELECT fromstage, tostage, count(*) AS transitions, count(DISTINCT opportunityid) AS opportunities
FROM tr GROUP BY 1, 2
