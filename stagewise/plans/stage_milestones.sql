WITH tr AS (
  SELECT DISTINCT opportunityid, createddate AS modified_date,
    lag(stagename) OVER (PARTITION BY opportunityid ORDER BY createddate, stagename NULLS FIRST) AS fromstage,
    stagename AS tostage
  FROM opportunity_history
), ids AS (SELECT DISTINCT opportunityid FROM opportunity_history),
pick AS (
  SELECT opportunityid, modified_date, kind,
    row_number() OVER (PARTITION BY opportunityid, kind ORDER BY
      CASE WHEN kind IN ('lost', 'complete') THEN -epoch_us(modified_date) ELSE epoch_us(modified_date) END) AS rn
  FROM (
    SELECT opportunityid, modified_date, 'lost' AS kind FROM tr WHERE tostage IN ('Lost', 'Project Aborted')
    UNION ALL SELECT opportunityid, modified_date, 'complete' FROM tr WHERE tostage = 'Project Successfully Completed'
    UNION ALL SELECT opportunityid, modified_date, 'start' FROM tr
      WHERE tostage = 'Paying Customer' AND fromstage IS NOT NULL AND fromstage <> 'Paying Customer'
    UNION ALL SELECT opportunityid, modified_date, 'trial' FROM tr WHERE tostage IN ('2 Week Trial Start', 'Paying Customer')
    UNION ALL SELECT opportunityid, modified_date, 'signed' FROM tr
      WHERE tostage IN ('2 Week Trial Start', 'Paying Customer', 'Engagement Agreement Signed')
    UNION ALL SELECT opportunityid, modified_date, 'chosen' FROM tr
      WHERE tostage IN ('2 Week Trial Start', 'Paying Customer', 'Engagement Agreement Signed', 'Resource Chosen', 'Resource Choosen')
  ) x
)
SELECT i.opportunityid,
  max(CASE WHEN kind = 'lost' THEN modified_date END) AS lost_last,
  max(CASE WHEN kind = 'complete' THEN modified_date END) AS complete_last,
  max(CASE WHEN kind = 'start' THEN modified_date END) AS start_first,
  max(CASE WHEN kind = 'trial' THEN modified_date END) AS trial_first,
  max(CASE WHEN kind = 'signed' THEN modified_date END) AS signed_first,
  max(CASE WHEN kind = 'chosen' THEN modified_date END) AS chosen_first
FROM ids i LEFT JOIN (SELECT * FROM pick WHERE rn = 1) p ON i.opportunityid = p.opportunityid
GROUP BY i.opportunityid
