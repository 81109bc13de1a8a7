WITH months AS (
  SELECT CAST(m AS DATE) AS month_start FROM range(
    (SELECT date_trunc('month', min(createddate)) FROM opportunity_history),
    (SELECT date_trunc('month', max(createddate)) FROM opportunity_history) + INTERVAL 1 MONTH,
    INTERVAL 1 MONTH) t(m)
), state AS (
  SELECT mo.month_start, h.opportunityid, h.stagename,
    row_number() OVER (PARTITION BY mo.month_start, h.opportunityid
                       ORDER BY h.createddate DESC, h.stagename DESC NULLS LAST) AS rn
  FROM months mo JOIN opportunity_history h ON h.createddate < mo.month_start + INTERVAL 1 MONTH
)
SELECT CAST(month_start + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS month_end_date, stagename AS stage,
  count(*) AS opportunities
FROM state WHERE rn = 1 GROUP BY 1, 2
