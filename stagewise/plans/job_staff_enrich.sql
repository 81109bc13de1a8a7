SELECT j.id AS job_id, j.created_date AS job_created_date, j.job_value,
  CASE j.customer_category WHEN 'Platinum' THEN '1.Platinum' WHEN 'Gold' THEN '2.Gold'
    WHEN 'Silver' THEN '3.Silver' WHEN 'Bronze' THEN '4.Bronze' END AS customer_category,
  j.max_acceptable_rate, v.full_name AS vel, a.full_name AS ae, t.full_name AS talent_ops
FROM jobs j
LEFT JOIN staff_user v ON j.vertical_eng_leader_id = v.id
LEFT JOIN staff_user a ON j.opportunity_owner_id = a.id
LEFT JOIN staff_user t ON j.talent_ops_id = t.id
