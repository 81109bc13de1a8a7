SELECT j.vertical_eng_leader_id AS leader_id, any_value(s.full_name) AS leader_name, count(*) AS jobs,
  count(*) FILTER (WHERE j.is_deleted = 0) AS live_jobs,
  coalesce(sum((SELECT count(*) FROM job_match m WHERE m.job_id = j.id AND m.is_deleted = 0)), 0)::BIGINT AS live_matches
FROM jobs j LEFT JOIN staff_user s ON s.id = j.vertical_eng_leader_id
WHERE j.vertical_eng_leader_id IS NOT NULL
GROUP BY 1
