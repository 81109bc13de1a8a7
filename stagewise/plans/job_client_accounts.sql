-- uses: opportunity_snapshot, link_ids
WITH a AS (
  SELECT id, nullif(trim(regexp_replace(lower(name), '[ \t\n\r]+', ' ', 'g'), ' '), '') AS k FROM account
), j AS (
  SELECT id AS job_id, nullif(trim(regexp_replace(lower(company), '[ \t\n\r]+', ' ', 'g'), ' '), '') AS k FROM jobs
), found AS (
  SELECT j.job_id, a.id AS accountid,
    (SELECT count(*) FROM opportunity_snapshot s JOIN link_ids l USING (opportunityid)
     WHERE s.accountid = a.id AND l.job_id = j.job_id) AS votes
  FROM j JOIN a ON a.k = j.k
), best AS (
  SELECT job_id, count(*) AS candidates, max(votes) AS most FROM found GROUP BY job_id
), won AS (
  SELECT f.job_id, min(f.accountid) AS accountid FROM found f JOIN best b ON b.job_id = f.job_id AND b.most = f.votes
  WHERE b.candidates = 1 OR b.most > 0 GROUP BY f.job_id HAVING count(*) = 1
)
SELECT j.job_id, j.k AS company_key, coalesce(b.candidates, 0) AS candidates, w.accountid
FROM j LEFT JOIN best b USING (job_id) LEFT JOIN won w USING (job_id)
