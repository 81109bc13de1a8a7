SELECT p.job_id, count(DISTINCT p.id) AS packets, count(DISTINCT d.developer_id) AS developers_shown,
  count(DISTINCT CASE WHEN d.customer_feedback IS NOT NULL THEN d.developer_id END) AS with_feedback,
  count(DISTINCT CASE WHEN d.customer_feedback = 1 THEN d.developer_id END) AS thumbs_up
FROM interactive_packet p LEFT JOIN interactive_packet_developers d ON d.interactive_packet_id = p.id
WHERE p.status_id IN (2, 3, 4, 5)
GROUP BY 1
