WITH sends AS (
  SELECT p.job_id, p.id AS packet_id, coalesce(h.time_changed, p.created_date) AS packet_sent_time,
    '2.new_packet' AS packet_type, d.developer_id,
    CASE WHEN d.customer_feedback = 1 THEN d.customer_feedback_last_updated END AS thumbs_up_date,
    CASE WHEN d.customer_feedback IS NOT NULL THEN d.customer_feedback_last_updated END AS feedback_date
  FROM interactive_packet p
  LEFT JOIN (
    SELECT table_id, time_changed FROM job_changes_history
    WHERE "table" = 'ms2_interactive_packet' AND "column" = 'statusId' AND new_value IN ('2', '3', '4', '5')
      AND (old_value IS NULL OR old_value = '1')
  ) h ON h.table_id = p.id
  LEFT JOIN interactive_packet_developers d ON d.interactive_packet_id = p.id
  WHERE p.status_id IN (2, 3, 4, 5)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY job_id, developer_id ORDER BY packet_sent_time NULLS FIRST,
    packet_id NULLS FIRST, thumbs_up_date NULLS FIRST, feedback_date NULLS FIRST) AS rn
  FROM sends
)
SELECT job_id, developer_id, packet_id, packet_sent_time, packet_type, thumbs_up_date, feedback_date
FROM ranked WHERE rn = 1
