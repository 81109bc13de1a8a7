-- uses: legacy_packet_sends, interactive_packet_sends, match_status_transitions, link_ids, stage_milestones
WITH sends AS (
  SELECT job_id, developer_id, packet_type, packet_sent_time FROM legacy_packet_sends
  UNION ALL SELECT job_id, developer_id, packet_type, packet_sent_time FROM interactive_packet_sends
), shown AS (
  SELECT packet_type, job_id, developer_id, min(packet_sent_time) AS sent FROM sends
  WHERE job_id IS NOT NULL AND developer_id IS NOT NULL GROUP BY ALL
)
SELECT date_trunc('month', s.sent)::DATE AS sent_month, s.packet_type, count(*) AS shown,
  count(*) FILTER ((SELECT min(c.time_changed) FROM match_status_transitions c, job_match m
    WHERE c.table_id = m.id AND c."table" = 'ms2_job_match' AND c."column" = 'jobMatchStatusId'
      AND c.new_value IN ('61', '62', '64', '65', '66', '67', '68', '71')
      AND m.is_deleted = 0 AND m.job_id = s.job_id AND m.developer_id = s.developer_id) >= s.sent) AS interviewed,
  count(*) FILTER (EXISTS (SELECT 1 FROM link_ids l JOIN stage_milestones m USING (opportunityid)
    WHERE l.job_id = s.job_id AND l.dev_id = s.developer_id AND m.chosen_first >= s.sent)) AS chosen
FROM shown s GROUP BY ALL
