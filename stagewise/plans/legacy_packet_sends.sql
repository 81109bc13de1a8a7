SELECT l.job_id, p.id AS packet_id, l.time_changed AS packet_sent_time, '3.old_packet' AS packet_type, d.developer_id
FROM job_changes_history l
JOIN job_packet p ON p.id = l.table_id AND p.is_deleted = 0
LEFT JOIN job_packet_developers d ON d.packet_id = p.id
WHERE l."table" = 'ms2_job_packet' AND l."column" = 'packetStatusName'
  AND l.new_value IN ('Sent', 'Accepted By Client') AND (l.old_value IS NULL OR l.old_value = 'Draft')
