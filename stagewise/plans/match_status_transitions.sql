SELECT time_changed, table_id, "table", "column", old_value, new_value, job_id
FROM job_changes_history
WHERE "table" IN ('ms2_interactive_packet', 'ms2_job_match')
  AND "column" IN ('packetStatusName', 'statusId', 'jobMatchStatusId')
  AND new_value IN ('62', '64', '65', '66', '61', '67', '68', '71', 'Sent', 'Accepted By Client', '2', '3', '4', '5',
                    'Hard Interview Rejection', 'Soft Interview Rejection', 'Trial Failed')
  AND (old_value IS NULL OR old_value IN ('Draft', '1'))
