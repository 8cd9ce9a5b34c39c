-- uses: queue_records, queue_entries
SELECT sample_id, label, coalesce(seconds, 0) AS queue_seconds
FROM queue_records
CROSS JOIN (SELECT DISTINCT label FROM queue_entries)
LEFT JOIN queue_entries USING (sample_id, label)
