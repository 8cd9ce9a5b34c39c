-- uses: queue_records
SELECT sample_id, e.key AS label, try_cast(e.value AS BIGINT) AS seconds
FROM queue_records, json_each(spent) e
WHERE ends_with(e.key, '_queue')
