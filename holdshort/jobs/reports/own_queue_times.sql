-- uses: queue_records, queue_entries
SELECT r.*, coalesce(seconds, 0) AS queued
FROM queue_records r
LEFT JOIN queue_entries e
    ON e.sample_id = r.sample_id AND label = if(final_trwy IN ('04', '22'), '04/22', final_trwy) || '_queue'
WHERE final_trwy != '06'
