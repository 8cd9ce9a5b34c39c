-- Each report's zones and queues as text.
-- uses: position_zone_tags, runway_queue_members
SELECT t, f_id, locs, coalesce(string_agg(queue_name, ',' ORDER BY queue_name), '') AS queue
FROM position_zone_tags LEFT JOIN runway_queue_members USING (t, f_id)
GROUP BY t, f_id, locs
