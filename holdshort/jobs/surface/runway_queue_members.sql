-- uses: slow_traffic_groups, tagged_reports
SELECT m.t, m.f_id, h.queue_name, bool_or(m.f_id = h.f_id) AS at_threshold
FROM slow_traffic_groups m
JOIN (
    SELECT t, f_id, group_f_id, unnest(holding) AS queue_name
    FROM slow_traffic_groups JOIN tagged_reports USING (t, f_id)
) h USING (t, group_f_id)
GROUP BY ALL
