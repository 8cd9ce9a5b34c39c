-- The first report loaded for each time and callsign.
SELECT * REPLACE (make_timestamp(epoch_us(t)) AS t)
FROM positions
WHERE report_id IN (SELECT min(report_id) FROM positions GROUP BY t, f_id)
