-- uses: delivered_updates
-- replaces: flight_log
SELECT * FROM flight_log UNION ALL BY NAME SELECT * FROM delivered_updates
